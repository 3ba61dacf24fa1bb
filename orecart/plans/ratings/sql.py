"""DuckDB reference queries over the input tables, used by tests to verify the rating jobs."""

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

_CATALOGUE = """
SELECT movie_id, title, list_filter(string_split(coalesce(genres, ''), '|'), lambda genre: genre <> '') AS genre_list
FROM movies
"""

CATALOGUE_RATINGS = f"""
SELECT movie_id, user_id, rating, title, genre_list FROM ({_CATALOGUE}) LEFT JOIN ({CURRENT_RATINGS}) USING (movie_id)
"""

GENRE_VOCABULARY = f"""
SELECT genre, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS genre_index
FROM (SELECT unnest(genre_list) AS genre FROM ({CATALOGUE_RATINGS})) GROUP BY genre
"""

GENRE_VECTORS = f"""
SELECT user_id, movie_id, rating,
       list_transform(genre_list, lambda genre: list_position(vocabulary, genre) - 1) AS genre_indexes,
       list_transform(vocabulary, lambda genre: list_contains(genre_list, genre)::INTEGER) AS genre_vector
FROM (
    SELECT *, (SELECT coalesce(list(genre ORDER BY genre_index), []) FROM ({GENRE_VOCABULARY})) AS vocabulary
    FROM ({CATALOGUE_RATINGS}) WHERE user_id IS NOT NULL
)
"""

_MOVIE_PAIRS = f"""
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       coalesce(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating ** 2) * sum(b.rating ** 2)), 0), 0) AS score,
       count(*) AS strength
FROM ({CURRENT_RATINGS}) a JOIN ({CURRENT_RATINGS}) b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2
"""

PAIR_SIMILARITY = f"SELECT * FROM ({_MOVIE_PAIRS}) WHERE movie_a < movie_b"

SIMILAR_MOVIES = f"""
SELECT movie_a AS movie_id,
       row_number() OVER (PARTITION BY movie_a ORDER BY rounded DESC, strength DESC, movie_b)::INTEGER AS match_rank,
       movie_b AS similar_id, title AS similar_title, rounded AS score, strength
FROM (SELECT *, round(score, 9) AS rounded FROM ({_MOVIE_PAIRS})) LEFT JOIN movies ON movies.movie_id = movie_b
WHERE rounded > 0.95 AND strength > 5 QUALIFY match_rank <= 10
"""

NEIGHBOUR_PREDICTIONS = f"""
SELECT own.user_id, own.movie_id, own.rating, count(score) AS n_neighbours,
       sum(score * other.rating) / sum(score) AS prediction
FROM ({CURRENT_RATINGS}) own JOIN ({CURRENT_RATINGS}) other USING (user_id)
LEFT JOIN (SELECT * FROM ({_MOVIE_PAIRS}) WHERE score > 0) ON movie_a = own.movie_id AND movie_b = other.movie_id
GROUP BY 1, 2, 3
"""
