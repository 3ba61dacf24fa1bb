"""DuckDB reference queries over the input tables, used by tests to verify the tweet jobs' results."""

from orecart.sources.tables import TWEET_COLUMNS

COMPLETE_TWEETS = "SELECT * FROM tweets WHERE COLUMNS(*) IS NOT NULL"

MISSING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL OR {name} = 'NaN') AS n_missing,
           n_missing / nullif(n_rows, 0) AS missing_ratio
    FROM tweets
    """ for name in TWEET_COLUMNS)

_LABELLED_CTES = r"""
WITH cleaned AS (
    SELECT tweet_id, created_at,
           regexp_replace(tweet, '\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]', ' ', 'g') AS no_asides,
           regexp_replace(no_asides, 'https?://[^[:space:]]+|www\.[^[:space:]]+', ' ', 'g') AS no_links,
           regexp_replace(no_links, '<[^\n\r\x{85}\x{2028}\x{2029}]*?>+', ' ', 'g') AS no_tags,
           regexp_replace(no_tags, '\w*\d\w*', ' ', 'g') AS no_numbers,
           regexp_replace(no_numbers, '@[A-Za-z0-9]+', ' ', 'g') AS no_mentions,
           lower(trim(regexp_replace(no_mentions, '\W', ' ', 'g'))) AS clean_text,
           (SELECT coalesce(list(word), []) FROM stop_words WHERE lang = 'en') AS stops
    FROM (SELECT * FROM tweets WHERE COLUMNS(*) IS NOT NULL)
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS id, tweet_id, created_at, clean_text,
           regexp_extract_all(clean_text, '[^ ]+') AS tokens,
           list_filter(regexp_extract_all(clean_text, '[^ ]+'), lambda token: token NOT IN stops) AS words
    FROM cleaned
), matched AS (
    SELECT id, count(*) AS n, avg(polarity) AS mean
    FROM (SELECT id, unnest(words) AS word FROM worded) JOIN sentiment_lexicon USING (word) GROUP BY id
), leaders AS (
    SELECT id, lang AS leader, count(*) AS hits
    FROM (SELECT id, unnest(tokens) AS word FROM worded) JOIN (SELECT DISTINCT * FROM stop_words) USING (word)
    GROUP BY id, lang
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lang) = 1
), labelled AS (
    SELECT worded.*, coalesce(n, 0)::INTEGER AS n_matched, CASE WHEN abs(mean) > 1e-9 THEN mean ELSE 0 END AS polarity,
           coalesce(hits, 0)::INTEGER AS n_hits,
           CASE WHEN len(words) = 0 THEN 'no' ELSE coalesce(leader, 'und') END AS lang
    FROM worded LEFT JOIN matched USING (id) LEFT JOIN leaders USING (id)
), documents AS (
    SELECT * FROM labelled WHERE lang = 'en'
), frequencies AS (
    SELECT id, tweet_id, term, count(*) AS tf
    FROM (SELECT id, tweet_id, unnest(words) AS term FROM documents) GROUP BY ALL
), terms AS (
    SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count,
           ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
    FROM frequencies GROUP BY term
)
"""

WORDS = f"{_LABELLED_CTES} SELECT tweet_id, clean_text, tokens, words FROM worded"

SENTIMENT = f"""{_LABELLED_CTES}
SELECT tweet_id, n_matched, polarity, CASE sign(polarity) WHEN 1 THEN 1 WHEN 0 THEN 0 ELSE 2 END AS sentiment,
       CASE WHEN polarity > 0 THEN 1 ELSE 2 END AS binary_sentiment
FROM labelled
"""

SENTIMENT_IN_CONTEXT = f"""{_LABELLED_CTES}, placed AS (
    SELECT id, words, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM worded
), marked AS (
    SELECT *, word IN ('very', 'really', 'extremely', 'so', 'too') AS intensifies FROM placed
), context AS (
    SELECT id, words, word, lag(intensifies) OVER earlier AS intensified,
           last_value(if(intensifies OR word IN ('a', 'an'), NULL, word) IGNORE NULLS) OVER earlier
               IN ('no', 'not', 'never', 'nor', 'cannot', 't') AS negated
    FROM marked
    WINDOW earlier AS (PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), opinions AS (
    SELECT id, count(*) AS n, avg(greatest(-1, least(1, polarity * CASE
        WHEN negated AND intensified THEN -0.5 / 1.3 WHEN negated THEN -0.5 WHEN intensified THEN 1.3 ELSE 1
    END))) AS mean
    FROM context JOIN (SELECT DISTINCT * FROM sentiment_lexicon) USING (word) WHERE word IN words GROUP BY id
)
SELECT tweet_id, coalesce(n, 0)::INTEGER AS n_matched, CASE WHEN abs(mean) > 1e-9 THEN mean ELSE 0 END AS polarity,
       CASE sign(polarity) WHEN 1 THEN 1 WHEN 0 THEN 0 ELSE 2 END AS sentiment,
       CASE WHEN polarity > 0 THEN 1 ELSE 2 END AS binary_sentiment
FROM worded LEFT JOIN opinions USING (id)
"""

LANGUAGE = f"{_LABELLED_CTES} SELECT tweet_id, lang, n_hits FROM labelled"

ENGLISH_CORPUS = f"{_LABELLED_CTES} SELECT tweet_id, words, if(polarity > 0, 1, 2) AS sentiment FROM documents"

VOCABULARY = f"""{_LABELLED_CTES}
SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index, term_count, doc_count, idf
FROM terms
"""

TERM_WEIGHTS = f"""{_LABELLED_CTES}
SELECT tweet_id, term, tf::INTEGER AS tf, tf * idf AS tfidf FROM frequencies JOIN terms USING (term)
"""

HOURLY_SENTIMENT = f"""{_LABELLED_CTES}
SELECT created_at[:13] AS created_hour, count(*) AS n_tweets, count(*) FILTER (polarity > 0) AS n_positive,
       count(*) FILTER (polarity = 0) AS n_neutral, count(*) FILTER (polarity < 0) AS n_negative
FROM labelled
WHERE strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = created_at GROUP BY 1
"""

LANGUAGE_CONFUSION = r"""
WITH tokens AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '\w+'))) AS word FROM documents
), leaders AS (
    SELECT doc_id, lang AS leader
    FROM tokens JOIN (SELECT DISTINCT * FROM stop_words) USING (word) GROUP BY doc_id, lang
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, lang) = 1
)
SELECT lang AS true_lang,
       CASE WHEN regexp_matches(text, '\w') THEN coalesce(leader, 'und') ELSE 'no' END AS detected_lang,
       count(*) AS n_docs, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM documents LEFT JOIN leaders USING (doc_id) GROUP BY 1, 2
"""
