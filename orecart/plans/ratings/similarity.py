"""Item-item similarity between movies, based on user ratings.

For each movie pair, ``strength`` is the number of users who rated both movies and ``score`` is the cosine similarity
of those users' ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    log,
    zeroifnull,
)

from orecart.functions.draws import uniform
from orecart.operators.cooccurrence import Cooccurrence, cosine_from_sums
from orecart.operators.joins import join_lookup, broadcast_if_small
from orecart.operators.ranking import top_per_group
from orecart.plans.ratings.history import RATING_KEY, SEED
from orecart.runtime import materialize, run_concurrently

MIN_SCORE = 0.95
MIN_STRENGTH = 5
TOP_K = 10
LONG_HISTORY_THRESHOLD = 4_000

# With this many sampled raters, a pair's strength has a standard error of at most 12.5%.
SAMPLED_RATERS = 64

# Accept an estimate only if its pair reaches this fraction of the target sample size.
# A 30% error then exceeds two standard errors.
MIN_SAMPLED_FRACTION = 0.75

_ENTRY_COLUMNS = ("user_id AS basket", "movie_id AS item", "rating AS value")


def compute_all_pairs(ratings: DataFrame) -> DataFrame:
    """Score every pair ``movie_a < movie_b`` that shares a rater, given the current ratings."""
    return _score_pairs(Cooccurrence(ratings.selectExpr(*_ENTRY_COLUMNS)).pair_sums())


def compute_strong_pairs(
    ratings: DataFrame, min_strength: int, long_history: int = LONG_HISTORY_THRESHOLD
) -> DataFrame:
    """Compute exact scores for pairs with at least ``min_strength`` shared raters.

    This is much cheaper than scoring all pairs. Movies with too few raters are pruned first, which shrinks long
    rating histories the most. The few heaviest raters are excluded from pair generation: a qualifying pair is still
    found through its other raters, and the excluded ratings are then added to its sums.
    """
    entries = materialize(ratings.selectExpr(*_ENTRY_COLUMNS))
    movies = entries.groupBy("item").count().filter(col("count") >= min_strength)
    users = (
        entries.groupBy("basket")
        .count()
        .filter(col("count") > long_history)
        .orderBy(desc("count"), "basket")
    )
    candidate_movies, heavy_rater_ids = run_concurrently(
        ratings.sparkSession,
        lambda: broadcast_if_small(movies.select("item")),
        lambda: [row.basket for row in users.take(max(0, min_strength // 2))],
    )
    entries = entries.join(candidate_movies, "item", "left_semi")
    is_heavy_rater = col("basket").isin(heavy_rater_ids)
    sums = Cooccurrence(entries.filter(~is_heavy_rater)).pair_sums(
        at_least=min_strength - len(heavy_rater_ids)
    )
    if heavy_rater_ids:
        sums = _add_raters_to_sums(sums, entries.filter(is_heavy_rater)).filter(
            col("baskets") >= min_strength
        )
    return _score_pairs(sums)


def estimate_pairs(
    ratings: DataFrame, min_strength: int, sample_size: int = SAMPLED_RATERS
) -> DataFrame:
    """Estimate scores for all pairs with at least ``min_strength`` shared raters, computing undersampled pairs exactly.

    Popular movies with mostly disjoint audiences share few or no raters in the output of ``sample_entries``. All
    pairs among those movies are recomputed from their full ratings, which at worst adds the cost of an exact count.
    A pair slightly below the threshold is included if its estimate is accepted and reaches ``min_strength``.
    """
    sample = Cooccurrence(sample_entries(ratings, min_strength, sample_size))
    sums = materialize(sample.pair_sums(at_least=min_strength))
    undersampled = broadcast_if_small(
        _find_undersampled_movies(
            sample.entries, sums, MIN_SAMPLED_FRACTION * sample_size
        )
    )
    if not undersampled.isEmpty():
        full_entries = sample.entries.join(undersampled, "item", "left_semi").select(
            "basket", "item", "value"
        )
        for side in ("left", "right"):
            sums = sums.join(
                undersampled.selectExpr(f"item AS {side}", f"true AS {side}_doubtful"),
                side,
                "left",
            )
        reliable_sums = sums.filter(
            "left_doubtful IS NULL OR right_doubtful IS NULL"
        ).drop("left_doubtful", "right_doubtful")
        sums = reliable_sums.unionByName(
            Cooccurrence(full_entries).pair_sums(at_least=min_strength)
        )
    return _score_pairs(sums.withColumn("baskets", F.round("baskets")))


def sample_entries(
    ratings: DataFrame, min_strength: int, sample_size: int = SAMPLED_RATERS
) -> DataFrame:
    """Return rating entries with their sampling probability (``chance``) and a sampled flag (``drawn``).

    Movies with fewer than ``min_strength`` raters are dropped, and users are stratified by rating count. Two movies
    each rated by ``h`` or more of a stratum's ``n`` users are expected to share at least ``h * h / n`` raters if their
    audiences are independent. The stratum is sampled at the rate that retains ``sample_size`` of those. Pairs with a
    rarely rated movie are therefore counted exactly, while the sample for a pair of popular movies stays bounded
    regardless of the number of heavy raters.
    """
    entries = materialize(ratings.selectExpr(*_ENTRY_COLUMNS))
    user_strata = entries.groupBy("basket").agg(
        floor(log(4.0, count("*"))).alias("class")
    )
    stratified = join_lookup(entries, user_strata, "basket")
    rater_counts = (
        stratified.groupBy("item", "class")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY item) AS total")
    )
    # Safe to broadcast: a 64-bit count yields at most 32 strata.
    stratum_sizes = broadcast(user_strata.groupBy("class").count().toDF("class", "n"))
    rater_counts = rater_counts.filter(col("total") >= min_strength).join(
        stratum_sizes, "class"
    )
    sampling_rates = rater_counts.selectExpr(
        "item", "class", f"least({sample_size} * n / count / count, 1D) AS chance"
    )
    is_sampled = uniform(["basket"], SEED, "pairs") < col("chance")
    return join_lookup(stratified, sampling_rates, ["item", "class"]).select(
        "basket", "item", "value", "chance", is_sampled.alias("drawn")
    )


def compute_pairs_for_movie(ratings: DataFrame, movie_id: int) -> DataFrame:
    """Score all pairs for one movie, which is returned as ``movie_a``.

    A plain join is sufficient because each rating matches at most one rating of that movie.
    """
    target_ratings = ratings.filter(col("movie_id") == movie_id).selectExpr(
        "user_id", "movie_id AS left", "rating AS x"
    )
    other_ratings = ratings.filter(col("movie_id") != movie_id).selectExpr(
        "user_id", "movie_id AS right", "rating AS y"
    )
    agg_exprs = (
        "count(*) AS baskets",
        "sum(x * y) AS product",
        "sum(x * x) AS left_square",
        "sum(y * y) AS right_square",
    )
    return _score_pairs(
        other_ratings.join(target_ratings, "user_id")
        .groupBy("left", "right")
        .agg(*map(expr, agg_exprs))
    )


def find_most_similar(
    pairs: DataFrame,
    movies: DataFrame,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    movie_id: int | None = None,
) -> DataFrame:
    """Return the ten nearest neighbours above both thresholds, for every movie or only for ``movie_id``."""
    both_directions = (
        "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, similar_id)"
    )
    if movie_id is None:
        neighbours = pairs.selectExpr(both_directions, "score", "strength")
    else:
        target_pairs = pairs.filter(
            (col("movie_a") == movie_id) | (col("movie_b") == movie_id)
        )
        neighbours = target_pairs.selectExpr(
            both_directions, "score", "strength"
        ).filter(col("movie_id") == movie_id)
    # Round so that scores differing only by floating-point error are equal and strength breaks the tie.
    rounded = neighbours.withColumn("score", F.round("score", 9))
    candidates = rounded.filter(
        (col("score") > min_score) & (col("strength") > min_strength)
    )
    top_matches = top_per_group(
        candidates,
        "match_rank",
        [desc("score"), desc("strength"), "similar_id"],
        ["movie_id"],
        TOP_K,
    )
    titles = movies.selectExpr("movie_id AS similar_id", "title AS similar_title")
    return top_matches.join(titles, "similar_id", "left").select(
        "movie_id", "match_rank", "similar_id", "similar_title", "score", "strength"
    )


def predict_from_neighbours(
    ratings: DataFrame, known: str = "true", wanted: str = "true"
) -> DataFrame:
    """Predict the ``wanted`` ratings from the same user's ``known`` ratings of other, similar movies.

    Both arguments are SQL predicates. Similarities are computed from the known ratings, and all neighbours are used.
    """
    cooccurrence = Cooccurrence(
        ratings.selectExpr(*_ENTRY_COLUMNS, f"{known} AS known", f"{wanted} AS wanted")
    )
    return cooccurrence.neighbour_means().toDF(
        *RATING_KEY, "rating", "n_neighbours", "prediction"
    )


def _find_undersampled_movies(
    entries: DataFrame, sums: DataFrame, min_sample_size: float
) -> DataFrame:
    """Return the sampled movies that share fewer than ``min_sample_size`` sampled raters with another sampled movie.

    Counting each movie's reliable pairs also detects pairs missing from ``sums``. Sample sizes are estimated from each
    movie's lowest sampling rate across strata, so a fully counted stratum cannot mask an undersampled one.
    """
    sampled = broadcast_if_small(
        entries.filter("chance < 1")
        .groupBy("item")
        .agg(F.min("chance").alias("chance"))
    )
    for side in ("left", "right"):
        sums = sums.join(sampled.toDF(side, f"{side}_chance"), side)
    reliable_pairs = sums.filter(
        col("baskets") * greatest("left_chance", "right_chance") >= min_sample_size
    )
    pair_counts = (
        reliable_pairs.selectExpr("explode(array(left, right)) AS item")
        .groupBy("item")
        .count()
    )
    return (
        sampled.join(pair_counts, "item", "left")
        .filter(zeroifnull("count") < sampled.count() - 1)
        .select("item")
    )


def _add_raters_to_sums(sums: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the entries of a few users to pair sums that were computed without them."""
    ratings_by_movie = broadcast_if_small(
        entries.groupBy("item").agg(
            expr("map_from_entries(collect_list(struct(basket, value)))")
        )
    )
    terms = {
        "baskets": "1",
        "product": "x[u] * y[u]",
        "left_square": "x[u] * x[u]",
        "right_square": "y[u] * y[u]",
    }
    updated_columns = {
        name: expr(f"aggregate(shared, {name}, (total, u) -> total + {term})")
        for name, term in terms.items()
    }
    return (
        sums.join(ratings_by_movie.toDF("left", "x"), "left", "left")
        .join(ratings_by_movie.toDF("right", "y"), "right", "left")
        .selectExpr(
            "*",
            "coalesce(array_intersect(map_keys(x), map_keys(y)), array()) AS shared",
        )
        .withColumns(updated_columns)
    )


def _score_pairs(sums: DataFrame) -> DataFrame:
    scored = sums.select("left", "right", cosine_from_sums(), expr("bigint(baskets)"))
    return scored.toDF("movie_a", "movie_b", "score", "strength")
