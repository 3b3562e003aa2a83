"""Recommend unseen items to each user based on the interactions of similar users.

Matrix factorization learns item embeddings. A user's embedding is the normalized sum of the
embeddings of the items they have seen, and k-means clusters users into segments. An item's score is
the fraction of the user's segment that has seen it, smoothed with its global popularity.

Ranking per segment avoids scoring every user-item pair, and it is exact: for a user who has seen
n items, the top k unseen items are always within a list's first n + k entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from featuretide.functions.columns import all_not_null
from featuretide.functions.numbers import or_zero
from featuretide.functions.times import instant
from featuretide.models.artifacts import report_quality, save_table
from featuretide.operators.lookup import Lookup
from featuretide.operators.ordered import number_rows, top_n_per_group
from featuretide.session import core_capped_partitions, materialize

USER_ITEM_KEY = ["user_id", "content_id"]
GLOBAL_SEGMENT = -1
RANKS_PER_ROW = 1_000
NUM_FACTORS = 16
SEED = 7

# Factors are quantized to integer multiples of this unit, so that sums are order-independent.
FACTOR_UNIT = 2**-20


@dataclass(frozen=True)
class RecommenderSettings:
    """Model hyperparameters. Results depend on these settings, not on the cluster size.

    ALS partitions its work into ``blocks``; a large history needs hundreds. It collects all pairs
    for an id in one task, so a bot or viral item is split into one id per ``pairs_per_id`` pairs.
    """

    segments: int = 24
    blocks: int = 8
    pairs_per_id: int = 100_000


@dataclass(frozen=True)
class RecommenderModel:
    """Each user's ``segment`` and seen-item count (``met``), and each segment's ranked items."""

    members: DataFrame
    lists: DataFrame


def _with_dense_id(
    pairs: DataFrame, key_col: str, other_key_col: str, id_col: str, pairs_per_id: int
) -> DataFrame:
    """Add the dense integer id that ALS requires for ``key_col``, salting skewed keys."""
    salt_counts = pairs.groupBy(key_col).agg(
        ceil(count("*") / pairs_per_id).alias("parts")
    )
    with_salt_counts = Lookup(
        materialize(salt_counts.filter(col("parts") > 1)), [key_col]
    ).attach(pairs)
    salted = with_salt_counts.withColumn(
        "part", pmod(xxhash64(other_key_col), coalesce("parts", lit(1)))
    )
    numbered = number_rows(salted.select(key_col, "part").distinct(), [key_col, "part"])
    ids = numbered.select(key_col, "part", col("row_number").alias(id_col))
    return Lookup(ids, [key_col, "part"]).attach(salted).drop("part", "parts")


def _sum_vectors(vector_col: str) -> Column:
    return array(*[F.sum(col(vector_col)[index]) for index in range(NUM_FACTORS)])


def _compute_item_embeddings(
    interactions: DataFrame, settings: RecommenderSettings
) -> DataFrame:
    """Compute each item's embedding (``taste``) by averaging the ALS factors of its salted ids."""
    ratings = _with_dense_id(
        interactions, "user_id", "content_id", "user", settings.pairs_per_id
    )
    ratings = _with_dense_id(
        ratings, "content_id", "user_id", "item", settings.pairs_per_id
    )
    partitioned = ratings.repartition(settings.blocks, "user").sortWithinPartitions(
        "user", "item"
    )
    ratings = materialize(partitioned)
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=5,
        regParam=0.1,
        implicitPrefs=True,
        ratingCol="events",
    )
    factors = als.setSeed(SEED).setNumBlocks(settings.blocks).fit(ratings).itemFactors
    quantized = transform(
        "features", lambda factor: (factor / FACTOR_UNIT).cast("long")
    )
    items = ratings.select("content_id", col("item").alias("id")).distinct()
    by_item = items.join(factors.withColumn("taste", quantized), "id").groupBy(
        "content_id"
    )
    summed = by_item.agg(_sum_vectors("taste").alias("taste"), count("*").alias("ids"))
    mean = transform("taste", lambda total: (total / col("ids")).cast("long"))
    return summed.select("content_id", mean.alias("taste"))


def _compute_user_embeddings(
    interactions: DataFrame, item_embeddings: DataFrame
) -> DataFrame:
    """Compute each user's seen-item count (``met``) and normalized embedding sum (``features``)."""
    by_user = (
        Lookup(item_embeddings, ["content_id"]).attach(interactions).groupBy("user_id")
    )
    summed = by_user.agg(count("*").alias("met"), _sum_vectors("taste").alias("taste"))
    vectors = summed.withColumn("taste", array_to_vector(transform("taste", or_zero)))
    return (
        Normalizer(inputCol="taste", outputCol="features")
        .transform(vectors)
        .drop("taste")
    )


def assign_user_segments(interactions: DataFrame, path: str) -> DataFrame:
    """Assign each user a ``segment`` from distinct user-item pairs, using the model at ``path``."""
    user_embeddings = _compute_user_embeddings(
        interactions, interactions.sparkSession.read.parquet(f"{path}/items")
    )
    segmented = KMeansModel.load(f"{path}/centres").transform(user_embeddings)
    return segmented.select("user_id", "segment", "met")


def _fit_user_segments(
    interactions: DataFrame, path: str, settings: RecommenderSettings
) -> DataFrame:
    if interactions.isEmpty():
        return interactions.select(
            "user_id", lit(0).alias("segment"), col("events").alias("met")
        )
    user_embeddings = _compute_user_embeddings(
        interactions,
        save_table(_compute_item_embeddings(interactions, settings), f"{path}/items"),
    )
    # K-means initialization depends on partitioning and row order; fix both for reproducibility.
    partitioned = user_embeddings.repartition(settings.blocks, xxhash64("user_id"))
    user_embeddings = materialize(partitioned.sortWithinPartitions("user_id"))
    # Cap the segment count at the number of distinct embeddings. One segment needs no clustering.
    num_segments = (
        user_embeddings.select("features").distinct().limit(settings.segments).count()
    )
    if num_segments == 1:
        return user_embeddings.select("user_id", lit(0).alias("segment"), "met")
    model = KMeans(k=num_segments, maxIter=10, seed=SEED, predictionCol="segment").fit(
        user_embeddings
    )
    model.save(f"{path}/centres")
    return model.transform(user_embeddings).select("user_id", "segment", "met")


def fit_recommender(
    interactions: DataFrame,
    path: str,
    settings: RecommenderSettings = RecommenderSettings(),
) -> RecommenderModel:
    """Fit the model on distinct user-item pairs with ``events`` counts, and save it to ``path``."""
    members = save_table(
        _fit_user_segments(interactions, path, settings), f"{path}/members"
    )
    segment_item_counts = materialize(
        Lookup(members.select("user_id", "segment"), ["user_id"])
        .attach(interactions)
        .groupBy("segment", "content_id")
        .agg(count("*").alias("users"))
    )
    global_share = F.sum("users") / members.count()
    popularity = segment_item_counts.groupBy("content_id").agg(
        global_share.alias("overall")
    )
    # Small enough to broadcast: one row per segment.
    segment_sizes = broadcast(members.groupBy("segment").agg(count("*").alias("size")))
    global_items = popularity.withColumns(
        {"segment": lit(GLOBAL_SEGMENT), "users": lit(0)}
    )
    candidates = segment_item_counts.join(popularity, "content_id").unionByName(
        global_items
    )
    support = (col("users") + col("overall")).alias("support")
    candidates = candidates.select("segment", "content_id", support)
    ranked = number_rows(candidates, [desc("support"), "content_id"], ["segment"])
    rankings = ranked.select(
        "segment", col("row_number").alias("rank"), "content_id", "support"
    )
    return RecommenderModel(
        members.join(segment_sizes, "segment"), save_table(rankings, f"{path}/lists")
    )


def _get_unseen_candidates(
    model: RecommenderModel, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's unseen items from the top of the segment and global rankings."""
    depth = col("met") + top_k
    rank_ranges = model.members.select(
        "user_id",
        "size",
        depth.alias("depth"),
        explode(array("segment", lit(GLOBAL_SEGMENT))).alias("segment"),
    ).withColumn("first", explode(sequence(lit(1), "depth", lit(RANKS_PER_ROW))))
    # Partition by rank range, so that a bot's long candidate list is spread across tasks.
    last_rank = least(col("first") + RANKS_PER_ROW - 1, col("depth"))
    partitioned = rank_ranges.repartition(
        core_capped_partitions(interactions.sparkSession), "user_id", "first"
    )
    candidate_ranks = partitioned.withColumn(
        "rank", explode(sequence("first", last_rank))
    )
    return (
        Lookup(model.lists, ["segment", "rank"])
        .attach(candidate_ranks)
        .filter(all_not_null("content_id"))
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.max(col("support") / (col("size") + 1)).alias("score"),
            F.min(when(col("segment") == GLOBAL_SEGMENT, col("rank"))).alias(
                "popularity_rank"
            ),
        )
        .join(interactions, USER_ITEM_KEY, "left_anti")
    )


def recommend(
    events: DataFrame,
    split: datetime,
    output: str,
    top_k: int = 10,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Train on events timestamped before the split and write each user's top unseen items.

    Later events are used only for evaluation: the quality report counts hits (recommended pairs
    that later occurred) for both the model and a popularity baseline.
    """
    is_before_split = col("event_time") < instant(split)
    pairs = materialize(
        events.filter(all_not_null(*USER_ITEM_KEY))
        .groupBy(*USER_ITEM_KEY)
        .agg(count_if(is_before_split).alias("events"))
    )
    train_pairs = pairs.filter(col("events") > 0)
    test_pairs = pairs.filter(col("events") == 0)
    model = fit_recommender(train_pairs, f"{output}/model", settings)
    candidates = materialize(_get_unseen_candidates(model, train_pairs, top_k))
    recommendations = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "content_id"], top_k
    )
    recommendations = recommendations.select("user_id", "place", "content_id", "score")
    recommendations = save_table(recommendations, f"{output}/recommendations")
    baseline = top_n_per_group(
        candidates, ["user_id"], [asc_nulls_last("popularity_rank")], top_k
    )
    report_quality(
        events.sparkSession,
        output,
        hits=recommendations.join(test_pairs, USER_ITEM_KEY, "left_semi").count(),
        popularity_hits=baseline.join(test_pairs, USER_ITEM_KEY, "left_semi").count(),
    )
    return recommendations
