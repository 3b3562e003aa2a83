"""Queries that apply each corpus operator to its full input table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from featuretide.llm import inputs, stages
from featuretide.llm.decontamination import compute_benchmark_overlap
from featuretide.llm.documents import text_or_empty
from featuretide.llm.near_duplicates import find_near_duplicate_groups
from featuretide.llm.neighbours import build_graph
from featuretide.llm.packing import pack
from featuretide.llm.personal_data import SEED_KINDS, find_personal_data
from featuretide.llm.quality import fit_quality
from featuretide.llm.secret_scan import KNOWN_KINDS, find_secrets
from featuretide.llm.sharding import write_shards
from featuretide.llm.spans import listed, filter_spans_by_kind
from featuretide.llm.toxicity import fit_toxicity
from featuretide.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from featuretide.session import new_scratch_path

NUM_SHARDS = 16
NEIGHBOURS, QUERY_EVERY = 10, 100
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards with equal row counts and return a manifest."""
    documents = inputs.read(spark, data_dir, "documents")
    sharded = write_shards(documents, new_scratch_path(spark, "shards"), NUM_SHARDS)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of emails, IP addresses, cards, phones and other identifiers in each document."""
    return _build_span_report(
        find_personal_data(_read_texts(spark, data_dir)), SEED_KINDS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items matched."""
    overlap = compute_benchmark_overlap(
        _read_texts(spark, data_dir), inputs.read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100.

    Self-matches are excluded.
    """
    embeddings = inputs.read(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    neighbours, _ = build_graph(embeddings).search_to_recall(query_vectors, NEIGHBOURS)
    return neighbours.withColumnRenamed("distance", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token training sequence."""
    return pack(stages.build_token_chunks(_read_texts(spark, data_dir)).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_toxicity(
        documents, inputs.load_training_labels(spark, data_dir, "toxic")
    )
    return _build_score_report(model.score(documents), stages.TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_quality(
        documents, inputs.load_training_labels(spark, data_dir, "quality")
    )
    return _build_score_report(model.score(documents), QUALITY_THRESHOLD)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of passwords, keys and other high-entropy secrets in each document."""
    return _build_span_report(find_secrets(_read_texts(spark, data_dir)), KNOWN_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to its host's links."""
    return classify_urls(inputs.read(spark, data_dir, "pages"), URL_RULES)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(annotated: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the spans of the given ``kinds``, plus a listing of all spans."""
    spans = col("spans")
    return annotated.select(
        "doc_id",
        *[
            size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(listed(filter_spans_by_kind(spans, kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def _build_score_report(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", inputs.is_held_out().alias("held_out"), "score", predicted
    )
