"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from featuretide.llm.documents import document_key, text_or_empty
from featuretide.operators.ordered import first_rows
from featuretide.session import core_capped_partitions, materialize


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts, returning ``digest``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; values other than 0 and 1 are ignored. Texts
    are deduplicated and labelled by majority vote, and ties are dropped. The texts with the lowest
    digests are selected, so the sample is uniform and deterministic across clusters. Only the
    sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    keys = documents.select(document_key().alias("key")).select("key.*")
    votes = keys.join(valid_labels.distinct(), "doc_id").groupBy("digest")
    label_shares = votes.agg(
        F.min("doc_id").alias("doc_id"), avg("label").alias("share")
    )
    majority_labels = materialize(label_shares.filter(col("share") != 0.5))
    sampled_keys = broadcast(first_rows(majority_labels, "digest", max_rows))

    keyed_texts = documents.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    matched_texts = keyed_texts.select("key.*", "text").join(
        sampled_keys, ["doc_id", "digest"]
    )
    sample = matched_texts.select(
        "digest", "text", F.round("share").cast("int").alias("label")
    )
    repartitioned = sample.repartition(
        core_capped_partitions(documents.sparkSession), "digest"
    )
    return materialize(repartitioned.dropDuplicates(["digest"]))


def collect_training_matrix(
    sample: DataFrame, features: Column
) -> tuple[np.ndarray, ...]:
    """Collect a bounded sample's digests, ``features`` struct (as a matrix) and labels."""
    table = (
        sample.select("digest", features.alias("features"), "label")
        .toArrow()
        .sort_by("digest")
    )
    columns = [field.to_numpy() for field in table["features"].flatten()]
    return (
        table["digest"].to_numpy(),
        np.column_stack(columns),
        table["label"].to_numpy(),
    )
