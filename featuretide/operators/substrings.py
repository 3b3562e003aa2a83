"""Substring joins between text and patterns that avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
)

from featuretide.functions.columns import evaluate_once
from featuretide.session import core_capped_partitions

MAX_INLINED_PATTERNS = 128
NGRAM_LENGTH = 8


def substring_join(
    df: DataFrame,
    text: Column,
    patterns: DataFrame,
    max_inlined: int = MAX_INLINED_PATTERNS,
) -> DataFrame:
    """Join each row to every row of ``patterns`` whose ``needle`` is a substring of ``text``.

    Small pattern sets are inlined and checked directly. Larger sets are matched by an equi-join of
    pattern prefixes with the text's n-grams, then verified in full. Empty or short patterns match
    a large share of the rows, so their join keys are salted across all tasks.
    """
    df = df.withColumn("_text", evaluate_once(text))
    text = col("_text")
    first_patterns = [
        row.needle for row in patterns.select("needle").take(max_inlined + 1)
    ]
    if len(first_patterns) <= max_inlined:
        inlined = lit(sorted(set(first_patterns))).cast("array<string>")
        matches = df.withColumn(
            "needle", explode(F.filter(inlined, lambda p: text.contains(p)))
        )
        return matches.join(broadcast(patterns), "needle").drop("_text")

    prefixes = patterns.withColumn("_gram", left("needle", lit(NGRAM_LENGTH)))
    lengths = [
        row[0] for row in prefixes.select(F.length("_gram")).distinct().collect()
    ]
    ngrams = array_distinct(concat(*[_ngrams(text, length) for length in lengths]))
    is_short = F.length("_gram") < NGRAM_LENGTH
    num_salts = when(is_short, core_capped_partitions(df.sparkSession)).otherwise(1)
    prefixes = prefixes.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    exploded = df.withColumn("_gram", explode(ngrams))
    exploded = exploded.withColumn("_salt", pmod(F.hash(text), num_salts))
    candidates = exploded.join(prefixes, ["_gram", "_salt"])
    return candidates.filter(text.contains(col("needle"))).drop(
        "_text", "_gram", "_salt"
    )


def _ngrams(text: Column, length: int) -> Column:
    starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
    return transform(starts, lambda start: substring(text, start, length))
