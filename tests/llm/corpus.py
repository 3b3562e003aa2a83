"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from featuretide.operators.lookup import BROADCAST_LIMIT_KEY

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key row result _result digest draw bucket count pieces key_hash _salt score spans fate label "
    "_features _margin _statistics contaminated fingerprint host owner node vector length odd.name"
).split()

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of pseudowords, with stop words making up about a third of the words."""
    rng, words = random.Random(seed), []
    for index in range(num_words):
        is_stop_word = rng.random() < 0.35
        word = rng.choice(["the", "of", "a", "in"]) if is_stop_word else ""
        word = word or "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        ends_sentence = index % 12 == 11 or index == num_words - 1
        words.append((word.title() if index % 12 == 0 else word) + "." * ends_sentence)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    records = pa.array(list(rows), to_arrow_type(DataType.fromDDL(schema)))
    arrow_table = pa.Table.from_batches([pa.RecordBatch.from_struct_array(records)])
    return spark.createDataFrame(arrow_table, schema).repartition(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string", num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def make_edge_case_rows(text: str, first_id: int = 9000) -> list[tuple]:
    """Build rows covering null and empty texts, null IDs, duplicates, and an ID with two texts."""
    texts = [None, "", " \t\n", "\U0001f600 İ ß \x00 é"]
    last_id = first_id + len(texts)
    duplicate_id_rows = [(last_id, text), (last_id, text), (last_id, "another text")]
    return [*enumerate(texts, first_id), *duplicate_id_rows, (None, text), (None, None)]


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces the large-table code paths, with a different partition count."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(data: DataFrame | Sequence[tuple]) -> Counter:
    return Counter(map(tuple, data.collect() if isinstance(data, DataFrame) else data))
