"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns. Null and empty texts are treated as having no words, rows with
null ids and duplicate rows are evaluated by their text, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from featuretide.llm import (
    decontamination,
    inputs,
    near_duplicates,
    packing,
    personal_data,
)
from featuretide.llm.documents import get_unused_column_name
from featuretide.llm.tokens import get_tokenizer_path
from featuretide.llm.toxicity import fit_toxicity
from featuretide.session import new_scratch_path
from featuretide.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled documents in ``data_dir``."""
    labels = inputs.load_training_labels(spark, data_dir, "toxic")
    model = fit_toxicity(inputs.read(spark, data_dir, "documents"), labels)
    return model.drop_toxic(documents, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(
        documents, shingle_words=4, max_distance=4
    )


def remove_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with the benchmark in ``data_dir``."""
    return decontamination.drop_contaminated(
        documents, inputs.read(spark, data_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars`` where the length changed."""
    if "n_chars" not in documents.columns:
        return personal_data.mask_personal_data(documents)
    original_length_col = get_unused_column_name(documents, "length_before")
    length = F.length("text")
    masked = personal_data.mask_personal_data(
        documents.withColumn(original_length_col, length)
    )
    n_chars = when(length != col(original_length_col), length).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a 2048-token sequence."""
    return packing.pack(build_token_chunks(documents))


def build_token_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of ``ids`` that fit a sequence, each with a CRC-32 checksum."""
    chunks = packing.tokenize_into_chunks(
        documents, get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the documents in ``data_dir``, checkpointing to Parquet.

    Each stage's output is written atomically to ``output_dir``, so rerunning with the directory
    of an interrupted run resumes after the last completed stage.
    """
    output_folder = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    df = inputs.read(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        checkpoint = output_folder / f"{stage_number}-{name}"
        if not checkpoint.exists():
            with checkpoint.written_atomically() as staging_path:
                stage(spark, df, data_dir).write.parquet(staging_path)
        df = spark.read.parquet(checkpoint.path)
    return df
