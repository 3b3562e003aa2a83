"""End-to-end tests for the corpus pipeline. All text and personal data here is synthetic."""

import pytest
from pyspark.sql.functions import assert_true, col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from featuretide.llm.packing import assemble_sequences
from featuretide.llm.stages import END_OF_DOCUMENT_ID, TOKENIZER_FILE, run_stages
from featuretide.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)

pytestmark = pytest.mark.overlapping

LEAKED_TEXT = generate_text(-1, 30)


def write_input_tables(spark, data_dir, rows, labels):
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_colliding_columns(corpus_df).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, LEAKED_TEXT)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 60)) for n in range(10, 130)]
    clean += [
        (None, generate_text(200, 60)),
        (201, None),
        (202, generate_text(202, 20_000)),
    ]
    toxic = [(n, f"{generate_text(n, 60)} idiot") for n in range(300, 340)]
    duplicates = [(400, clean[0][1]), (401, clean[1][1].lower()), clean[2], (402, "")]
    contaminated_row = (500, f"{generate_text(500, 60)} {LEAKED_TEXT}")
    pii_row = (600, f"{generate_text(600, 60)} ann@mail.example")
    labels = [(row[0], 0) for row in clean[:100]] + [(row[0], 1) for row in toxic[:30]]
    data_dir = write_input_tables(
        spark,
        tmp_path / "data",
        [*clean, *toxic, *duplicates, contaminated_row, pii_row],
        labels,
    )

    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    masked_row = (600, pii_row[1].replace("ann@mail.example", "[EMAIL]"))
    extra_rows_by_stage = [
        [*duplicates, contaminated_row, pii_row],
        [contaminated_row, pii_row],
        [pii_row],
        [masked_row],
    ]
    for stage_dir, extra_rows in zip(
        sorted((tmp_path / "out").glob("[0-9]*")), extra_rows_by_stage
    ):
        stage_df = spark.read.parquet(str(stage_dir))
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        expected = [
            (i, text, None if text is None else len(text))
            for i, text in clean + extra_rows
        ]
        assert to_multiset(stage_df.select("doc_id", "text", "n_chars")) == to_multiset(
            expected
        ), stage_dir.name
    first_chunks_df = packed_df.filter("start = 0").select("doc_id")
    assert to_multiset(first_chunks_df) == to_multiset(
        [row[:1] for row in [*clean, masked_row]]
    )


def test_final_stage_preserves_every_token(spark, tmp_path):
    rows = [
        (n, generate_text(n, num_words))
        for n, num_words in enumerate([0, 5, 60, 400, 3000])
    ]
    data_dir = write_input_tables(spark, tmp_path / "data", rows, [])
    packed_df = run_stages(
        spark, corpus_pipeline.STAGES[-1:], data_dir, str(tmp_path / "out")
    )
    sequences = dict(
        assemble_sequences(packed_df, 0).select("sequence_id", "input_ids").collect()
    )
    tokens_by_doc = {doc_id: [] for doc_id, _ in rows}
    for chunk in packed_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens_by_doc[doc_id] == [*ids, END_OF_DOCUMENT_ID]


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path / "data", [(1, "a"), (2, "b")], [])
    calls = []

    def filter_rows(session, df, input_dir):
        calls.append("first")
        return df.filter("doc_id = 1")

    def fail_once(session, df, input_dir):
        calls.append("second")
        return df.filter(
            assert_true(lit(len(calls) > 2) | (col("doc_id") < 0)).isNull()
        )

    stages = [("first", filter_rows), ("second", fail_once)]
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="is not true"):
        run_stages(spark, stages, data_dir, output_dir)
    assert run_stages(spark, stages, data_dir, output_dir).count() == 1
    assert calls == ["first", "second", "second"]
