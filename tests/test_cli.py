"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import re
import shlex
from functools import partial
from pathlib import Path
from threading import Thread
from time import monotonic, sleep

import pytest

from featuretide.cli import build_parser, main, options
from featuretide.plans import features_sql, streams_sql
from featuretide.plans.directory import named_queries
from featuretide.sources.logs import ARRIVAL_SEQ
from featuretide.sources.schemas import TABLE_SCHEMAS
from featuretide.sources.outputs import KeyedTable
from featuretide.sources.tables import Table
from featuretide.streaming import replay
from featuretide.streaming.alerts import ALERT_SCHEMA
from featuretide.streaming.live_features import AFFINITY_SCHEMA
from tests.comparison import assert_same, run_sql, to_sorted_tuples
from tests.rows import at, event, event_message, write_tables

README = Path(__file__).parents[1] / "README.md"
QUERY_GUIDE_PATH = README.parent / "docs/queries.md"
INPUT_TABLE_ARGS = "--events {user_events} --metadata {content_metadata}"


@pytest.fixture(scope="module")
def shell(spark, awkward_data):
    """Return a factory for CLI runners that expand ``{tmp}``, ``{data}`` and table placeholders."""
    table_paths = {name: f"{awkward_data}/{name}.parquet" for name in TABLE_SCHEMAS}

    def run_cli(tmp_dir: Path, command: str) -> None:
        main(
            [
                arg.format(tmp=tmp_dir, data=awkward_data, **table_paths)
                for arg in command.split()
            ],
            spark,
        )

    return lambda tmp_dir: partial(run_cli, tmp_dir)


@pytest.mark.overlapping
def test_backfill_applies_window_date_and_cutoff_options(spark, tmp_path, shell):
    run_cli = shell(tmp_path)
    run_cli(
        f"backfill {INPUT_TABLE_ARGS} --output {{tmp}} --user-window 3600 --content-window 7200 "
        "--content-slide 7200 --first-day 2025-03-12 --cutoff 2025-03-12T13:00+01:00"
    )
    windows_df = spark.read.parquet(f"{tmp_path}/features").select(
        "window_start", "window_end"
    )
    midnight = at("00:00", 12)
    assert to_sorted_tuples(windows_df.distinct()) == [
        (midnight, at("01:00", 12)),
        (midnight, at("02:00", 12)),
    ]


@pytest.mark.overlapping
@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest --source {event_messages} --state {tmp}/state", "quarantine"),
        ("catalog --source {metadata_messages} --state {tmp}/state", "changes"),
        (
            "route-late --events {user_events} --state {tmp}/state --delay 5 --replay",
            "late",
        ),
        ("count-late --events {user_events} --state {tmp}/state", "changes"),
        (
            "live-users --events {user_events} --state {tmp}/state --window 600",
            "changes",
        ),
        ("live-engagement --events {user_events} --state {tmp}/state", ""),
        (f"live-affinity {INPUT_TABLE_ARGS} --state {{tmp}}/state", "changes"),
        (
            "serve --source {event_messages} --feature-log {feature_log} --state {tmp}/state",
            "",
        ),
        (
            "alerts --feature-log {feature_log} --state {tmp}/state --silence 600",
            "changes",
        ),
        (f"chain {INPUT_TABLE_ARGS}", "monitor/freshness"),
        ("snapshot --source {metadata_messages} --defaults {default_categories}", ""),
        (f"training-data {INPUT_TABLE_ARGS} --period-days 7", ""),
        ("compact --source {feature_messages}", "log"),
        ("validate --feature-log {feature_log}", "clean"),
        ("study --source {event_messages} --size 50", "divergence"),
        ("sequence --topic {event_topic}", ""),
        ("reach --events {user_events}", ""),
        ("train-user-types --events {user_events} --labels {user_labels}", "users"),
        (f"train-ranking {INPUT_TABLE_ARGS} --split 2025-03-12", "scores"),
        (
            "recommend --events {user_events} --split 2025-03-12 --size 3",
            "recommendations",
        ),
    ],
    ids=lambda value: value.split(" ")[0],
)
def test_command_writes_non_empty_output(spark, tmp_path, shell, command, table):
    run_cli = shell(tmp_path)
    run_cli(command + " --output {tmp}/output")
    assert not spark.read.parquet(f"{tmp_path}/output/{table}").isEmpty()


def test_follow_mode_ingests_new_data_until_stopped(spark, tmp_path, shell):
    run_cli = shell(tmp_path)
    command = "ingest --source {tmp}/event_messages.parquet --output {tmp}/out --state {tmp}/state"
    job_thread = Thread(target=run_cli, args=[f"{command} --follow 0.2"])
    deadline = monotonic() + 120
    try:
        for seq in range(2):
            write_tables(
                tmp_path, event_messages=[event_message(event(seq, at("10:00")))]
            )
            if seq == 0:
                job_thread.start()
            while not (tmp_path / f"state/checkpoints/ingest/commits/{seq}").exists():
                assert job_thread.is_alive() and monotonic() < deadline
                sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
    job_thread.join(30)
    assert not job_thread.is_alive()
    assert spark.read.parquet(f"{tmp_path}/out/events").count() == 2


def test_large_backlog_is_split_into_ordered_batches_by_default(
    spark, awkward_data, tmp_path, shell, monkeypatch
):
    size_bytes = Table.inside(spark, awkward_data, "user_events").size_in_bytes()
    monkeypatch.setattr(replay, "BYTES_PER_PARTITION", size_bytes // 20)
    shell(tmp_path)(
        "route-late --events {user_events} --state {tmp}/state --output {tmp}"
    )
    late_df = spark.read.parquet(f"{tmp_path}/late")
    expected = run_sql(awkward_data, streams_sql.LATE_EVENT_SIDE_OUTPUT)
    assert_same(late_df.select(*expected.column_names), expected)
    assert late_df.select("batch").distinct().count() == 3


def test_alerts_process_large_backlog_in_batches(
    spark, awkward_data, tmp_path, shell, monkeypatch
):
    size_bytes = Table.inside(spark, awkward_data, "feature_log").size_in_bytes()
    monkeypatch.setattr(replay, "BYTES_PER_PARTITION", size_bytes // 12)
    shell(tmp_path)(
        "alerts --feature-log {feature_log} --state {tmp}/state --output {tmp} --as-of 2025-03-13"
    )
    alerts_table = KeyedTable(
        spark, str(tmp_path), ALERT_SCHEMA, ["entity_id", "silent_from"]
    )
    assert_same(
        alerts_table.read(), run_sql(awkward_data, streams_sql.STREAM_STALENESS_ALERTS)
    )
    assert len(list(tmp_path.glob("state/replay/feature_log/batch=*"))) == 2


def test_live_affinity_uses_bounded_batches(
    spark, awkward_data, tmp_path, shell, monkeypatch
):
    monkeypatch.setattr(replay, "BYTES_PER_PARTITION", 1)
    shell(tmp_path)(
        f"live-affinity {INPUT_TABLE_ARGS} --state {{tmp}}/state --output {{tmp}}"
    )
    affinity_table = KeyedTable(
        spark, str(tmp_path), AFFINITY_SCHEMA, ["user_id", "category", "window_start"]
    )
    assert_same(
        affinity_table.read(),
        run_sql(awkward_data, streams_sql.STREAM_AFFINITY_LIVE_METADATA),
    )
    assert affinity_table.last_batch() == 2


def test_lists_named_queries_and_writes_query_result(
    spark, awkward_data, tmp_path, shell, capsys
):
    run_cli = shell(tmp_path)
    run_cli("queries")
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(named_queries())
    run_cli("query click_rate --data {data} --output {tmp}/rates")
    output_df = spark.read.parquet(f"{tmp_path}/rates")
    assert_same(output_df, run_sql(awkward_data, features_sql.CLICK_RATE))


def test_parses_servers_topic_and_options_from_kafka_uri(spark):
    # The hostnames are placeholders; no connection is made.
    uri = "kafka://one:9092,two:9092/clicks?maxOffsetsPerTrigger=9"
    log = options.open_source(spark, uri, "event_messages")
    assert (log.topic, log.position) == ("clicks", ARRIVAL_SEQ)
    assert log.options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert log.options["maxOffsetsPerTrigger"] == "9"
    with pytest.raises(ValueError):
        options.open_log(spark, "kafka://one:9092")


def test_query_guide_documents_every_query():
    headings = re.findall(
        r"^### `(\w+)`$", QUERY_GUIDE_PATH.read_text("utf-8"), re.MULTILINE
    )
    assert sorted(headings) == sorted(named_queries())


def test_readme_commands_are_valid():
    text = README.read_text("utf-8").replace("\\\n", " ")
    examples = re.findall(r"^python -m featuretide ([a-z].*)$", text, re.MULTILINE)
    assert examples
    for example in examples:
        build_parser().parse_args(shlex.split(example, comments=True))
