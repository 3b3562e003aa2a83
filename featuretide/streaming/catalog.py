"""Maintain the current content table from the raw metadata stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from featuretide.functions.times import parse_sender_time
from featuretide.operators.latest import latest_per_key
from featuretide.operators.metadata import or_unknown, valid_metadata
from featuretide.sources.messages import decode_metadata
from featuretide.sources.outputs import KeyedTable
from featuretide.streaming.job import StreamJob, upsert_stage

ITEM_SCHEMA = (
    "content_id string, category string, creator_id string, "
    "published_at timestamp, log_offset bigint, records bigint"
)


class CatalogJob(StreamJob):
    """Maintains ``items``: the highest-offset valid record per item, whatever the arrival order."""

    def __init__(self, messages: DataFrame, output: str, state: str) -> None:
        spark = messages.sparkSession
        self.items = KeyedTable(spark, output, ITEM_SCHEMA, ["content_id"])
        records = valid_metadata(decode_metadata(messages)).select(
            "content_id",
            or_unknown("category").alias("category"),
            "creator_id",
            parse_sender_time("publish_timestamp").alias("published_at"),
            "log_offset",
        )
        latest = latest_per_key(
            records, ["content_id"], "log_offset", records=count("*")
        )
        super().__init__(spark, state, upsert_stage("catalog", latest, self.items))
