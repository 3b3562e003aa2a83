"""Topic partitions are merged into a single ordered log. The payloads are synthetic."""

from featuretide.operators.sequencing import sequenced
from tests.comparison import to_sorted_tuples
from tests.rows import at, frame


def test_merges_partitions_by_timestamp_and_preserves_offset_order(spark):
    rows = [
        (2**32, 0, at("10:01"), "u1", "after its clock stepped back"),
        (2**32 - 1, 0, at("10:03"), "u1", "tied, in the lower partition"),
        (7, 1, at("10:00"), None, "handed out twice"),
        (7, 1, at("10:00"), None, "handed out twice"),
        (8, 1, at("10:02"), "u2", "retried"),
        (12, 1, at("10:03"), "u2", "retried"),
        (7, 2, at("10:04"), None, None),
    ]
    log = sequenced(frame(spark, "event_topic", rows))
    assert to_sorted_tuples(log.select("arrival_seq", "payload")) == [
        (1, "handed out twice"),
        (2, "retried"),
        (3, "tied, in the lower partition"),
        (4, "after its clock stepped back"),
        (5, "retried"),
        (6, None),
    ]
