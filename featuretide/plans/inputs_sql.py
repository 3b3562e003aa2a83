"""Input CTEs and shared expressions for the DuckDB reference queries.

These statements are written for clarity rather than scalability. Times are UTC timestamps without
a time zone.
"""

AS_OF = "TIMESTAMP '2025-03-13 00:00:00'"
TICKS = f"generate_series(TIMESTAMP '2025-03-10 00:00:00', {AS_OF}, INTERVAL 1 MINUTE) ticks(tick)"
TRACKED_FEATURES = (
    "'click_rate', 'avg_dwell_time', 'engagement_rate', 'category_affinity_score'"
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_COLUMNS = "* REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)"


def parse_event_time_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}T{_TIME_PATTERN}Z?') AND {text} > '0001'
        THEN try_strptime(left({text}, 19), '%Y-%m-%dT%H:%M:%S') END"""


def parse_store_time_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN} {_TIME_PATTERN}') AND {text} > '0001'
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def format_store_time_sql(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def seconds(start: str, end: str, rounding_func: str = "trunc") -> str:
    return f"{rounding_func}((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def relative_difference(base: str, other: str) -> str:
    return f"if({base} = {other}, 0, abs({base} - {other}) / nullif(abs({base}), 0))"


def json_objects(table: str) -> str:
    """Build a subquery that adds ``body``: the message payload if it is a JSON object, else null."""
    return f"""(SELECT {_UTC_COLUMNS}, CASE WHEN json_valid(payload)
        AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body FROM {table})"""


AGE = seconds(parse_store_time_sql("computed_at"), AS_OF)
FRESHNESS = f"""{AGE} AS age_seconds,
    CASE WHEN age_seconds IS NULL THEN 'unknown' WHEN age_seconds < 120 THEN age_seconds || 's ago'
         ELSE (age_seconds // 60) || 'm ago' END AS freshness,
    if(age_seconds < 120, 'green', 'orange') AS status"""
LAG_STATUS = """CASE WHEN lag_seconds > 120 THEN 'red' WHEN lag_seconds <= 30 THEN 'green'
    ELSE 'orange' END"""

CLICK_RATE = "count(*) FILTER (event_type = 'click') / count(*)"
AVG_DWELL = "(sum(dwell_time_ms) // nullif(count(dwell_time_ms), 0))::BIGINT"
VIEWS = "count(*) FILTER (event_type = 'view')"
REACTIONS = "count(*) FILTER (event_type IN ('like', 'share'))"
ENGAGEMENT = f"coalesce({REACTIONS} / nullif({VIEWS}, 0), 0)"
COMPUTED_AT = format_store_time_sql("max(event_time)")

MINUTE_START = "date_trunc('minute', event_time)"
SLIDING_STARTS = "unnest([time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) FOR back IN [0, 5, 10]])"
PRECEDING_ARRIVALS_WINDOW = (
    "(ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

INPUT_CTES = f"""
WITH all_events AS (
    SELECT {_UTC_COLUMNS}, {parse_event_time_sql("event_timestamp")} AS event_time FROM user_events),
timed AS (FROM all_events WHERE event_time IS NOT NULL),
marked AS (
    SELECT *, max(event_time) OVER {PRECEDING_ARRIVALS_WINDOW} AS newest_before,
        newest_before - INTERVAL 30 SECOND AS watermark,
        greatest({seconds("event_time", "newest_before")}, 0) AS lateness_seconds,
        coalesce({MINUTE_START} + INTERVAL 1 MINUTE <= watermark, false) AS dropped
    FROM timed),
records AS (
    SELECT DISTINCT {_UTC_COLUMNS}, coalesce(category, 'Unknown') AS named_category
    FROM content_metadata WHERE content_id <> ''),
items AS (FROM records QUALIFY log_offset = max(log_offset) OVER (PARTITION BY content_id)),
enriched AS (
    SELECT e.*, coalesce(i.category, 'Unknown') AS category, i.log_offset IS NOT NULL AS matched
    FROM all_events e LEFT JOIN items i USING (content_id)),
categorized AS (FROM enriched WHERE event_time IS NOT NULL),
as_known AS (
    SELECT e.*, r.named_category AS category, r.log_offset AS metadata_offset
    FROM all_events e
    LEFT JOIN records r ON r.content_id = e.content_id AND r.received_at <= e.received_at
    QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY r.log_offset DESC) = 1),
changes AS (
    SELECT * REPLACE (coalesce(entity_id, '') AS entity_id)
    FROM (SELECT {_UTC_COLUMNS} FROM feature_log)),
store AS (FROM changes QUALIFY log_offset = max(log_offset) OVER (PARTITION BY entity_id)),
decoded AS (
    SELECT *, body ->> 'user_id' AS user_id, body ->> 'content_id' AS content_id,
        body ->> 'event_type' AS event_type,
        CASE WHEN json_type(body, '$.dwell_time_ms') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> 'dwell_time_ms' AS INTEGER) END AS dwell_time_ms,
        {parse_event_time_sql("(body ->> 'timestamp')")} AS event_time,
        CASE WHEN body IS NULL THEN 'bad_payload' WHEN event_time IS NULL THEN 'bad_time'
             ELSE 'accepted' END AS status
    FROM {json_objects("event_messages")}),
sent_items AS (
    SELECT body ->> 'content_id' AS content_id,
        coalesce(body ->> 'category', 'Unknown') AS category, body ->> 'creator_id' AS creator_id,
        {parse_event_time_sql("(body ->> 'publish_timestamp')")} AS published_at, log_offset,
        count(*) OVER (PARTITION BY content_id) AS records
    FROM {json_objects("metadata_messages")} WHERE content_id <> ''
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY content_id)),
frozen AS (
    SELECT content_id, category, log_offset, 'log' AS source FROM sent_items
    UNION ALL
    SELECT content_id, category, NULL, 'defaults' FROM default_categories
    WHERE NOT EXISTS (FROM sent_items))"""


def _features_cte(name: str, predicate: str) -> str:
    common_columns = (
        f"window_start, window_end, count(*) AS events, {COMPUTED_AT} AS computed_at"
    )
    by_user = f"FROM minutes WHERE user_id IS NOT NULL AND {predicate} GROUP BY ALL"
    return f"""{name} AS (
    SELECT user_id || ':click_rate' AS entity_id, 'click_rate' AS feature_name,
        {CLICK_RATE} AS value, {common_columns} {by_user}
    UNION ALL
    SELECT user_id || ':avg_dwell_time', 'avg_dwell_time', {AVG_DWELL}, {common_columns} {by_user}
    UNION ALL
    SELECT user_id || ':' || category || ':category_affinity', 'category_affinity_score',
        count(*), {common_columns} {by_user}
    UNION ALL
    SELECT content_id || ':engagement_rate', 'engagement_rate', {ENGAGEMENT}, {common_columns}
    FROM quarters WHERE content_id IS NOT NULL AND {predicate} GROUP BY ALL)"""


def with_features(events: str = "categorized") -> str:
    """Build the input CTEs plus ``batch`` and ``stream`` feature CTEs over categorized events."""
    emitted = "window_end <= (FROM closed_up_to) AND (watermark IS NULL OR watermark < window_end)"
    return f"""{INPUT_CTES},
arrivals AS (
    SELECT *, max(event_time) OVER {PRECEDING_ARRIVALS_WINDOW} - INTERVAL 30 SECOND AS watermark
    FROM {events}),
closed_up_to AS (SELECT max(event_time) - INTERVAL 30 SECOND FROM arrivals),
minutes AS (
    SELECT *, {MINUTE_START} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM arrivals),
quarters AS (
    SELECT *, window_start + INTERVAL 15 MINUTE AS window_end
    FROM (SELECT *, {SLIDING_STARTS} AS window_start FROM arrivals)),
{_features_cte("batch", "true")},
{_features_cte("stream", emitted)},
last_streamed AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS windows FROM stream
    QUALIFY window_end = max(window_end) OVER (PARTITION BY entity_id))"""


FEATURE_COLUMNS = (
    "entity_id, window_start, window_end, feature_name, value, computed_at"
)
