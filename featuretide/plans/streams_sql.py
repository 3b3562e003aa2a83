"""DuckDB SQL for the queries in ``streams`` whose result doesn't depend on timing."""

from featuretide.plans.inputs_sql import (
    AGE,
    AS_OF,
    AVG_DWELL,
    CLICK_RATE,
    COMPUTED_AT,
    FEATURE_COLUMNS,
    FRESHNESS,
    INPUT_CTES,
    SLIDING_STARTS,
    TRACKED_FEATURES,
    json_objects,
    parse_number_sql,
    with_features,
)

_STREAMED = with_features("""(
    SELECT decoded.*, coalesce(category, 'Unknown') AS category
    FROM decoded LEFT JOIN frozen USING (content_id) WHERE status = 'accepted')""")

FEATURE_JOB_STREAM = f"{_STREAMED} SELECT {FEATURE_COLUMNS} FROM stream"

FEATURE_JOB_FROM_TOPIC = f"""
WITH clocked AS (
    SELECT *, max(received_at) OVER (PARTITION BY log_partition ORDER BY log_offset) AS clock
    FROM (SELECT DISTINCT * FROM event_topic)),
event_messages AS (
    SELECT row_number() OVER (ORDER BY clock, log_partition, log_offset) AS arrival_seq,
        log_partition, received_at, message_key, payload
    FROM clocked)
FROM ({FEATURE_JOB_STREAM})"""

FEATURE_JOB_RESUME = f"""{_STREAMED},
first_run AS (
    SELECT max(event_time) - INTERVAL 30 SECOND FROM decoded WHERE arrival_seq <= (
        SELECT max(arrival_seq) FROM decoded WHERE received_at < TIMESTAMP '2025-03-13 03:00:00'))
SELECT entity_id, feature_name, value, computed_at, window_end, windows AS records,
    if(window_end <= (FROM first_run), 1, 2) AS last_run
FROM last_streamed"""

PUBLISH_COMPUTE_MONITOR = f"""{with_features()},
panel AS (
    SELECT feature_name, coalesce(sum(windows), 0)::BIGINT AS records, count(entity_id) AS entities,
        avg(value) AS mean_value, max(computed_at) AS computed_at
    FROM (SELECT unnest([{TRACKED_FEATURES}]) AS feature_name) LEFT JOIN last_streamed USING (feature_name)
    GROUP BY ALL)
SELECT * RENAME (computed_at AS newest_computed_at), {AGE} AS age_seconds,
    CASE WHEN entities = 0 THEN 'awaiting data' WHEN age_seconds < 120 THEN 'green'
         ELSE 'orange' END AS status
FROM panel"""

MONITOR_JOB_STREAM = f"""
WITH kept AS (
    SELECT coalesce(body ->> 'entity_id', '') AS entity_id, body ->> 'feature_name' AS feature_name,
        body ->> 'feature_value' AS feature_value, body ->> 'computed_at' AS computed_at, log_offset
    FROM {json_objects("feature_messages")} WHERE len(json_keys(body)) > 0)
SELECT *, count(*) OVER entity AS records, {FRESHNESS}
FROM kept WINDOW entity AS (PARTITION BY entity_id)
QUALIFY log_offset = max(log_offset) OVER entity"""

INGEST_EVENT_STREAM = f"""{INPUT_CTES}
SELECT arrival_seq, status, user_id, content_id, event_type, dwell_time_ms, event_time,
    event_time::DATE AS event_date
FROM decoded"""

LATE_EVENT_SIDE_OUTPUT = f"""{INPUT_CTES}
SELECT arrival_seq, user_id, content_id, event_type, dwell_time_ms, event_time, watermark,
    (count(*) FILTER (window_start + INTERVAL 15 MINUTE <= watermark))::INTEGER AS sliding_missed
FROM (SELECT *, {SLIDING_STARTS} AS window_start FROM marked WHERE dropped) GROUP BY ALL"""

STREAM_LATE_EVENT_COUNTER = f"""{INPUT_CTES},
counts AS (
    SELECT date_trunc('minute', e.received_at) AS received_minute, count(*) AS messages,
        count(*) FILTER (e.event_time IS NULL) AS untimed,
        count(*) FILTER (e.event_time < watermark) AS behind, count(*) FILTER (dropped) AS dropped
    FROM all_events e LEFT JOIN marked USING (arrival_seq) GROUP BY 1)
SELECT *, (sum(dropped) OVER (ORDER BY received_minute))::BIGINT AS dropped_total FROM counts"""

STREAM_HOURLY_USER_FEATURES = f"""{INPUT_CTES}
SELECT user_id, date_trunc('hour', event_time) AS window_start, count(*) AS events,
    {CLICK_RATE} AS click_rate, {AVG_DWELL} AS avg_dwell_time, {COMPUTED_AT} AS computed_at
FROM timed WHERE user_id IS NOT NULL GROUP BY ALL"""

STREAM_AFFINITY_LIVE_METADATA = f"""{INPUT_CTES}
SELECT user_id, category, date_trunc('hour', event_time) AS window_start, count(*) AS score,
    {COMPUTED_AT} AS computed_at
FROM as_known WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND category IS NOT NULL
GROUP BY ALL"""

STREAM_METADATA_UPSERT = f"{INPUT_CTES} FROM sent_items"

STREAM_STALENESS_ALERTS = f"""{INPUT_CTES}
SELECT entity_id, received_at AS silent_from, received_at + INTERVAL 120 SECOND AS alert_at,
    lead(received_at) OVER (PARTITION BY entity_id ORDER BY received_at) AS cleared_at
FROM (SELECT DISTINCT entity_id, received_at FROM changes WHERE received_at <= {AS_OF})
QUALIFY alert_at < coalesce(cleared_at, {AS_OF})"""

STREAM_FEATURE_LOOKUP = f"""{INPUT_CTES},
served AS (SELECT entity_id, {parse_number_sql("feature_value")} AS value FROM store)
SELECT arrival_seq, user_id, content_id, c.value AS click_rate, d.value AS avg_dwell_time,
    e.value AS engagement_rate, coalesce(c.value, d.value, e.value) IS NULL AS cold_start
FROM decoded
LEFT JOIN served c ON c.entity_id = user_id || ':click_rate'
LEFT JOIN served d ON d.entity_id = user_id || ':avg_dwell_time'
LEFT JOIN served e ON e.entity_id = content_id || ':engagement_rate'
WHERE status = 'accepted'"""

_EARLY_ITEMS = f"""(
    SELECT body ->> 'content_id' AS content_id,
        arg_max(coalesce(body ->> 'category', 'Unknown'), log_offset) AS category
    FROM {json_objects("metadata_messages")}
    WHERE content_id <> '' AND received_at <= {AS_OF} GROUP BY ALL)"""

_STREAMED_EARLY = with_features(f"""(
    SELECT decoded.*, coalesce(category, 'Unknown') AS category FROM decoded LEFT JOIN (
        FROM {_EARLY_ITEMS} UNION ALL FROM default_categories WHERE NOT EXISTS {_EARLY_ITEMS}
    ) USING (content_id) WHERE status = 'accepted')""")

CORRECT_PUBLISH_MONITOR = f"""{_STREAMED_EARLY},
corrected AS (
    SELECT entity_id, b.feature_name, arg_max_null(b.value, b.window_end) AS value,
        arg_max(b.computed_at, b.window_end) AS computed_at,
        count(*) FILTER (b.events > coalesce(s.events, 0)) AS corrected_windows,
        sum(b.value) AS history_total
    FROM batch b LEFT JOIN stream s USING (entity_id, window_start)
    WHERE b.window_end <= (FROM closed_up_to) GROUP BY ALL)
SELECT entity_id, c.feature_name, c.value, c.computed_at, s.value AS stream_value,
    s.computed_at AS stream_computed_at, corrected_windows, history_total
FROM corrected c LEFT JOIN last_streamed s USING (entity_id)"""
