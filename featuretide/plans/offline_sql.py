"""DuckDB SQL for the queries in ``offline``."""

from featuretide.plans.inputs_sql import (
    ENGAGEMENT,
    FEATURE_COLUMNS,
    VIEWS,
    relative_difference,
    with_features,
)

_FEATURE_CTES = with_features()
_BEFORE_CUTOFF = "(FROM categorized WHERE event_time < TIMESTAMP '2025-03-12 23:00:00')"
_LOG_HEAD = """(
    SELECT *, 'Unknown' AS category FROM (FROM decoded ORDER BY arrival_seq LIMIT 10000)
    WHERE status = 'accepted')"""

FEATURE_BACKFILL = (
    f"{with_features(_BEFORE_CUTOFF)} SELECT {FEATURE_COLUMNS} FROM batch"
)

FEATURE_REPLAY = f"{_FEATURE_CTES} SELECT {FEATURE_COLUMNS} FROM stream"

TRAINING_REPLAY = f"""{_FEATURE_CTES}
SELECT {FEATURE_COLUMNS}, window_start::DATE AS period_date
FROM stream WHERE window_end::DATE = window_start::DATE"""

DAILY_CORRECTION = f"""{_FEATURE_CTES}
SELECT entity_id, window_start, b.feature_name, b.events - coalesce(s.events, 0) AS late_events,
    s.value AS old_value, b.value AS new_value, b.computed_at,
    if(s.events IS NULL, 'insert', 'update') AS action
FROM batch b LEFT JOIN stream s USING (entity_id, window_start)
WHERE b.window_end <= (FROM closed_up_to) AND late_events > 0"""

BATCH_STREAM_DIVERGENCE = f"""{_FEATURE_CTES}
SELECT entity_id, window_start, b.feature_name, b.value AS batch_value, s.value AS stream_value,
    b.events AS batch_events, coalesce(s.events, 0) AS stream_events,
    {relative_difference("b.value", "s.value")} AS relative_difference,
    CASE WHEN b.window_end > (FROM closed_up_to) THEN 'open' WHEN s.events IS NULL THEN 'all_late'
         WHEN s.events < b.events THEN 'some_late' ELSE 'none' END AS cause
FROM batch b LEFT JOIN stream s USING (entity_id, window_start)"""

SNAPSHOT_DIVERGENCE_STUDY = f"""{with_features(_LOG_HEAD)}
SELECT entity_id, b.feature_name, b.window_end AS batch_window_end, b.value AS batch_value,
    s.window_end AS stream_window_end, s.value AS stream_value,
    {relative_difference("b.value", "s.value")} AS relative_difference
FROM batch b LEFT JOIN last_streamed s USING (entity_id)
WHERE b.feature_name <> 'category_affinity_score'
QUALIFY b.window_end = max(b.window_end) OVER (PARTITION BY entity_id)"""

BATCH_SPEED_SERVING_VIEW = f"""{_FEATURE_CTES},
layers AS (
    SELECT *, 'batch' AS layer FROM batch WHERE window_end <= TIMESTAMP '2025-03-12'
    UNION ALL SELECT *, 'speed' FROM stream WHERE window_end > TIMESTAMP '2025-03-12')
SELECT entity_id, feature_name, value, computed_at, window_end, layer,
    count(*) FILTER (layer = 'batch') OVER entity AS batch_windows,
    count(*) FILTER (layer = 'speed') OVER entity AS speed_windows
FROM layers WINDOW entity AS (PARTITION BY entity_id)
QUALIFY window_end = max(window_end) OVER entity"""

TRAINING_SERVING_SKEW = f"""{_FEATURE_CTES},
pairs AS (
    SELECT b.feature_name, b.value AS offline, s.value AS online
    FROM batch b LEFT JOIN stream s USING (entity_id, window_start)
    WHERE b.window_end <= (FROM closed_up_to) AND b.value IS NOT NULL),
sides AS (
    SELECT feature_name, unnest([offline, online]) AS value, unnest([true, false]) AS is_batch
    FROM pairs),
tallies AS (
    SELECT feature_name, value, count(*) FILTER (is_batch) AS in_batch,
        count(*) FILTER (NOT is_batch) AS in_stream
    FROM sides WHERE value IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT feature_name, abs(
        sum(in_batch) OVER up_to / sum(in_batch) OVER feature
        - sum(in_stream) OVER up_to / nullif(sum(in_stream) OVER feature, 0)) AS gap
    FROM tallies
    WINDOW feature AS (PARTITION BY feature_name),
        up_to AS (PARTITION BY feature_name ORDER BY value))
SELECT feature_name, count(offline) AS batch_count, count(online) AS stream_count,
    avg(offline) AS batch_mean, avg(online) AS stream_mean, any_value(widest) AS max_cdf_gap,
    avg(abs(offline - online) / nullif(abs(offline), 0)) AS mean_relative_difference
FROM pairs
JOIN (SELECT feature_name, max(gap) AS widest FROM gaps GROUP BY ALL) USING (feature_name)
GROUP BY ALL"""


def _top_ten(predicate: str) -> str:
    return f"""(
    SELECT window_start, content_id, row_number() OVER (
        PARTITION BY window_start ORDER BY {ENGAGEMENT} DESC, {VIEWS} DESC, content_id) AS place
    FROM quarters WHERE content_id IS NOT NULL AND window_end <= (FROM closed_up_to) AND {predicate}
    GROUP BY window_start, content_id HAVING {VIEWS} > 0 QUALIFY place <= 10)"""


RANKING_DIVERGENCE = f"""{_FEATURE_CTES},
b AS {_top_ten("true")},
s AS {_top_ten("(watermark IS NULL OR watermark < window_end)")}
SELECT window_start, count(b.place)::INTEGER AS batch_items,
    count(s.place)::INTEGER AS stream_items,
    count(b.place + s.place)::INTEGER AS shared_items,
    (count(*) FILTER (b.place = s.place))::INTEGER AS same_places
FROM b FULL JOIN s USING (window_start, content_id) GROUP BY ALL"""

AFFINITY_RESTATEMENT = f"""{with_features()},
early AS (
    SELECT content_id, arg_max(named_category, log_offset) AS early_category FROM records
    WHERE received_at <= TIMESTAMP '2025-03-10' GROUP BY ALL),
scores AS (
    SELECT is_new, user_id || ':' || if(is_new, category, coalesce(early_category, 'Unknown'))
            || ':category_affinity' AS entity_id,
        window_start, count(*) AS score, max(event_time) AS newest
    FROM (SELECT *, unnest([false, true]) AS is_new FROM minutes LEFT JOIN early USING (content_id))
    WHERE user_id IS NOT NULL GROUP BY ALL),
served AS (
    FROM scores QUALIFY window_start = max(window_start) OVER (PARTITION BY is_new, entity_id))
SELECT entity_id,
    CASE WHEN was.score IS NULL THEN 'insert' WHEN now.score IS NULL THEN 'delete'
         ELSE 'update' END AS action,
    was.window_start AS old_window_start, was.score AS old_score, now.window_start, now.score,
    strftime(now.newest, '%Y-%m-%d %H:%M:%S') AS computed_at
FROM (FROM served WHERE NOT is_new) was FULL JOIN (FROM served WHERE is_new) now USING (entity_id)
WHERE was.score IS DISTINCT FROM now.score OR was.newest IS DISTINCT FROM now.newest"""
