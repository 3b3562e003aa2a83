"""DuckDB SQL for the queries in ``lateness``."""

from featuretide.plans.inputs_sql import (
    AS_OF,
    AVG_DWELL,
    CLICK_RATE,
    PRECEDING_ARRIVALS_WINDOW,
    INPUT_CTES,
    MINUTE_START,
    SLIDING_STARTS,
    TICKS,
    seconds,
    with_features,
)

_WINDOWED_CTES = f"""{INPUT_CTES},
windowed AS (
    SELECT *, window_start + to_minutes(size) AS window_end FROM (
        SELECT *, 'minute' AS window_kind, 1 AS size, {MINUTE_START} AS window_start FROM marked
        UNION ALL SELECT *, 'hour', 60, date_trunc('hour', event_time) FROM marked
        UNION ALL SELECT *, 'sliding', 15, {SLIDING_STARTS} FROM marked))"""

EVENT_WATERMARKS = f"""{INPUT_CTES}
SELECT arrival_seq, event_time, watermark, lateness_seconds,
    coalesce(event_time < watermark, false) AS behind, dropped
FROM marked"""

LATE_EVENT_COUNT = f"""{_WINDOWED_CTES},
misses AS (
    SELECT window_kind, arrival_seq, count(*) AS windows,
        count(*) FILTER (window_end <= watermark) AS missed
    FROM windowed GROUP BY ALL)
SELECT window_kind, count(arrival_seq) AS events, count(*) FILTER (missed > 0) AS late_events,
    count(*) FILTER (missed = windows) AS lost_events,
    coalesce(sum(missed), 0)::BIGINT AS missed_windows,
    if(late_events > 0, 'orange', 'green') AS status
FROM (SELECT unnest(['minute', 'hour', 'sliding']) AS window_kind)
LEFT JOIN misses USING (window_kind) GROUP BY window_kind"""

LATENESS_BANDS = f"""{INPUT_CTES}
SELECT CASE WHEN lateness_seconds <= 30 THEN '0-30' WHEN lateness_seconds <= 90 THEN '31-90'
            ELSE 'over_90' END AS band,
    if(dropped, 'dropped', 'kept') AS outcome, count(*) AS events,
    count(*) / (SELECT count(*) FROM timed) AS share, max(lateness_seconds) AS max_lateness_seconds
FROM marked GROUP BY 1, 2"""

WATERMARK_LAG = f"""{INPUT_CTES},
totals AS (
    SELECT DISTINCT received_at, count(*) OVER so_far AS seen,
        max(event_time) OVER so_far - INTERVAL 30 SECOND AS watermark
    FROM timed WINDOW so_far AS (ORDER BY received_at))
SELECT tick, watermark, {seconds("watermark", "tick")} AS lag_seconds,
    coalesce(seen, 0) AS events_seen
FROM {TICKS} ASOF LEFT JOIN totals ON tick >= received_at"""

_CLOSED_WINDOW_CTES = f"""{_WINDOWED_CTES},
advances AS (
    SELECT event_time - INTERVAL 30 SECOND AS reaches, arrival_seq AS closed_by,
        received_at AS closed_at
    FROM marked WHERE newest_before IS NULL OR event_time > newest_before),
closings AS (FROM windowed ASOF LEFT JOIN advances ON window_end <= reaches)"""

WINDOW_FINALIZATION = f"""{_CLOSED_WINDOW_CTES}
SELECT window_kind, window_start, closed_by, closed_at,
    {seconds("window_end", "closed_at")} AS wait_seconds,
    count(*) FILTER (closed_by IS NULL OR arrival_seq <= closed_by) AS kept_events,
    count(*) FILTER (arrival_seq > closed_by) AS dropped_events
FROM closings WHERE window_kind <> 'hour' GROUP BY ALL"""

WATERMARK_DELAY_TRADEOFF = f"""{INPUT_CTES},
choices AS (
    SELECT *, unnest([0, 30, 60, 90, 300]) AS delay_seconds
    FROM (SELECT unnest([60, 3600]) AS window_seconds))
SELECT window_seconds, delay_seconds, count(arrival_seq) AS dropped_events,
    coalesce(count(arrival_seq) / nullif((SELECT count(*) FROM timed), 0), 0) AS dropped_share,
    count(DISTINCT (user_id, time_bucket(to_seconds(window_seconds), event_time)))
        FILTER (user_id IS NOT NULL) AS user_windows_hit
FROM choices LEFT JOIN marked
    ON time_bucket(to_seconds(window_seconds), event_time)
        + to_seconds(window_seconds + delay_seconds) <= newest_before
GROUP BY 1, 2"""

PARTITION_WATERMARK_DROPS = f"""{INPUT_CTES},
marks AS (
    SELECT arrival_seq, max(event_time) FILTER (log_partition = watched) OVER (
        PARTITION BY watched ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS mark
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT log_partition) FROM timed)) AS watched FROM timed)),
held AS (
    SELECT arrival_seq, if(count(mark) = count(*), min(mark), NULL) AS slowest
    FROM marks GROUP BY ALL)
SELECT log_partition, date_trunc('hour', received_at) AS received_hour, count(*) AS events,
    count(*) FILTER (dropped) AS dropped_global,
    count(*) FILTER ({MINUTE_START} + INTERVAL 1 MINUTE <= slowest) AS dropped_held
FROM marked JOIN held USING (arrival_seq) GROUP BY ALL"""

WATERMARK_JUMPS = f"""{INPUT_CTES},
advancing AS (SELECT *, newest_before IS NULL OR event_time > newest_before AS leads FROM marked),
led AS (SELECT *, max(arrival_seq) FILTER (leads) OVER {PRECEDING_ARRIVALS_WINDOW} AS leader FROM advancing)
SELECT j.arrival_seq, j.user_id, j.event_time,
    {seconds("j.received_at", "j.event_time", "floor")} AS ahead_seconds,
    count(f.arrival_seq) AS events_led,
    count(*) FILTER (
        f.dropped AND date_trunc('minute', f.event_time) + INTERVAL 90 SECOND > f.received_at
    ) AS events_lost
FROM advancing j LEFT JOIN led f ON f.leader = j.arrival_seq
WHERE j.leads AND j.event_time > j.received_at + INTERVAL 30 SECOND GROUP BY ALL"""

FEATURE_JOB_HEALTH = f"""{with_features(f"(FROM categorized WHERE received_at <= {AS_OF})")}
SELECT (SELECT count(*) FROM stream) AS feature_records,
    (SELECT max(received_at) FROM arrivals a WHERE EXISTS (
        FROM (SELECT DISTINCT window_end FROM stream)
        WHERE window_end > coalesce(a.watermark, '-infinity')
            AND window_end <= event_time - INTERVAL 30 SECOND)) AS last_update_at,
    count(*) FILTER ({MINUTE_START} + INTERVAL 1 MINUTE <= watermark) AS late_events,
    (FROM closed_up_to) AS watermark,
    {seconds("max(event_time)", AS_OF)} + 30 AS watermark_lag_seconds,
    CASE WHEN watermark_lag_seconds > 150 THEN 'red' WHEN watermark_lag_seconds <= 60 THEN 'green'
         ELSE 'orange' END AS lag_status
FROM arrivals"""

FEATURE_LATENCY = f"""{_CLOSED_WINDOW_CTES},
waited AS (
    SELECT received_at, {seconds("received_at", "closed_at")} AS wait, unnest(CASE
        WHEN window_kind = 'sliding' AND content_id IS NOT NULL THEN ['engagement_rate']
        WHEN window_kind = 'minute' AND user_id IS NOT NULL
            THEN ['click_rate', 'avg_dwell_time', 'category_affinity_score'] END) AS feature_name
    FROM closings WHERE arrival_seq <= closed_by)
SELECT feature_name, date_trunc('hour', received_at) AS received_hour, count(*) AS waits,
    avg(wait) AS mean_seconds, max(wait) AS max_seconds,
    count(*) FILTER (wait < 120) / count(*) AS fresh_share
FROM waited GROUP BY ALL"""

MESSAGE_QUALITY_REPORT = f"""{INPUT_CTES}
SELECT log_partition, date_trunc('hour', received_at) AS received_hour, count(*) AS messages,
    count(*) FILTER (status = 'bad_payload') AS bad_payload,
    count(*) FILTER (status = 'bad_time') AS bad_time, count(event_time) AS accepted,
    count(event_time) FILTER (coalesce(user_id, '') = '') AS no_user,
    count(event_time) FILTER (coalesce(content_id, '') = '') AS no_content,
    count(event_time) FILTER (
        coalesce(event_type, '') NOT IN ('view', 'click', 'like', 'share')) AS odd_type,
    count(event_time) FILTER (coalesce(dwell_time_ms, -1) < 0) AS bad_dwell,
    count(event_time) FILTER (coalesce(message_key, '') <> coalesce(user_id, '')) AS key_mismatch
FROM decoded GROUP BY ALL"""

_USER_MINUTE_COLUMNS = f"""user_id, {MINUTE_START} AS window_start, count(*) AS events,
    {CLICK_RATE} AS click_rate, {AVG_DWELL} AS dwell"""

REDELIVERY_IMPACT = f"""{INPUT_CTES},
sent AS (SELECT DISTINCT user_id, content_id, event_type, dwell_time_ms, event_time FROM timed),
every AS (SELECT {_USER_MINUTE_COLUMNS} FROM timed GROUP BY ALL),
once AS (SELECT {_USER_MINUTE_COLUMNS} FROM sent GROUP BY ALL)
SELECT user_id, window_start, every.events, every.events - once.events AS repeats,
    every.click_rate, once.click_rate AS click_rate_once,
    every.dwell AS avg_dwell_time, once.dwell AS avg_dwell_time_once
FROM every JOIN once USING (user_id, window_start) WHERE repeats > 0"""
