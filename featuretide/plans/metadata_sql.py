"""DuckDB SQL for the queries in ``metadata``."""

from featuretide.plans.inputs_sql import INPUT_CTES

LOAD_METADATA_SNAPSHOT = f"{INPUT_CTES} FROM frozen"

METADATA_OR_DEFAULTS = f"""{INPUT_CTES},
starts AS (
    SELECT unnest(['2025-03-09', '2025-03-09 23:30:00', '2025-03-13'])::TIMESTAMP AS job_start),
logged AS (
    SELECT job_start, content_id, arg_max(named_category, log_offset) AS category, 'log' AS source
    FROM starts JOIN records ON received_at <= job_start GROUP BY ALL)
FROM logged
UNION ALL
SELECT job_start, content_id, category, 'defaults'
FROM starts JOIN default_categories ON job_start NOT IN (SELECT job_start FROM logged)"""

ENRICH_CATEGORY = f"""{INPUT_CTES}
SELECT arrival_seq, user_id, content_id, category, matched FROM enriched"""

ENRICH_AS_OF = f"""{INPUT_CTES}
SELECT arrival_seq, content_id, category, metadata_offset FROM as_known"""

CATEGORY_HISTORY = f"""{INPUT_CTES},
numbered AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY content_id) AS total,
        lag(named_category) OVER in_order AS category_before
    FROM records WINDOW in_order AS (PARTITION BY content_id ORDER BY log_offset))
SELECT content_id, (row_number() OVER periods)::INTEGER AS version, named_category AS category,
    received_at AS valid_from, lead(received_at) OVER periods AS valid_to,
    coalesce(lead(place) OVER periods, total + 1) - place AS records
FROM numbered WHERE named_category IS DISTINCT FROM category_before
WINDOW periods AS (PARTITION BY content_id ORDER BY log_offset)"""

UNKNOWN_CONTENT_REPORT = f"""{INPUT_CTES}
SELECT content_id,
    CASE WHEN log_offset IS NULL THEN 'no_record' WHEN category IS NULL THEN 'null_category'
         ELSE 'named_unknown' END AS reason,
    count(*) AS events, count(DISTINCT user_id) AS users, min(e.received_at) AS first_received_at,
    max(e.received_at) AS last_received_at,
    count(*) / (SELECT count(*) FROM all_events) AS event_share
FROM all_events e LEFT JOIN items USING (content_id)
WHERE content_id IS NOT NULL AND coalesce(category, 'Unknown') = 'Unknown' GROUP BY 1, 2"""

AFFINITY_JOIN_DIVERGENCE = f"""{INPUT_CTES},
final AS (
    SELECT user_id, category, date_trunc('hour', event_time) AS window_start, count(*) AS n
    FROM categorized WHERE user_id IS NOT NULL AND matched GROUP BY ALL),
live AS (
    SELECT user_id, category, date_trunc('hour', event_time) AS window_start, count(*) AS n
    FROM as_known WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL)
SELECT user_id, category, window_start,
    coalesce(final.n, 0) AS batch_score, coalesce(live.n, 0) AS stream_score
FROM final FULL JOIN live USING (user_id, category, window_start)
WHERE batch_score <> stream_score"""

FROZEN_SNAPSHOT_DRIFT = f"""{INPUT_CTES},
at_start AS (
    SELECT content_id, arg_max(named_category, log_offset) AS held FROM records
    WHERE received_at <= TIMESTAMP '2025-03-10' GROUP BY ALL),
judged AS (
    SELECT *, category IS NOT NULL AND category IS DISTINCT FROM held AS drifted
    FROM as_known LEFT JOIN at_start USING (content_id))
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS events,
    count(*) FILTER (drifted AND held IS NULL) AS missing,
    count(*) FILTER (drifted AND held IS NOT NULL) AS changed,
    count(DISTINCT content_id) FILTER (drifted) AS items_affected,
    count(*) FILTER (drifted) / count(*) AS drift_share
FROM judged GROUP BY ALL"""
