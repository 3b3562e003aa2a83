"""DuckDB SQL for the queries in ``features``."""

from featuretide.plans import inputs_sql as shared
from featuretide.plans.inputs_sql import (
    COMPUTED_AT,
    INPUT_CTES,
    MINUTE_START,
    SLIDING_STARTS,
)

CLICK_RATE = f"""{INPUT_CTES}
SELECT user_id, {MINUTE_START} AS window_start, user_id || ':click_rate' AS entity_id,
    count(*) AS events, count(*) FILTER (event_type = 'click') AS click_events,
    {shared.CLICK_RATE} AS click_rate, {COMPUTED_AT} AS computed_at
FROM timed WHERE user_id IS NOT NULL GROUP BY ALL"""

AVG_DWELL_TIME = f"""{INPUT_CTES}
SELECT user_id, {MINUTE_START} AS window_start, user_id || ':avg_dwell_time' AS entity_id,
    {shared.AVG_DWELL} AS avg_dwell_time, avg(dwell_time_ms) AS exact_mean,
    {COMPUTED_AT} AS computed_at
FROM timed WHERE user_id IS NOT NULL GROUP BY ALL"""

ENGAGEMENT_RATE = f"""{INPUT_CTES}
SELECT content_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    content_id || ':engagement_rate' AS entity_id, {shared.VIEWS} AS views,
    {shared.REACTIONS} AS reactions, {shared.ENGAGEMENT} AS engagement_rate,
    {COMPUTED_AT} AS computed_at
FROM (SELECT *, {SLIDING_STARTS} AS window_start FROM timed)
WHERE content_id IS NOT NULL GROUP BY ALL"""

CATEGORY_AFFINITY_SCORE = f"""{INPUT_CTES}
SELECT user_id, category, {MINUTE_START} AS window_start,
    user_id || ':' || category || ':category_affinity' AS entity_id, count(*) AS score,
    {COMPUTED_AT} AS computed_at
FROM categorized WHERE user_id IS NOT NULL GROUP BY ALL"""

USER_FEATURE_ROLLUP = f"""{INPUT_CTES},
grained AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, grain, window_start, category) AS affinity
    FROM (
        SELECT *, date_trunc(grain, event_time) AS window_start
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM categorized)))
SELECT user_id, grain, window_start, count(*) AS events, {shared.CLICK_RATE} AS click_rate,
    {shared.AVG_DWELL} AS avg_dwell_time,
    first(category ORDER BY affinity DESC, category) AS top_category, max(affinity) AS top_affinity
FROM grained WHERE user_id IS NOT NULL GROUP BY ALL"""

SLIDING_WINDOW_ACTIVITY = f"""{INPUT_CTES}
SELECT category, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS events,
    count(DISTINCT user_id) AS users, sum(dwell_time_ms)::BIGINT AS dwell_sum,
    max(dwell_time_ms) AS dwell_max, max(event_time) AS last_event_time
FROM (SELECT *, {SLIDING_STARTS} AS window_start FROM categorized) GROUP BY ALL"""

TOP_CONTENT_BY_ENGAGEMENT = f"""
SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY engagement_rate DESC, views DESC, content_id
    )::INTEGER AS place,
    content_id, views, engagement_rate
FROM ({ENGAGEMENT_RATE}) WHERE views > 0 QUALIFY place <= 10"""

USER_TOP_CATEGORIES = f"""{INPUT_CTES},
scores AS (
    SELECT user_id, category, count(*) AS score, max(event_time) AS last_event_time,
        count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM categorized WHERE user_id IS NOT NULL GROUP BY user_id, category)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, last_event_time DESC, category
    )::INTEGER AS place,
    category, score, share, last_event_time
FROM scores WHERE category <> 'Unknown' QUALIFY place <= 3"""

CREATOR_ENGAGEMENT_ROLLUP = f"""{INPUT_CTES}
SELECT event_time::DATE AS event_date, rollup_level, coalesce(owner, 'Unknown') AS group_id,
    count(*) AS events, count(DISTINCT content_id) AS content_items, {shared.VIEWS} AS views,
    {shared.REACTIONS} AS reactions, {shared.ENGAGEMENT} AS engagement_rate
FROM (
    SELECT timed.*, unnest(['creator', 'category', 'all']) AS rollup_level,
        unnest([creator_id, category, '']) AS owner
    FROM timed LEFT JOIN items USING (content_id))
GROUP BY ALL"""

USER_TYPE_PROFILES = """
WITH typed AS (
    SELECT user_id, any_value(user_type) AS user_type FROM user_labels
    GROUP BY user_id HAVING count(DISTINCT user_labels.user_type) = 1),
weighted AS (
    SELECT *, ln(if(dwell_time_ms > 0, dwell_time_ms, NULL)) AS log_dwell,
        1 / count(*) OVER same_user AS weight,
        1 / count(*) FILTER (dwell_time_ms > 0) OVER same_user AS dwell_weight
    FROM user_events JOIN typed USING (user_id) WINDOW same_user AS (PARTITION BY user_id))
SELECT user_type, count(DISTINCT user_id) AS users, count(*) AS events,
    sum(if(event_type = 'view', weight, 0)) / users AS view_rate,
    sum(if(event_type = 'click', weight, 0)) / users AS click_rate,
    sum(if(event_type = 'like', weight, 0)) / users AS like_rate,
    sum(if(event_type = 'share', weight, 0)) / users AS share_rate,
    exp(sum(log_dwell * dwell_weight) / count(DISTINCT user_id) FILTER (dwell_time_ms > 0))
        AS typical_dwell_ms
FROM weighted GROUP BY user_type"""
