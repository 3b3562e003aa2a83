"""DuckDB SQL for the queries in ``store``."""

from featuretide.plans.inputs_sql import (
    AS_OF,
    FRESHNESS,
    INPUT_CTES,
    LAG_STATUS,
    TICKS,
    TRACKED_FEATURES,
    json_objects,
    parse_number_sql,
    seconds,
    parse_store_time_sql,
    with_features,
)

LATEST_FEATURE_LISTING = f"""{INPUT_CTES}
SELECT entity_id,
    row_number() OVER (ORDER BY computed_at DESC NULLS LAST, entity_id) AS list_position,
    feature_name, feature_value, computed_at, {FRESHNESS}
FROM store"""

FEATURE_FRESHNESS = f"""{INPUT_CTES},
newest AS (
    SELECT feature_name, count(entity_id) AS entities, max(nullif(computed_at, '')) AS computed_at
    FROM (SELECT unnest([{TRACKED_FEATURES}]) AS feature_name) LEFT JOIN store USING (feature_name)
    GROUP BY ALL)
SELECT * REPLACE (
    if(computed_at IS NULL, 'awaiting data', freshness) AS freshness,
    if(computed_at IS NULL, 'waiting', status) AS status)
FROM (SELECT *, {FRESHNESS} FROM newest)"""

STORE_HEALTH = f"""{INPUT_CTES}
SELECT count(*) AS records, count(DISTINCT entity_id) AS entities,
    max(received_at) AS last_received_at, {seconds("max(received_at)", AS_OF)} AS lag_seconds,
    {LAG_STATUS} AS lag_status, if(count(*) > 0, 'active', 'waiting') AS state
FROM changes"""

SEARCH_ENTITIES = rf"""{INPUT_CTES}
SELECT search_id, entity_id,
    row_number() OVER (PARTITION BY search_id ORDER BY entity_id) AS match_rank,
    count(*) OVER (PARTITION BY search_id) AS matches, feature_name, feature_value, {FRESHNESS}
FROM search_terms
JOIN store ON contains(lower(entity_id), lower(regexp_replace(query_text, '^\s+|\s+$', '', 'g')))
WHERE query_text <> ''"""

STORE_HEALTH_TIMELINE = f"""{INPUT_CTES},
debuts AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY received_at) = 1 AS is_first
    FROM changes),
totals AS (
    SELECT DISTINCT received_at, count(*) OVER so_far AS seen,
        count(*) FILTER (is_first) OVER so_far AS known
    FROM debuts WINDOW so_far AS (ORDER BY received_at))
SELECT tick, coalesce(seen, 0) AS records, coalesce(known, 0) AS entities,
    {seconds("received_at", "tick", "floor")} AS lag_seconds, {LAG_STATUS} AS lag_status
FROM {TICKS} ASOF LEFT JOIN totals ON tick >= received_at"""

FEATURE_HISTORY = f"""{INPUT_CTES}
SELECT log_offset, entity_id, row_number() OVER in_order AS version, feature_value,
    received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
    coalesce(computed < max(computed) OVER in_order, false) AS went_back
FROM (SELECT *, {parse_store_time_sql("computed_at")} AS computed FROM changes)
WINDOW in_order AS (PARTITION BY entity_id ORDER BY log_offset)"""

FEATURE_UPDATE_CADENCE = f"""{INPUT_CTES},
updates AS (
    SELECT *,
        lag(received_at) OVER (PARTITION BY feature_name, entity_id ORDER BY received_at) AS before,
        {seconds("before", "received_at", "floor")} AS gap
    FROM changes WHERE feature_name IN ({TRACKED_FEATURES}))
SELECT feature_name, count(*) AS gaps, count(DISTINCT entity_id) AS entities,
    list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS median_seconds,
    list(gap ORDER BY gap)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(gap) AS max_seconds, count(*) FILTER (gap < 120) / count(*) AS fresh_share
FROM updates WHERE gap IS NOT NULL GROUP BY ALL"""

STORE_COVERAGE = f"""{INPUT_CTES},
expected AS (
    SELECT entity_id, count(*) AS events, max(event_time) AS last_event_time
    FROM (
        SELECT event_time, unnest([
            user_id || ':click_rate', user_id || ':avg_dwell_time',
            content_id || ':engagement_rate',
            user_id || ':' || category || ':category_affinity']) AS entity_id
        FROM categorized)
    WHERE entity_id IS NOT NULL GROUP BY ALL)
SELECT expected.*, {seconds(parse_store_time_sql("computed_at"), "last_event_time")} AS behind_seconds,
    CASE WHEN log_offset IS NULL THEN 'missing' WHEN behind_seconds IS NULL THEN 'unreadable'
         WHEN behind_seconds >= 120 THEN 'behind' ELSE 'current' END AS state
FROM expected LEFT JOIN store USING (entity_id)"""

USER_FEATURE_VECTORS = f"""{INPUT_CTES},
parsed AS (
    SELECT {parse_number_sql("feature_value")} AS value, unnest(regexp_extract(
        entity_id, '(?s)^([^:]+):(?:(click_rate|avg_dwell_time)|(.*):category_affinity)$',
        ['user_id', 'rate', 'category']))
    FROM store)
SELECT user_id, max(value) FILTER (rate = 'click_rate') AS click_rate,
    max(value) FILTER (rate = 'avg_dwell_time') AS avg_dwell_time,
    count(affinity) AS categories,
    first(category ORDER BY affinity DESC, category) FILTER (affinity IS NOT NULL) AS top_category,
    max(affinity) AS top_affinity
FROM (SELECT *, if(coalesce(rate, '') = '', value, NULL) AS affinity FROM parsed)
WHERE user_id <> '' GROUP BY ALL"""

SERVED_FEATURES_AT_EVENT = f"""{INPUT_CTES},
held AS (
    SELECT DISTINCT entity_id, received_at, arg_max_null(feature_value, log_offset) OVER (
        PARTITION BY entity_id ORDER BY received_at) AS served
    FROM changes),
asked AS (
    SELECT arrival_seq, received_at, unnest([1, 2, 3, 4]) AS slot, unnest([
        user_id || ':click_rate', user_id || ':avg_dwell_time', content_id || ':engagement_rate',
        user_id || ':' || category || ':category_affinity']) AS entity_id
    FROM enriched)
SELECT arrival_seq, max(served) FILTER (slot = 1) AS click_rate,
    max(served) FILTER (slot = 2) AS avg_dwell_time,
    max(served) FILTER (slot = 3) AS engagement_rate,
    max(served) FILTER (slot = 4) AS category_affinity, count(held.entity_id)::INTEGER AS found
FROM asked ASOF LEFT JOIN held
    ON asked.entity_id = held.entity_id AND asked.received_at >= held.received_at
GROUP BY ALL"""

FEATURE_RECORD_VALIDATION = f"""
WITH typed AS (
    SELECT *, {parse_number_sql("feature_value")} AS value, feature_name IN ({TRACKED_FEATURES}) AS is_known
    FROM feature_log),
checked AS (
    SELECT log_offset, unnest([
        if({parse_store_time_sql("computed_at")} IS NULL, 'bad_time', NULL),
        if(is_known, NULL, 'bad_name'),
        if(is_known AND regexp_full_match(
            entity_id, '(?s).+:' || replace(if(is_known, feature_name, ''), '_score', '')
        ) IS NOT TRUE, 'bad_key', NULL),
        if(is_known AND CASE feature_name
            WHEN 'click_rate' THEN value BETWEEN 0 AND 1
            WHEN 'avg_dwell_time' THEN value >= 0 OR feature_value IS NULL
            WHEN 'engagement_rate' THEN value >= 0
            ELSE value >= 1 AND value = floor(value) END IS NOT TRUE, 'bad_value', NULL)
    ]) AS fault, entity_id
    FROM typed)
FROM checked WHERE fault IS NOT NULL"""

FEATURE_LOG_COMPACTION = f"""
SELECT message_key, log_offset, received_at, payload, count(*) OVER same_key - 1 AS superseded
FROM {json_objects("feature_messages")} WHERE message_key IS NOT NULL
WINDOW same_key AS (PARTITION BY message_key)
QUALIFY log_offset = max(log_offset) OVER same_key AND payload IS NOT NULL"""

FEATURE_STORE_MERGE = f"""{with_features()},
before AS (SELECT *, {parse_number_sql("feature_value")} AS value FROM store)
SELECT entity_id, new.feature_name, new.value, new.computed_at, before.value AS previous_value,
    if(log_offset IS NULL, 'inserted', 'updated') AS action
FROM last_streamed new LEFT JOIN before USING (entity_id)
UNION ALL
SELECT entity_id, feature_name, value, computed_at, value, 'kept'
FROM before ANTI JOIN last_streamed USING (entity_id)"""
