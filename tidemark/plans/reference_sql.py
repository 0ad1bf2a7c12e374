"""DuckDB statements that state what the feed reports compute, used as test oracles.

Each constant is a complete query over views named after the input tables
(``fetch_runs``, ``raw_pages``, ``current_values``, ...). They restate the
rules independently of the Spark plans, so tests can compare the two.
"""

# Published runs, the counted copy of each page, the records of counted bodies
# and the accepted keys of every published run.
_SNAPSHOT_CTES = """
published AS (
    SELECT feed_id, run_id, max(ended_at) AS committed_at,
           try_strptime(run_id, '%Y%m%d-%H%M%S') AS run_ts
    FROM fetch_runs GROUP BY feed_id, run_id HAVING max(ended_at) IS NOT NULL
),
latest AS (
    SELECT p.* FROM published p
    JOIN (SELECT feed_id, max(run_id) AS run_id FROM published GROUP BY feed_id) m USING (feed_id, run_id)
),
counted AS (
    SELECT feed_id, run_id, page, landed_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, run_id, page
                                     ORDER BY landed_at DESC, requested_at DESC, body DESC) AS rn
        FROM raw_pages) WHERE rn = 1
),
parsed AS (
    SELECT c.feed_id, c.run_id, c.page, CASE WHEN json_valid(c.body) THEN json(c.body) END AS j
    FROM counted c JOIN published USING (feed_id, run_id)
),
arrays AS (SELECT * FROM parsed WHERE json_type(j) = 'ARRAY'),
elems AS (
    SELECT feed_id, run_id, page, unnest(range(json_array_length(j)::BIGINT)) AS position, j FROM arrays
),
records AS (
    SELECT feed_id, run_id, page, position::INTEGER AS position, j -> ('$[' || position || ']') AS r
    FROM elems
),
typed AS (
    SELECT feed_id, run_id, page, position,
        r ->> '$.id' AS id, r ->> '$.name' AS name, r ->> '$.brewery_type' AS brewery_type,
        r ->> '$.address_1' AS address_1, r ->> '$.address_2' AS address_2, r ->> '$.address_3' AS address_3,
        r ->> '$.city' AS city, r ->> '$.state_province' AS state_province, r ->> '$.postal_code' AS postal_code,
        r ->> '$.country' AS country,
        TRY_CAST(r ->> '$.longitude' AS DOUBLE) AS longitude, TRY_CAST(r ->> '$.latitude' AS DOUBLE) AS latitude,
        r ->> '$.phone' AS phone, r ->> '$.website_url' AS website_url, r ->> '$.state' AS state,
        r ->> '$.street' AS street,
        lower(trim(r ->> '$.id')) AS key
    FROM records WHERE json_type(r) = 'OBJECT'
),
keyed AS (
    SELECT * FROM typed
    WHERE key IS NOT NULL
      AND regexp_full_match(key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
accepted AS (
    SELECT feed_id, run_id, key AS id,
        any_value(name) AS name, any_value(brewery_type) AS brewery_type, any_value(address_1) AS address_1,
        any_value(address_2) AS address_2, any_value(address_3) AS address_3, any_value(city) AS city,
        any_value(state_province) AS state_province, any_value(postal_code) AS postal_code,
        any_value(country) AS country, any_value(longitude) AS longitude, any_value(latitude) AS latitude,
        any_value(phone) AS phone, any_value(website_url) AS website_url, any_value(state) AS state,
        any_value(street) AS street
    FROM keyed GROUP BY feed_id, run_id, key
    HAVING count(DISTINCT (name, brewery_type, address_1, address_2, address_3, city, state_province,
        postal_code, country, longitude, latitude, phone, website_url, state, street)) = 1
),
snap AS (
    SELECT a.*, l.run_ts FROM accepted a JOIN latest l USING (feed_id, run_id)
)
"""

_VALUES = (
    "name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, "
    "country, longitude, latitude, phone, website_url, state, street"
)

_DISTINCT = " OR ".join(
    f"b.{c} IS DISTINCT FROM s.{c}"
    for c in _VALUES.split(", ")
)

# Key-level change set of each feed's latest published run.
_DIFF_CTES = f"""
st AS (
    SELECT s.*, lower(s.id) AS key FROM current_values s
    WHERE s.id IS NOT NULL AND s.feed_id IN (SELECT feed_id FROM latest)
),
state_keys AS (
    SELECT s.feed_id, s.key,
        bool_and(s.deleted_at IS NOT NULL) AS state_deleted,
        bool_or(s.deleted_at IS NOT NULL) AS any_deleted,
        min(CASE WHEN b.id IS NULL THEN NULL ELSE ({_DISTINCT})::INT END) AS any_diff,
        bool_or(b.id IS NOT NULL) AS in_snapshot
    FROM st s LEFT JOIN snap b ON b.feed_id = s.feed_id AND b.id = s.key
    GROUP BY s.feed_id, s.key
),
diff_all AS (
    SELECT coalesce(b.feed_id, k.feed_id) AS feed_id, coalesce(b.id, k.key) AS id,
        CASE WHEN k.key IS NULL THEN 'insert'
             WHEN b.id IS NOT NULL AND k.state_deleted THEN 'reinstate'
             WHEN b.id IS NOT NULL AND k.any_diff = 1 THEN 'update'
             WHEN b.id IS NOT NULL THEN 'unchanged'
             WHEN k.state_deleted THEN 'still_deleted'
             ELSE 'delete' END AS change_type,
        k.any_deleted AS state_deleted,
        {", ".join("b." + c for c in _VALUES.split(", "))}
    FROM snap b FULL OUTER JOIN state_keys k ON b.feed_id = k.feed_id AND b.id = k.key
),
diff AS (SELECT * FROM diff_all WHERE change_type <> 'unchanged')
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT feed_id, id, change_type, {_VALUES} FROM diff
"""

ROUTE_CHANGES_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT feed_id, change_type, count(*) AS rows FROM diff GROUP BY ALL
"""

CONTRACT_PROJECTION_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT feed_id, id, {_VALUES} FROM snap
"""

CHANGE_FLAGS_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT feed_id, id,
    change_type = 'insert' AS new_record,
    change_type = 'delete' AS deleted_record,
    change_type = 'reinstate' AS reinserted_record,
    change_type IN ('update', 'unchanged') AS updated_record
FROM diff_all
"""

COUNT_BY_LOCATION_SQL = """
SELECT state, count(*) AS total_count FROM current_values WHERE deleted_at IS NULL GROUP BY state
"""

COUNT_BY_CATEGORY_SQL = """
SELECT brewery_type, count(*) AS total_count FROM current_values WHERE deleted_at IS NULL GROUP BY brewery_type
"""

COUNT_BY_COUNTRY_STATE_CITY_SQL = """
SELECT country, state, city, count(*) AS total_count FROM current_values
WHERE deleted_at IS NULL GROUP BY country, state, city
"""

GOLD_SQL = """
SELECT 'state' AS dimension, state AS value, count(*) AS total_count
FROM current_values WHERE deleted_at IS NULL GROUP BY state
UNION ALL
SELECT 'brewery_type', brewery_type, count(*) FROM current_values WHERE deleted_at IS NULL GROUP BY brewery_type
"""

_V = _VALUES.split(", ")


def _pick(cond: str, new: str, old: str) -> str:
    return ", ".join(f"CASE WHEN {cond} THEN {new}.{c} ELSE {old}.{c} END AS {c}" for c in _V)


# The next state of every stored row (ids lower-cased) plus the new keys.
_MERGE_CTES = f"""
merged AS (
    SELECT lower(s.id) AS id, s.feed_id,
        {_pick("d.change_type IN ('update', 'reinstate')", "d", "s")},
        s.created_at,
        CASE WHEN d.change_type IN ('update', 'reinstate', 'delete') THEN l.run_ts ELSE s.updated_at END
            AS updated_at,
        CASE WHEN d.change_type = 'delete' THEN l.run_ts WHEN d.change_type = 'reinstate' THEN NULL
             ELSE s.deleted_at END AS deleted_at,
        d.change_type
    FROM current_values s
    LEFT JOIN diff_all d ON d.feed_id = s.feed_id AND d.id = lower(s.id)
    LEFT JOIN latest l ON l.feed_id = s.feed_id
),
inserted AS (
    SELECT d.id, d.feed_id, {", ".join("d." + c for c in _V)}, l.run_ts AS created_at, l.run_ts AS updated_at,
        NULL::TIMESTAMP AS deleted_at, 'insert' AS change_type
    FROM diff_all d JOIN latest l USING (feed_id) WHERE d.change_type = 'insert'
)
"""

_STATE_COLS = f"id, feed_id, {_VALUES}, created_at, updated_at, deleted_at"

CDC_MERGE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM merged UNION ALL SELECT {_STATE_COLS} FROM inserted
"""

CDC_INSERT_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM inserted
"""

CDC_UPDATE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM merged WHERE change_type = 'update'
"""

CDC_SOFT_DELETE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM merged WHERE change_type = 'delete'
"""

CDC_REINSTATE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM merged WHERE change_type = 'reinstate'
"""

DIFF_FILTER_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT feed_id, id FROM diff
"""

SNAPSHOT_OUTER_JOIN_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT feed_id, id, change_type NOT IN ('delete', 'still_deleted') AS in_snapshot,
    change_type <> 'insert' AS in_state, state_deleted
FROM diff_all
"""

NO_CHANGE_GATE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}
SELECT l.feed_id, l.run_id, count(d.id) AS changes, count(d.id) > 0 AS changed
FROM latest l LEFT JOIN diff d ON d.feed_id = l.feed_id AND d.change_type <> 'still_deleted'
GROUP BY l.feed_id, l.run_id
"""

ROW_COUNT_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES},
feeds_seen AS (SELECT feed_id FROM current_values UNION SELECT feed_id FROM latest)
SELECT f.feed_id,
    (SELECT count(*) FROM current_values s WHERE s.feed_id = f.feed_id) AS state_rows,
    (SELECT count(*) FROM current_values s WHERE s.feed_id = f.feed_id AND s.deleted_at IS NULL) AS live_rows,
    (SELECT count(*) FROM diff d WHERE d.feed_id = f.feed_id) AS change_rows
FROM feeds_seen f
"""

_DIFF_COUNT = " + ".join(f"(b.{c} IS DISTINCT FROM s.{c})::INT" for c in _V)

ROW_CHANGED_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT b.feed_id, b.id, min({_DIFF_COUNT})::INT AS changed_columns, min({_DIFF_COUNT}) > 0 AS changed
FROM snap b JOIN current_values s ON s.feed_id = b.feed_id AND lower(s.id) = b.id
GROUP BY b.feed_id, b.id
"""

ACTIVE_ROWS_SQL = f"SELECT {_STATE_COLS} FROM current_values WHERE deleted_at IS NULL"

UPDATE_FROM_JOIN_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT s.id, s.feed_id, {_pick("b.id IS NOT NULL", "b", "s")}, s.created_at, s.updated_at, s.deleted_at
FROM current_values s LEFT JOIN snap b ON b.feed_id = s.feed_id AND b.id = lower(s.id)
"""

APPEND_BY_NAME_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_DIFF_CTES}, {_MERGE_CTES}
SELECT {_STATE_COLS} FROM current_values UNION ALL SELECT {_STATE_COLS} FROM inserted
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT c.feed_id, c.run_id, c.page, c.body FROM counted c JOIN latest USING (feed_id, run_id)
"""

JSON_SCAN_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT feed_id, run_id, page, position, id, {_VALUES} FROM typed
"""

_META_CTES = """
meta AS (
    SELECT feed_id, run_id, arg_max(meta_body, started_at) AS meta_body
    FROM fetch_runs WHERE meta_body IS NOT NULL GROUP BY feed_id, run_id
),
meta_json AS (
    SELECT feed_id, run_id,
        CASE WHEN json_valid(meta_body) THEN json(meta_body) END AS j FROM meta
),
meta_total AS (
    SELECT r.feed_id, r.run_id,
        CASE WHEN json_type(m.j) = 'OBJECT'
              AND regexp_full_match(trim(json_extract_string(m.j, '$.total')), '-?[0-9]+')
             THEN trim(json_extract_string(m.j, '$.total'))::BIGINT END AS total
    FROM (SELECT DISTINCT feed_id, run_id FROM fetch_runs) r LEFT JOIN meta_json m USING (feed_id, run_id)
)
"""

META_TOTAL_SQL = f"""
WITH {_META_CTES}
SELECT t.feed_id, t.run_id, t.total, ceil(t.total / f.per_page)::INT AS pages,
    coalesce(t.total > 0, false) AS usable
FROM meta_total t LEFT JOIN feeds f USING (feed_id)
"""

PAGE_PLAN_SQL = f"""
WITH {_META_CTES}
SELECT t.feed_id, t.run_id, unnest(range(1, ceil(t.total / f.per_page)::INT + 1))::INT AS page
FROM meta_total t JOIN feeds f USING (feed_id) WHERE t.total > 0
"""

RUN_ID_FORMAT_SQL = """
SELECT feed_id, run_id, try_strptime(run_id, '%Y%m%d-%H%M%S') AS run_ts,
    coalesce(strftime(try_strptime(run_id, '%Y%m%d-%H%M%S'), '%Y%m%d-%H%M%S') = run_id, false) AS valid
FROM (SELECT DISTINCT feed_id, run_id FROM fetch_runs)
"""

FETCH_WITH_RETRY_SQL = """
SELECT feed_id, run_id, page, count(*)::INT AS attempts,
    coalesce(bool_or(http_status = 200), false) AS succeeded,
    arg_max(error, requested_at) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS last_error,
    min(requested_at) AS first_at, max(requested_at) AS last_at
FROM fetch_attempts GROUP BY feed_id, run_id, page
"""

RETRY_STATS_SQL = """
WITH per_page AS (
    SELECT feed_id, requested_at::DATE AS day, run_id, page, count(*) AS n,
        count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
        bool_or(attempt > 1) AS retried, coalesce(bool_or(http_status = 200), false) AS ok,
        max(elapsed_ms) AS max_elapsed
    FROM fetch_attempts GROUP BY ALL
)
SELECT feed_id, day, sum(n)::BIGINT AS attempts, sum(failed)::BIGINT AS failures,
    count(*) FILTER (WHERE retried) AS retried,
    count(*) FILTER (WHERE failed >= 5 AND NOT ok) AS exhausted,
    max(max_elapsed)::INT AS max_elapsed_ms
FROM per_page GROUP BY feed_id, day
"""

LATE_PAGES_SQL = """
WITH runs AS (
    SELECT feed_id, run_id, max(ended_at) AS run_end, min(started_at) AS started FROM (
        SELECT feed_id, run_id, ended_at, started_at FROM fetch_runs
        UNION ALL SELECT DISTINCT feed_id, run_id, NULL, NULL FROM raw_pages) GROUP BY ALL
),
bounds AS (
    SELECT r.*, (SELECT min(o.started) FROM runs o WHERE o.feed_id = r.feed_id AND o.run_id > r.run_id)
        AS next_start FROM runs r
)
SELECT p.feed_id, p.run_id, p.page, p.landed_at,
    date_diff('second', b.run_end, p.landed_at)::BIGINT AS lateness_s
FROM raw_pages p JOIN bounds b USING (feed_id, run_id)
WHERE p.landed_at > b.run_end OR p.landed_at > b.next_start
"""

UNPUBLISHED_PAGES_SQL = """
SELECT feed_id, run_id, count(DISTINCT page)::INT AS pages, count(*) AS landed_rows
FROM raw_pages p
WHERE NOT EXISTS (SELECT 1 FROM fetch_runs r WHERE r.feed_id = p.feed_id AND r.run_id = p.run_id
                  AND r.ended_at IS NOT NULL)
GROUP BY feed_id, run_id
"""

PAGE_COMPLETENESS_SQL = f"""
WITH {_SNAPSHOT_CTES},
fe AS (SELECT feed_id, run_id, min(page) FILTER (WHERE body = '') AS first_empty_page FROM counted GROUP BY ALL)
SELECT p.feed_id, p.run_id, fe.first_empty_page::INT AS first_empty_page,
    (SELECT count(*) FROM counted c WHERE c.feed_id = p.feed_id AND c.run_id = p.run_id
        AND (fe.first_empty_page IS NULL OR c.page < fe.first_empty_page))::INT AS kept_pages,
    CASE WHEN fe.first_empty_page = 1 THEN 'failed' WHEN fe.first_empty_page IS NOT NULL THEN 'truncated'
         ELSE 'ok' END AS status
FROM published p LEFT JOIN fe USING (feed_id, run_id)
"""

RUN_COMMIT_SQL = f"""
WITH {_SNAPSHOT_CTES},
objs AS (SELECT feed_id, run_id, count(*) AS records FROM typed GROUP BY ALL),
pages AS (SELECT feed_id, run_id, count(*) AS pages FROM counted GROUP BY ALL)
SELECT p.feed_id, p.run_id, p.run_ts, p.committed_at, coalesce(g.pages, 0)::INT AS pages,
    coalesce(o.records, 0) AS records
FROM published p LEFT JOIN pages g USING (feed_id, run_id) LEFT JOIN objs o USING (feed_id, run_id)
"""

_KEY_RE = "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"

KEY_VALIDATION_SQL = f"""
WITH {_SNAPSHOT_CTES},
conflicts AS (
    SELECT feed_id, run_id, key FROM typed
    WHERE key IS NOT NULL AND regexp_full_match(key, {_KEY_RE})
    GROUP BY ALL HAVING count(DISTINCT ({_VALUES})) > 1
)
SELECT t.feed_id, t.run_id, t.page, t.position, t.id AS raw_id,
    CASE WHEN t.id IS NULL THEN 'null' WHEN NOT regexp_full_match(t.key, {_KEY_RE}) THEN 'malformed'
         ELSE 'conflict' END AS reason
FROM typed t LEFT JOIN conflicts c USING (feed_id, run_id, key)
WHERE t.id IS NULL OR NOT regexp_full_match(t.key, {_KEY_RE}) OR c.key IS NOT NULL
"""

DUPLICATE_KEYS_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT feed_id, run_id, key AS id, count(*)::INT AS copies,
    count(DISTINCT ({_VALUES})) = 1 AS identical, list_sort(list(DISTINCT page)) AS pages
FROM typed WHERE key IS NOT NULL GROUP BY feed_id, run_id, key HAVING count(*) > 1
"""

PAGE_SHIFT_DETECTION_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT feed_id, run_id, key AS id, min(page)::INT AS first_page, max(page)::INT AS last_page,
    max(page) = min(page) + 1 AS adjacent
FROM typed WHERE key IS NOT NULL GROUP BY feed_id, run_id, key HAVING min(page) <> max(page)
"""

_FIELDS = ["id", *_V]

NULL_PROFILE_SQL = f"""
WITH {_SNAPSHOT_CTES},
flags AS (
    SELECT feed_id, run_id, unnest([{", ".join(f"'{c}'" for c in _FIELDS)}]) AS column_name,
        unnest([{", ".join(f"(r -> '$.{c}') IS NULL OR json_type(r -> '$.{c}') = 'NULL'" for c in _FIELDS)}]) AS is_null
    FROM records WHERE json_type(r) = 'OBJECT'
),
cols AS (SELECT p.feed_id, p.run_id, unnest([{", ".join(f"'{c}'" for c in _FIELDS)}]) AS column_name FROM published p)
SELECT c.feed_id, c.run_id, c.column_name, count(f.is_null) FILTER (WHERE f.is_null) AS nulls,
    count(f.is_null) FILTER (WHERE NOT f.is_null) AS non_nulls,
    count(f.is_null) FILTER (WHERE NOT f.is_null) = 0 AS all_null
FROM cols c LEFT JOIN flags f USING (feed_id, run_id, column_name)
GROUP BY c.feed_id, c.run_id, c.column_name
"""

COORDINATE_CHECKS_SQL = """
SELECT id, feed_id, list_filter([
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_missing' END,
    CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_zero' END,
    CASE WHEN latitude = floor(latitude) AND longitude = floor(longitude) THEN 'whole_numbers' END],
    lambda x: x IS NOT NULL) AS flags
FROM current_values
WHERE (latitude IS NULL) <> (longitude IS NULL)
   OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
   OR (latitude = floor(latitude) AND longitude = floor(longitude))
"""

ORDERED_REPORT_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT dimension, value, total_count,
    row_number() OVER (PARTITION BY dimension ORDER BY value ASC NULLS LAST)::INT AS rank
FROM g
"""

LIMIT_ROWS_SQL = """
SELECT feed_id, id FROM (
    SELECT feed_id, id, row_number() OVER (PARTITION BY feed_id ORDER BY id) AS rn
    FROM (SELECT DISTINCT feed_id, id FROM current_values WHERE deleted_at IS NULL AND id IS NOT NULL))
WHERE rn <= 2
"""

LIMIT_OFFSET_SQL = """
SELECT feed_id, id FROM (
    SELECT feed_id, id, row_number() OVER (PARTITION BY feed_id ORDER BY id) AS rn
    FROM (SELECT DISTINCT feed_id, id FROM current_values WHERE id IS NOT NULL))
WHERE rn BETWEEN 6 AND 7
"""

_FIRST_TWO = """
    SELECT feed_id, id FROM (
        SELECT feed_id, id, row_number() OVER (PARTITION BY feed_id ORDER BY id) AS rn
        FROM (SELECT DISTINCT feed_id, id FROM current_values WHERE id IS NOT NULL {live}))
    WHERE rn <= 2
"""

DELETE_BY_KEYS_SQL = f"""
SELECT {_STATE_COLS} FROM current_values s
WHERE NOT EXISTS (SELECT 1 FROM ({_FIRST_TWO.format(live="")}) k WHERE k.feed_id = s.feed_id AND k.id = s.id)
"""

UPDATE_BY_KEYS_SQL = f"""
WITH k AS ({_FIRST_TWO.format(live="AND deleted_at IS NULL")})
SELECT s.id, s.feed_id,
    CASE WHEN k.id IS NOT NULL THEN 'TEST_UPDATED_' || s.name ELSE s.name END AS name,
    s.brewery_type, s.address_1, s.address_2, s.address_3, s.city, s.state_province, s.postal_code, s.country,
    s.longitude, s.latitude, s.phone, s.website_url,
    CASE WHEN k.id IS NOT NULL THEN 'TEST_STATE_' || s.state ELSE s.state END AS state,
    s.street, s.created_at, s.updated_at, s.deleted_at
FROM current_values s LEFT JOIN k ON k.feed_id = s.feed_id AND k.id = s.id
"""

# The stored state as it is: what a partitioned store must read back.
STATE_ROWS_SQL = f"SELECT {_STATE_COLS} FROM current_values"

RAW_LANDING_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT feed_id, run_id, page, landed_at, body FROM counted
"""

HOURLY_ATTEMPTS_SQL = """
SELECT feed_id, date_trunc('hour', requested_at) AS window_start, count(*) AS attempts,
    count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures
FROM fetch_attempts GROUP BY ALL
"""

# Exact quantiles by nearest rank; the estimate must be within 1% of ranks of these.
LATENCY_QUANTILES_SQL = """
SELECT feed_id,
    quantile_disc(elapsed_ms, 0.5)::INT AS p50,
    quantile_disc(elapsed_ms, 0.95)::INT AS p95,
    quantile_disc(elapsed_ms, 0.99)::INT AS p99
FROM fetch_attempts WHERE http_status = 200 AND elapsed_ms IS NOT NULL GROUP BY feed_id
"""

_PROFILE_CTES = """
fields AS (
    SELECT feed_id, run_id, r, unnest(json_keys(r)) AS field FROM records WHERE json_type(r) = 'OBJECT'
),
typed_fields AS (
    SELECT feed_id, run_id, field,
        CASE json_type(r -> ('$."' || field || '"'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type
    FROM fields
),
profile AS (SELECT feed_id, run_id, field, json_type, count(*) AS records FROM typed_fields GROUP BY ALL)
"""

SCHEMA_PROFILE_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_PROFILE_CTES}
SELECT * FROM profile
"""

_DRIFT_CTES = """
obs AS (
    SELECT feed_id, run_id, field AS column_name,
        string_agg(DISTINCT json_type, ',' ORDER BY json_type) FILTER (WHERE json_type <> 'null') AS actual,
        list(DISTINCT json_type) AS types
    FROM profile GROUP BY ALL
),
contract AS (SELECT DISTINCT column_name, type_name FROM schema_contract WHERE contract = 'snapshot'),
expected AS (SELECT p.feed_id, p.run_id, c.column_name, c.type_name FROM published p CROSS JOIN contract c),
cols AS (
    SELECT coalesce(e.feed_id, o.feed_id) AS feed_id, coalesce(e.run_id, o.run_id) AS run_id,
        coalesce(e.column_name, o.column_name) AS column_name, e.type_name AS expected, o.actual, o.types
    FROM expected e FULL OUTER JOIN obs o
        ON e.feed_id = o.feed_id AND e.run_id = o.run_id AND e.column_name = o.column_name
),
bad AS (
    SELECT *, len(list_filter(types, lambda t: t <> 'null' AND NOT (
        (expected IN ('UUID', 'VARCHAR', 'TIMESTAMP') AND t = 'string')
        OR (expected = 'DOUBLE' AND t IN ('integer', 'decimal'))))) > 0 AS mistyped
    FROM cols
),
drift AS (
    SELECT feed_id, run_id, column_name, 'added' AS issue, NULL AS expected, actual FROM bad WHERE expected IS NULL
    UNION ALL
    SELECT feed_id, run_id, column_name, 'missing', expected, NULL FROM bad
    WHERE expected IS NOT NULL AND types IS NULL
    UNION ALL
    SELECT feed_id, run_id, column_name, 'type_mismatch', expected, actual FROM bad
    WHERE expected IS NOT NULL AND (types IS NULL OR mistyped)
),
passing AS (
    SELECT p.feed_id, p.run_id, p.run_ts,
        row_number() OVER (PARTITION BY p.feed_id ORDER BY p.run_id) AS seq
    FROM published p WHERE NOT EXISTS (SELECT 1 FROM drift d WHERE d.feed_id = p.feed_id AND d.run_id = p.run_id)
)
"""

SCHEMA_DIFF_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_PROFILE_CTES}, {_DRIFT_CTES}
SELECT * FROM drift
"""

STATE_BOOTSTRAP_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_PROFILE_CTES}, {_DRIFT_CTES},
first_run AS (
    SELECT * FROM passing WHERE seq = 1
      AND feed_id IN (SELECT feed_id FROM feeds) AND feed_id NOT IN (SELECT feed_id FROM current_values)
)
SELECT a.id, a.feed_id, {", ".join("a." + c for c in _V)}, f.run_ts AS created_at, f.run_ts AS updated_at,
    NULL::TIMESTAMP AS deleted_at
FROM accepted a JOIN first_run f USING (feed_id, run_id)
"""

ENTITY_LIFETIMES_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_PROFILE_CTES}, {_DRIFT_CTES}
SELECT a.feed_id, a.id, min(p.run_ts) AS first_seen, max(p.run_ts) AS last_seen, count(*)::INT AS runs_present,
    (max(p.seq) - min(p.seq) + 1 - count(*))::INT AS gaps
FROM accepted a JOIN passing p USING (feed_id, run_id)
GROUP BY a.feed_id, a.id
"""

QUALITY_CHECKS_SQL = f"""
WITH np AS ({NULL_PROFILE_SQL})
SELECT feed_id, run_id, 'name_not_null' AS check_name, sum(nulls) FILTER (WHERE column_name = 'name') AS failures,
    sum(nulls) FILTER (WHERE column_name = 'name') = 0 AS passed
FROM np GROUP BY feed_id, run_id
UNION ALL
SELECT feed_id, run_id, 'no_all_null_column', count(*) FILTER (WHERE all_null), count(*) FILTER (WHERE all_null) = 0
FROM np GROUP BY feed_id, run_id
"""

RUN_RECONCILIATION_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_META_CTES},
claims AS (
    SELECT p.feed_id, p.run_id, 'total' AS dimension, NULL::VARCHAR AS value, t.total AS claimed
    FROM published p LEFT JOIN meta_total t USING (feed_id, run_id)
    UNION ALL
    SELECT feed_id, run_id, dimension, CASE WHEN e.key = 'None' THEN NULL ELSE e.key END, e.value
    FROM (
        SELECT m.feed_id, m.run_id, 'state' AS dimension,
            unnest(map_entries(json_transform(m.j -> '$.by_state', '"MAP(VARCHAR, BIGINT)"'))) AS e
        FROM meta_json m JOIN published USING (feed_id, run_id) WHERE json_type(m.j) = 'OBJECT'
        UNION ALL
        SELECT m.feed_id, m.run_id, 'brewery_type',
            unnest(map_entries(json_transform(m.j -> '$.by_type', '"MAP(VARCHAR, BIGINT)"')))
        FROM meta_json m JOIN published USING (feed_id, run_id) WHERE json_type(m.j) = 'OBJECT'
    )
),
observed AS (
    SELECT p.feed_id, p.run_id, 'total' AS dimension, NULL::VARCHAR AS value, count(t.feed_id) AS observed
    FROM published p LEFT JOIN typed t USING (feed_id, run_id) GROUP BY ALL
    UNION ALL SELECT feed_id, run_id, 'state', state, count(*) FROM typed GROUP BY ALL
    UNION ALL SELECT feed_id, run_id, 'brewery_type', brewery_type, count(*) FROM typed GROUP BY ALL
)
SELECT coalesce(c.feed_id, o.feed_id) AS feed_id, coalesce(c.run_id, o.run_id) AS run_id,
    coalesce(c.dimension, o.dimension) AS dimension, coalesce(c.value, o.value) AS value,
    c.claimed, coalesce(o.observed, 0) AS observed, coalesce(o.observed, 0) - c.claimed AS difference
FROM claims c FULL OUTER JOIN observed o
    ON c.feed_id = o.feed_id AND c.run_id = o.run_id AND c.dimension = o.dimension
   AND c.value IS NOT DISTINCT FROM o.value
"""

BRONZE_JOB_SQL = f"""
WITH {_SNAPSHOT_CTES}, {_META_CTES},
runs AS (
    SELECT feed_id, run_id, try_strptime(run_id, '%Y%m%d-%H%M%S') AS run_ts,
        max(ended_at) IS NOT NULL AS published
    FROM fetch_runs GROUP BY feed_id, run_id
),
health AS (
    SELECT feed_id, run_id, page, body = '' AS empty,
        CASE WHEN json_valid(body) THEN json(body) END AS j
    FROM counted
),
page_stats AS (
    SELECT feed_id, run_id, page, empty, coalesce(json_type(j) = 'ARRAY', false) AS is_array,
        CASE WHEN json_type(j) = 'ARRAY'
             THEN len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')) ELSE 0 END AS objects
    FROM health
),
planned AS (
    SELECT t.feed_id, t.run_id, t.total, ceil(t.total / f.per_page)::INT AS pages
    FROM meta_total t LEFT JOIN feeds f USING (feed_id)
)
SELECT r.feed_id, r.run_id, r.run_ts, r.published, pl.total,
    (SELECT count(DISTINCT page) FROM raw_pages x WHERE x.feed_id = r.feed_id AND x.run_id = r.run_id)::INT AS pages,
    coalesce((SELECT sum(objects) FROM page_stats s WHERE s.feed_id = r.feed_id AND s.run_id = r.run_id), 0)::BIGINT
        AS records,
    r.published AND coalesce(pl.total > 0, false) AND coalesce(pl.pages = (
        SELECT count(*) FROM page_stats s WHERE s.feed_id = r.feed_id AND s.run_id = r.run_id
            AND s.page BETWEEN 1 AND pl.pages AND s.is_array AND NOT s.empty), false) AS complete
FROM runs r LEFT JOIN planned pl USING (feed_id, run_id)
"""

_WS = r"'[\s\x0B\x{85}\p{Z}]+'"


def _clean(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, {_WS}, ' ', 'g'), '^ | $', '', 'g') AS {c}"


TEXT_CLEANUP_SQL = "SELECT id, feed_id, " + ", ".join(
    _clean(c) if c not in ("longitude", "latitude") else c for c in _V
) + ", created_at, updated_at, deleted_at FROM current_values"
