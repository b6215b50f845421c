"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a complete query over the exported tables registered as
views under their own names (``order_msgs``, ``member_msgs``,
``order_state``, ``file_actions``).  They are used only to test the Spark
jobs; timestamps come out as UTC.
"""

from __future__ import annotations

# A payload decoded as the ingest does: JSON objects only, integers within
# range, strings as sent (other JSON as its text), times as epoch ms.
_ORDER_DECODE = """
msgs AS (SELECT DISTINCT topic_partition, msg_offset, msg_key, payload, broker_ts FROM order_msgs),
parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM msgs
),
decoded AS (
  SELECT topic_partition, msg_offset,
    CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.order_id') AS INTEGER) END AS order_id,
    CASE WHEN json_type(j, '$.order_owner') = 'VARCHAR' THEN json_extract_string(j, '$.order_owner')
         WHEN json_type(j, '$.order_owner') IS NULL OR json_type(j, '$.order_owner') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.order_owner') AS VARCHAR) END AS order_owner,
    CASE WHEN json_type(j, '$.order_value') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.order_value') AS INTEGER) END AS order_value,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN make_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000) END AS "timestamp",
    timezone('UTC', broker_ts) AS arrival_ts
  FROM parsed
)"""

_MEMBER_DECODE = """
mmsgs AS (SELECT DISTINCT topic_partition, msg_offset, msg_key, payload, broker_ts FROM member_msgs),
mparsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM mmsgs
),
mdecoded AS (
  SELECT topic_partition, msg_offset,
    CASE WHEN json_type(j, '$.order_owner') = 'VARCHAR' THEN json_extract_string(j, '$.order_owner')
         WHEN json_type(j, '$.order_owner') IS NULL OR json_type(j, '$.order_owner') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.order_owner') AS VARCHAR) END AS order_owner,
    CASE WHEN json_type(j, '$.membership') = 'VARCHAR' THEN json_extract_string(j, '$.membership')
         WHEN json_type(j, '$.membership') IS NULL OR json_type(j, '$.membership') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.membership') AS VARCHAR) END AS membership,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN make_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000) END AS "timestamp",
    timezone('UTC', broker_ts) AS arrival_ts
  FROM mparsed
)"""

_RAW = """
raw_order AS (
  SELECT order_id, order_owner, order_value, "timestamp",
    strftime(arrival_ts, '%y') AS year, strftime(arrival_ts, '%m') AS month,
    strftime(arrival_ts, '%d') AS day, strftime(arrival_ts, '%H') AS hour
  FROM decoded
),
raw_member AS (
  SELECT membership, "timestamp", NULLIF(order_owner, '') AS order_owner FROM mdecoded
),
curated AS (
  SELECT o.order_id, o.order_owner, o.order_value, o."timestamp", m.membership, o.year, o.month, o.day, o.hour
  FROM raw_order o JOIN raw_member m
    ON o.order_owner = m.order_owner
   AND o."timestamp" >= m."timestamp" AND o."timestamp" <= m."timestamp" + INTERVAL 1 HOUR
),
batch AS (
  SELECT * FROM curated
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC NULLS LAST,
    membership DESC NULLS LAST, order_value DESC NULLS LAST, order_owner DESC NULLS LAST,
    year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST, hour DESC NULLS LAST) = 1
)"""

_ALL = "WITH " + _ORDER_DECODE + "," + _MEMBER_DECODE + "," + _RAW

DECODED_ORDER_MESSAGES = "WITH " + _ORDER_DECODE + "\nSELECT * FROM decoded"

DECODED_MEMBER_MESSAGES = "WITH " + _MEMBER_DECODE + "\nSELECT * FROM mdecoded"

INGEST_HOUR_OF_MESSAGES = """
SELECT DISTINCT topic_partition, msg_offset,
  strftime(timezone('UTC', broker_ts), '%y') AS year, strftime(timezone('UTC', broker_ts), '%m') AS month,
  strftime(timezone('UTC', broker_ts), '%d') AS day, strftime(timezone('UTC', broker_ts), '%H') AS hour
FROM order_msgs"""

RAW_ROW_COUNTS = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT topic_partition, msg_offset FROM order_msgs)) AS order_rows,
       (SELECT count(*) FROM (SELECT DISTINCT topic_partition, msg_offset FROM member_msgs)) AS member_rows"""

CURATED_PAIRS = _ALL + "\nSELECT * FROM curated"

LATEST_ROW_PER_ORDER = _ALL + """
SELECT * FROM raw_order
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC NULLS LAST,
  order_value DESC NULLS LAST, order_owner DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
  day DESC NULLS LAST, hour DESC NULLS LAST) = 1"""

LATEST_TIER_PER_OWNER = "WITH " + _MEMBER_DECODE + """
SELECT order_owner, membership, "timestamp" FROM mdecoded WHERE order_owner IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_owner ORDER BY "timestamp" DESC NULLS LAST,
  membership DESC NULLS LAST) = 1"""

LATEST_ORDER_TIER = _ALL + "\nSELECT * FROM batch"

UNMATCHED_ORDERS = _ALL + """
SELECT o.* FROM raw_order o
WHERE NOT EXISTS (
  SELECT 1 FROM raw_member m WHERE o.order_owner = m.order_owner
    AND o."timestamp" >= m."timestamp" AND o."timestamp" <= m."timestamp" + INTERVAL 1 HOUR)"""

JOIN_FANOUT_PER_OWNER = _ALL + """
SELECT p.order_owner, p.pairs,
  (SELECT count(*) FROM raw_order o WHERE o.order_owner = p.order_owner AND o."timestamp" IS NOT NULL) AS order_rows,
  (SELECT count(*) FROM raw_member m WHERE m.order_owner = p.order_owner AND m."timestamp" IS NOT NULL) AS member_rows
FROM (SELECT order_owner, count(*) AS pairs FROM curated GROUP BY order_owner) p"""

ROWS_PER_INGEST_HOUR = _ALL + """
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT order_id) AS orders,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS null_times
FROM raw_order GROUP BY ALL"""

TOP_OWNERS_BY_ORDERS = "WITH " + _ORDER_DECODE + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, order_owner) AS INTEGER) AS rank, order_owner, messages,
  messages / (SELECT count(*) FROM decoded) AS share
FROM (SELECT order_owner, count(*) AS messages FROM decoded WHERE order_owner IS NOT NULL GROUP BY 1)
ORDER BY messages DESC, order_owner LIMIT 20"""

UPSERT_RESULT = _ALL + """
SELECT s.* FROM order_state s
WHERE s.order_id IS NULL OR s.order_id NOT IN (SELECT order_id FROM batch WHERE order_id IS NOT NULL)
UNION ALL
SELECT * FROM batch"""

MERGE_ACTIONS = _ALL + """
SELECT coalesce(t.order_id, b.order_id) AS order_id,
  CASE WHEN t.order_id IS NOT NULL AND b.order_id IS NOT NULL THEN 'updated'
       WHEN b.order_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS action
FROM (SELECT DISTINCT order_id FROM order_state WHERE order_id IS NOT NULL) t
FULL OUTER JOIN (SELECT order_id FROM batch WHERE order_id IS NOT NULL) b ON t.order_id = b.order_id"""

_LIVE = """
acts AS (SELECT DISTINCT version, commit_ts, action, table_path, file_path, part, size_bytes, num_records, data_change
         FROM file_actions),
live AS (
  SELECT * FROM acts
  QUALIFY row_number() OVER (PARTITION BY table_path, file_path
                             ORDER BY version DESC, (action = 'remove') DESC) = 1
),
live_files AS (SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS partition_dir FROM live WHERE action = 'add')"""

LIVE_FILES = "WITH " + _LIVE + """
SELECT table_path, file_path, size_bytes, num_records, version FROM live_files"""

COMPACTION_PLAN = "WITH " + _LIVE + """
SELECT table_path, partition_dir, count(*) AS live_files, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS live_bytes,
  CAST(greatest(1, ceil(sum(coalesce(size_bytes, 0)) / 1073741824.0)) AS BIGINT) AS target_files,
  count(*) > greatest(1, ceil(sum(coalesce(size_bytes, 0)) / 1073741824.0)) AS needs_compaction
FROM live_files GROUP BY 1, 2"""

SMALL_FILES = "WITH " + _LIVE + """
SELECT table_path, count(*) AS live_files, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS live_bytes,
  count(*) FILTER (WHERE size_bytes IS NULL OR size_bytes < 134217728) AS small_files,
  count(DISTINCT partition_dir) AS partitions
FROM live_files GROUP BY 1"""

COMMIT_SUMMARY = "WITH " + _LIVE + """,
v AS (SELECT table_path, version, bool_and(NOT data_change) AS rewrite_only FROM acts GROUP BY 1, 2)
SELECT a.table_path, count(DISTINCT a.version) AS commits,
  count(*) FILTER (WHERE action = 'add') AS adds, count(*) FILTER (WHERE action = 'remove') AS removes,
  (SELECT count(*) FROM v WHERE v.table_path = a.table_path AND rewrite_only) AS rewrite_commits,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE action = 'add'), 0) AS BIGINT) AS bytes_added,
  max(commit_ts) AS last_commit
FROM acts a GROUP BY 1"""


def _quarantine_sql() -> str:
    kinds = {
        "order": {"order_id": "int", "order_owner": "string", "order_value": "int", "timestamp": "epoch"},
        "member": {"order_owner": "string", "membership": "string", "timestamp": "epoch"},
    }
    branches = []
    for topic, fields in kinds.items():
        t = {f: f"json_type(j, '$.{f}')" for f in fields}
        missing = " OR ".join(f"{t[f]} IS NULL" for f in fields)
        null = " OR ".join(f"{t[f]} = 'NULL'" for f in fields)
        ok = []
        rng = []
        for f, kind in fields.items():
            if kind == "int":
                ok.append(f"({t[f]} IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$.{f}') AS INTEGER) IS NOT NULL)")
            elif kind == "string":
                ok.append(f"{t[f]} = 'VARCHAR'")
            else:
                ok.append(f"{t[f]} IN ('UBIGINT', 'BIGINT')")
                v = f"TRY_CAST(json_extract_string(j, '$.{f}') AS BIGINT)"
                rng.append(f"({v} < 946684800000 OR {v} >= 4102444800000)")
        branches.append(
            f"""WHEN topic = '{topic}' THEN CASE
              WHEN j IS NULL THEN 'unparsable'
              WHEN {missing} THEN 'missing_field'
              WHEN {null} THEN 'null_field'
              WHEN NOT ({' AND '.join(ok)}) THEN 'bad_type'
              WHEN {' OR '.join(rng)} THEN 'time_out_of_range' END"""
        )
    return f"""
WITH msgs AS (
  SELECT DISTINCT 'order' AS topic, topic_partition, msg_offset, payload FROM order_msgs
  UNION ALL
  SELECT DISTINCT 'member' AS topic, topic_partition, msg_offset, payload FROM member_msgs
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM msgs
), reasons AS (
  SELECT topic, topic_partition, msg_offset, CASE {' '.join(branches)} END AS reason FROM parsed
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""


QUARANTINE_REASONS = _quarantine_sql()

MANIFEST_ENTRIES = "WITH " + _LIVE + """
SELECT table_path, table_path || '/_symlink_format_manifest/' || partition_dir AS manifest_dir,
  list_sort(list(table_path || '/' || url_decode(replace(file_path, '+', '%2B')))) AS files,
  CAST(count(*) AS INTEGER) AS file_count
FROM live_files GROUP BY table_path, partition_dir"""

CATALOG_PARTITION_SYNC = "WITH " + _LIVE + """,
l AS (SELECT DISTINCT table_path, part.year AS year, part.month AS month, part.day AS day, part.hour AS hour
      FROM live_files WHERE table_path LIKE '%/curated' OR table_path LIKE '%/processed'),
r AS (SELECT DISTINCT table_path, part.year AS year, part.month AS month, part.day AS day, part.hour AS hour
      FROM catalog_partitions WHERE table_path LIKE '%/curated' OR table_path LIKE '%/processed')
SELECT *, 'add' AS action FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT *, 'drop' AS action FROM (SELECT * FROM r EXCEPT SELECT * FROM l)"""

_BOTH = """
msgs AS (
  SELECT DISTINCT 'order' AS topic, topic_partition, msg_offset, msg_key, payload, broker_ts FROM order_msgs
  UNION ALL
  SELECT DISTINCT 'member' AS topic, topic_partition, msg_offset, msg_key, payload, broker_ts FROM member_msgs
)"""

DISTINCT_MESSAGES = "WITH " + _BOTH + "\nSELECT * FROM msgs"

PRODUCER_RETRIES = "WITH " + _BOTH + """
SELECT topic, msg_key, payload, count(*) AS copies, min(broker_ts) AS first_arrival, max(broker_ts) AS last_arrival
FROM msgs WHERE payload IS NOT NULL GROUP BY topic, msg_key, payload HAVING count(*) > 1"""

UNDECLARED_FIELDS = "WITH " + _BOTH + """,
objects AS (
  SELECT topic, topic_partition, msg_offset, payload::JSON AS j FROM msgs
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
fields AS (SELECT DISTINCT topic, topic_partition, msg_offset, unnest(json_keys(j)) AS field FROM objects)
SELECT topic, field, count(*) AS messages FROM fields
WHERE (topic = 'order' AND field NOT IN ('order_id', 'order_owner', 'order_value', 'timestamp'))
   OR (topic = 'member' AND field NOT IN ('order_owner', 'membership', 'timestamp'))
GROUP BY topic, field"""

RAW_ORDER_ROWS = _ALL + "\nSELECT * FROM raw_order"

RAW_MEMBER_ROWS = _ALL + "\nSELECT * FROM raw_member"

RAW_ORDER_ROWS_OF_DAY = _ALL + "\nSELECT * FROM raw_order WHERE year = '24' AND month = '03' AND day = '10'"

RAW_TABLE_ROW_COUNTS = _ALL + """
SELECT 'raw/order' AS table_name, count(*) AS row_count FROM raw_order
UNION ALL SELECT 'raw/member', count(*) FROM raw_member"""

STATE_BEFORE = "SELECT * FROM order_state"

UPSERT_REPLAYED = UPSERT_RESULT + "\nUNION ALL\nSELECT * FROM batch WHERE order_id IS NULL"

SERVED_ID_VALUE = "SELECT order_id, order_value FROM (" + UPSERT_RESULT + ")"

SERVED_VALUE_BY_TIER = """SELECT membership, count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS total_value,
  avg(order_value) AS avg_value FROM (""" + UPSERT_RESULT + ") GROUP BY membership"

SERVED_ROWS_PER_PARTITION = "SELECT year, month, day, hour, count(*) AS rows FROM (" + UPSERT_RESULT + ") GROUP BY ALL"

UPSERT_WITHOUT_NULL_KEYS = _ALL.replace(
    "batch AS (\n  SELECT * FROM curated\n", "batch AS (\n  SELECT * FROM curated WHERE order_id IS NOT NULL\n"
) + """
SELECT s.* FROM order_state s
WHERE s.order_id IS NULL OR s.order_id NOT IN (SELECT order_id FROM batch)
UNION ALL
SELECT * FROM batch"""

UPSERT_ONLY_IF_NEWER = _ALL + """,
wins AS (
  SELECT b.order_id FROM batch b JOIN order_state t ON b.order_id = t.order_id
  WHERE b."timestamp" IS NOT NULL AND (t."timestamp" IS NULL OR b."timestamp" > t."timestamp")
),
matched AS (SELECT b.order_id FROM batch b JOIN order_state t ON b.order_id = t.order_id)
SELECT t.* FROM order_state t WHERE t.order_id IS NULL OR t.order_id NOT IN (SELECT order_id FROM wins)
UNION ALL
SELECT b.* FROM batch b
WHERE b.order_id IS NULL OR b.order_id NOT IN (SELECT order_id FROM matched) OR b.order_id IN (SELECT order_id FROM wins)"""

EXPIRED_FILES = """
WITH actions AS (SELECT DISTINCT * FROM file_actions),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_path, file_path ORDER BY version DESC, action DESC) AS place
    FROM actions
),
adds AS (
    SELECT table_path, file_path, arg_max_null(size_bytes, version) AS size_bytes
    FROM actions WHERE action = 'add' GROUP BY ALL
),
newest AS (SELECT table_path, max(commit_ts) AS commit_ts FROM actions GROUP BY ALL)
SELECT r.table_path, r.file_path, r.commit_ts AS removed_at, coalesce(a.size_bytes, r.size_bytes) AS size_bytes
FROM ranked r JOIN newest n USING (table_path) LEFT JOIN adds a USING (table_path, file_path)
WHERE r.place = 1 AND r.action = 'remove' AND r.commit_ts <= n.commit_ts - INTERVAL 168 HOUR
"""
