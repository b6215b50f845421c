"""Reference SQL (DuckDB dialect) for the jobs of :mod:`tidemark.plans.changes`.

The table after every hourly upsert is built in full, which only test tables allow.
"""

from __future__ import annotations

from tidemark.plans.reference_sql import _ALL, _MEMBER_DECODE, _ORDER_DECODE, _RAW, UPSERT_RESULT

_SNAPSHOTS = _ALL + """,
hourly AS (
  SELECT *, concat_ws('/', year, month, day, hour) AS batch FROM curated
  QUALIFY row_number() OVER (PARTITION BY order_id, year, month, day, hour ORDER BY "timestamp" DESC NULLS LAST,
    membership DESC NULLS LAST, order_value DESC NULLS LAST, order_owner DESC NULLS LAST) = 1
),
steps AS (
  SELECT batch, lead(batch) OVER (ORDER BY batch) AS following
  FROM (SELECT '' AS batch UNION SELECT batch FROM hourly)
),
rows_after AS (
  SELECT p.batch, p.following, s.* FROM steps p, order_state s
  WHERE NOT EXISTS (SELECT 1 FROM hourly h WHERE h.order_id = s.order_id AND h.batch <= p.batch)
  UNION ALL
  SELECT p.batch, p.following, h.* EXCLUDE (batch) FROM steps p, hourly h
  WHERE h.batch <= p.batch AND NOT EXISTS (
    SELECT 1 FROM hourly n WHERE n.order_id = h.order_id AND n.batch > h.batch AND n.batch <= p.batch)
),
gained AS (
  SELECT * EXCLUDE (following) FROM rows_after WHERE batch <> ''
  EXCEPT ALL SELECT * EXCLUDE (batch) FROM rows_after WHERE following IS NOT NULL
),
lost AS (
  SELECT * EXCLUDE (batch) FROM rows_after WHERE following IS NOT NULL
  EXCEPT ALL SELECT * EXCLUDE (following) FROM rows_after WHERE batch <> ''
)"""

#: For tables in which an order id stands once.
CHANGES_PER_HOURLY_UPSERT = _SNAPSHOTS + """
SELECT g.batch, CASE WHEN EXISTS (SELECT 1 FROM lost l WHERE l.following = g.batch AND l.order_id = g.order_id)
  THEN 'update_after' ELSE 'insert' END AS change_type, g.* EXCLUDE (batch) FROM gained g
UNION ALL
SELECT following, 'update_before', * EXCLUDE (following) FROM lost"""

WRITE_AMPLIFICATION = _SNAPSHOTS + """,
placed AS (
  SELECT *, concat_ws('/', year, month, day, hour) AS part, coalesce(abs(order_id::BIGINT) % 10, 0) AS digit
  FROM (SELECT * EXCLUDE (following) FROM rows_after)
),
touched AS (
  SELECT DISTINCT batch, concat_ws('/', year, month, day, hour) AS part, coalesce(abs(order_id::BIGINT) % 10, 0) AS digit
  FROM (SELECT * FROM gained UNION ALL SELECT * FROM lost)
),
counts AS (
  SELECT batch,
    (SELECT count(*) FROM gained g WHERE g.batch = p.batch) AS rows_changed,
    (SELECT count(*) FROM placed r SEMI JOIN touched t USING (batch, part) WHERE r.batch = p.batch) AS partition_rows,
    (SELECT count(*) FROM placed r SEMI JOIN touched t USING (batch, part, digit) WHERE r.batch = p.batch) AS file_rows
  FROM steps p WHERE batch <> ''
)
SELECT split_part(batch, '/', 1), split_part(batch, '/', 2), split_part(batch, '/', 3), split_part(batch, '/', 4),
  rows_changed, partition_rows, file_rows,
  partition_rows / nullif(rows_changed, 0), file_rows / nullif(rows_changed, 0)
FROM counts"""

STATE_WITHOUT_DELETED_ORDERS = f"""
WITH keyed AS (
  SELECT CASE WHEN json_valid(msg_key) AND json_type(msg_key::JSON, '$.order_id') IN ('UBIGINT', 'BIGINT')
    THEN TRY_CAST(json_extract_string(msg_key::JSON, '$.order_id') AS INTEGER) END AS named, *
  FROM order_msgs
),
deleted AS (
  SELECT named FROM (
    SELECT named, payload FROM keyed WHERE named IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY named ORDER BY broker_ts DESC, msg_offset DESC, topic_partition DESC) = 1
  ) WHERE payload IS NULL
)
SELECT * FROM ({UPSERT_RESULT}) WHERE order_id IS NULL OR order_id NOT IN (SELECT named FROM deleted)"""

MESSAGE_OUTCOMES = _ALL + """,
placed AS (
  SELECT d.*, p.j, strftime(arrival_ts, '%y') AS year, strftime(arrival_ts, '%m') AS month,
    strftime(arrival_ts, '%d') AS day, strftime(arrival_ts, '%H') AS hour
  FROM decoded d JOIN parsed p USING (topic_partition, msg_offset)
),
pairs AS (
  SELECT o.*, m.membership FROM placed o JOIN raw_member m
    ON o.order_owner = m.order_owner
   AND o."timestamp" >= m."timestamp" AND o."timestamp" <= m."timestamp" + INTERVAL 1 HOUR
)
SELECT topic_partition, msg_offset, order_id, CASE
  WHEN j IS NULL THEN 'undecodable'
  WHEN order_owner IS NULL OR "timestamp" IS NULL THEN 'incomplete'
  WHEN (topic_partition, msg_offset) NOT IN (SELECT (topic_partition, msg_offset) FROM pairs) THEN 'unmatched'
  WHEN (topic_partition, msg_offset) IN (
    SELECT (p.topic_partition, p.msg_offset) FROM pairs p JOIN batch b
      ON (p.order_id, p.order_owner, p.order_value, p."timestamp", p.membership, p.year, p.month, p.day, p.hour)
      IS NOT DISTINCT FROM
         (b.order_id, b.order_owner, b.order_value, b."timestamp", b.membership, b.year, b.month, b.day, b.hour)
  ) THEN 'current'
  ELSE 'superseded' END AS outcome
FROM placed"""


def _with_repairs(decode: str) -> str:
    """The decoding with numbers sent as text, times in seconds and ISO times read as meant."""
    for name in ("order_id", "order_value"):
        decode = decode.replace(
            f"json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT')",
            f"regexp_full_match(json_extract_string(j, '$.{name}'), '-?[0-9]+')",
        )
    sent = "CAST(json_extract_string(j, '$.timestamp') AS BIGINT)"
    return decode.replace(
        f"THEN make_timestamp({sent} * 1000) END",
        f"""THEN make_timestamp({sent} * CASE WHEN {sent} >= 946684800 AND {sent} < 4102444800
              THEN 1000000 ELSE 1000 END)
         WHEN regexp_full_match(json_extract_string(j, '$.timestamp'),
              '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?(Z|[+-]\\d\\d:\\d\\d)')
         THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END""",
    )


_REPAIRED = "WITH " + _with_repairs(_ORDER_DECODE) + "," + _with_repairs(_MEMBER_DECODE) + "," + _RAW

CURATED_CORRECTIONS = f"""
WITH held AS ({_ALL} SELECT * FROM curated), meant AS ({_REPAIRED} SELECT * FROM curated)
SELECT 'add' AS action, * FROM (SELECT * FROM meant EXCEPT ALL SELECT * FROM held)
UNION ALL
SELECT 'remove', * FROM (SELECT * FROM held EXCEPT ALL SELECT * FROM meant)"""
