"""Staging loads, cursors and bounded batches restated as plain SQL for DuckDB.

The raw tables are registered as views under their names. Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

STAGE_LOYALTY_RANKS_SQL = "SELECT DISTINCT id, name, bonus_percent, min_payment_threshold FROM loyalty_ranks"
STAGE_LOYALTY_USERS_SQL = "SELECT DISTINCT id, order_user_id FROM loyalty_users"
STAGE_OUTBOX_EVENTS_SQL = "SELECT DISTINCT id, event_ts, event_type, event_value FROM bonus_outbox"

_VALID_DOC = "json_valid(object_value) AND json_type(object_value) = 'OBJECT'"
_VALID_PAGE = "json_valid(response) AND json_type(response) = 'ARRAY'"


def _id_cursor(table: str) -> str:
    return (f"SELECT '{table}' AS workflow_key, CAST(coalesce(max(id), -1) AS BIGINT) AS last_loaded_id, "
            f"CAST(NULL AS TIMESTAMP) AS last_loaded_ts, CAST(NULL AS VARCHAR) AS last_loaded_key, "
            f"CAST(NULL AS BIGINT) AS last_loaded_offset FROM {table}")


def _ts_cursor(table: str) -> str:
    return (f"SELECT '{table}' AS workflow_key, CAST(NULL AS BIGINT) AS last_loaded_id, "
            f"coalesce(c.update_ts, TIMESTAMP '2022-01-01 00:00:00') AS last_loaded_ts, "
            f"c.object_id AS last_loaded_key, CAST(NULL AS BIGINT) AS last_loaded_offset "
            f"FROM (SELECT 1 AS one) LEFT JOIN (SELECT update_ts, object_id FROM {table} WHERE {_VALID_DOC} "
            f"ORDER BY update_ts DESC, object_id DESC LIMIT 1) c ON true")


def _offset_cursor(table: str) -> str:
    return (f"SELECT '{table}' AS workflow_key, CAST(NULL AS BIGINT) AS last_loaded_id, "
            f"CAST(NULL AS TIMESTAMP) AS last_loaded_ts, CAST(NULL AS VARCHAR) AS last_loaded_key, "
            f"CAST(coalesce(sum(json_array_length(response)) FILTER (WHERE {_VALID_PAGE}), 0) AS BIGINT) "
            f"AS last_loaded_offset FROM {table}")


CURSOR_STATE_SQL = " UNION ALL ".join(
    [_id_cursor(t) for t in ("loyalty_ranks", "loyalty_users", "bonus_outbox")]
    + [_ts_cursor(t) for t in ("order_docs", "restaurant_docs", "user_docs")]
    + [_offset_cursor(t) for t in ("delivery_pages", "courier_pages")])


def catch_up_batches_sql(n: int = 10000) -> str:
    """Batches of ``n`` distinct event ids in ascending order."""
    return f"""
SELECT CAST((rn - 1) // {int(n)} + 1 AS INTEGER) AS batch_no, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id
FROM (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM (SELECT DISTINCT id FROM bonus_outbox))
GROUP BY 1"""


def next_batch_by_id_sql(cursor: int, n: int) -> str:
    """The ``n`` distinct events with the smallest ids above ``cursor``."""
    return (f"SELECT * FROM (SELECT DISTINCT id, event_ts, event_type, event_value FROM bonus_outbox "
            f"WHERE id > {int(cursor)}) ORDER BY id LIMIT {int(n)}")


def next_batch_by_ts_sql(cursor_ts: str, cursor_key: str, n: int) -> str:
    """The first ``n`` distinct order-document rows after ``(cursor_ts, cursor_key)``."""
    t = f"TIMESTAMP '{cursor_ts}'"
    k = cursor_key.replace("'", "''")
    return (f"SELECT * FROM (SELECT DISTINCT object_id, update_ts, object_value FROM order_docs "
            f"WHERE update_ts > {t} OR (update_ts = {t} AND object_id > '{k}')) "
            f"ORDER BY update_ts, object_id, object_value LIMIT {int(n)}")


def limit_shredded_pages_sql(cursor_date: str, cursor_request: str, n: int) -> str:
    """Records of the next ``n`` whole array pages after ``(cursor_date, cursor_request)``."""
    t = f"TIMESTAMP '{cursor_date}'"
    r = cursor_request.replace("'", "''")
    return f"""
SELECT request_id, CAST(pos - 1 AS INTEGER) AS position, json_extract_string(rec, '$.delivery_id') AS delivery_id,
       json_extract_string(rec, '$.order_id') AS order_id, json_extract_string(rec, '$.courier_id') AS courier_id
FROM (SELECT request_id, unnest(json_extract(response, '$[*]')) AS rec,
             generate_subscripts(json_extract(response, '$[*]'), 1) AS pos
      FROM (SELECT * FROM delivery_pages
            WHERE {_VALID_PAGE} AND (request_date > {t} OR (request_date = {t} AND request_id > '{r}'))
            ORDER BY request_date, request_id LIMIT {int(n)}))"""


def page_by_offset_sql(offset: int, limit: int, direction: str = "asc") -> str:
    """One slice of the current delivery records in delivery-id order."""
    d = "DESC" if direction == "desc" else "ASC"
    return f"""
WITH elements AS (
  SELECT request_id, request_date, unnest(json_extract(response, '$[*]')) AS rec,
         generate_subscripts(json_extract(response, '$[*]'), 1) AS pos
  FROM delivery_pages WHERE {_VALID_PAGE}),
latest AS (
  SELECT * FROM (
    SELECT json_extract_string(rec, '$.delivery_id') AS delivery_id, json_extract_string(rec, '$.order_id') AS order_id,
           json_extract_string(rec, '$.courier_id') AS courier_id,
           json_extract_string(rec, '$.delivery_ts') AS delivery_ts, json_extract_string(rec, '$.rate') AS rate,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$.delivery_id')
                              ORDER BY request_date DESC, request_id DESC, pos DESC) AS rn
    FROM elements WHERE json_extract_string(rec, '$.delivery_id') IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delivery_id {d}) - 1 AS BIGINT) AS position, delivery_id, order_id,
         courier_id, delivery_ts, rate FROM latest)
WHERE position BETWEEN {int(offset)} AND {int(offset) + int(limit) - 1}"""


REJECTED_API_RESPONSES_SQL = """
SELECT source, request_id, request_date, reason FROM (
  SELECT 'deliveries' AS source, request_id, request_date,
         CASE WHEN NOT json_valid(response) THEN 'invalid_json'
              WHEN json_type(response) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM delivery_pages
  UNION ALL
  SELECT 'couriers', request_id, request_date,
         CASE WHEN NOT json_valid(response) THEN 'invalid_json'
              WHEN json_type(response) <> 'ARRAY' THEN 'not_array' END
  FROM courier_pages)
WHERE reason IS NOT NULL"""
