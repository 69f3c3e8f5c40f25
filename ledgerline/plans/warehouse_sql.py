"""The warehouse restated as plain SQL over the raw tables, for DuckDB.

These statements compute the dimensions, fact and marts from the raw tables
registered as views under their names (``order_docs``, ``bonus_outbox``, ...)
with DuckDB's JSON functions, independently of the Spark code. The test suite
runs both and compares results. Surrogate ids are left out: their values are
a property of the Spark side only.
"""

from __future__ import annotations

import re


def _id(key: str) -> str:
    return f"('0x' || substr(md5({key}), 1, 15))::BIGINT"


_PRODUCT_KEY = "product_id || '/' || restaurant_key"


_WHOLE_SECONDS = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_WITH_FRACTION = _WHOLE_SECONDS + r"(\.[0-9]{1,9})?"


def _money(j: str, p: str) -> str:
    return (f"CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND regexp_full_match(json_extract_string({j}, '{p}'), '-?[0-9]+(\\.[0-9]{{1,2}}0*)?') "
            f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS DECIMAL(14,2)) END")


def _integer(j: str, p: str) -> str:
    return (f"CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS INTEGER) "
            f"WHEN json_type({j}, '{p}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({j}, '{p}'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS INTEGER) END")


def _timestamp(j: str, p: str, pattern: str) -> str:
    return (f"CASE WHEN json_type({j}, '{p}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({j}, '{p}'), '{pattern}') "
            f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS TIMESTAMP) END")


def _latest(table: str) -> str:
    return f"""(
  SELECT object_id, update_ts, object_value FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, object_value DESC) AS rn
    FROM {table}
    WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT')
  WHERE rn = 1)"""


WAREHOUSE_CTES = f"""
WITH
user_latest AS {_latest('user_docs')},
restaurant_latest AS {_latest('restaurant_docs')},
order_latest AS {_latest('order_docs')},
dim_users AS (
  SELECT user_id, user_name, user_login FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, object_id DESC) AS rn FROM (
      SELECT object_id, update_ts, json_extract_string(object_value, '$._id') AS user_id,
             json_extract_string(object_value, '$.name') AS user_name,
             json_extract_string(object_value, '$.login') AS user_login
      FROM user_latest)
    WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_login IS NOT NULL)
  WHERE rn = 1),
dim_restaurants AS (
  SELECT restaurant_id, restaurant_name, active_from, active_to FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY update_ts DESC, object_id DESC) AS rn FROM (
      SELECT object_id, update_ts, json_extract_string(object_value, '$._id') AS restaurant_id,
             json_extract_string(object_value, '$.name') AS restaurant_name,
             {_timestamp('object_value', '$.update_ts', _WHOLE_SECONDS)} AS active_from,
             TIMESTAMP '2099-12-31 00:00:00' AS active_to
      FROM restaurant_latest)
    WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL AND active_from IS NOT NULL)
  WHERE rn = 1),
order_fields AS (
  SELECT object_id, update_ts, json_extract_string(object_value, '$._id') AS order_key,
         json_extract_string(object_value, '$.final_status') AS order_status,
         json_extract_string(object_value, '$.user.id') AS user_key,
         json_extract_string(object_value, '$.restaurant.id') AS restaurant_key,
         {_timestamp('object_value', '$.date', _WHOLE_SECONDS)} AS order_ts
  FROM order_latest),
dim_timestamps AS (
  SELECT DISTINCT order_ts AS ts FROM order_fields
  WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL),
dim_orders AS (
  SELECT order_key, order_status, user_key, restaurant_key, order_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_id DESC) AS rn
    FROM order_fields WHERE order_key IS NOT NULL)
  WHERE rn = 1
    AND user_key IN (SELECT user_id FROM dim_users)
    AND restaurant_key IN (SELECT restaurant_id FROM dim_restaurants)
    AND order_ts IN (SELECT ts FROM dim_timestamps)),
menu_elements AS (
  SELECT restaurant_key, update_ts, object_value,
         unnest(json_extract(object_value, '$.menu[*]')) AS element,
         generate_subscripts(json_extract(object_value, '$.menu[*]'), 1) AS pos
  FROM (SELECT update_ts, object_value, json_extract_string(object_value, '$._id') AS restaurant_key
        FROM restaurant_docs
        WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT')
  WHERE restaurant_key IN (SELECT restaurant_id FROM dim_restaurants)
    AND json_type(object_value, '$.menu') = 'ARRAY'),
menu_picked AS (
  SELECT * FROM (
    SELECT restaurant_key, update_ts, json_extract_string(element, '$._id') AS product_id,
           json_extract_string(element, '$.name') AS product_name,
           {_money('element', '$.price')} AS product_price,
           row_number() OVER (PARTITION BY restaurant_key, json_extract_string(element, '$._id')
                              ORDER BY update_ts DESC, object_value DESC, pos DESC) AS rn
    FROM menu_elements WHERE json_extract_string(element, '$._id') IS NOT NULL)
  WHERE rn = 1),
dim_products AS (
  SELECT product_id, restaurant_key, product_name, product_price, update_ts AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM menu_picked WHERE product_name IS NOT NULL AND product_price IS NOT NULL),
delivery_elements AS (
  SELECT request_id, request_date, unnest(json_extract(response, '$[*]')) AS rec,
         generate_subscripts(json_extract(response, '$[*]'), 1) AS pos
  FROM delivery_pages WHERE json_valid(response) AND json_type(response) = 'ARRAY'),
delivery_latest AS (
  SELECT * FROM (
    SELECT json_extract_string(rec, '$.delivery_id') AS delivery_id,
           json_extract_string(rec, '$.order_id') AS order_id,
           json_extract_string(rec, '$.courier_id') AS courier_id,
           json_extract_string(rec, '$.address') AS address,
           {_timestamp('rec', '$.delivery_ts', _WITH_FRACTION)} AS delivery_ts,
           {_integer('rec', '$.rate')} AS rate,
           {_money('rec', '$.sum')} AS sum,
           {_money('rec', '$.tip_sum')} AS tip_sum,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$.delivery_id')
                              ORDER BY request_date DESC, request_id DESC, pos DESC) AS rn
    FROM delivery_elements WHERE json_extract_string(rec, '$.delivery_id') IS NOT NULL)
  WHERE rn = 1),
dim_deliveries AS (
  SELECT delivery_id, delivery_ts, rate, sum, tip_sum, address FROM delivery_latest
  WHERE delivery_ts IS NOT NULL AND rate BETWEEN 1 AND 5 AND sum >= 0 AND tip_sum >= 0
    AND address IS NOT NULL),
courier_elements AS (
  SELECT request_id, request_date, unnest(json_extract(response, '$[*]')) AS rec,
         generate_subscripts(json_extract(response, '$[*]'), 1) AS pos
  FROM courier_pages WHERE json_valid(response) AND json_type(response) = 'ARRAY'),
dim_couriers AS (
  SELECT courier_id, courier_name FROM (
    SELECT json_extract_string(rec, '$._id') AS courier_id,
           json_extract_string(rec, '$.name') AS courier_name,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$._id')
                              ORDER BY request_date DESC, request_id DESC, pos DESC) AS rn
    FROM courier_elements WHERE json_extract_string(rec, '$._id') IS NOT NULL)
  WHERE rn = 1 AND courier_name IS NOT NULL),
payment_elements AS (
  SELECT id AS event_id, json_extract_string(event_value, '$.order_id') AS order_id,
         unnest(json_extract(event_value, '$.product_payments[*]')) AS el,
         generate_subscripts(json_extract(event_value, '$.product_payments[*]'), 1) AS pos
  FROM (SELECT DISTINCT * FROM bonus_outbox)
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
    AND json_type(event_value) = 'OBJECT'
    AND json_type(event_value, '$.product_payments') = 'ARRAY'),
winning_lines AS (
  SELECT * FROM (
    SELECT event_id, order_id, json_extract_string(el, '$.product_id') AS product_id,
           {_integer('el', '$.quantity')} AS count,
           {_money('el', '$.price')} AS price,
           {_money('el', '$.product_cost')} AS total_sum,
           {_money('el', '$.bonus_payment')} AS bonus_payment,
           {_money('el', '$.bonus_grant')} AS bonus_grant,
           row_number() OVER (PARTITION BY order_id, json_extract_string(el, '$.product_id')
                              ORDER BY event_id DESC, pos DESC) AS rn
    FROM payment_elements
    WHERE order_id IS NOT NULL AND json_extract_string(el, '$.product_id') IS NOT NULL)
  WHERE rn = 1),
qualifying AS (
  SELECT d.delivery_id, d.order_id, d.courier_id, dd.delivery_ts
  FROM delivery_latest d JOIN dim_deliveries dd USING (delivery_id)
  WHERE d.order_id IS NOT NULL AND d.courier_id IN (SELECT courier_id FROM dim_couriers)),
bridge AS (
  SELECT order_id AS order_key, delivery_id, courier_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC, delivery_id DESC) AS rn
    FROM qualifying WHERE order_id IN (SELECT order_key FROM dim_orders))
  WHERE rn = 1),
fact AS (
  SELECT w.order_id AS order_key, w.product_id, p.restaurant_key AS product_restaurant_key,
         w.count, w.price, w.total_sum, w.bonus_payment, w.bonus_grant, b.delivery_id, b.courier_id
  FROM winning_lines w
  JOIN dim_products p ON p.product_id = w.product_id
  JOIN bridge b ON b.order_key = w.order_id
  WHERE w.order_id IN (SELECT order_key FROM dim_orders)
    AND w.count >= 0 AND w.price >= 0 AND w.total_sum >= 0 AND w.bonus_payment >= 0 AND w.bonus_grant >= 0),
order_totals AS (
  SELECT f.order_key, o.restaurant_key, o.order_ts, f.delivery_id, f.courier_id,
         count(*) AS lines, sum(f.total_sum) AS total, sum(f.bonus_payment) AS bonus_payment,
         sum(f.bonus_grant) AS bonus_grant
  FROM fact f JOIN dim_orders o USING (order_key)
  GROUP BY ALL),
courier_orders AS (
  SELECT t.*, d.rate, d.tip_sum, CAST(year(t.order_ts) AS INTEGER) AS settlement_year,
         CAST(month(t.order_ts) AS INTEGER) AS settlement_month
  FROM order_totals t JOIN dim_deliveries d USING (delivery_id))
"""


def _tier(rate_sum: str, rate_count: str) -> str:
    return (f"CASE WHEN {rate_sum} * 10 >= 49 * {rate_count} THEN 4 "
            f"WHEN {rate_sum} * 10 >= 45 * {rate_count} THEN 3 "
            f"WHEN {rate_sum} >= 4 * {rate_count} THEN 2 ELSE 1 END")


_SHARE = "CASE tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.08 ELSE 0.10 END"
_FLOOR = "CASE tier WHEN 1 THEN 100 WHEN 2 THEN 150 WHEN 3 THEN 175 ELSE 200 END"

DIM_USERS_SQL = WAREHOUSE_CTES + f"SELECT {_id('user_id')} AS id, user_id, user_name, user_login FROM dim_users"
DIM_RESTAURANTS_SQL = WAREHOUSE_CTES + (
    f"SELECT {_id('restaurant_id')} AS id, restaurant_id, restaurant_name, active_from, active_to "
    "FROM dim_restaurants")
DIM_TIMESTAMPS_SQL = WAREHOUSE_CTES + f"""
SELECT {_id("strftime(ts, '%Y-%m-%d %H:%M:%S')")} AS id, ts, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
       CAST(day(ts) AS SMALLINT) AS day, strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM dim_timestamps"""
DIM_PRODUCTS_SQL = WAREHOUSE_CTES + (
    f"SELECT {_id(_PRODUCT_KEY)} AS id, product_id, restaurant_key, product_name, "
    "product_price, active_from, active_to FROM dim_products")
DIM_ORDERS_SQL = WAREHOUSE_CTES + (
    f"SELECT {_id('order_key')} AS id, order_key, order_status, user_key, restaurant_key, order_ts FROM dim_orders")
DIM_DELIVERIES_SQL = WAREHOUSE_CTES + (
    f"SELECT {_id('delivery_id')} AS id, delivery_id, delivery_ts, rate, sum, tip_sum, address FROM dim_deliveries")
DIM_COURIERS_SQL = WAREHOUSE_CTES + f"SELECT {_id('courier_id')} AS id, courier_id, courier_name FROM dim_couriers"
ORDER_DELIVERY_BRIDGE_SQL = WAREHOUSE_CTES + "SELECT order_key, delivery_id, courier_id FROM bridge"
FACT_PRODUCT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"

def _courier_ledger_sql(keep_tier: bool) -> str:
    tier_col = ", t.tier" if keep_tier else ""
    return WAREHOUSE_CTES + f"""
, monthly AS (
  SELECT courier_id, settlement_year, settlement_month, count(*) AS orders_count, sum(total) AS total,
         sum(CAST(rate AS BIGINT) * lines) AS rate_sum, sum(lines) AS rate_count,
         sum(tip_sum * lines) AS tips
  FROM courier_orders GROUP BY ALL),
tiered AS (SELECT *, {_tier('rate_sum', 'rate_count')} AS tier FROM monthly)
SELECT {_id('t.courier_id')} AS courier_id, t.courier_id AS courier_key, c.courier_name, t.settlement_year,
       t.settlement_month,
       CAST(t.orders_count AS INTEGER) AS orders_count,
       CAST(t.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(t.rate_sum AS DOUBLE) / t.rate_count AS rate_avg,
       CAST(0.25 * t.total AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(greatest({_SHARE} * t.total, {_FLOOR}) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(t.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(greatest({_SHARE} * t.total, {_FLOOR}) + 0.95 * t.tips AS DECIMAL(14,2)) AS courier_reward_sum
       {tier_col}
FROM tiered t JOIN dim_couriers c USING (courier_id)"""


COURIER_LEDGER_SQL = _courier_ledger_sql(False)

COURIER_TIER_DISTRIBUTION_SQL = f"""
SELECT settlement_year, settlement_month, CAST(tier AS INTEGER) AS tier, count(*) AS couriers,
       CAST(sum(orders_total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(courier_order_sum) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(sum(courier_reward_sum) AS DECIMAL(14,2)) AS courier_reward_sum
FROM ({_courier_ledger_sql(True)}) GROUP BY ALL"""


def courier_payout_statement_sql(year: int, month: int) -> str:
    """Ledger rows of one settlement month."""
    return (f"SELECT * FROM ({COURIER_LEDGER_SQL}) "
            f"WHERE settlement_year = {int(year)} AND settlement_month = {int(month)}")


COURIER_LEDGER_PER_ORDER_SQL = WAREHOUSE_CTES + f"""
, monthly AS (
  SELECT courier_id, settlement_year, settlement_month, count(*) AS orders_count, sum(total) AS total,
         sum(CAST(rate AS BIGINT)) AS rate_sum, count(*) AS rate_count, sum(tip_sum) AS tips
  FROM courier_orders GROUP BY ALL),
tiered AS (SELECT *, {_tier('rate_sum', 'rate_count')} AS tier FROM monthly),
pay AS (
  SELECT o.courier_id, o.settlement_year, o.settlement_month,
         sum(greatest({_SHARE} * o.total, {_FLOOR})) AS order_sum
  FROM courier_orders o JOIN tiered t USING (courier_id, settlement_year, settlement_month)
  GROUP BY ALL)
SELECT {_id('t.courier_id')} AS courier_id, t.courier_id AS courier_key, c.courier_name, t.settlement_year,
       t.settlement_month,
       CAST(t.orders_count AS INTEGER) AS orders_count,
       CAST(t.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(t.rate_sum AS DOUBLE) / t.rate_count AS rate_avg,
       CAST(0.25 * t.total AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(p.order_sum AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(t.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(p.order_sum + 0.95 * t.tips AS DECIMAL(14,2)) AS courier_reward_sum
FROM tiered t JOIN pay p USING (courier_id, settlement_year, settlement_month)
JOIN dim_couriers c USING (courier_id)"""


def settlement_report_sql(as_of: str) -> str:
    """Daily restaurant settlement for the trailing calendar month up to ``as_of``."""
    return WAREHOUSE_CTES + f"""
, daily AS (
  SELECT restaurant_key, CAST(order_ts AS DATE) AS settlement_date, count(*) AS orders_count,
         sum(total) AS total, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
  FROM order_totals
  WHERE CAST(order_ts AS DATE) BETWEEN CAST(DATE '{as_of}' - INTERVAL 1 MONTH AS DATE) AND DATE '{as_of}'
  GROUP BY ALL)
SELECT CAST({_id('d.restaurant_key')} AS VARCHAR) AS restaurant_id, d.restaurant_key, r.restaurant_name,
       d.settlement_date,
       CAST(d.orders_count AS INTEGER) AS orders_count,
       CAST(d.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(d.paid AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(d.granted AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(0.25 * d.total AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(d.total - d.paid - 0.25 * d.total AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM daily d JOIN dim_restaurants r ON r.restaurant_id = d.restaurant_key"""


RESTAURANT_MONTHLY_SETTLEMENT_SQL = WAREHOUSE_CTES + """
, monthly AS (
  SELECT restaurant_key, CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month, count(*) AS orders_count,
         sum(total) AS total, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted
  FROM order_totals GROUP BY ALL)
SELECT m.restaurant_key, r.restaurant_name, m.settlement_year, m.settlement_month,
       CAST(m.orders_count AS INTEGER) AS orders_count,
       CAST(m.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(m.paid AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(m.granted AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(0.25 * m.total AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(m.total - m.paid - 0.25 * m.total AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM monthly m JOIN dim_restaurants r ON r.restaurant_id = m.restaurant_key"""

COURIER_DELIVERY_SCORECARD_SQL = WAREHOUSE_CTES + """
SELECT b.courier_id AS courier_key, c.courier_name, CAST(year(o.order_ts) AS INTEGER) AS year,
       CAST(month(o.order_ts) AS INTEGER) AS month, count(*) AS deliveries, avg(d.rate) AS rate_avg,
       count(*) FILTER (WHERE d.rate IN (1, 2)) AS low_rated, CAST(sum(d.tip_sum) AS DECIMAL(14,2)) AS tips_sum,
       count(*) FILTER (WHERE CAST(d.delivery_ts AS DATE) > CAST(o.order_ts AS DATE)) AS next_day
FROM bridge b JOIN dim_orders o USING (order_key) JOIN dim_deliveries d USING (delivery_id)
JOIN dim_couriers c USING (courier_id)
GROUP BY ALL"""

CROSS_MIDNIGHT_DELIVERIES_SQL = WAREHOUSE_CTES + """
SELECT b.order_key, b.courier_id, o.order_ts, d.delivery_ts,
       (year(d.delivery_ts) <> year(o.order_ts) OR month(d.delivery_ts) <> month(o.order_ts)) AS month_changed
FROM bridge b JOIN dim_orders o USING (order_key) JOIN dim_deliveries d USING (delivery_id)
WHERE CAST(d.delivery_ts AS DATE) > CAST(o.order_ts AS DATE)"""

PRODUCT_SALES_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT f.product_id, f.product_restaurant_key, CAST(year(o.order_ts) AS INTEGER) AS year,
       CAST(month(o.order_ts) AS INTEGER) AS month, p.product_name, CAST(sum(f.count) AS BIGINT) AS quantity,
       CAST(sum(f.total_sum) AS DECIMAL(14,2)) AS total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(14,2)) AS bonus_payment,
       CAST(sum(f.bonus_grant) AS DECIMAL(14,2)) AS bonus_grant, count(DISTINCT f.order_key) AS orders
FROM fact f JOIN dim_orders o USING (order_key)
JOIN dim_products p ON p.product_id = f.product_id AND p.restaurant_key = f.product_restaurant_key
GROUP BY ALL"""


def top_products_per_restaurant_sql(k: int = 5) -> str:
    """Each restaurant's ``k`` best-selling products by revenue."""
    return WAREHOUSE_CTES + f"""
SELECT restaurant_key, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(14,2)) AS revenue,
       CAST(quantity AS BIGINT) AS quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_key ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT product_restaurant_key AS restaurant_key, product_id, sum(total_sum) AS revenue,
               sum(count) AS quantity
        FROM fact GROUP BY product_restaurant_key, product_id))
WHERE rank <= {k}"""


RECONCILE_MARTS_SQL = f"""
WITH ledger AS ({COURIER_LEDGER_SQL}),
settlement AS ({RESTAURANT_MONTHLY_SETTLEMENT_SQL}),
{WAREHOUSE_CTES.strip()[len('WITH'):]},
fact_m AS (SELECT CAST(year(o.order_ts) AS INTEGER) AS settlement_year, CAST(month(o.order_ts) AS INTEGER) AS settlement_month,
                  sum(f.total_sum) AS fact_total FROM fact f JOIN dim_orders o USING (order_key) GROUP BY ALL),
ledger_m AS (SELECT settlement_year, settlement_month, sum(orders_total_sum) AS ledger_total FROM ledger GROUP BY ALL),
settle_m AS (SELECT settlement_year, settlement_month, sum(orders_total_sum) AS settlement_total FROM settlement GROUP BY ALL),
months AS (SELECT settlement_year, settlement_month FROM fact_m UNION SELECT settlement_year, settlement_month FROM ledger_m
           UNION SELECT settlement_year, settlement_month FROM settle_m)
SELECT m.settlement_year, m.settlement_month,
       CAST(coalesce(f.fact_total, 0) AS DECIMAL(14,2)) AS fact_total,
       CAST(coalesce(l.ledger_total, 0) AS DECIMAL(14,2)) AS ledger_total,
       CAST(coalesce(s.settlement_total, 0) AS DECIMAL(14,2)) AS settlement_total,
       CAST(coalesce(l.ledger_total, 0) - coalesce(f.fact_total, 0) AS DECIMAL(14,2)) AS ledger_diff,
       CAST(coalesce(s.settlement_total, 0) - coalesce(f.fact_total, 0) AS DECIMAL(14,2)) AS settlement_diff
FROM months m LEFT JOIN fact_m f USING (settlement_year, settlement_month)
LEFT JOIN ledger_m l USING (settlement_year, settlement_month)
LEFT JOIN settle_m s USING (settlement_year, settlement_month)"""

SHARED_PRODUCT_IDS_SQL = WAREHOUSE_CTES + """
, shared AS (SELECT product_id, count(DISTINCT restaurant_key) AS restaurants FROM dim_products
             GROUP BY ALL HAVING count(DISTINCT restaurant_key) >= 2)
SELECT s.product_id, s.restaurants, count(f.order_key) AS fact_rows, count(DISTINCT f.order_key) AS orders
FROM shared s LEFT JOIN fact f USING (product_id) GROUP BY ALL"""

ORDERS_WITH_MULTIPLE_DELIVERIES_SQL = WAREHOUSE_CTES + """
SELECT m.order_id, m.deliveries, b.delivery_id AS chosen_delivery_id, b.courier_id AS chosen_courier_id
FROM (SELECT order_id, count(DISTINCT delivery_id) AS deliveries FROM delivery_latest
      WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2) m
LEFT JOIN bridge b ON b.order_key = m.order_id"""

ORDERS_WITHOUT_DELIVERY_SQL = WAREHOUSE_CTES + """
SELECT o.order_key, o.order_status, o.restaurant_key, o.order_ts, CAST(coalesce(p.paid, 0) AS DECIMAL(14,2)) AS paid_total
FROM dim_orders o
LEFT JOIN (SELECT order_id, sum(total_sum) AS paid FROM winning_lines
      WHERE count >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
        AND product_id IN (SELECT product_id FROM dim_products)
      GROUP BY ALL) p ON p.order_id = o.order_key
WHERE o.order_key NOT IN (SELECT order_key FROM bridge)
  AND o.order_key IN (SELECT json_extract_string(event_value, '$.order_id') FROM bonus_outbox
                      WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
                        AND json_type(event_value) = 'OBJECT')"""

CANCELLED_ORDERS_PAID_SQL = WAREHOUSE_CTES + """
SELECT f.order_key, o.order_status, f.courier_id, CAST(sum(f.total_sum) AS DECIMAL(14,2)) AS order_total
FROM fact f JOIN dim_orders o USING (order_key) WHERE o.order_status IS DISTINCT FROM 'CLOSED' GROUP BY ALL"""


def top_settlement_rows_sql(as_of: str, n: int = 10000) -> str:
    """The first ``n`` rows of the settlement report in restaurant, then date order."""
    return f"SELECT * FROM ({settlement_report_sql(as_of)}) ORDER BY restaurant_key, settlement_date LIMIT {n}"


def _history(table: str, collection: str) -> str:
    return f"""
SELECT '{collection}' AS collection, object_id, count(*) AS versions, min(first_ts) AS first_update_ts,
       max(last_ts) AS last_update_ts, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN ok THEN 0 ELSE n END) AS BIGINT) AS bad_rows
FROM (SELECT object_id, update_ts, object_value, count(*) AS n, min(update_ts) AS first_ts,
             max(update_ts) AS last_ts,
             bool_and(json_valid(object_value) AND json_type(object_value) = 'OBJECT') AS ok
      FROM {table} GROUP BY ALL)
GROUP BY ALL"""


DOCUMENT_VERSION_HISTORY_SQL = " UNION ALL ".join(
    f"({_history(t, c)})" for t, c in (("order_docs", "orders"), ("restaurant_docs", "restaurants"),
                                      ("user_docs", "users")))


SURROGATE_KEYS_SQL = WAREHOUSE_CTES + f"""
SELECT entity, natural_key, {_id('natural_key')} AS id FROM (
  SELECT 'dim_users' AS entity, user_id AS natural_key FROM dim_users
  UNION ALL SELECT 'dim_restaurants', restaurant_id FROM dim_restaurants
  UNION ALL SELECT 'dim_timestamps', strftime(ts, '%Y-%m-%d %H:%M:%S') FROM dim_timestamps
  UNION ALL SELECT 'dim_products', product_id || '/' || restaurant_key FROM dim_products
  UNION ALL SELECT 'dim_orders', order_key FROM dim_orders
  UNION ALL SELECT 'dim_deliveries', delivery_id FROM dim_deliveries
  UNION ALL SELECT 'dim_couriers', courier_id FROM dim_couriers)"""


def _arrived_before(sql: str, cutoff: str) -> str:
    """``sql`` over the input as it stood at ``cutoff``: rows that arrived earlier."""
    t = f"TIMESTAMP '{cutoff}'"
    for table, col in (("user_docs", "update_ts"), ("order_docs", "update_ts"), ("restaurant_docs", "update_ts"),
                       ("delivery_pages", "request_date"), ("courier_pages", "request_date")):
        sql = re.sub(rf"FROM {table}\b", f"FROM (SELECT * FROM <{table}> WHERE {col} < {t}) AS {table}", sql)
        sql = sql.replace(f"<{table}>", table)
    return sql.replace("FROM (SELECT DISTINCT * FROM bonus_outbox)",
                       f"FROM (SELECT DISTINCT * FROM bonus_outbox WHERE event_ts < {t})")


def late_arriving_sales_sql(cutoff: str) -> str:
    """Complete winning lines that cannot enter the fact by ``cutoff``, with their missing parents."""
    return _arrived_before(WAREHOUSE_CTES, cutoff) + """
, lines AS (
  SELECT * FROM winning_lines
  WHERE count >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0),
courier_known AS (
  SELECT order_id, bool_or(courier_id IN (SELECT courier_id FROM dim_couriers)) AS known
  FROM delivery_latest WHERE order_id IS NOT NULL GROUP BY order_id),
flags AS (
  SELECT l.event_id, l.order_id AS order_key, l.product_id,
         list_filter([
           CASE WHEN l.order_id NOT IN (SELECT order_key FROM dim_orders) THEN 'order' END,
           CASE WHEN l.product_id NOT IN (SELECT product_id FROM dim_products) THEN 'product' END,
           CASE WHEN l.order_id NOT IN (SELECT order_id FROM qualifying) THEN 'delivery' END,
           CASE WHEN NOT coalesce(k.known, true) THEN 'courier' END], lambda x: x IS NOT NULL) AS missing
  FROM lines l LEFT JOIN courier_known k USING (order_id))
SELECT event_id, order_key, product_id, missing FROM flags WHERE len(missing) > 0"""


PAID_PRICE_AUDIT_SQL = WAREHOUSE_CTES + f"""
, versions AS (
  SELECT restaurant_key, version_ts, object_value FROM (
    SELECT json_extract_string(object_value, '$._id') AS restaurant_key, update_ts AS version_ts, object_value,
           row_number() OVER (PARTITION BY json_extract_string(object_value, '$._id'), update_ts ORDER BY object_value DESC) AS rn
    FROM restaurant_docs
    WHERE json_valid(object_value) AND json_type(object_value) = 'OBJECT' AND json_type(object_value, '$.menu') = 'ARRAY'
      AND json_extract_string(object_value, '$._id') IS NOT NULL)
  WHERE rn = 1),
menu_prices AS (
  SELECT restaurant_key, version_ts, product_id, price FROM (
    SELECT restaurant_key, version_ts, json_extract_string(element, '$._id') AS product_id, {_money('element', '$.price')} AS price,
           row_number() OVER (PARTITION BY restaurant_key, version_ts, json_extract_string(element, '$._id') ORDER BY pos DESC) AS rn
    FROM (SELECT restaurant_key, version_ts, unnest(json_extract(object_value, '$.menu[*]')) AS element,
                 generate_subscripts(json_extract(object_value, '$.menu[*]'), 1) AS pos FROM versions))
  WHERE rn = 1),
sold AS (
  SELECT f.order_key, f.product_id, o.restaurant_key, o.order_ts, f.count, f.price AS paid_price,
         (SELECT max(version_ts) FROM versions v WHERE v.restaurant_key = o.restaurant_key AND v.version_ts <= o.order_ts) AS version_ts
  FROM fact f JOIN dim_orders o ON o.order_key = f.order_key AND o.restaurant_key = f.product_restaurant_key)
SELECT order_key, product_id, restaurant_key, order_ts, count, paid_price, m.price AS menu_price,
       CAST(count * (paid_price - m.price) AS DECIMAL(14,2)) AS overcharge
FROM sold LEFT JOIN menu_prices m USING (restaurant_key, version_ts, product_id)
WHERE m.price IS DISTINCT FROM paid_price"""


def courier_payout_corrections_sql(as_of: str) -> str:
    """What a month's couriers are owed by all rows against what the rows before ``as_of`` gave."""
    year, month = map(int, as_of.split("-")[:2])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    early = _arrived_before(COURIER_LEDGER_SQL, f"{as_of} 00:00:00")
    settled = f"WHERE settlement_year = {year} AND settlement_month = {month}"
    return f"""
SELECT courier_key, c.courier_name, {year} AS settlement_year, {month} AS settlement_month,
       coalesce(p.courier_reward_sum, 0) AS paid_sum, coalesce(d.courier_reward_sum, 0) AS due_sum,
       coalesce(d.courier_reward_sum, 0) - coalesce(p.courier_reward_sum, 0) AS correction
FROM (SELECT * FROM ({early}) {settled}) p
FULL JOIN (SELECT * FROM ({COURIER_LEDGER_SQL}) {settled}) d USING (courier_key)
LEFT JOIN ({DIM_COURIERS_SQL}) c ON c.courier_id = courier_key"""


LOYALTY_BALANCE_RECONCILIATION_SQL = f"""
WITH events AS (
  SELECT DISTINCT id, event_ts, event_type, event_value FROM bonus_outbox
  WHERE event_type IN ('bonus_transaction', 'user_balance') AND json_valid(event_value)
    AND json_type(event_value) = 'OBJECT' AND json_type(event_value, '$.user_id') = 'VARCHAR'),
items AS (
  SELECT id, product_id, granted, paid FROM (
    SELECT id, json_extract_string(el, '$.product_id') AS product_id, {_money('el', '$.bonus_grant')} AS granted,
           {_money('el', '$.bonus_payment')} AS paid,
           row_number() OVER (PARTITION BY id, coalesce(json_extract_string(el, '$.product_id'), '#' || pos) ORDER BY pos DESC) AS rn
    FROM (SELECT id, unnest(json_extract(event_value, '$.product_payments[*]')) AS el,
                 generate_subscripts(json_extract(event_value, '$.product_payments[*]'), 1) AS pos
          FROM events WHERE event_type = 'bonus_transaction' AND json_type(event_value, '$.product_payments') = 'ARRAY'))
  WHERE rn = 1),
sums AS (SELECT id, sum(coalesce(granted, 0)) AS granted, sum(coalesce(paid, 0)) AS paid FROM items GROUP BY id),
flow AS (
  SELECT json_extract_string(event_value, '$.user_id') AS user_id, e.id, event_ts, date_trunc('month', event_ts) AS period,
         coalesce(granted, 0) AS granted, coalesce(paid, 0) AS paid,
         CASE WHEN event_type = 'user_balance' THEN {_money('event_value', '$.balance')} END AS balance
  FROM events e LEFT JOIN sums USING (id)
  WHERE event_type = 'bonus_transaction' OR {_money('event_value', '$.balance')} IS NOT NULL),
running AS (
  SELECT *, sum(granted - paid) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS net FROM flow),
reports AS (
  SELECT user_id, period, balance, net FROM running WHERE balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, period ORDER BY event_ts DESC, id DESC) = 1),
chained AS (
  SELECT *, lag(balance) OVER w + net - lag(net) OVER w AS expected FROM reports
  WINDOW w AS (PARTITION BY user_id ORDER BY period)),
months AS (SELECT user_id, period, sum(granted) AS granted, sum(paid) AS paid FROM flow GROUP BY ALL)
SELECT a.id AS account_id, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       CAST(granted AS DECIMAL(14,2)) AS bonus_granted, CAST(paid AS DECIMAL(14,2)) AS bonus_paid,
       balance AS reported_balance, CAST(expected AS DECIMAL(14,2)) AS expected_balance,
       CAST(balance - expected AS DECIMAL(14,2)) AS difference
FROM months LEFT JOIN chained USING (user_id, period)
JOIN (SELECT DISTINCT id, order_user_id FROM loyalty_users) a ON a.order_user_id = user_id"""
