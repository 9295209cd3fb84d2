r"""Reference SQL for the jobs over stored stream records, in DuckDB's dialect.

``CHECKED`` states the order API's field rules over the raw ``order_events``
table: one row per distinct (partition, offset) with the typed order, the
failure ``reasons`` (strict policy, same wording and order as the Spark
rules), ``valid`` and ``valid_strict``.  JSON is read with DuckDB's JSON
functions; repeated keys are found through ``json_keys``, and NaN or
Infinity tokens, which that reader accepts, are refused explicitly.
"""

_NUM_TOKEN = r"[:\[,]\s*-?(NaN|Infinity)"

_ITEM_FACTS = """
  {'x': x, 'kind': json_type(x),
   'dup': len(json_keys(x)) <> len(list_distinct(json_keys(x))),
   'pid': json_type(x, '$.product_id'), 'pname': json_type(x, '$.product_name'),
   'cat': json_type(x, '$.category'), 'pk': json_type(x, '$.unit_price'),
   'qk': json_type(x, '$.quantity'),
   'ptext': json_extract_string(x, '$.unit_price'),
   'qtext': json_extract_string(x, '$.quantity')}
"""

_PRICE = """CASE WHEN c.pk = 'VARCHAR' THEN TRY_CAST(trim(c.ptext) AS DOUBLE)
                 ELSE TRY_CAST(c.ptext AS DOUBLE) END"""

_QTY = """CASE WHEN c.qk = 'VARCHAR'
               THEN TRY_CAST(regexp_extract(c.qtext, '[+-]?[0-9]+') AS BIGINT)
               ELSE TRY_CAST(TRY_CAST(c.qtext AS DOUBLE) AS BIGINT) END"""

_PRICE_OK = f"""coalesce(CASE WHEN c.pk IN ('BIGINT', 'UBIGINT') THEN true
                    WHEN c.pk IN ('DOUBLE', 'VARCHAR') THEN isfinite({_PRICE})
                    ELSE false END, false)"""

_QTY_OK = r"""coalesce(CASE WHEN c.qk = 'BIGINT' THEN true
                  WHEN c.qk = 'UBIGINT' THEN TRY_CAST(c.qtext AS BIGINT) IS NOT NULL
                  WHEN c.qk = 'DOUBLE' THEN TRY_CAST(c.qtext AS DOUBLE) = floor(TRY_CAST(c.qtext AS DOUBLE))
                       AND abs(TRY_CAST(c.qtext AS DOUBLE)) < 9.2e18
                  WHEN c.qk = 'VARCHAR' THEN regexp_full_match(c.qtext, '\s*[+-]?[0-9]+(\.0*)?\s*')
                       AND TRY_CAST(regexp_extract(c.qtext, '[+-]?[0-9]+') AS BIGINT) IS NOT NULL
                  ELSE false END, false)"""

_ITEM_RULES = [
    ("item is not an object", "c.kind = 'OBJECT'"),
    ("item product_id is not a string", "coalesce(c.pid = 'VARCHAR', false)"),
    ("item product_name is not a string", "coalesce(c.pname = 'VARCHAR', false)"),
    ("item category is not a string", "coalesce(c.cat = 'VARCHAR', false)"),
    ("item unit_price is not a finite number", _PRICE_OK),
    ("item quantity is not a whole 64-bit number", _QTY_OK),
]


def _reason(reason: str, cond: str) -> str:
    return f"CASE WHEN NOT ({cond}) THEN '{reason}' END"


def _rules() -> str:
    listed = [
        _reason("order_id is not a string", "coalesce(json_type(j, '$.order_id') = 'VARCHAR', false)"),
        _reason("customer_id is not a string",
                "coalesce(json_type(j, '$.customer_id') = 'VARCHAR', false)"),
        _reason("country is not a string", "coalesce(json_type(j, '$.country') = 'VARCHAR', false)"),
        _reason("currency is not a string",
                "coalesce(json_type(j, '$.currency') = 'VARCHAR', json_type(j, '$.currency') IS NULL)"),
        _reason("items is not an array", "coalesce(json_type(j, '$.items') = 'ARRAY', false)"),
    ]
    for reason, cond in _ITEM_RULES:
        listed.append(_reason(reason, f"NOT coalesce(list_bool_or(list_transform(cks, lambda c: "
                                      f"NOT ({cond}))), false)"))
    listed.append(_reason("currency is absent", "json_type(j, '$.currency') IS NOT NULL"))
    return ",\n      ".join(listed)


CHECKED = f"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM order_events),
parsed AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND NOT regexp_matches(decode(value), '{_NUM_TOKEN}')
              THEN decode(value)::JSON END AS j
  FROM recs),
facts AS (
  SELECT *,
         j IS NOT NULL AND json_type(j) = 'OBJECT'
           AND len(json_keys(j)) = len(list_distinct(json_keys(j))) AS is_object,
         CASE WHEN json_type(j, '$.items') = 'ARRAY'
              THEN list_transform(json_extract(j, '$.items[*]'), lambda x: {_ITEM_FACTS}) END AS cks
  FROM parsed),
checked AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN NOT is_object OR coalesce(list_bool_or(list_transform(cks, lambda c: c.dup)), false)
              THEN ['value is not a JSON object without repeated keys']
              ELSE list_filter([
      {_rules()}], lambda r: r IS NOT NULL) END AS reasons,
         json_extract_string(j, '$.order_id') AS order_id,
         json_extract_string(j, '$.customer_id') AS customer_id,
         json_extract_string(j, '$.country') AS country,
         coalesce(json_extract_string(j, '$.currency'), 'USD') AS currency,
         list_transform(cks, lambda c: {{'product_id': json_extract_string(c.x, '$.product_id'),
            'product_name': json_extract_string(c.x, '$.product_name'),
            'category': json_extract_string(c.x, '$.category'),
            'unit_price': {_PRICE}, 'quantity': {_QTY},
            'line_total': ({_PRICE}) * ({_QTY})}}) AS items
  FROM facts),
flagged AS (
  SELECT *, len(reasons) = 0 AS valid_strict,
         len(list_filter(reasons, lambda r: r <> 'currency is absent')) = 0 AS valid
  FROM checked),
valid_orders AS (
  SELECT *, coalesce(list_sum(list_transform(items, lambda i: i.line_total)), 0.0) AS total_amount,
         CAST(len(items) AS INTEGER) AS item_count
  FROM flagged WHERE valid),
accepted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY "timestamp", "partition", "offset") AS rn
    FROM valid_orders) WHERE rn = 1)
"""

VALIDATE_ORDERS = CHECKED + """
SELECT "partition", "offset", valid, valid_strict, reasons FROM flagged
"""

REJECTED_EVENTS_PER_DAY = CHECKED + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE NOT valid) AS rejected,
       count(*) FILTER (WHERE NOT valid_strict) AS rejected_strict
FROM flagged GROUP BY 1
"""

ORDER_TOTALS = CHECKED + """
SELECT order_id, customer_id, currency, item_count, total_amount, "timestamp" AS created_at
FROM accepted
"""

DEDUPE_ORDERS = CHECKED + """
SELECT v."partition", v."offset", v.order_id,
       CASE WHEN a.order_id IS NOT NULL AND s.order_id IS NULL THEN 'accepted'
            ELSE 'duplicate' END AS status
FROM valid_orders v
LEFT JOIN accepted a ON v.order_id = a.order_id AND v."partition" = a."partition"
                    AND v."offset" = a."offset"
LEFT JOIN (SELECT DISTINCT order_id FROM store_orders) s ON v.order_id = s.order_id
"""

DUPLICATE_ORDER_IDS = CHECKED + """
SELECT v.order_id, count(*) AS deliveries, count(DISTINCT v.value) AS distinct_values,
       min(v."timestamp") AS first_ts, max(v."timestamp") AS last_ts,
       bool_or(s.order_id IS NOT NULL) AS in_store
FROM valid_orders v
LEFT JOIN (SELECT DISTINCT order_id FROM store_orders) s ON v.order_id = s.order_id
GROUP BY v.order_id HAVING count(*) >= 2
"""

REVENUE_PER_MINUTE = CHECKED + """
SELECT strftime(date_trunc('minute', timezone('UTC', "timestamp")), '%Y-%m-%d %H:%M') AS bucket,
       date_trunc('minute', timezone('UTC', "timestamp")) AS minute_start,
       sum(total_amount) AS revenue, count(*) AS orders
FROM accepted GROUP BY 1, 2
"""

PRODUCT_SALES = CHECKED + """
SELECT i.product_name, sum(i.line_total) AS revenue, sum(i.quantity) AS quantity,
       count(*) AS lines, count(DISTINCT i.product_id) AS product_ids
FROM (SELECT unnest(items) AS i FROM accepted) GROUP BY i.product_name
"""

TOP_PRODUCTS = CHECKED + """
, lines AS (
  SELECT "timestamp", "partition", "offset", unnest(items) AS i,
         unnest(generate_series(1, len(items))) AS pos
  FROM accepted),
per_name AS (
  SELECT i.product_name, sum(i.line_total) AS revenue, sum(i.quantity) AS quantity,
         min(("timestamp", "partition", "offset", pos)) AS first_seen
  FROM lines GROUP BY i.product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, first_seen) AS INTEGER) AS rank,
       product_name, revenue, CAST(quantity AS BIGINT) AS quantity
FROM per_name ORDER BY revenue DESC, first_seen LIMIT 5
"""

ORDER_SUMMARY_BY_CURRENCY = CHECKED + """
SELECT currency, count(*) AS orders,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,10))) / count(*), 2) AS DOUBLE)
         AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM accepted GROUP BY currency
"""

REVENUE_MINUTE_RUNS = CHECKED + """
, labelled AS (
  SELECT "partition", "offset", total_amount,
         strftime(date_trunc('minute', timezone('UTC', "timestamp")), '%Y-%m-%d %H:%M') AS bucket
  FROM accepted),
starts AS (
  SELECT *, CASE WHEN lag(bucket) OVER (PARTITION BY "partition" ORDER BY "offset")
                      IS DISTINCT FROM bucket THEN 1 ELSE 0 END AS s
  FROM labelled),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM starts)
SELECT "partition", CAST(run_no AS BIGINT) AS run_no, any_value(bucket) AS bucket,
       min("offset") AS first_offset, sum(total_amount) AS value, count(*) AS orders
FROM numbered GROUP BY "partition", run_no
"""

STREAM_SUMMARY = CHECKED + """
SELECT count(*) AS orders, coalesce(sum(total_amount), 0.0) AS revenue,
       coalesce(sum(total_amount) / nullif(count(*), 0), 0.0) AS avg_order_value
FROM accepted
"""

STREAM_UNIQUE_CUSTOMERS = CHECKED + """
SELECT count(DISTINCT customer_id) AS unique_customers FROM valid_orders
"""

STREAM_MINUTE_REVENUE = REVENUE_PER_MINUTE + """
ORDER BY minute_start DESC LIMIT 10
"""

STREAM_TOP_PRODUCTS = TOP_PRODUCTS

STORE_STREAM_RECONCILIATION = CHECKED + """
SELECT a.order_id, s.id AS store_id, s.total_amount AS store_total, a.total_amount AS stream_total,
       CAST(abs(CAST(s.total_amount AS DECIMAL(38,10)) - CAST(a.total_amount AS DECIMAL(38,10)))
            AS DOUBLE) AS difference,
       s.customer_id = a.customer_id AS same_customer,
       CASE WHEN abs(CAST(s.total_amount AS DECIMAL(38,10)) - CAST(a.total_amount AS DECIMAL(38,10)))
                 > 0.005 THEN 'mismatch' ELSE 'match' END AS status
FROM accepted a JOIN store_orders s ON a.order_id = s.order_id
"""

REJECTION_REASONS = CHECKED + """
SELECT day, reason, count(*) AS records FROM (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, unnest(reasons) AS reason
  FROM flagged)
GROUP BY day, reason
"""

BASKET_SIZE_DISTRIBUTION = CHECKED + """
SELECT item_count, count(*) AS orders, sum(total_amount) AS revenue
FROM accepted GROUP BY item_count
"""

STREAM_VALIDATE_ORDERS = CHECKED + """
SELECT e."partition", e."offset", e."timestamp", e.value,
       list_filter(f.reasons, lambda r: r <> 'currency is absent') AS reasons
FROM order_events e
JOIN flagged f ON e."partition" = f."partition" AND e."offset" = f."offset"
WHERE NOT f.valid
"""

LATE_ORDERS_REPORT = CHECKED + """,
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM accepted)
SELECT order_id, "partition", "offset", currency, "timestamp" AS created_at,
       CAST(epoch_us(prior_max) - epoch_us("timestamp") AS BIGINT) AS lag_us, total_amount AS revenue
FROM scanned WHERE "timestamp" < prior_max
"""
