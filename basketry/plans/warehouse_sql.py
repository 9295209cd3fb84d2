"""Reference SQL for the warehouse jobs, in a portable dialect.

Each constant states, over the raw ``order_lake`` table, what the job of the
same name returns; the test suite runs them on DuckDB and compares.  Times
are compared in UTC, money as exact decimals.
"""

# Fact lines: distinct lake rows of each order id's earliest delivery, with
# warehouse types (money via 6 places to 2, NaN to null; UTC wall time).
FACT = """
WITH lake AS (SELECT DISTINCT * FROM order_lake),
first_ts AS (
  SELECT order_id, min(order_ts) AS first_ts FROM lake
  WHERE order_id IS NOT NULL GROUP BY order_id),
lines AS (
  SELECT l.* FROM lake l LEFT JOIN first_ts f ON l.order_id = f.order_id
  WHERE l.order_id IS NULL OR l.order_ts = f.first_ts),
fact AS (
  SELECT order_id, customer_id, product_id, currency, country, product_name, category,
         CASE WHEN isnan(unit_price) OR isinf(unit_price) THEN NULL
              ELSE CAST(CAST(unit_price AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS unit_price,
         CAST(quantity AS DECIMAL(18,0)) AS quantity,
         CASE WHEN isnan(line_total) OR isinf(line_total) THEN NULL
              ELSE CAST(CAST(line_total AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS line_total,
         timezone('UTC', order_ts) AS order_ts
  FROM lines),
latest_c AS (
  SELECT customer_id, max(order_ts) AS t FROM fact
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
dim_customer AS (
  SELECT f.customer_id, max(f.country) AS country
  FROM fact f JOIN latest_c l ON f.customer_id = l.customer_id AND f.order_ts = l.t
  GROUP BY f.customer_id),
latest_p AS (
  SELECT product_id, max(order_ts) AS t FROM fact
  WHERE product_id IS NOT NULL GROUP BY product_id),
at_latest_p AS (
  SELECT f.* FROM fact f JOIN latest_p l ON f.product_id = l.product_id AND f.order_ts = l.t),
top_name AS (
  SELECT product_id, max(product_name) AS product_name FROM at_latest_p GROUP BY product_id),
dim_product AS (
  SELECT a.product_id, any_value(t.product_name) AS product_name, max(a.category) AS category
  FROM at_latest_p a JOIN top_name t ON a.product_id = t.product_id
  WHERE a.product_name IS NOT DISTINCT FROM t.product_name
  GROUP BY a.product_id)
"""

STAR_TOTALS = FACT + """
SELECT sum(line_total) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       sum(quantity) AS quantity
FROM fact
"""

BUILD_DIM_CUSTOMER = FACT + "SELECT customer_id, country FROM dim_customer"

BUILD_DIM_PRODUCT = FACT + "SELECT product_id, product_name, category FROM dim_product"

REVENUE_BY_COUNTRY = FACT + """
SELECT d.country, sum(f.line_total) AS revenue, count(DISTINCT f.order_id) AS orders,
       sum(f.quantity) AS quantity
FROM fact f LEFT JOIN dim_customer d ON f.customer_id = d.customer_id
GROUP BY d.country
"""

REVENUE_BY_CURRENCY = FACT + """
SELECT currency, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       sum(quantity) AS quantity
FROM fact GROUP BY currency
"""

DAILY_REVENUE_TREND = FACT + """
SELECT CAST(order_ts AS DATE) AS day, sum(line_total) AS revenue,
       count(DISTINCT order_id) AS orders, sum(quantity) AS quantity
FROM fact GROUP BY 1
"""

CUSTOMERS_PER_COUNTRY = FACT + """
SELECT country, count(*) AS customers FROM dim_customer GROUP BY country
"""

DAILY_NEW_CUSTOMERS = FACT + """
SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_customers
FROM (SELECT customer_id, min(order_ts) AS first_ts FROM fact
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY 1
"""

DAILY_UNIQUE_CUSTOMERS = FACT + """
SELECT CAST(order_ts AS DATE) AS day, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS orders
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
"""

MEASURES_BY_CUSTOMER = FACT + """
SELECT customer_id, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       sum(quantity) AS quantity, min(order_ts) AS first_order_ts,
       max(order_ts) AS last_order_ts
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CATEGORY_SHARE = FACT + """
SELECT p.category, sum(f.line_total) AS revenue,
       CASE WHEN sum(sum(f.line_total)) OVER () <> 0
            THEN CAST(sum(f.line_total) AS DOUBLE)
                 / CAST(sum(sum(f.line_total)) OVER () AS DOUBLE) END AS share
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
"""

TOP_PRODUCTS_REPORT = FACT + """
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.product_id) AS INTEGER) AS rank,
       t.product_id, p.product_name, p.category, t.revenue, t.quantity
FROM (SELECT product_id, sum(line_total) AS revenue, sum(quantity) AS quantity
      FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
      HAVING sum(line_total) IS NOT NULL
      ORDER BY revenue DESC, product_id LIMIT 10) t
LEFT JOIN dim_product p ON t.product_id = p.product_id
"""

CUMULATIVE_DAILY_REVENUE = FACT + """
SELECT day, revenue, sum(revenue) OVER (ORDER BY day) AS revenue_to_date
FROM (SELECT CAST(order_ts AS DATE) AS day, coalesce(sum(line_total), 0) AS revenue
      FROM fact GROUP BY 1)
"""

ROLLING_7DAY_REVENUE = FACT + """
, daily AS (SELECT CAST(order_ts AS DATE) AS day, coalesce(sum(line_total), 0) AS revenue
            FROM fact GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS day FROM (
           SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM daily))
SELECT days.day, coalesce(daily.revenue, 0) AS revenue,
       (SELECT coalesce(sum(x.revenue), 0) FROM daily x
        WHERE x.day BETWEEN days.day - 6 AND days.day) AS revenue_7d
FROM days LEFT JOIN daily ON days.day = daily.day
"""

PRODUCT_ATTRIBUTE_CONFLICTS = FACT + """
SELECT product_id, count(DISTINCT product_name) AS names,
       count(DISTINCT category) AS categories
FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1
"""

PRODUCT_NAME_COLLISIONS = FACT + """
SELECT product_name, count(DISTINCT product_id) AS product_ids, sum(line_total) AS revenue
FROM fact WHERE product_name IS NOT NULL GROUP BY product_name
HAVING count(DISTINCT product_id) >= 2
"""

CUSTOMER_COUNTRY_CONFLICTS = FACT + r"""
SELECT f.customer_id, count(DISTINCT lower(regexp_replace(f.country,
         '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$',
         '', 'g'))) AS countries,
       count(*) AS lines, any_value(d.country) AS latest_country
FROM fact f LEFT JOIN dim_customer d ON f.customer_id = d.customer_id
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
HAVING countries >= 2
"""

LAKE_NULL_AUDIT = """
SELECT c.column_name, t.n AS rows, c.nulls, c.nans FROM (
  SELECT count(*) AS n FROM order_lake) t,
  (SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls, 0 AS nans FROM order_lake
   UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'currency', count(*) FILTER (WHERE currency IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL),
                    count(*) FILTER (WHERE isnan(unit_price)) FROM order_lake
   UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), 0 FROM order_lake
   UNION ALL SELECT 'line_total', count(*) FILTER (WHERE line_total IS NULL),
                    count(*) FILTER (WHERE isnan(line_total)) FROM order_lake
   UNION ALL SELECT 'order_ts', count(*) FILTER (WHERE order_ts IS NULL), 0 FROM order_lake) c
"""

ENRICHED = """
, enriched AS (
  SELECT f.*, c.country AS customer_country, p.product_name AS dim_product_name,
         p.category AS dim_category
  FROM fact f
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id)
"""

LOAD_STAR_SCHEMA = FACT + """
SELECT order_id, customer_id, product_id, currency, unit_price, quantity, line_total, order_ts
FROM fact
"""

ENRICHED_ORDER_LINES = FACT + ENRICHED + """
SELECT order_id, customer_id, product_id, currency, unit_price, quantity, line_total,
       order_ts, customer_country, dim_product_name AS product_name, dim_category AS category
FROM enriched
"""

HOURLY_REVENUE_BY_COUNTRY = FACT + ENRICHED + """
SELECT date_trunc('hour', order_ts) AS hour, customer_country AS country,
       sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
FROM enriched GROUP BY 1, 2
"""

MEASURES_BY_COUNTRY_CATEGORY = FACT + ENRICHED + """
SELECT customer_country AS country, dim_category AS category, sum(line_total) AS revenue,
       count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       sum(quantity) AS quantity
FROM enriched GROUP BY 1, 2
"""

DAILY_REVENUE_BY_CATEGORY = FACT + ENRICHED + """
SELECT day, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY day) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY day) AS DOUBLE)
       END AS share_of_day
FROM (SELECT CAST(order_ts AS DATE) AS day, dim_category AS category,
             sum(line_total) AS revenue
      FROM enriched GROUP BY 1, 2)
"""

CATEGORY_SHARE_BY_COUNTRY = FACT + ENRICHED + """
SELECT country, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN CAST(revenue AS DOUBLE)
                 / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE)
       END AS share
FROM (SELECT customer_country AS country, dim_category AS category,
             sum(line_total) AS revenue
      FROM enriched GROUP BY 1, 2)
"""

TOP_PRODUCTS_BY_COUNTRY = FACT + ENRICHED + """
SELECT country, rank, product_id, revenue FROM (
  SELECT country, product_id, revenue,
         CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product_id)
              AS INTEGER) AS rank
  FROM (SELECT customer_country AS country, product_id, sum(line_total) AS revenue
        FROM enriched WHERE product_id IS NOT NULL GROUP BY 1, 2)
  WHERE revenue IS NOT NULL)
WHERE rank <= 10
"""

TOP_PRODUCTS_BY_CATEGORY = FACT + ENRICHED + """
SELECT category, rank, product_id, product_name, revenue FROM (
  SELECT category, product_id, product_name, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)
              AS INTEGER) AS rank
  FROM (SELECT dim_category AS category, product_id, any_value(dim_product_name) AS product_name,
               sum(line_total) AS revenue
        FROM enriched WHERE product_id IS NOT NULL GROUP BY 1, 2)
  WHERE revenue IS NOT NULL)
WHERE rank <= 10
"""

PARTITION_LAKE_BY_DAY = """
SELECT *, CAST(timezone('UTC', order_ts) AS DATE) AS order_date FROM order_lake
"""

LOAD_STAR_INCREMENT = FACT + """
SELECT order_id, customer_id, product_id, currency, unit_price, quantity, line_total, order_ts,
       CAST(order_ts AS DATE) AS order_date
FROM fact
"""
