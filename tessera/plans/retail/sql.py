"""Reference SQL for the retail results, written for DuckDB over the raw table ``retail_lines``.

Each constant states one result of :mod:`tessera.plans.retail.jobs` as plain
SQL with window functions, the straightforward single-machine formulation.
The tests run them and compare with the Spark plans.
"""

# Shared definitions: line ids, clean lines, the star tables and the wide table.
RETAIL_BASE_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS id FROM retail_lines
), clean AS (
  SELECT * FROM numbered
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL
    AND country IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    AND price > 0 AND quantity > 0
), product AS (
  SELECT code, description, unit_price FROM (
    SELECT stock_code AS code, description, price AS unit_price,
           row_number() OVER (PARTITION BY stock_code ORDER BY price DESC, line_no) AS rn
    FROM clean) WHERE rn = 1
), first_country AS (
  SELECT id, country FROM (
    SELECT CAST(customer_id AS INTEGER) AS id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn
    FROM clean) WHERE rn = 1
), hashed AS (
  SELECT id, country,
    ('0x' || substr(md5('0|phone_number|' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h_phone,
    ('0x' || substr(md5('0|postcode|' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h_post,
    ('0x' || substr(md5('0|house_number|' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h_house
  FROM first_country
), customer AS (
  SELECT id,
    CAST(id AS VARCHAR) || '@gmail.com' AS email,
    CAST(1111111111 + h_phone % 8888888888 AS VARCHAR) AS phone_number,
    country,
    CAST(11111 + h_post % 88888 AS VARCHAR) AS postcode,
    CAST(1 + h_house % 999 AS VARCHAR) AS house_number,
    (1 + h_house % 999) % 2 = 1 AS has_loyalty_card
  FROM hashed
), invoice AS (
  SELECT id, invoice_date, CAST(customer_id AS INTEGER) AS customer_id, stock_code AS product_code, quantity
  FROM clean
), wide_all AS (
  SELECT i.customer_id, i.invoice_date, i.product_code, i.id AS invoice_id,
    c.email AS customer_email, c.phone_number AS customer_phone_number, c.country AS customer_country,
    c.postcode AS customer_postcode, c.house_number AS customer_house_number,
    c.has_loyalty_card AS customer_has_loyalty_card,
    p.description AS product_description, p.unit_price AS product_unit_price,
    i.quantity AS product_quantity, i.quantity * p.unit_price AS invoice_total
  FROM invoice i JOIN customer c ON c.id = i.customer_id JOIN product p ON p.code = i.product_code
), wide AS (
  SELECT * FROM wide_all WHERE invoice_date IS NOT NULL
)
"""

CLEAN_SALES_SQL = RETAIL_BASE_SQL + """
SELECT line_no, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM clean
"""

ASSIGN_LINE_ID_SQL = RETAIL_BASE_SQL + "SELECT line_no, id FROM numbered"

PREFIX_SAMPLE_SQL = RETAIL_BASE_SQL + """
, ranked AS (
  SELECT line_no, id, row_number() OVER (ORDER BY line_no) - 1 AS r, count(*) OVER () AS n FROM clean
)
SELECT p.pct, line_no, id FROM ranked, (VALUES (20), (40), (60), (80), (100)) p(pct)
WHERE r < (n * p.pct) // 100
"""

PRODUCT_DIM_SQL = RETAIL_BASE_SQL + "SELECT code, description, unit_price FROM product"

CUSTOMER_DIM_SQL = RETAIL_BASE_SQL + """
SELECT id, email, phone_number, country, postcode, house_number, has_loyalty_card FROM customer
"""

DAILY_REVENUE_SQL = RETAIL_BASE_SQL + """
SELECT CAST(invoice_date AS DATE) AS invoice_date, sum(invoice_total) AS daily_revenue
FROM wide_all WHERE invoice_date IS NOT NULL GROUP BY 1
"""

PRODUCT_REVENUE_SQL = RETAIL_BASE_SQL + """
SELECT product_code, sum(invoice_total) AS product_total_revenue, product_description
FROM wide_all WHERE product_description IS NOT NULL GROUP BY product_code, product_description
"""

PRODUCT_SALE_COUNTS_SQL = RETAIL_BASE_SQL + """
SELECT product_code, CAST(sum(product_quantity) AS BIGINT) AS product_total_quantity_sold, product_description
FROM wide_all WHERE product_description IS NOT NULL GROUP BY product_code, product_description
"""

INVOICE_EMAIL_STAR_SQL = RETAIL_BASE_SQL + """
SELECT c.email FROM customer c JOIN invoice i ON c.id = i.customer_id
WHERE i.id = (SELECT min(id) FROM invoice WHERE customer_id = 13000)
"""

LAST_PURCHASE_STAR_SQL = RETAIL_BASE_SQL + """
SELECT i.invoice_date FROM customer c JOIN invoice i ON c.id = i.customer_id
WHERE c.id = 13000 ORDER BY i.invoice_date DESC NULLS FIRST LIMIT 1
"""

_DETAIL_STAR = """
SELECT c.id AS customer_id, i.id AS invoice_id, i.invoice_date, p.code AS product_code, p.description,
       i.quantity, p.unit_price
FROM customer c JOIN invoice i ON c.id = i.customer_id JOIN product p ON p.code = i.product_code
WHERE c.id = 13000
"""

PURCHASES_BETWEEN_STAR_SQL = RETAIL_BASE_SQL + _DETAIL_STAR + """
  AND i.invoice_date >= TIMESTAMP '2022-11-08 00:00:00' AND i.invoice_date <= TIMESTAMP '2023-11-08 00:00:00'
ORDER BY i.invoice_date DESC, i.id
"""

PURCHASE_HISTORY_STAR_SQL = RETAIL_BASE_SQL + _DETAIL_STAR + """
ORDER BY i.invoice_date DESC NULLS FIRST, i.id
"""

TOP_CUSTOMERS_STAR_SQL = RETAIL_BASE_SQL + """
SELECT email, total_expenditure FROM (
  SELECT c.id, c.email, sum(i.quantity * p.unit_price) AS total_expenditure
  FROM customer c JOIN invoice i ON c.id = i.customer_id JOIN product p ON p.code = i.product_code
  GROUP BY c.id, c.email
) ORDER BY total_expenditure DESC, id LIMIT 100
"""

AVERAGE_SPEND_STAR_SQL = RETAIL_BASE_SQL + """
SELECT c.id, CAST(sum(i.quantity * p.unit_price) AS DOUBLE) / count(*) AS average_order_expenditure
FROM customer c JOIN invoice i ON c.id = i.customer_id JOIN product p ON p.code = i.product_code
GROUP BY c.id ORDER BY average_order_expenditure DESC, c.id
"""

REVENUE_BY_DAY_STAR_SQL = RETAIL_BASE_SQL + """
SELECT CAST(i.invoice_date AS DATE) AS date, sum(i.quantity * p.unit_price) AS total_revenue
FROM product p JOIN invoice i ON p.code = i.product_code
GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

UNITS_BY_PRODUCT_STAR_SQL = RETAIL_BASE_SQL + """
SELECT p.code, p.description, CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold
FROM product p JOIN invoice i ON p.code = i.product_code
GROUP BY p.code, p.description ORDER BY total_quantity_sold DESC, p.code
"""

REVENUE_BY_PRODUCT_STAR_SQL = RETAIL_BASE_SQL + """
SELECT p.code, p.description, sum(i.quantity * p.unit_price) AS total_revenue
FROM product p JOIN invoice i ON p.code = i.product_code
GROUP BY p.code, p.description ORDER BY total_revenue DESC, p.code
"""

INVOICES_BY_POSTCODE_STAR_SQL = RETAIL_BASE_SQL + """
SELECT i.id AS invoice_id FROM customer c JOIN invoice i ON c.id = i.customer_id
WHERE c.postcode = (SELECT postcode FROM customer WHERE id = 13000)
"""

INVOICE_EMAIL_WIDE_SQL = RETAIL_BASE_SQL + """
SELECT customer_email FROM wide WHERE invoice_id = (SELECT min(invoice_id) FROM wide WHERE customer_id = 13000)
"""

LAST_PURCHASE_WIDE_SQL = RETAIL_BASE_SQL + """
SELECT invoice_date FROM wide WHERE customer_id = 13000 ORDER BY invoice_date DESC LIMIT 1
"""

_DETAIL_WIDE = """
SELECT customer_id, invoice_id, invoice_date, product_code, product_description, product_quantity, product_unit_price
FROM wide WHERE customer_id = 13000
"""

PURCHASES_BETWEEN_WIDE_SQL = RETAIL_BASE_SQL + _DETAIL_WIDE + """
  AND invoice_date >= TIMESTAMP '2022-11-08 00:00:00' AND invoice_date <= TIMESTAMP '2023-11-08 00:00:00'
ORDER BY invoice_date DESC, invoice_id
"""

PURCHASE_HISTORY_WIDE_SQL = RETAIL_BASE_SQL + _DETAIL_WIDE + "ORDER BY invoice_date DESC, invoice_id"

CUSTOMER_SPEND_WIDE_SQL = RETAIL_BASE_SQL + """
SELECT customer_id, sum(invoice_total) AS customer_expenditure FROM wide GROUP BY customer_id
"""

SPEND_AND_ORDERS_WIDE_SQL = RETAIL_BASE_SQL + """
SELECT customer_id, sum(invoice_total) AS customer_total_expenditure, count(*) AS number_of_orders
FROM wide GROUP BY customer_id
"""

REVENUE_BY_DAY_ROLLUP_SQL = DAILY_REVENUE_SQL

UNITS_BY_PRODUCT_ROLLUP_SQL = RETAIL_BASE_SQL + """
SELECT product_code, product_description, CAST(sum(product_quantity) AS BIGINT) AS product_total_quantity_sold
FROM wide_all WHERE product_description IS NOT NULL GROUP BY product_code, product_description
"""

REVENUE_BY_PRODUCT_ROLLUP_SQL = RETAIL_BASE_SQL + """
SELECT product_code, product_description, sum(invoice_total) AS product_total_revenue
FROM wide_all WHERE product_description IS NOT NULL GROUP BY product_code, product_description
"""

INVOICES_BY_POSTCODE_WIDE_SQL = RETAIL_BASE_SQL + """
SELECT invoice_id FROM wide
WHERE customer_postcode = (SELECT postcode FROM customer WHERE id = 13000)
"""

# Clean lines kept by each percentage cut.
_KEPT = """
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS r, count(*) OVER () AS n FROM clean
), kept AS (
  SELECT p.pct, ranked.* FROM ranked, (VALUES (20), (40), (60), (80), (100)) p(pct)
  WHERE r < (n * p.pct) // 100
)
"""

DISTINCT_COUNTS_SQL = RETAIL_BASE_SQL + _KEPT + """
SELECT pct, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT stock_code) AS products, count(DISTINCT id) AS ids
FROM kept GROUP BY pct
"""


def _describe_column(column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT pct, '{column}' AS column, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
        f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM kept GROUP BY pct"
    )


DESCRIBE_TABLE_SQL = RETAIL_BASE_SQL + _KEPT + "\nUNION ALL\n".join(
    _describe_column(c) for c in ("id", "quantity", "price", "customer_id")
)

RETAIL_STAR_EXPORT_SQL = RETAIL_BASE_SQL + _KEPT + """
SELECT pct, id, invoice_date, CAST(customer_id AS INTEGER) AS customer_id, stock_code AS product_code, quantity
FROM kept
"""

# The wide table of every cut: product prices are the highest among that cut's lines.
_KEPT_WIDE = _KEPT + """
, kept_product AS (
  SELECT pct, code, description, unit_price FROM (
    SELECT pct, stock_code AS code, description, price AS unit_price,
           row_number() OVER (PARTITION BY pct, stock_code ORDER BY price DESC, line_no) AS rn
    FROM kept) WHERE rn = 1
), kept_wide AS (
  SELECT k.pct, CAST(k.customer_id AS INTEGER) AS customer_id, k.invoice_date, k.stock_code AS product_code,
    k.id AS invoice_id, c.email AS customer_email, c.phone_number AS customer_phone_number,
    c.country AS customer_country, c.postcode AS customer_postcode, c.house_number AS customer_house_number,
    c.has_loyalty_card AS customer_has_loyalty_card, p.description AS product_description,
    p.unit_price AS product_unit_price, k.quantity AS product_quantity, k.quantity * p.unit_price AS invoice_total
  FROM kept k
  JOIN customer c ON c.id = CAST(k.customer_id AS INTEGER)
  JOIN kept_product p ON p.pct = k.pct AND p.code = k.stock_code
)
"""

RETAIL_WIDE_EXPORT_SQL = RETAIL_BASE_SQL + _KEPT_WIDE + "SELECT * FROM kept_wide"

RETAIL_KEYED_LOAD_SQL = RETAIL_BASE_SQL + _KEPT_WIDE + """
, pr AS (
  SELECT pct, product_code, sum(invoice_total) AS product_total_revenue, product_description
  FROM kept_wide WHERE product_description IS NOT NULL AND pct IN (20, 100)
  GROUP BY pct, product_code, product_description
)
SELECT product_code, product_total_revenue, product_description FROM pr WHERE pct = 100
UNION ALL
SELECT product_code, product_total_revenue, product_description FROM pr
WHERE pct = 20 AND product_code NOT IN (SELECT product_code FROM pr WHERE pct = 100)
"""

PRODUCT_TOTALS_SQL = RETAIL_BASE_SQL + """
SELECT product_code, product_description, sum(invoice_total) AS product_total_revenue,
       CAST(sum(product_quantity) AS BIGINT) AS product_total_quantity_sold
FROM wide_all WHERE product_description IS NOT NULL GROUP BY product_code, product_description
"""

STORED_WIDE_SQL = RETAIL_BASE_SQL + "SELECT * FROM wide"

CUSTOMER_RFM_SQL = RETAIL_BASE_SQL + """
, inv AS (
  SELECT CAST(customer_id AS INTEGER) AS customer_id, count(DISTINCT invoice) AS invoices FROM clean GROUP BY 1
)
SELECT i.customer_id, max(i.invoice_date) AS last_purchase, inv.invoices, count(*) AS lines,
       sum(i.quantity * p.unit_price) AS spend
FROM invoice i JOIN product p ON p.code = i.product_code JOIN inv ON inv.customer_id = i.customer_id
GROUP BY i.customer_id, inv.invoices
"""

# Sales lose half their weight in a year; weeks are averaged over all days since the shop's first sale.
DEMAND_FORECAST_SQL = RETAIL_BASE_SQL + """
, sold AS (
  SELECT stock_code, quantity, DATE '2023-12-04' - CAST(invoice_date AS DATE) AS age FROM clean
  WHERE invoice_date < DATE '2023-12-04'
), days AS (
  SELECT sum(pow(0.5, day / 365.0)) AS weight FROM range(1, (SELECT max(age) FROM sold) + 1) AS d(day)
)
SELECT stock_code AS product_code, CAST(DATE '2023-12-04' + CAST(7 * week AS INTEGER) AS DATE) AS week_start,
       7 * sum(quantity * pow(0.5, age / 365.0)) / any_value(weight) AS units
FROM sold, days, range(4) AS w(week) GROUP BY stock_code, week
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = RETAIL_BASE_SQL + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, customer_country AS country,
       sum(invoice_total) AS revenue, count(*) AS lines
FROM wide GROUP BY 1, 2
"""

CANCELLATIONS_BY_PRODUCT_SQL = """
SELECT stock_code, count(*) AS lines,
  CAST(sum(CASE WHEN coalesce(starts_with(invoice, 'C'), false) THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_lines,
  CAST(coalesce(sum(CASE WHEN coalesce(starts_with(invoice, 'C'), false) THEN abs(quantity) END), 0) AS BIGINT)
    AS cancelled_units,
  sum(CASE WHEN coalesce(starts_with(invoice, 'C'), false) THEN 1 ELSE 0 END) / count(*) AS cancellation_rate
FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

REPEAT_PURCHASE_RATE_SQL = RETAIL_BASE_SQL + """
, months AS (
  SELECT CAST(min(date_trunc('month', invoice_date)) AS DATE) AS first_month,
         count(DISTINCT date_trunc('month', invoice_date)) AS n
  FROM clean WHERE invoice_date IS NOT NULL GROUP BY customer_id
)
SELECT first_month, count(*) AS customers, count(*) FILTER (n > 1) AS repeat_customers,
       count(*) FILTER (n > 1) / count(*) AS repeat_rate
FROM months GROUP BY first_month
"""

CUSTOMER_COUNTRY_HISTORY_SQL = RETAIL_BASE_SQL + """
, moments AS (
  SELECT CAST(customer_id AS INTEGER) AS customer, invoice_date AS moment, arg_max(country, line_no) AS country
  FROM clean WHERE invoice_date IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, lag(country) OVER (PARTITION BY customer ORDER BY moment) AS previous FROM moments
)
SELECT customer AS customer_id, country, moment AS valid_from,
       lead(moment) OVER (PARTITION BY customer ORDER BY moment) AS valid_to
FROM marked WHERE previous IS DISTINCT FROM country
"""

MATCH_CANCELLATIONS_SQL = RETAIL_BASE_SQL + """
, pairs AS (
  SELECT c.line_no, s.line_no AS sale_line_no, s.invoice AS sale_invoice, s.invoice_date AS sale_date,
         row_number() OVER (PARTITION BY c.line_no ORDER BY s.invoice_date DESC NULLS LAST, s.line_no DESC) AS rn
  FROM retail_lines c LEFT JOIN clean s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
       AND s.invoice_date <= c.invoice_date AND s.invoice NOT LIKE 'C%'
  WHERE c.invoice LIKE 'C%'
)
SELECT line_no, sale_line_no, sale_invoice, sale_date FROM pairs WHERE rn = 1
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = RETAIL_BASE_SQL + """
, baskets AS (SELECT DISTINCT invoice, stock_code AS code FROM clean
), total AS (SELECT count(DISTINCT invoice) AS n FROM baskets
), bought AS (SELECT code, count(*) AS n FROM baskets GROUP BY code
), pairs AS (
  SELECT a.code AS a, b.code AS b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.code <> b.code GROUP BY ALL
)
SELECT a, b, pairs.n, pairs.n / x.n, (pairs.n / x.n) / (y.n / total.n)
FROM pairs JOIN bought x ON x.code = a JOIN bought y ON y.code = b, total
WHERE pairs.n * 1000 >= total.n
"""

ERASE_CUSTOMER_SQL = RETAIL_BASE_SQL + """
SELECT code, sum(quantity * unit_price), any_value(p.description)
FROM clean JOIN product p ON code = stock_code
WHERE customer_id <> 13000 AND p.description IS NOT NULL GROUP BY code
"""

APPLY_RETURNS_SQL = MATCH_CANCELLATIONS_SQL.replace(
    "SELECT line_no, sale_line_no, sale_invoice, sale_date FROM pairs WHERE rn = 1",
    """, returned AS (
  SELECT sale_line_no, sum(-r.quantity) AS units FROM pairs JOIN retail_lines r USING (line_no)
  WHERE rn = 1 AND r.quantity < 0 GROUP BY sale_line_no
)
SELECT id, CAST(n.customer_id AS INTEGER), n.invoice_date, n.stock_code, greatest(quantity - coalesce(units, 0), 0) AS remaining,
       remaining * product_unit_price
FROM wide JOIN numbered n ON n.id = invoice_id LEFT JOIN returned ON sale_line_no = n.line_no""",
)

RECOMMEND_PRODUCTS_SQL = "WITH pairs AS (" + FREQUENTLY_BOUGHT_TOGETHER_SQL.replace(
    "SELECT a, b, pairs.n, pairs.n / x.n, (pairs.n / x.n) / (y.n / total.n)", "SELECT a, b, pairs.n / x.n AS confidence"
) + """
), bought AS (
  SELECT DISTINCT CAST(customer_id AS INTEGER) AS customer, stock_code AS code FROM retail_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AND price > 0 AND quantity > 0
), reasons AS (
  SELECT customer, b, confidence, a, row_number() OVER (PARTITION BY customer, b ORDER BY confidence DESC, a) AS rn
  FROM bought JOIN pairs ON a = code
), ranked AS (
  SELECT customer, row_number() OVER (PARTITION BY customer ORDER BY confidence DESC, b) AS rank, b, confidence, a
  FROM reasons ANTI JOIN bought ON bought.customer = reasons.customer AND code = b WHERE rn = 1
)
SELECT * FROM ranked WHERE rank <= 10
"""
