"""Plain-SQL statements of what the jobs compute, in DuckDB's dialect.

Each job that has an exact answer has a statement here, written independently
of the DataFrame code, over the six source tables registered as views under
their own names (``src_products``, ``src_stores``, ``src_sales``,
``inv_products``, ``inv_depots``, ``inv_stock``).  The test suite runs them
with DuckDB and compares the rows with the job's.  They double as a compact,
readable specification of each job.

The statements share common table expressions, built up below in the order
the warehouse builds its tables.
"""

from __future__ import annotations

from tillstar.schemas import WAREHOUSE_SCHEMAS

# Canonical ids: lowest id per natural-key group (nulls group together).
_IDS = """
product_ids AS (
  SELECT product_id,
         min(product_id) OVER w AS canonical_id,
         count(*) OVER w AS group_size
  FROM src_products
  WINDOW w AS (PARTITION BY product_name, price, manufacturer, category)
),
store_ids AS (
  SELECT store_id,
         min(store_id) OVER w AS canonical_id,
         count(*) OVER w AS group_size
  FROM src_stores
  WINDOW w AS (PARTITION BY store_name, location)
)"""

# Raw sales repointed at surviving records.
_REKEYED = _IDS + """,
rekeyed_products AS (
  SELECT s.sale_id, coalesce(p.canonical_id, s.product_id) AS product_id, s.store_id,
         s.quantity, s.amount, s.sale_date, s.discount
  FROM src_sales s LEFT JOIN product_ids p ON s.product_id = p.product_id
),
rekeyed AS (
  SELECT s.sale_id, s.product_id, coalesce(t.canonical_id, s.store_id) AS store_id,
         s.quantity, s.amount, s.sale_date, s.discount
  FROM rekeyed_products s LEFT JOIN store_ids t ON s.store_id = t.store_id
)"""

# Discount text to an integer percent.
DISCOUNT_PCT = """CASE WHEN regexp_matches(regexp_replace(replace({c}, '%', ''), '^\\s+|\\s+$', '', 'g'), '^-?[0-9]+$')
       THEN TRY_CAST(regexp_replace(replace({c}, '%', ''), '^\\s+|\\s+$', '', 'g') AS INTEGER) END"""

_CLEAN = _REKEYED + f""",
clean_sales AS (
  SELECT sale_id, product_id, store_id, quantity,
         TRY_CAST(amount AS DECIMAL(18,2)) AS amount, sale_date,
         {DISCOUNT_PCT.format(c='discount')} AS discount_pct
  FROM rekeyed
)"""

_DEDUP = _CLEAN + """,
dedup_sales AS (
  SELECT * FROM clean_sales
  QUALIFY row_number() OVER (PARTITION BY product_id, store_id, quantity, amount, discount_pct
                             ORDER BY sale_id) = 1
)"""

_DIMS = """
dim_product AS (
  SELECT min(product_id) AS product_id, product_name, price, manufacturer, category
  FROM src_products GROUP BY product_name, price, manufacturer, category
),
dim_store AS (
  SELECT min(store_id) AS store_id, store_name, location
  FROM src_stores GROUP BY store_name, location
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY sale_date) AS INTEGER) AS date_id, sale_date,
         CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(day(sale_date) AS INTEGER) AS day, CAST(dayofweek(sale_date) AS INTEGER) AS day_of_week
  FROM (SELECT DISTINCT sale_date FROM src_sales WHERE sale_date IS NOT NULL)
),
crosswalk AS (
  SELECT i.product_id AS inv_product_id, w.product_id
  FROM inv_products i JOIN dim_product w
    ON i.product_name = w.product_name AND i.price = w.price
   AND i.manufacturer = w.manufacturer AND i.category = w.category
),
stock AS (
  SELECT s.stock_id, coalesce(c.product_id, s.product_id) AS product_id, s.depot_id,
         s.produced_on, s.expires_on, s.available_qty
  FROM inv_stock s LEFT JOIN crosswalk c ON s.product_id = c.inv_product_id
)"""

# Stock date text in one of three exact forms.
STOCK_DATE = """CASE
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE)
  WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE)
END"""

_FACT = _DEDUP + "," + _DIMS + """,
sales_depot AS (
  SELECT d.sale_id, d.product_id, d.store_id, dd.date_id, dd.month, dep.depot_id,
         d.quantity, d.amount, d.discount_pct, d.sale_date
  FROM dedup_sales d
  JOIN dim_date dd ON d.sale_date = dd.sale_date
  JOIN src_stores st ON d.store_id = st.store_id
  JOIN inv_depots dep ON st.location = dep.location
),
fact AS (
  SELECT sd.sale_id, sd.product_id, sd.store_id, sd.date_id, sd.month, sd.depot_id, st.stock_id,
         sd.quantity, sd.amount, sd.discount_pct
  FROM sales_depot sd
  LEFT JOIN stock st ON sd.product_id = st.product_id AND sd.depot_id = st.depot_id
)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()


# Identity ---------------------------------------------------------------------------------

CANONICAL_PRODUCT_IDS_SQL = _with(_IDS, "SELECT product_id, canonical_id, group_size FROM product_ids")
CANONICAL_STORE_IDS_SQL = _with(_IDS, "SELECT store_id, canonical_id, group_size FROM store_ids")
BUILD_DIM_PRODUCT_SQL = _with(_DIMS, "SELECT * FROM dim_product")
BUILD_DIM_STORE_SQL = _with(_DIMS, "SELECT * FROM dim_store")
BUILD_DIM_DATE_SQL = _with(_DIMS, "SELECT * FROM dim_date")
BUILD_DIM_DEPOT_SQL = "SELECT depot_id, location FROM inv_depots"
REKEY_SALES_PRODUCTS_SQL = _with(_REKEYED, "SELECT * FROM rekeyed_products")
REKEY_SALES_STORES_SQL = _with(_IDS, """
SELECT s.sale_id, s.product_id, coalesce(t.canonical_id, s.store_id) AS store_id,
       s.quantity, s.amount, s.sale_date, s.discount
FROM src_sales s LEFT JOIN store_ids t ON s.store_id = t.store_id""")
REKEY_PRODUCTS_TO_MAX_ID_SQL = """
WITH top_ids AS (
  SELECT product_id, max(product_id) OVER (PARTITION BY product_name, price, manufacturer, category) AS top_id
  FROM src_products
)
SELECT s.sale_id, coalesce(t.top_id, s.product_id) AS product_id, s.store_id, s.quantity, s.amount,
       s.sale_date, s.discount
FROM src_sales s LEFT JOIN top_ids t ON s.product_id = t.product_id"""
CLEAN_SALES_SQL = _with(_CLEAN, "SELECT * FROM clean_sales")
DEDUP_SALES_SQL = _with(_DEDUP, "SELECT * FROM dedup_sales")
DEDUP_SALES_DATED_SQL = _with(_REKEYED, """
SELECT * FROM rekeyed
QUALIFY row_number() OVER (PARTITION BY product_id, store_id, quantity, amount, sale_date, discount
                           ORDER BY sale_id) = 1""")
ATTACH_SALES_DEPOT_SQL = _with(_FACT, """
SELECT sale_id, product_id, store_id, date_id, month, depot_id, quantity, amount, discount_pct
FROM sales_depot""")
PRODUCT_CROSSWALK_SQL = _with(_DIMS, "SELECT inv_product_id, product_id FROM crosswalk")
REKEY_STOCK_PRODUCTS_SQL = _with(_DIMS, "SELECT * FROM stock")
REMAP_INVENTORY_IDS_SQL = _with(_DIMS, """
SELECT coalesce(c.product_id, i.product_id) AS product_id, i.product_id AS original_id,
       i.product_name, i.price, i.manufacturer, i.category
FROM inv_products i LEFT JOIN crosswalk c ON i.product_id = c.inv_product_id""")
BUILD_DIM_STOCK_SQL = f"""
SELECT stock_id, {STOCK_DATE.format(c='produced_on')} AS produced_on,
       {STOCK_DATE.format(c='expires_on')} AS expires_on, available_qty
FROM inv_stock"""
ATTACH_STOCK_TO_SALES_SQL = _with(_FACT, "SELECT * FROM fact")
BUILD_FACT_SALES_SQL = ATTACH_STOCK_TO_SALES_SQL
NORMALIZE_STOCK_DATES_SQL = """
SELECT stock_id, product_id, depot_id,
  CASE WHEN regexp_matches(produced_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(produced_on, '%Y-%m-%d') IS NOT NULL
         THEN strftime(try_strptime(produced_on, '%Y-%m-%d'), '%d-%m-%Y')
       WHEN regexp_matches(produced_on, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(produced_on, '%d/%m/%Y') IS NOT NULL
         THEN strftime(try_strptime(produced_on, '%d/%m/%Y'), '%d-%m-%Y')
       ELSE produced_on END AS produced_on,
  CASE WHEN regexp_matches(expires_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(expires_on, '%Y-%m-%d') IS NOT NULL
         THEN strftime(try_strptime(expires_on, '%Y-%m-%d'), '%d-%m-%Y')
       WHEN regexp_matches(expires_on, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(expires_on, '%d/%m/%Y') IS NOT NULL
         THEN strftime(try_strptime(expires_on, '%d/%m/%Y'), '%d-%m-%Y')
       ELSE expires_on END AS expires_on,
  available_qty
FROM inv_stock"""

WRITE_DATES_BY_MONTH_GROUP_SQL = _with(_DIMS, """
SELECT *, CAST(CASE WHEN month <= 4 THEN 1 WHEN month <= 8 THEN 2 ELSE 3 END AS INTEGER) AS month_group
FROM dim_date""")


def _half_up_cents(units: str, n: str) -> str:
    """Mean of integer ``units`` (in cents) over ``n`` rows, rounded half away from zero, as DECIMAL(38,2)."""
    r = f"(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})))"
    return f"CAST(CAST({r} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


# Reports ----------------------------------------------------------------------------------

STORE_MONTH_AVERAGES_SQL = _with(_FACT + """,
per_store AS (
  SELECT store_id, sum(quantity) AS q, sum(amount) AS a, count(*) AS n
  FROM fact WHERE month = 3 GROUP BY store_id
)""", f"""
SELECT p.store_id, s.store_name,
       {_half_up_cents('CAST(p.q AS HUGEINT) * 100', 'p.n')} AS avg_quantity_sold,
       {_half_up_cents('CAST(p.a * 100 AS HUGEINT)', 'p.n')} AS avg_price
FROM per_store p JOIN dim_store s ON p.store_id = s.store_id""")

MONTHLY_TOTALS_SQL = _with(_FACT, """
SELECT CAST(month AS INTEGER) AS month, CAST(sum(quantity) AS BIGINT) AS total_amount_sold,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact WHERE date_id IS NOT NULL GROUP BY month ORDER BY month""")

MATERIALIZE_REPORT_SQL = MONTHLY_TOTALS_SQL

MONTHLY_TOTALS_BY_YEAR_SQL = _with(_FACT, """
SELECT d.year, d.month, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS sales
FROM fact f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year, d.month""")

BEST_SELLERS_SQL = _with(_FACT, """
SELECT f.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
       s.store_name, s.location, d.year
FROM fact f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
WHERE d.year = 2022
GROUP BY f.product_id, p.product_name, s.store_name, s.location, d.year
ORDER BY total_quantity_sold DESC, f.product_id, s.store_name, s.location""")

LOW_STOCK_SQL = _with(_FACT, """
SELECT f.stock_id, p.product_name, st.available_qty AS total_quantity, dep.location AS warehouse_location
FROM fact f
JOIN inv_stock st ON f.stock_id = st.stock_id
JOIN inv_depots dep ON f.depot_id = dep.depot_id
JOIN dim_product p ON f.product_id = p.product_id
WHERE st.available_qty < 200 AND dep.location = (SELECT min(location) FROM inv_depots)""")

CHAIN_QUARTER_AVERAGE_SQL = _with(_FACT, """
SELECT (SELECT min(store_name) FROM dim_store) AS store, f.month, CAST(avg(f.amount) AS DOUBLE) AS avg_sales
FROM fact f JOIN dim_store s ON f.store_id = s.store_id
WHERE s.store_name = (SELECT min(store_name) FROM dim_store) AND f.month BETWEEN 10 AND 12
GROUP BY f.month""")

DEPOT_LOCATIONS_SQL = "SELECT DISTINCT location FROM inv_depots"
STORE_NAMES_SQL = _with(_DIMS, "SELECT DISTINCT store_name FROM dim_store")

CHAIN_MONTH_TREND_SQL = _with(_FACT + """,
per_chain AS (
  SELECT s.store_name, d.year, d.month, count(*) AS sales, sum(f.amount) AS total_amount
  FROM fact f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY s.store_name, d.year, d.month
)""", f"""
SELECT store_name, year, month, sales, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       {_half_up_cents('CAST(total_amount * 100 AS HUGEINT)', 'sales')} AS avg_amount
FROM per_chain""")

TOP_PRODUCTS_BY_DEPOT_TOWN_SQL = _with(_FACT + """,
per_town AS (
  SELECT dep.location, f.product_id, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM fact f JOIN dim_product p ON f.product_id = p.product_id JOIN inv_depots dep ON f.depot_id = dep.depot_id
  GROUP BY dep.location, f.product_id, p.product_name
)""", """
SELECT location, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_quantity
FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY total_quantity DESC, product_id) AS rank
      FROM per_town)
WHERE rank <= 10""")

SALES_BY_WEEKDAY_SQL = _with(_FACT, """
SELECT d.day_of_week, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount
FROM fact f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.day_of_week""")

CATEGORY_YEAR_TOTALS_SQL = _with(_FACT, """
SELECT p.category, d.year, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT f.product_id) AS products
FROM fact f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.date_id = d.date_id
GROUP BY p.category, d.year""")

# Company name made to end in "Co.".
MANUFACTURER_NORM = "CASE WHEN ends_with({c}, 'Co.') THEN {c} ELSE {c} || ' Co.' END"

MANUFACTURER_SALES_TOTALS_SQL = _with(_FACT, f"""
SELECT {MANUFACTURER_NORM.format(c='p.manufacturer')} AS manufacturer,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount,
       count(*) AS sales
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1""")

DEPOT_STOCK_SUMMARY_SQL = _with(_DIMS, """
SELECT s.depot_id, d.location, count(*) AS batches, count(DISTINCT s.product_id) AS products,
       CAST(sum(s.available_qty) AS BIGINT) AS units, count(*) FILTER (WHERE s.available_qty < 200) AS low
FROM stock s JOIN inv_depots d ON s.depot_id = d.depot_id
GROUP BY s.depot_id, d.location""")

STAR_JOIN_SALES_SQL = _with(_FACT, """
SELECT f.sale_id, f.stock_id, f.product_id, p.product_name, p.category, f.store_id, s.store_name, s.location,
       d.sale_date, d.year, d.month, f.quantity, f.amount, f.discount_pct
FROM fact f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_date d ON f.date_id = d.date_id""")


# Audits -----------------------------------------------------------------------------------

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'src_products.product_id' AS "check", CAST(product_id AS VARCHAR) AS key_value, count(*) AS rows
FROM src_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'src_stores.store_id', CAST(store_id AS VARCHAR), count(*)
FROM src_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL SELECT 'src_sales.sale_id', CAST(sale_id AS VARCHAR), count(*)
FROM src_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL SELECT 'inv_products.product_id', CAST(product_id AS VARCHAR), count(*)
FROM inv_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'inv_depots.depot_id', CAST(depot_id AS VARCHAR), count(*)
FROM inv_depots WHERE depot_id IS NOT NULL GROUP BY depot_id HAVING count(*) > 1
UNION ALL SELECT 'inv_stock.stock_id', CAST(stock_id AS VARCHAR), count(*)
FROM inv_stock WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) > 1
UNION ALL SELECT 'inv_depots.location', location, count(*)
FROM inv_depots WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 1
UNION ALL SELECT 'inv_stock.product_id,depot_id', CAST(product_id AS VARCHAR) || '|' || CAST(depot_id AS VARCHAR), count(*)
FROM inv_stock WHERE product_id IS NOT NULL AND depot_id IS NOT NULL
GROUP BY product_id, depot_id HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'src_sales' AS table_name, 'product_id' AS "check", sale_id AS row_id, CAST(product_id AS VARCHAR) AS detail
FROM src_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'src_sales', 'store_id', sale_id, CAST(store_id AS VARCHAR)
FROM src_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM src_stores WHERE store_id IS NOT NULL)
UNION ALL SELECT 'inv_stock', 'product_id', stock_id, CAST(product_id AS VARCHAR)
FROM inv_stock WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM inv_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'inv_stock', 'depot_id', stock_id, CAST(depot_id AS VARCHAR)
FROM inv_stock WHERE depot_id IS NOT NULL AND depot_id NOT IN (SELECT depot_id FROM inv_depots WHERE depot_id IS NOT NULL)"""


def _null_rows(table: str, column: str, row_id: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS \"check\", {row_id} AS row_id, "
            f"CAST(NULL AS VARCHAR) AS detail FROM {table} WHERE {column} IS NULL")


CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    [_null_rows("src_sales", c, "sale_id") for c in ("product_id", "store_id", "quantity", "amount", "sale_date")]
    + [_null_rows("src_products", c, "product_id") for c in ("product_name", "price")]
    + [_null_rows("src_stores", c, "store_id") for c in ("store_name", "location")]
    + [_null_rows("inv_stock", c, "stock_id") for c in ("product_id", "depot_id", "available_qty")])


def _long_rows(table: str, column: str, row_id: str, width: int) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS \"check\", {row_id} AS row_id, "
            f"CAST(length({column}) AS VARCHAR) AS detail FROM {table} WHERE length({column}) > {width}")


CHECK_WIDTHS_SQL = "\nUNION ALL ".join(
    [_long_rows(t, c, "product_id", 255) for t in ("src_products", "inv_products")
     for c in ("product_name", "manufacturer", "category")]
    + [_long_rows("src_stores", c, "store_id", 255) for c in ("store_name", "location")]
    + [_long_rows("inv_depots", "location", "depot_id", 255), _long_rows("src_sales", "discount", "sale_id", 5)]
    + [_long_rows("inv_stock", c, "stock_id", 50) for c in ("produced_on", "expires_on")]
    + ["SELECT 'src_sales', 'amount', sale_id, CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR) FROM src_sales "
       "WHERE abs(CAST(amount AS DECIMAL(38,2))) >= 100000000"])


def _key_text(cols: list[str]) -> str:
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in cols)


COUNT_ROWS_BY_NATURAL_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_key_text(key)} AS key_text, count(*) AS rows FROM {table} "
    f"GROUP BY {', '.join(key)} HAVING count(*) >= 2"
    for table, key in [("src_products", ["product_name", "price", "manufacturer", "category"]),
                       ("src_stores", ["store_name", "location"]),
                       ("src_sales", ["product_id", "store_id", "quantity", "amount", "sale_date", "discount"])])

UNMATCHED_STOCK_SQL = _with(_DIMS, """
SELECT s.stock_id, s.product_id, s.depot_id,
       CASE WHEN s.product_id IS NULL THEN 'null_product'
            WHEN s.product_id NOT IN (SELECT product_id FROM inv_products WHERE product_id IS NOT NULL)
              THEN 'unknown_product'
            ELSE 'no_match' END AS reason
FROM stock s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM dim_product)""")

SALES_WITHOUT_DEPOT_SQL = _with(_FACT, """
SELECT st.location, count(*) AS sales, CAST(sum(d.quantity) AS BIGINT) AS quantity,
       CAST(sum(d.amount) AS DECIMAL(28,2)) AS amount
FROM dedup_sales d LEFT JOIN src_stores st ON d.store_id = st.store_id
WHERE d.sale_id NOT IN (SELECT sale_id FROM sales_depot)
GROUP BY st.location""")

DUPLICATE_PRODUCT_GROUPS_SQL = _with(_IDS, """
SELECT p.product_id, p.canonical_id, p.group_size,
       (SELECT count(*) FROM src_sales s WHERE s.product_id = p.product_id) AS sales
FROM product_ids p WHERE p.group_size >= 2""")

# Text compared loosely: surrounding white space trimmed, lower-cased.
LOOSE_TEXT = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

DUPLICATE_STORE_GROUPS_SQL = f"""
SELECT store_id, canonical_id, loose_id, exact_merge FROM (
  SELECT store_id,
         min(store_id) OVER (PARTITION BY store_name, location) AS canonical_id,
         min(store_id) OVER (PARTITION BY {LOOSE_TEXT.format(c='store_name')}, {LOOSE_TEXT.format(c='location')}) AS loose_id,
         count(*) OVER (PARTITION BY store_name, location) >= 2 AS exact_merge,
         count(*) OVER (PARTITION BY {LOOSE_TEXT.format(c='store_name')}, {LOOSE_TEXT.format(c='location')}) AS loose_size
  FROM src_stores
) WHERE loose_size >= 2"""

REPEAT_PURCHASE_AUDIT_SQL = _with(_CLEAN, """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       count(*) AS sales, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (
  SELECT *, min(sale_id) OVER (PARTITION BY product_id, store_id, quantity, amount, discount_pct) AS m_undated,
            min(sale_id) OVER (PARTITION BY product_id, store_id, quantity, amount, discount_pct, sale_date) AS m_dated
  FROM clean_sales
) WHERE sale_id = m_dated AND sale_id <> m_undated
GROUP BY 1, 2""")

FORMAT_AMOUNTS_SQL = """
SELECT sale_id, amount, format('{:,.2f}', CAST(amount AS DECIMAL(38,2))) AS amount_text FROM src_sales"""

PARSE_MONEY_SQL = """
SELECT sale_id, amount_text,
       CASE WHEN regexp_matches(replace(amount_text, ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
            THEN TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2)) END AS amount
FROM (SELECT sale_id, format('{:,.2f}', CAST(amount AS DECIMAL(38,2))) AS amount_text FROM src_sales)"""

DISCOUNT_TEXT_PROFILE_SQL = f"""
SELECT discount, {DISCOUNT_PCT.format(c='discount')} AS discount_pct, count(*) AS sales
FROM src_sales GROUP BY discount"""

NORMALIZE_MANUFACTURER_SQL = f"""
SELECT product_id, manufacturer, {MANUFACTURER_NORM.format(c='manufacturer')} AS manufacturer_norm
FROM src_products"""

# Which form a stock date text is written in.
STOCK_DATE_FORM = """CASE
  WHEN {c} IS NULL THEN 'null'
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 'iso'
  WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL THEN 'dmy_slash'
  WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') AND try_strptime({c}, '%d-%m-%Y') IS NOT NULL THEN 'dmy_dash'
  ELSE 'invalid' END"""

STOCK_DATE_FORMAT_PROFILE_SQL = f"""
SELECT column_name, form, count(*) AS rows FROM (
  SELECT 'produced_on' AS column_name, {STOCK_DATE_FORM.format(c='produced_on')} AS form FROM inv_stock
  UNION ALL SELECT 'expires_on', {STOCK_DATE_FORM.format(c='expires_on')} FROM inv_stock
) GROUP BY column_name, form"""

CATALOG_RECONCILIATION_SUMMARY_SQL = _with(_DIMS, """
SELECT 'same_id' AS status, count(*) AS products FROM crosswalk WHERE inv_product_id = product_id
UNION ALL SELECT 'new_id', count(*) FROM crosswalk WHERE inv_product_id <> product_id
UNION ALL SELECT 'inventory_only', count(*) FROM inv_products
  WHERE product_id NOT IN (SELECT inv_product_id FROM crosswalk)
UNION ALL SELECT 'warehouse_only', count(*) FROM dim_product WHERE product_id NOT IN (SELECT product_id FROM crosswalk)
UNION ALL SELECT 'shared_id_unpaired', count(*) FROM inv_products
  WHERE product_id NOT IN (SELECT inv_product_id FROM crosswalk)
    AND product_id IN (SELECT product_id FROM dim_product)""")

SALES_OF_RELABELLED_PRODUCTS_SQL = _with(_REKEYED + "," + _DIMS, """
SELECT r.sale_id, r.product_id, c.inv_product_id, r.store_id, r.quantity, r.amount, r.sale_date, r.discount
FROM rekeyed_products r JOIN crosswalk c ON r.product_id = c.product_id AND c.inv_product_id <> c.product_id""")

TOWN_COVERAGE_SQL = _with(_DEDUP + "," + _DIMS, """
SELECT t.location, t.outlets, (SELECT min(depot_id) FROM inv_depots d WHERE d.location = t.location) AS depot_id,
       (SELECT count(*) FROM dedup_sales s JOIN src_stores st ON s.store_id = st.store_id
         WHERE st.location = t.location) AS sales
FROM (SELECT location, count(*) AS outlets FROM dim_store GROUP BY location) t""")

LATE_SALES_SQL = """
SELECT sale_id, sale_date, lag_days FROM (
  SELECT sale_id, sale_date,
         CAST(max(sale_date) OVER (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sale_date
              AS INTEGER) AS lag_days
  FROM src_sales
) WHERE lag_days >= 1"""

APPROX_TOP_PRODUCTS_SQL = _with(_REKEYED, """
SELECT product_id, count(*) AS sales_estimate FROM rekeyed_products WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rekeyed_products WHERE product_id IS NOT NULL)""")


# Ingestion, storage and streams --------------------------------------------------------------

INGEST_SALES_SOURCE_SQL = """
WITH id_counts AS (SELECT sale_id, count(*) AS n FROM src_sales WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT s.sale_id, s.product_id, s.store_id, s.quantity, s.amount, s.sale_date, s.discount
FROM src_sales s
JOIN id_counts c ON c.sale_id = s.sale_id AND c.n = 1
WHERE s.quantity IS NOT NULL AND s.amount IS NOT NULL AND s.sale_date IS NOT NULL
  AND (s.discount IS NULL OR length(s.discount) <= 5)
  AND (s.product_id IS NULL OR s.product_id IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL))
  AND (s.store_id IS NULL OR s.store_id IN (SELECT store_id FROM src_stores WHERE store_id IS NOT NULL))
"""

INGEST_INVENTORY_SOURCE_SQL = """
WITH id_counts AS (SELECT stock_id, count(*) AS n FROM inv_stock WHERE stock_id IS NOT NULL GROUP BY stock_id)
SELECT s.stock_id, s.product_id, s.depot_id, s.produced_on, s.expires_on, s.available_qty
FROM inv_stock s
JOIN id_counts c ON c.stock_id = s.stock_id AND c.n = 1
WHERE (s.produced_on IS NULL OR length(s.produced_on) <= 50)
  AND (s.expires_on IS NULL OR length(s.expires_on) <= 50)
  AND (s.product_id IS NULL OR s.product_id IN (SELECT product_id FROM inv_products WHERE product_id IS NOT NULL))
  AND (s.depot_id IS NULL OR s.depot_id IN (SELECT depot_id FROM inv_depots WHERE depot_id IS NOT NULL))
"""

FAILOVER_SCAN_SALES_SOURCE_SQL = "SELECT * FROM src_sales"

WRITE_SALES_BY_ID_RANGE_SQL = """
SELECT *, CAST(CASE WHEN sale_id < 5500000 THEN 0 ELSE 1 END AS INTEGER) AS id_range FROM src_sales
"""

SWAP_IN_DEPOT_KEYS_SQL = ATTACH_SALES_DEPOT_SQL

DEDUP_MONTH_TOTALS_SQL = _with(_DEDUP, """
SELECT CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM dedup_sales GROUP BY 1
""")

DAILY_STORE_TOTALS_SQL = _with(_IDS, """
SELECT s.sale_date, coalesce(t.canonical_id, s.store_id) AS store_id,
       count(*) AS sales, CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(sum(TRY_CAST(s.amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount
FROM src_sales s LEFT JOIN store_ids t ON s.store_id = t.store_id
GROUP BY 1, 2
""")


# Rows of a table failing any check, each row once: null or repeated key, null required column, text over 255
# characters, and for the fact a non-null reference to no valid row of its dimension. stock_id may be null in the key.
def _checked(table: str, source: str, key: list[str], required: list[str], texts: list[str], extra: str = "false") -> str:
    checks = [f"t.{key[0]} IS NULL", f"count(*) OVER (PARTITION BY {', '.join('t.' + k for k in key)}) > 1", extra]
    checks += [f"t.{c} IS NULL" for c in required]
    checks += [f"coalesce(length(t.{c}) > 255, false)" for c in texts]
    return f"checked_{table} AS (SELECT t.*, {' OR '.join(checks)} AS bad FROM {source} t)"


_FACT_REFERENCES = " OR ".join(
    f"(t.{col} IS NOT NULL AND t.{col} NOT IN (SELECT {col} FROM checked_{dim} WHERE NOT bad))"
    for col, dim in [("product_id", "dim_product"), ("store_id", "dim_store"), ("date_id", "dim_date"),
                     ("depot_id", "dim_depot"), ("stock_id", "dim_stock")])

_CHECKED = _FACT + ",\n" + ",\n".join([
    _checked("dim_product", "dim_product", ["product_id"], ["product_name", "price"], ["product_name", "manufacturer", "category"]),
    _checked("dim_store", "dim_store", ["store_id"], ["store_name", "location"], ["store_name", "location"]),
    _checked("dim_date", "dim_date", ["date_id"], ["sale_date"], []),
    _checked("dim_depot", "inv_depots", ["depot_id"], ["location"], ["location"], "count(*) OVER (PARTITION BY t.location) > 1"),
    _checked("dim_stock", "stock", ["stock_id"], [], []),
    _checked("fact_sales", "fact", ["sale_id", "stock_id"], ["quantity", "amount", "date_id"], [], _FACT_REFERENCES),
])

BUILD_WAREHOUSE_SQL = _with(_CHECKED, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE bad) AS violations FROM checked_{t}"
    for t in ["dim_product", "dim_store", "dim_date", "dim_depot", "dim_stock", "fact_sales"]))

RESUME_WAREHOUSE_BUILD_SQL = BUILD_WAREHOUSE_SQL

# Row counts of the five standard reports over the published warehouse, the valid rows of all tables.
PUBLISH_REPORTS_SQL = _with(_CHECKED + """,
sold AS (
  SELECT f.*, d.year, p.product_name, s.store_name, s.location, dep.location AS depot, st.available_qty
  FROM checked_fact_sales f
  LEFT JOIN dim_date d ON f.date_id = d.date_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  LEFT JOIN inv_depots dep ON f.depot_id = dep.depot_id
  LEFT JOIN inv_stock st ON f.stock_id = st.stock_id
  WHERE NOT f.bad
)""", """
SELECT 'store_month_averages' AS report_name, count(DISTINCT store_id) AS row_count FROM sold WHERE month = 3
UNION ALL SELECT 'monthly_totals', count(DISTINCT month) FROM sold
UNION ALL SELECT 'best_sellers', count(*) FROM (
  SELECT DISTINCT product_id, product_name, store_name, location FROM sold WHERE year = 2022 AND product_id IS NOT NULL)
UNION ALL SELECT 'low_stock', count(*) FROM sold
WHERE available_qty < 200 AND product_id IS NOT NULL AND depot = (SELECT min(location) FROM checked_dim_depot WHERE NOT bad)
UNION ALL SELECT 'chain_quarter_average', count(DISTINCT month) FROM sold
WHERE month BETWEEN 10 AND 12 AND store_name = (SELECT min(store_name) FROM checked_dim_store WHERE NOT bad)""")

# The default statement of sql_over_warehouse_views (year 2022), over the same tables.
SQL_OVER_WAREHOUSE_VIEWS_SQL = _with(_FACT, """
SELECT s.store_name, d.month, count(*) AS sales, sum(f.amount) AS amount
FROM fact f
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_date d ON f.date_id = d.date_id
WHERE d.year = 2022
GROUP BY s.store_name, d.month
""")

# Stock and discount views.
STOCK_EXPIRY_BY_DEPOT_SQL = _with(_DIMS, f"""
SELECT d.location, CAST(date_trunc('month', {STOCK_DATE.format(c='s.expires_on')}) AS DATE) AS expiry_month,
       count(*) AS batches, count(DISTINCT s.product_id) AS products,
       CAST(sum(s.available_qty) AS BIGINT) AS units
FROM stock s JOIN inv_depots d ON s.depot_id = d.depot_id
GROUP BY s.depot_id, d.location, 2
""")

DEPOT_SELL_THROUGH_SQL = _with(_FACT + """,
sold AS (
  SELECT depot_id, product_id, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM sales_depot WHERE product_id IS NOT NULL GROUP BY 1, 2
),
on_hand AS (
  SELECT depot_id, product_id, CAST(sum(available_qty) AS BIGINT) AS units_on_hand
  FROM stock WHERE product_id IS NOT NULL AND depot_id IS NOT NULL GROUP BY 1, 2
)""", """
SELECT d.location, s.product_id, s.units_sold, o.units_on_hand,
       CAST(row_number() OVER (PARTITION BY d.location ORDER BY s.units_sold DESC NULLS FIRST, s.product_id)
            AS INTEGER) AS sell_rank
FROM sold s
LEFT JOIN on_hand o ON s.depot_id = o.depot_id AND s.product_id = o.product_id
JOIN inv_depots d ON s.depot_id = d.depot_id
""")

DISCOUNT_BAND_TOTALS_SQL = _with(_FACT, """
SELECT st.store_name,
       CASE WHEN p.discount_pct IS NULL THEN 'unknown' WHEN p.discount_pct <= 0 THEN 'none'
            WHEN p.discount_pct <= 10 THEN '1-10' WHEN p.discount_pct <= 25 THEN '11-25'
            ELSE 'over 25' END AS band,
       count(*) AS sales, CAST(sum(p.quantity) AS BIGINT) AS units,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS amount
FROM sales_depot p JOIN dim_store st ON p.store_id = st.store_id
GROUP BY 1, 2
""")

CHAIN_SHARE_BY_TOWN_SQL = _with(_FACT, """
SELECT location, year, store_name, quantity, amount,
       CAST(quantity AS DOUBLE) / nullif(sum(quantity) OVER (PARTITION BY location, year), 0) AS quantity_share,
       CAST(amount AS DOUBLE) / nullif(sum(amount) OVER (PARTITION BY location, year), 0) AS amount_share
FROM (SELECT s.location, CAST(year(d.sale_date) AS INTEGER) AS year, s.store_name, CAST(sum(d.quantity) AS BIGINT) AS quantity,
             CAST(sum(d.amount) AS DECIMAL(28,2)) AS amount
      FROM dedup_sales d JOIN dim_store s ON d.store_id = s.store_id GROUP BY 1, 2, 3)
""")

PRICE_DRIFT_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{system}' AS system, t.product_id, t.product_name, t.price, t.manufacturer,
       NOT EXISTS (SELECT 1 FROM {other} o WHERE o.product_name = t.product_name AND o.price = t.price) AS price_differs,
       NOT EXISTS (SELECT 1 FROM {other} o WHERE o.product_name = t.product_name
                   AND o.manufacturer IS NOT DISTINCT FROM t.manufacturer) AS manufacturer_differs
FROM {table} t
WHERE t.product_name IN (SELECT product_name FROM {other})
  AND NOT EXISTS (SELECT 1 FROM {other} o WHERE o.product_name = t.product_name AND o.price = t.price
                  AND o.manufacturer IS NOT DISTINCT FROM t.manufacturer)"""
    for system, table, other in [("sales", "src_products", "inv_products"), ("inventory", "inv_products", "src_products")])

MATCH_LEFTOVER_PRODUCTS_SQL = _with(_DIMS + """,
leftover AS (
  SELECT *, lower(trim(regexp_replace(product_name, ' +', ' ', 'g'), ' ')) AS name,
         lower(trim(regexp_replace(manufacturer, ' +', ' ', 'g'), ' ')) AS maker
  FROM inv_products WHERE product_id NOT IN (SELECT inv_product_id FROM crosswalk)
),
unused AS (
  SELECT *, lower(trim(regexp_replace(product_name, ' +', ' ', 'g'), ' ')) AS name,
         lower(trim(regexp_replace(manufacturer, ' +', ' ', 'g'), ' ')) AS maker
  FROM dim_product
  WHERE product_id NOT IN (SELECT product_id FROM crosswalk) AND product_id NOT IN (SELECT product_id FROM inv_products)
),
matched AS (
  SELECT l.product_id AS inv_product_id, l.price, same.product_id AS same_id, coalesce(same.product_id, u.product_id) AS product_id,
         coalesce(same.price, u.price) AS matched_price
  FROM leftover l
  LEFT JOIN dim_product same ON l.product_id = same.product_id
  LEFT JOIN unused u ON l.name = u.name AND l.maker IS NOT DISTINCT FROM u.maker
  QUALIFY row_number() OVER (PARTITION BY l.product_id ORDER BY abs(l.price - u.price), u.product_id) = 1
)""", """
SELECT inv_product_id, product_id, CASE WHEN same_id IS NOT NULL THEN 'id' WHEN product_id IS NOT NULL THEN 'text' END AS matched_by,
       CAST(price - matched_price AS DECIMAL(11,2)) AS price_gap
FROM matched""")

TRACE_SALES_TO_WAREHOUSE_SQL = _with(_CHECKED + """,
traced AS (
  SELECT sale_id, min(sale_id) OVER (PARTITION BY product_id, store_id, quantity, amount, discount_pct) AS kept_sale_id
  FROM clean_sales
),
published AS (SELECT sale_id, count(*) AS n FROM checked_fact_sales WHERE NOT bad GROUP BY sale_id)""", """
SELECT t.sale_id, t.kept_sale_id,
       CASE WHEN t.sale_id <> t.kept_sale_id THEN 'repeat'
            WHEN t.sale_id NOT IN (SELECT sale_id FROM sales_depot) THEN 'no_depot'
            WHEN p.n IS NULL THEN 'quarantined' ELSE 'published' END AS outcome,
       CASE WHEN t.sale_id = t.kept_sale_id THEN coalesce(p.n, 0) ELSE 0 END AS fact_rows
FROM traced t LEFT JOIN published p ON t.sale_id = p.sale_id""")

BACKUP_WAREHOUSE_SQL = _with("warehouse AS (" + BUILD_WAREHOUSE_SQL + ")", """
SELECT table_name, row_count - violations AS row_count, 0 AS differing_rows FROM warehouse""")

FIND_MISKEYED_AMOUNTS_SQL = _with(_REKEYED + """,
units AS (
  SELECT sale_id, product_id, quantity, amount, amount / quantity AS unit
  FROM rekeyed_products WHERE product_id IS NOT NULL AND quantity > 0 AND amount > 0
),
usual AS (SELECT product_id, median(unit) AS usual_unit_amount FROM units GROUP BY product_id)""", """
SELECT sale_id, u.product_id, quantity, amount, usual_unit_amount, unit / usual_unit_amount AS factor
FROM units u JOIN usual m ON u.product_id = m.product_id
WHERE unit / usual_unit_amount >= 10 OR unit / usual_unit_amount <= 0.1""")

_PLAIN = "lower(regexp_replace(trim({c}), ' +', ' ', 'g'))"
BUILD_PRODUCT_MASTER_SQL = f"""
WITH RECURSIVE records AS (
  SELECT system, product_id, price, {_PLAIN.format(c='product_name')} AS name, {_PLAIN.format(c='manufacturer')} AS maker
  FROM (SELECT 'sales' AS system, * FROM src_products UNION ALL SELECT 'inventory', * FROM inv_products)
),
links AS (
  SELECT DISTINCT a.product_id AS a, b.product_id AS b
  FROM records a JOIN records b ON a.price = b.price AND a.name = b.name AND a.maker IS NOT DISTINCT FROM b.maker
),
reach AS (
  SELECT product_id AS a, product_id AS b FROM records
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
masters AS (SELECT a AS product_id, min(b) AS master_id FROM reach GROUP BY a)
SELECT r.system, r.product_id, m.master_id, count(*) OVER (PARTITION BY m.master_id) AS records
FROM records r JOIN masters m ON r.product_id = m.product_id"""

_DATED = _REKEYED + "," + _DIMS + """,
dated AS (
  SELECT * FROM rekeyed
  QUALIFY row_number() OVER (PARTITION BY product_id, store_id, quantity, amount, sale_date, discount ORDER BY sale_id) = 1
),
depot_sales AS (
  SELECT d.*, dep.depot_id
  FROM dated d JOIN src_stores st ON d.store_id = st.store_id JOIN inv_depots dep ON st.location = dep.location
)"""

TRACE_BATCHES_TO_OUTLETS_SQL = _with(_DATED, f"""
SELECT b.stock_id, s.store_id, min(s.sale_date) AS first_sale_date, max(s.sale_date) AS last_sale_date,
       count(*) AS sales, sum(s.quantity) AS quantity
FROM depot_sales s JOIN stock b ON s.product_id = b.product_id AND s.depot_id = b.depot_id
 AND s.sale_date >= coalesce({STOCK_DATE.format(c='b.produced_on')}, s.sale_date)
 AND s.sale_date <= coalesce({STOCK_DATE.format(c='b.expires_on')}, s.sale_date)
GROUP BY b.stock_id, s.store_id""")

PLAN_DEPOT_TRANSFERS_SQL = _with(_DATED + f""",
today AS (SELECT max(sale_date) AS day FROM src_sales),
balance AS (
  SELECT product_id, depot_id, sum(units) AS units FROM (
    SELECT product_id, depot_id, available_qty AS units FROM stock, today
    WHERE {STOCK_DATE.format(c='expires_on')} > day AND depot_id IN (SELECT depot_id FROM inv_depots)
    UNION ALL
    SELECT product_id, depot_id, -quantity FROM depot_sales, today WHERE sale_date > day - 90
  ) WHERE product_id IS NOT NULL GROUP BY product_id, depot_id
),
ends AS (
  SELECT product_id, depot_id, units > 0 AS surplus, abs(units) AS units,
         sum(abs(units)) OVER (PARTITION BY product_id, units > 0 ORDER BY abs(units) DESC, depot_id) AS last
  FROM balance WHERE units <> 0
)""", """
SELECT a.product_id, a.depot_id AS from_depot_id, b.depot_id AS to_depot_id,
       least(a.last, b.last) - greatest(a.last - a.units, b.last - b.units) AS units
FROM ends a JOIN ends b ON a.product_id = b.product_id AND a.surplus AND NOT b.surplus
WHERE least(a.last, b.last) > greatest(a.last - a.units, b.last - b.units)""")

DISCOUNT_EFFECT_BY_CATEGORY_SQL = _with(_DATED + f""",
kinds AS (
  SELECT p.category, year(d.sale_date) AS year, quarter(d.sale_date) AS quarter, d.quantity,
         CASE WHEN {DISCOUNT_PCT.format(c='d.discount')} BETWEEN 1 AND 100 THEN 1
              WHEN d.discount IS NULL OR {DISCOUNT_PCT.format(c='d.discount')} = 0 THEN 0 END AS cut
  FROM dated d JOIN dim_product p ON d.product_id = p.product_id
)""", """
SELECT category, year, quarter, count(*) FILTER (cut = 1) AS discounted_sales, count(*) FILTER (cut = 0) AS undiscounted_sales,
       avg(quantity) FILTER (cut = 1) AS discounted_units, avg(quantity) FILTER (cut = 0) AS undiscounted_units,
       avg(quantity) FILTER (cut = 1) / nullif(avg(quantity) FILTER (cut = 0), 0) AS units_ratio
FROM kinds WHERE cut IS NOT NULL GROUP BY category, year, quarter""")

_STOCK_DATES = {c: STOCK_DATE.format(c=c) for c in ("produced_on", "expires_on")}
RELOAD_TYPED_WAREHOUSE_SQL = _with(_CHECKED, "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS row_count, count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_values "
    f"FROM checked_{table} WHERE NOT bad"
    for table, schema in WAREHOUSE_SCHEMAS.items() for i, f in enumerate(schema.fields, 1)
    for value in [_STOCK_DATES.get(f.name, f.name)]))

SOLD_OUT_ALERTS_SQL = _with(_DATED + """,
opening AS (
  SELECT depot_id, product_id, sum(available_qty) AS units FROM stock GROUP BY depot_id, product_id HAVING sum(available_qty) > 0
),
running AS (
  SELECT s.depot_id, s.product_id, s.sale_id, s.sale_date, s.quantity, o.units,
         sum(s.quantity) OVER (PARTITION BY s.depot_id, s.product_id ORDER BY s.sale_id) AS taken
  FROM depot_sales s JOIN opening o ON s.depot_id = o.depot_id AND s.product_id = o.product_id
  WHERE s.sale_date IS NOT NULL
)""", """
SELECT depot_id, product_id, sale_id, sale_date, taken - units AS units_short
FROM running WHERE taken >= units AND taken - quantity < units""")
