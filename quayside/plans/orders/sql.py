"""Reference DuckDB SQL for the order jobs. Used to verify results in tests, and not optimized for scale."""

_FIELDS = "order_no, line_no, order_date, customer_no, customer_name, city, product_no, category, quantity, unit_price"

_SPLIT = """split AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, '(?s) *".*" *') THEN replace(trim(cell, ' ')[2:-2], '""', '"')
                    ELSE cell END
               FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)] AS cells
    FROM order_file_lines)"""


def _try_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS {sql_type}) END"


_DIGITS_PATTERN = "[0-9]{1,9}"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_STAGING_CTES = f"""{_SPLIT},
typed AS (
    SELECT line_id, file_name, line, len(f) AS field_count, upper(f[1]) AS order_no,
           {_try_cast_sql("f[2]", _DIGITS_PATTERN, "INTEGER")} AS line_no, {_try_cast_sql("f[3]", _DATE_PATTERN, "DATE")} AS order_date,
           upper(f[4]) AS customer_no, f[5] AS customer_name, f[6] AS city, upper(f[7]) AS product_no, f[8] AS category,
           {_try_cast_sql("f[9]", _DIGITS_PATTERN, "INTEGER")} AS quantity,
           {_try_cast_sql("f[10]", _DIGITS_PATTERN + "([.][0-9][0-9]?)?", "DECIMAL(18, 2)")} AS unit_price
    FROM (SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN cells] AS f FROM split)),
staged AS (
    SELECT *, (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount,
           CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN line = '{_FIELDS.replace(" ", "")}' THEN 'header'
                WHEN field_count <> 10 THEN 'field_count'
                WHEN order_no IS NULL OR customer_no IS NULL OR product_no IS NULL THEN 'missing_code'
                WHEN coalesce(line_no, 0) = 0 THEN 'bad_line_no' WHEN order_date IS NULL THEN 'bad_date'
                WHEN coalesce(quantity, 0) = 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL THEN 'bad_price' END AS reason
    FROM typed),
winners AS (FROM staged WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY order_no, line_no))"""

TYPED_LINES_SQL = f"""WITH {_SPLIT}
SELECT line_id, f[1] AS order_no, {_try_cast_sql("f[2]", "[+-]?[0-9]+", "INTEGER")} AS line_no,
       {_try_cast_sql("f[3]", f" *{_DATE_PATTERN} *", "TIMESTAMP")} AS order_date, f[4] AS customer_no, f[5] AS customer_name,
       f[6] AS city, f[7] AS product_no, f[8] AS category, {_try_cast_sql("f[9]", "[+-]?[0-9]+", "INTEGER")} AS quantity,
       {_try_cast_sql("f[10]", " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *", "DOUBLE")} AS unit_price,
       len(f) <> 10 OR (f[2] IS NOT NULL AND line_no IS NULL) OR (f[3] IS NOT NULL AND order_date IS NULL)
           OR (f[9] IS NOT NULL AND quantity IS NULL) OR (f[10] IS NOT NULL AND unit_price IS NULL) AS malformed
FROM (SELECT *, [nullif(cell, '') FOR cell IN cells] AS f FROM split
      QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name))
WHERE trim(line, ' ') <> ''"""

LOADED_ORDER_LINES_SQL = (
    f"WITH {_STAGING_CTES} SELECT {_FIELDS}, amount, line_id FROM winners"
)

REJECTED_LINES_SQL = f"WITH {_STAGING_CTES} SELECT line_id, file_name, line, reason FROM staged WHERE reason IS NOT NULL"

_SAME_VALUES_CONDITION = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM w.{name}" for name in _FIELDS.split(", ")
)

SUPERSEDED_LINES_SQL = f"""WITH {_STAGING_CTES}
SELECT s.line_id, s.file_name, order_no, line_no, w.line_id AS kept_line_id,
       if({_SAME_VALUES_CONDITION}, 'repeat', 'corrected') AS kind
FROM staged s JOIN winners w USING (order_no, line_no) WHERE s.reason IS NULL AND s.line_id <> w.line_id"""

LOAD_RECONCILIATION_SQL = f"""WITH {_STAGING_CTES}
SELECT s.file_name, count(*) AS total_lines, count(s.reason) AS rejected_lines,
       count(*) FILTER (s.reason IS NULL AND w.line_id IS NULL) AS superseded_lines, count(w.line_id) AS loaded_lines,
       coalesce(sum(w.amount), 0)::DECIMAL(38, 2) AS loaded_amount
FROM staged s LEFT JOIN winners w ON w.line_id = s.line_id GROUP BY s.file_name"""

# The dimension queries omit surrogate keys because their values are arbitrary.
PRODUCT_ATTRIBUTES_SQL = f"""WITH {_STAGING_CTES}
SELECT product_no, last(category ORDER BY order_date, line_id) FILTER (category IS NOT NULL) AS category,
       last(unit_price ORDER BY order_date, line_id) AS unit_price
FROM winners GROUP BY product_no"""

CUSTOMER_ATTRIBUTES_SQL = f"""WITH {_STAGING_CTES}
SELECT customer_no,
       last(customer_name ORDER BY order_date, line_id) FILTER (customer_name IS NOT NULL) AS customer_name,
       last(city ORDER BY order_date, line_id) FILTER (city IS NOT NULL) AS city, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT order_no) AS order_count
FROM winners GROUP BY customer_no"""

SALES_CUBE_SQL = f"""WITH {_STAGING_CTES}
SELECT grouping(order_month, category, city)::INTEGER AS rolled_up, order_month, category, city, count(*) AS line_count,
       count(DISTINCT order_no) AS order_count, count(DISTINCT customer_no) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM winners)
GROUP BY CUBE (order_month, category, city) HAVING count(*) > 0"""

COHORT_RETENTION_SQL = f"""WITH {_STAGING_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_no, date_trunc('month', min(order_date))::DATE AS cohort_month
          FROM winners GROUP BY customer_no))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_offset,
       count(DISTINCT customer_no) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(amount) AS revenue
FROM winners JOIN cohorts USING (customer_no) GROUP BY cohort_month, month_offset, cohort_size"""

BASKET_PAIRS_SQL = f"""WITH {_STAGING_CTES},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_no) AS orders
    FROM (SELECT DISTINCT order_no, product_no FROM winners))
SELECT a.product_no AS product_a, b.product_no AS product_b, count(*) AS together, a.orders AS orders_a,
       b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) / a.orders * (SELECT count(DISTINCT order_no) FROM winners) / b.orders AS lift
FROM baskets a JOIN baskets b ON b.order_no = a.order_no AND a.product_no < b.product_no
GROUP BY a.product_no, b.product_no, a.orders, b.orders HAVING count(*) >= 2"""

ORDER_TOTALS_SQL = f"""WITH {_STAGING_CTES}
SELECT order_no, min(order_date) AS order_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(amount) AS amount
FROM winners GROUP BY order_no"""

STAR_LINES_SQL = """
SELECT l_orderkey, l_linenumber, o_custkey, l_partkey, l_suppkey, o_orderdate::DATE AS order_date, l_quantity,
       l_extendedprice * (1 - l_discount) AS net_amount,
       count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies,
       CASE WHEN o_orderkey IS NULL THEN 'no_order' WHEN c_custkey IS NULL THEN 'no_customer'
            WHEN p_partkey IS NULL THEN 'no_part' WHEN s_suppkey IS NULL THEN 'no_supplier' ELSE 'loaded' END AS status
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount) = 1"""

CUSTOMER_SCORES_SQL = f"""WITH {_STAGING_CTES}
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (SELECT customer_no, ((SELECT max(order_date) FROM winners) - max(order_date))::INTEGER AS recency_days,
             count(DISTINCT order_no) AS order_count, sum(amount) AS revenue
      FROM winners GROUP BY customer_no)"""
