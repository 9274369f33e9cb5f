"""DuckDB reference queries that tests compare the retail jobs against. They are not optimised for scale."""

_LANDED_CTE = """landed AS (
    SELECT line_id, dump_date, nullif(sale_id, '') AS sale_id, nullif(product_id, '') AS product_id,
           quantity_sold, nullif(vendor_id, '') AS vendor_id, sale_date, sale_amount,
           nullif(sale_currency, '') AS sale_currency, dense_rank() OVER (ORDER BY dump_date) AS day_no
    FROM sales_landing)"""


def _build_refinement_ctes(carry_over_condition: str) -> str:
    return f"""RECURSIVE {_LANDED_CTE},
days AS (SELECT day_no, dump_date, bool_or(sale_id IS NULL) AS has_null_id FROM landed GROUP BY ALL),
hold_steps AS (
    SELECT 0::BIGINT AS day_no, NULL::BIGINT AS line_id, NULL::VARCHAR AS sale_id,
           NULL::INTEGER AS quantity_sold, NULL::VARCHAR AS vendor_id
    UNION ALL (
        WITH today AS (SELECT d.* FROM days d JOIN hold_steps h ON d.day_no = h.day_no + 1 AND h.line_id IS NULL)
        SELECT day_no, NULL, NULL, NULL, NULL FROM today
        UNION ALL
        SELECT l.day_no, l.line_id, l.sale_id, coalesce(l.quantity_sold, h.quantity_sold) AS quantity,
               coalesce(l.vendor_id, h.vendor_id) AS vendor
        FROM landed l JOIN today t ON t.day_no = l.day_no LEFT JOIN hold_steps h ON h.sale_id = l.sale_id
        WHERE quantity IS NULL OR vendor IS NULL
        UNION ALL
        SELECT t.day_no, h.line_id, h.sale_id, h.quantity_sold, h.vendor_id
        FROM hold_steps h JOIN today t ON t.day_no = h.day_no + 1
        ANTI JOIN landed l ON l.day_no = t.day_no AND l.sale_id = h.sale_id
        WHERE h.line_id IS NOT NULL AND {carry_over_condition})),
hold AS (
    SELECT h.day_no, h.line_id, l.dump_date, h.sale_id, l.product_id, h.quantity_sold, h.vendor_id,
           l.sale_date, l.sale_amount, l.sale_currency,
           CASE WHEN h.quantity_sold IS NULL THEN 'Qty sold is null' ELSE 'Vendor_ID is null' END AS hold_reason
    FROM hold_steps h JOIN landed l USING (line_id)),
pairs AS (
    SELECT l.dump_date, l.sale_id, l.product_id, coalesce(l.quantity_sold, h.quantity_sold) AS quantity_sold,
           coalesce(l.vendor_id, h.vendor_id) AS vendor_id, l.sale_date, l.sale_amount, l.sale_currency
    FROM landed l LEFT JOIN hold h ON h.day_no = l.day_no - 1 AND h.sale_id = l.sale_id)"""


_REFINEMENT_CTES = _build_refinement_ctes("h.sale_id IS NOT NULL AND NOT t.has_null_id")
_COMPLETE_SALE_CONDITION = "s.quantity_sold IS NOT NULL AND s.vendor_id IS NOT NULL"

VALID_SALES_SQL = (
    f"WITH {_REFINEMENT_CTES} SELECT * FROM pairs s WHERE {_COMPLETE_SALE_CONDITION}"
)

HELD_SALES_SQL = f"""WITH {_REFINEMENT_CTES}
SELECT d.dump_date, h.* EXCLUDE (day_no, line_id, dump_date) FROM hold h JOIN days d ON d.day_no = h.day_no"""

LOST_SALES_SQL = f"""WITH {_REFINEMENT_CTES}
SELECT d.dump_date AS lost_date, h.* EXCLUDE (day_no, line_id, dump_date)
FROM hold h JOIN days d ON d.day_no = h.day_no + 1
ANTI JOIN landed l ON l.day_no = d.day_no AND l.sale_id = h.sale_id
WHERE h.sale_id IS NULL OR d.has_null_id"""

LOSSLESS_HOLD_SQL = f"""WITH {_build_refinement_ctes("true")}
SELECT * EXCLUDE (day_no) FROM hold WHERE day_no = (SELECT max(day_no) FROM days)"""

HOLD_LEDGER_SQL = f"""WITH {_REFINEMENT_CTES},
opening AS (
    SELECT d.day_no,
           CASE WHEN EXISTS (FROM landed l WHERE l.day_no = d.day_no AND l.sale_id = h.sale_id) THEN 'matched'
                WHEN h.sale_id IS NULL OR d.has_null_id THEN 'lost' ELSE 'carried' END AS fate
    FROM hold h JOIN days d ON d.day_no = h.day_no + 1)
SELECT d.dump_date,
       (SELECT count(*) FROM landed l WHERE l.day_no = d.day_no) AS landed_rows,
       (SELECT count(*) FROM opening o WHERE o.day_no = d.day_no) AS opening_rows,
       (SELECT count(*) FROM opening o WHERE o.day_no = d.day_no AND fate = 'matched') AS matched_rows,
       (SELECT count(*) FROM opening o WHERE o.day_no = d.day_no AND fate = 'carried') AS carried_rows,
       (SELECT count(*) FROM opening o WHERE o.day_no = d.day_no AND fate = 'lost') AS lost_rows,
       (SELECT count(*) FROM pairs s WHERE s.dump_date = d.dump_date AND {_COMPLETE_SALE_CONDITION}) AS valid_rows,
       (SELECT count(*) FROM pairs s WHERE s.dump_date = d.dump_date AND NOT ({_COMPLETE_SALE_CONDITION})) AS newly_held_rows,
       (SELECT count(*) FROM hold h WHERE h.day_no = d.day_no) AS closing_rows
FROM days d"""


def _build_report_sql(sales_table: str) -> str:
    return f"""
SELECT s.dump_date, s.sale_id, s.product_id, nullif(p.product_name, '') AS product_name, s.vendor_id,
       nullif(v.vendor_name, '') AS vendor_name, nullif(v.vendor_add_city, '') AS vendor_add_city,
       nullif(v.vendor_add_state, '') AS vendor_add_state, nullif(v.vendor_add_country, '') AS vendor_add_country,
       s.quantity_sold, s.quantity_sold * p.product_price AS sale_amount_currency, s.sale_currency,
       sale_amount_currency / nullif(r.exchange_value, 0) AS sale_amount_usd, s.sale_date
FROM {sales_table} s
JOIN product_master p ON p.product_id = s.product_id
JOIN usd_rates r ON r.currency_symbol = s.sale_currency
JOIN vendor_master v ON v.vendor_id = s.vendor_id
WHERE {_COMPLETE_SALE_CONDITION}"""


COMPLETE_SALES_REPORT_SQL = f"WITH {_LANDED_CTE} SELECT * EXCLUDE (dump_date) FROM ({_build_report_sql('landed')})"

DAILY_REPORTS_SQL = f"WITH {_REFINEMENT_CTES} {_build_report_sql('pairs')}"

CONTROL_TOTALS_SQL = f"""WITH {_REFINEMENT_CTES}, report AS ({_build_report_sql("pairs")})
SELECT d.dump_date,
       (SELECT count(*) FROM landed l WHERE l.day_no = d.day_no) AS landed_rows,
       (SELECT count(*) FROM pairs s WHERE s.dump_date = d.dump_date AND {_COMPLETE_SALE_CONDITION}) AS valid_rows,
       (SELECT count(*) FROM hold h WHERE h.day_no = d.day_no) AS hold_rows,
       (SELECT count(*) FROM report r WHERE r.dump_date = d.dump_date) AS report_rows
FROM days d"""

_RELEASES_CTE = """releases AS (
    SELECT sale_id, min(dump_date) AS held_date,
           min(dump_date) FILTER (quantities > 0 AND vendors > 0) AS released_date,
           arg_min(quantities, dump_date) AS first_quantities
    FROM (SELECT sale_id, dump_date, count(quantity_sold) OVER so_far AS quantities,
                 count(vendor_id) OVER so_far AS vendors
          FROM sales_landing WHERE sale_id IS NOT NULL WINDOW so_far AS (PARTITION BY sale_id ORDER BY dump_date))
    GROUP BY sale_id)"""

HOLD_AGING_SQL = f"""WITH {_RELEASES_CTE}
SELECT sale_id, held_date, released_date,
       CASE WHEN first_quantities = 0 THEN 'Qty sold is null' ELSE 'Vendor_ID is null' END AS hold_reason,
       (coalesce(released_date, (SELECT max(dump_date) FROM sales_landing)) - held_date)::INTEGER AS days_held
FROM releases WHERE released_date IS DISTINCT FROM held_date"""


def _build_latest_values_sql(order_by: str) -> str:
    columns = [
        "product_id",
        "quantity_sold",
        "vendor_id",
        "sale_date",
        "sale_amount",
        "sale_currency",
    ]
    return ", ".join(
        f"last({name} ORDER BY {order_by}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in columns
    )


RELEASED_SALES_SQL = f"""WITH {_RELEASES_CTE}
SELECT sale_id, {_build_latest_values_sql("dump_date, line_id")}, released_date, (released_date - held_date)::INTEGER AS days_held
FROM sales_landing JOIN releases USING (sale_id) WHERE dump_date <= released_date
GROUP BY sale_id, released_date, held_date"""

UPSERTED_SALES_SQL = f"""
SELECT sale_id, {_build_latest_values_sql("dump_date, line_id")}, min(dump_date) AS first_dump_date,
       max(dump_date) AS last_dump_date, count(*) AS landed_rows
FROM sales_landing WHERE sale_id IS NOT NULL GROUP BY sale_id"""

_MART_CTES = f"""
merged AS (SELECT sale_id, {_build_latest_values_sql("line_id")} FROM sales_landing WHERE sale_id IS NOT NULL GROUP BY sale_id),
products AS (
    FROM product_master QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_updated_date DESC,
        product_name DESC, product_price DESC, product_price_currency DESC) = 1),
vendors AS (
    FROM vendor_master QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY vendor_updated_date DESC,
        vendor_name DESC, vendor_add_street DESC, vendor_add_city DESC, vendor_add_state DESC,
        vendor_add_country DESC, vendor_add_zip DESC) = 1),
mart AS (
    SELECT s.sale_id, s.product_id, p.product_name, s.vendor_id, v.vendor_name, v.vendor_add_city, v.vendor_add_state,
           v.vendor_add_country, s.quantity_sold,
           coalesce(s.sale_amount, s.quantity_sold * p.product_price) AS sale_amount_currency, s.sale_currency,
           sale_amount_currency / r.exchange_value AS sale_amount_usd, s.sale_date
    FROM merged s
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN vendors v ON v.vendor_id = s.vendor_id
    LEFT JOIN usd_rates r ON r.currency_symbol = s.sale_currency AND r.exchange_value > 0
        AND r.exchange_date <= s.sale_date
    WHERE {_COMPLETE_SALE_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY r.exchange_date DESC, r.exchange_value DESC) = 1)"""

SALES_MART_SQL = f"WITH {_MART_CTES} SELECT * FROM mart"

REVENUE_ROLLUP_SQL = f"""WITH {_MART_CTES}
SELECT (3 - grouping(vendor_add_country) - grouping(vendor_add_state) - grouping(vendor_add_city))::INTEGER AS level,
       vendor_add_country, vendor_add_state, vendor_add_city, count(*) AS sale_count,
       coalesce(sum(quantity_sold), 0)::BIGINT AS units, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(sale_amount_usd), 0) AS revenue_usd, count(*) - count(sale_amount_usd) AS unpriced_sales
FROM mart GROUP BY ROLLUP (vendor_add_country, vendor_add_state, vendor_add_city)"""

TOP_PRODUCTS_SQL = f"""WITH {_MART_CTES}
SELECT vendor_add_country,
       row_number() OVER (PARTITION BY vendor_add_country ORDER BY sum(quantity_sold) DESC, product_id)::INTEGER
           AS rank,
       product_id, max(product_name) AS product_name, sum(quantity_sold)::BIGINT AS units, count(*) AS sale_count,
       coalesce(sum(sale_amount_usd), 0) AS revenue_usd
FROM mart WHERE vendor_add_country IS NOT NULL AND product_id IS NOT NULL
GROUP BY vendor_add_country, product_id QUALIFY rank <= 10"""

VENDOR_TREND_SQL = f"""WITH {_MART_CTES},
daily AS (
    SELECT vendor_id, sale_date::DATE AS sale_day, sum(quantity_sold)::BIGINT AS units,
           coalesce(sum(sale_amount_usd), 0) AS revenue_usd
    FROM mart WHERE sale_date IS NOT NULL AND quantity_sold > 0 GROUP BY ALL)
SELECT d.vendor_id, d.sale_day, d.units, d.revenue_usd,
       sum(e.revenue_usd) FILTER (d.sale_day - e.sale_day < 7) AS revenue_7d_usd,
       sum(e.revenue_usd) AS running_revenue_usd,
       (d.units - coalesce(sum(e.units) FILTER (d.sale_day - e.sale_day = 1), 0))::BIGINT AS units_change
FROM daily d JOIN daily e ON e.vendor_id = d.vendor_id AND e.sale_day <= d.sale_day
GROUP BY d.vendor_id, d.sale_day, d.units, d.revenue_usd"""

REPRICED_SALES_SQL = """
SELECT s.line_id, s.sale_id, s.product_id, p.product_price AS unit_price, p.product_price_currency AS price_currency,
       r.exchange_value, s.quantity_sold * p.product_price / r.exchange_value AS list_amount_usd
FROM sales_landing s
LEFT JOIN product_master p
       ON p.product_id = s.product_id AND p.product_price IS NOT NULL AND p.product_updated_date <= s.sale_date
LEFT JOIN usd_rates r
       ON r.currency_symbol = p.product_price_currency AND r.exchange_value > 0 AND r.exchange_date <= s.sale_date
WHERE s.quantity_sold IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY p.product_updated_date DESC, p.product_price DESC,
    p.product_price_currency DESC, r.exchange_date DESC, r.exchange_value DESC) = 1"""


def _build_column_profile_sql(column_name: str, is_string: bool) -> str:
    padding_condition = "value LIKE ' %' OR value LIKE '% '" if is_string else "false"
    return f"""
SELECT dump_date, '{column_name}' AS column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       coalesce(sum(n) FILTER ({padding_condition}), 0)::BIGINT AS padded_count
FROM (SELECT dump_date, {column_name} AS value, count(*) AS n FROM sales_landing GROUP BY ALL) GROUP BY dump_date"""


FEED_PROFILE_SQL = " UNION ALL ".join(
    [
        _build_column_profile_sql(name, True)
        for name in ("sale_id", "product_id", "vendor_id", "sale_currency")
    ]
    + [
        _build_column_profile_sql(name, False)
        for name in ("quantity_sold", "sale_date", "sale_amount")
    ]
)

JOIN_EXCEPTIONS_SQL = f"""WITH {_LANDED_CTE},
counted AS (
    SELECT line_id, sale_id, product_id, vendor_id, sale_currency,
           (SELECT count(*) FROM product_master p WHERE p.product_id = s.product_id) AS product_rows,
           (SELECT count(*) FROM usd_rates r WHERE r.currency_symbol = s.sale_currency) AS rate_rows,
           (SELECT count(*) FROM vendor_master v WHERE v.vendor_id = s.vendor_id) AS vendor_rows
    FROM landed s WHERE {_COMPLETE_SALE_CONDITION})
SELECT *, product_rows * rate_rows * vendor_rows AS report_rows,
       CASE WHEN report_rows = 0 THEN 'dropped' ELSE 'multiplied' END AS outcome
FROM counted WHERE report_rows <> 1"""

MASTER_DATA_DEFECTS_SQL = f"""WITH {_LANDED_CTE},
listed (column_name, value) AS (
    SELECT 'product_id', nullif(product_id, '') FROM product_master
    UNION ALL SELECT 'sale_currency', nullif(currency_symbol, '') FROM usd_rates
    UNION ALL SELECT 'vendor_id', nullif(vendor_id, '') FROM vendor_master),
used AS (
    SELECT column_name, value, count(*) AS sales
    FROM (SELECT unnest(['product_id', 'sale_currency', 'vendor_id']) AS column_name,
                 unnest([product_id, sale_currency, vendor_id]) AS value
          FROM landed s WHERE {_COMPLETE_SALE_CONDITION})
    GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM listed l WHERE l.column_name = u.column_name AND l.value = u.value) AS master_rows,
           EXISTS (FROM listed l WHERE l.column_name = u.column_name AND l.value = upper(trim(u.value, ' '))) AS is_near
    FROM used u)
SELECT column_name, value,
       CASE WHEN value IS NULL THEN 'absent' WHEN master_rows > 1 THEN 'repeated'
            WHEN is_near THEN 'misspelt' ELSE 'unlisted' END AS defect,
       master_rows, sales
FROM counted WHERE master_rows <> 1"""

AMOUNT_VARIANCE_SQL = """
WITH prices AS (
    FROM product_master WHERE isfinite(product_price)
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY product_updated_date DESC, product_price DESC, product_price_currency DESC) = 1)
SELECT line_id, sale_id, vendor_id, s.product_id, sale_currency, sale_amount,
       quantity_sold * product_price AS list_amount, sale_amount - list_amount AS difference
FROM sales_landing s JOIN prices p ON p.product_id = s.product_id AND p.product_price_currency = s.sale_currency
WHERE isfinite(sale_amount) AND abs(difference) > 0.005"""

QUANTITY_OUTLIERS_SQL = """
WITH sold AS (FROM sales_landing WHERE product_id IS NOT NULL AND quantity_sold > 0),
quartiles AS (
    SELECT product_id, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT product_id, list(quantity_sold ORDER BY quantity_sold) AS sorted FROM sold GROUP BY product_id))
SELECT line_id, sale_id, product_id, quantity_sold, q1, q3, q3 + 3 * greatest(1, q3::BIGINT - q1) AS upper_fence
FROM sold JOIN quartiles USING (product_id) WHERE quantity_sold > upper_fence"""

LATE_RESTATEMENT_SQL = """
WITH firsts AS (
    SELECT sale_date::DATE AS sale_day, dump_date FROM sales_landing WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY dump_date, line_id) = 1)
SELECT sale_day, dump_date, (dump_date - sale_day)::INTEGER AS lag_days, count(*) AS new_sales,
       sum(count(*)) OVER (PARTITION BY sale_day ORDER BY dump_date)::BIGINT AS known_sales,
       known_sales / sum(count(*)) OVER (PARTITION BY sale_day) AS known_share
FROM firsts WHERE sale_day IS NOT NULL GROUP BY sale_day, dump_date"""

FREQUENT_VALUES_SQL = """
SELECT column_name, value, count(*) AS estimated_rows, (SELECT count(*) FROM sales_landing) AS total_rows
FROM sales_landing UNPIVOT (value FOR column_name IN (vendor_id, product_id, sale_currency))
GROUP BY column_name, value HAVING 100 * count(*) >= (SELECT count(*) FROM sales_landing)"""

DISTINCT_SALE_LINES_SQL = (
    "SELECT DISTINCT * EXCLUDE (line_id, dump_date) FROM sales_landing"
)

HOURLY_REVENUE_SQL = f"""
WITH priced AS (
    SELECT date_trunc('hour', sale_date) AS hour_start, sale_currency, quantity_sold,
           quantity_sold
           * (SELECT product_price FROM product_master p WHERE p.product_id = s.product_id AND product_price IS NOT NULL
              ORDER BY product_updated_date DESC, product_price DESC LIMIT 1)
           / (SELECT exchange_value FROM usd_rates r WHERE r.currency_symbol = s.sale_currency AND exchange_value > 0
              ORDER BY exchange_date DESC, exchange_value DESC LIMIT 1) AS revenue
    FROM sales_landing s WHERE {_COMPLETE_SALE_CONDITION} AND sale_date IS NOT NULL)
SELECT hour_start, sale_currency, count(*) AS line_count, sum(quantity_sold)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue_usd, count(*) - count(revenue) AS unpriced_lines
FROM priced GROUP BY hour_start, sale_currency"""
