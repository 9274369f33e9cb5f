"""Reference DuckDB SQL for the opportunity jobs. Used to verify results in tests, and not optimized for scale."""

from quayside.plans.opportunities.dimension import OPPORTUNITIES

_KEY = ", ".join(OPPORTUNITIES.keys)
_OPPORTUNITY_KEY = "sls_oppty_src_oppty_sht_uid, geo_nm"
_OPPORTUNITY_KEY_NOT_NULL = (
    "sls_oppty_src_oppty_sht_uid IS NOT NULL AND geo_nm IS NOT NULL"
)
_KEY_NOT_NULL = f"{_OPPORTUNITY_KEY_NOT_NULL} AND oppty_close_cldr_dt IS NOT NULL"
_SAME_KEY = " AND ".join(f"s.{name} = t.{name}" for name in OPPORTUNITIES.keys)
_SAME_VALUES = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in OPPORTUNITIES.tracked
)
_HASH = f"sha1(concat_ws('||', {', '.join(OPPORTUNITIES.tracked)}))"
_RUN_TIME = "TIMESTAMP '2024-03-05 02:00:00'"
_SOURCE_TARGET_CTES = f"""incoming AS (SELECT *, {_HASH} AS new_hash FROM oppty_source),
stored AS (FROM oppty_target WHERE flag = 'N')"""

REWRITTEN_DIMENSION_SQL = f"""WITH {_SOURCE_TARGET_CTES}
SELECT * FROM oppty_target WHERE flag = 'Y'
UNION ALL
SELECT t.* FROM stored t ANTI JOIN incoming s ON {_SAME_KEY}
UNION ALL
SELECT t.* REPLACE (if(new_hash = hash_value, 'N', 'Y') AS flag,
                    if(new_hash = hash_value, updated_timestamp, {_RUN_TIME}) AS updated_timestamp)
FROM stored t JOIN incoming s ON {_SAME_KEY} WHERE hash_value IS NOT NULL
UNION ALL
SELECT s.* EXCLUDE (new_hash), {_RUN_TIME}, new_hash, t.version + 1, 'N', NULL
FROM stored t JOIN incoming s ON {_SAME_KEY} WHERE hash_value <> new_hash
UNION ALL
SELECT s.* EXCLUDE (new_hash), {_RUN_TIME}, new_hash, 1, 'N', NULL FROM incoming s ANTI JOIN stored t ON {_SAME_KEY}"""

SYNCHRONIZED_DIMENSION_SQL = f"""
WITH incoming AS (
    SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS variants
    FROM (SELECT DISTINCT * FROM oppty_source WHERE {_KEY_NOT_NULL})),
judged AS (
    SELECT *, flag = 'N' AND {_KEY_NOT_NULL}
              AND NOT EXISTS (FROM incoming s WHERE {_SAME_KEY} AND (variants > 1 OR ({_SAME_VALUES}))) AS closes
    FROM oppty_target t)
SELECT * EXCLUDE (closes)
         REPLACE (if(closes, 'Y', flag) AS flag, if(closes, {_RUN_TIME}, updated_timestamp) AS updated_timestamp)
FROM judged
UNION ALL
SELECT * EXCLUDE (variants), {_RUN_TIME}, {_HASH},
       coalesce((SELECT max(version) FROM oppty_target t WHERE {_SAME_KEY}), 0) + 1, 'N', NULL
FROM incoming s
WHERE variants = 1 AND NOT EXISTS (FROM oppty_target t WHERE flag = 'N' AND {_SAME_KEY} AND {_SAME_VALUES})"""

CHANGE_PREVIEW_SQL = f"""WITH {_SOURCE_TARGET_CTES}
SELECT {_KEY}, new_hash AS source_hash, hash_value AS target_hash, version AS target_version,
       CASE WHEN flag IS NULL THEN 'new' WHEN new_hash IS NULL THEN 'absent' WHEN hash_value IS NULL THEN 'undecided'
            WHEN hash_value = new_hash THEN 'unchanged' ELSE 'changed' END AS change
FROM incoming FULL JOIN stored USING ({_KEY})"""

COLUMN_CHANGES_SQL = f"WITH {_SOURCE_TARGET_CTES}" + " UNION ALL ".join(
    f"""
SELECT {_KEY}, version AS target_version, '{name}' AS column_name, t.{name}::VARCHAR AS old_value,
       s.{name}::VARCHAR AS new_value, coalesce(hash_value = new_hash, false) AS missed_by_hash
FROM incoming s JOIN stored t USING ({_KEY}) WHERE s.{name} IS DISTINCT FROM t.{name}"""
    for name in OPPORTUNITIES.tracked
)

TARGET_AUDIT_SQL = f"""
SELECT {_KEY}, count(*) AS row_count, count(*) FILTER (flag = 'N') AS current_rows,
       count(*) FILTER (flag IS NULL OR flag NOT IN ('N', 'Y')) AS bad_flag_rows,
       count(*) FILTER (hash_value IS DISTINCT FROM {_HASH}) AS bad_hash_rows,
       list(coalesce(version, 0)::BIGINT ORDER BY version) = range(1, count(*) + 1) AS versions_ok
FROM oppty_target GROUP BY {_KEY}
HAVING NOT ({_KEY_NOT_NULL}) OR current_rows <> 1 OR bad_flag_rows > 0 OR bad_hash_rows > 0 OR NOT versions_ok"""

MONTH_END_VALUE_SQL = f"""
WITH standing AS (
    SELECT cutoff::DATE - 1 AS month_end, geo_nm, sls_oppty_stat_nm, tov_usd_am
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) AS cutoffs (cutoff)
    JOIN oppty_target ON inserted_timestamp < cutoff AND (updated_timestamp IS NULL OR updated_timestamp >= cutoff)
    WHERE {_OPPORTUNITY_KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY cutoff, {_OPPORTUNITY_KEY}
        ORDER BY inserted_timestamp DESC, version DESC, sls_oppty_stat_nm DESC, tov_usd_am DESC) = 1)
SELECT month_end, geo_nm, sls_oppty_stat_nm, count(*) AS opportunities,
       coalesce(sum(tov_usd_am), 0)::DECIMAL(28, 2) AS value_usd
FROM standing GROUP BY ALL"""

STAGE_TRANSITIONS_SQL = f"""
WITH stays AS (
    SELECT {_OPPORTUNITY_KEY}, sls_oppty_stat_nm AS status, inserted_timestamp AS began
    FROM oppty_target WHERE {_OPPORTUNITY_KEY_NOT_NULL} AND status IS NOT NULL AND began IS NOT NULL
    QUALIFY lag(status) OVER (PARTITION BY {_OPPORTUNITY_KEY} ORDER BY began, status) IS DISTINCT FROM status),
moves AS (
    SELECT status AS from_status, lead(status) OVER in_order AS to_status,
           (epoch_us(lead(began) OVER in_order) - epoch_us(began)) / 86400e6 AS days
    FROM stays WINDOW in_order AS (PARTITION BY {_OPPORTUNITY_KEY} ORDER BY began, status))
SELECT from_status, to_status, count(*) AS transitions, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves WHERE to_status IS NOT NULL GROUP BY from_status, to_status"""

CLOSE_DATE_SLIPS_SQL = f"""
WITH dated AS (
    SELECT *, first_value(oppty_close_cldr_dt) OVER whole AS first_close_date,
           last_value(oppty_close_cldr_dt) OVER whole AS latest_close_date
    FROM oppty_target WHERE flag = 'N' AND {_KEY_NOT_NULL} AND inserted_timestamp IS NOT NULL
    WINDOW whole AS (PARTITION BY {_OPPORTUNITY_KEY} ORDER BY inserted_timestamp, oppty_close_cldr_dt
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT {_OPPORTUNITY_KEY}, count(DISTINCT oppty_close_cldr_dt) AS close_dates, first_close_date, latest_close_date,
       (latest_close_date - first_close_date)::INTEGER AS slip_days,
       count(*) FILTER (oppty_close_cldr_dt <> latest_close_date) AS stale_rows,
       coalesce(sum(tov_usd_am) FILTER (oppty_close_cldr_dt <> latest_close_date), 0)::DECIMAL(28, 2) AS stale_value_usd
FROM dated GROUP BY {_OPPORTUNITY_KEY}, first_close_date, latest_close_date HAVING close_dates > 1"""

TERRITORY_ROLLUP_SQL = """
WITH RECURSIVE territories AS (
    SELECT id,
           nullif((SELECT top_prnt_sls_tty_id FROM oppty_source
                   WHERE sls_tty_id = id AND top_prnt_sls_tty_id IS NOT NULL
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), id) AS parent,
           (SELECT coalesce(sum(tov_usd_am), 0) FROM oppty_source WHERE sls_tty_id = id) AS own
    FROM (SELECT sls_tty_id AS id FROM oppty_source UNION SELECT top_prnt_sls_tty_id FROM oppty_source)
    WHERE id IS NOT NULL),
paths AS (
    SELECT id, own, [id] AS path FROM territories WHERE parent IS NULL
    UNION ALL
    SELECT t.id, t.own, list_append(p.path, t.id) FROM territories t JOIN paths p ON t.parent = p.id),
trees AS (SELECT id, sum(own) AS total FROM (SELECT unnest(path) AS id, own FROM paths) GROUP BY id)
SELECT id AS territory_id, path[1] AS root_id, (len(path) - 1)::INTEGER AS depth,
       t.own::DECIMAL(28, 2) AS own_value_usd, total::DECIMAL(38, 2) AS tree_value_usd
FROM territories t LEFT JOIN paths USING (id) LEFT JOIN trees USING (id)"""

VALUE_BRIDGE_SQL = f"""
WITH versions AS (
    SELECT {_OPPORTUNITY_KEY}, inserted_timestamp, sls_oppty_stat_nm AS status, coalesce(tov_usd_am, 0) AS amount,
           coalesce(status NOT IN ('Won', 'Lost'), true) AS is_open
    FROM oppty_target WHERE {_OPPORTUNITY_KEY_NOT_NULL} AND inserted_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_OPPORTUNITY_KEY}, inserted_timestamp
        ORDER BY version DESC NULLS LAST, sls_oppty_stat_nm DESC NULLS LAST, tov_usd_am DESC NULLS LAST) = 1),
steps AS (
    SELECT *, lag(is_open, 1, false) OVER own AS was_open, lag(amount::DECIMAL(38, 2)) OVER own AS before
    FROM versions WINDOW own AS (PARTITION BY {_OPPORTUNITY_KEY} ORDER BY inserted_timestamp)),
months AS (
    SELECT geo_nm, date_trunc('month', inserted_timestamp)::DATE AS month_start,
           sum(if(is_open AND NOT was_open, amount, 0)) AS opened_usd,
           sum(if(is_open AND was_open, amount - before, 0)) AS revalued_usd,
           sum(if(was_open AND status = 'Won', before, 0)) AS won_usd,
           sum(if(was_open AND status = 'Lost', before, 0)) AS lost_usd,
           opened_usd + revalued_usd - won_usd - lost_usd AS change
    FROM steps GROUP BY geo_nm, month_start)
SELECT geo_nm, month_start, sum(change) OVER so_far - change AS opening_usd,
       opened_usd, revalued_usd, won_usd, lost_usd, sum(change) OVER so_far AS closing_usd
FROM months WINDOW so_far AS (PARTITION BY geo_nm ORDER BY month_start)"""

_RUN_COUNTS = f"""WITH {_SOURCE_TARGET_CTES},
matches AS (
    SELECT flag, hash_value, if(flag = 'N', (SELECT count(*) FROM incoming s WHERE {_SAME_KEY}), 0) AS matches
    FROM oppty_target t)
SELECT count(*) AS opening_rows,
       (SELECT count(*) FROM incoming s ANTI JOIN stored t ON {_SAME_KEY}) AS new_rows,
       (SELECT count(*) FROM incoming s JOIN stored t ON {_SAME_KEY} WHERE hash_value <> new_hash) AS changed_rows,
       coalesce(sum(matches - 1) FILTER (matches > 0 AND hash_value IS NOT NULL), 0)::BIGINT AS extra_rows,
       count(*) FILTER (flag IS NULL OR flag NOT IN ('N', 'Y') OR matches > 0 AND hash_value IS NULL) AS lost_rows,
       (SELECT count(*) FROM ({REWRITTEN_DIMENSION_SQL})) AS closing_rows
FROM matches"""

# Run timestamps are excluded because they depend on the system clock.
NIGHTLY_LEDGER_SQL = f"""
SELECT 1 AS run_no, * FROM ({_RUN_COUNTS})
UNION ALL
SELECT 2, *
FROM (WITH rewritten AS ({REWRITTEN_DIMENSION_SQL}), oppty_target AS (FROM rewritten) FROM ({_RUN_COUNTS}))"""
