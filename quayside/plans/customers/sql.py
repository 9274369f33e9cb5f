"""DuckDB reference queries that tests compare the customer jobs against. Not designed to scale."""

_COLUMNS = "id, job, address, flag, version, hash_value, start_date, end_date"

# Full snapshots, with each row tagged by its load's action. A 'tick' sentinel row keeps an empty table recursing.
_SNAPSHOTS = f"""RECURSIVE
loads AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no FROM customer_source GROUP BY load_date),
incoming AS (
    SELECT *, sha1(concat_ws('||', job, address)) AS hash_value
    FROM (SELECT DISTINCT * FROM customer_source) JOIN loads USING (load_date)
    QUALIFY id IS NULL OR count(*) OVER (PARTITION BY load_date, id) = 1),
states AS (
    (SELECT 0::BIGINT AS load_no, 'keep' AS action, {_COLUMNS} FROM customer_target
     UNION ALL BY NAME SELECT 0 AS load_no, 'tick' AS action)
    UNION ALL (
        WITH due AS (SELECT l.load_no FROM loads l JOIN states t ON l.load_no = t.load_no + 1 AND t.action = 'tick'),
        met AS (
            SELECT d.load_no, t, s, coalesce(t.flag = 'N' AND t.hash_value <> s.hash_value, false) AS closes
            FROM states t JOIN due d ON d.load_no = t.load_no + 1
            LEFT JOIN incoming s ON s.load_no = d.load_no AND s.id = t.id)
        SELECT load_no, CASE WHEN t.action = 'tick' THEN 'tick' WHEN closes THEN 'close' ELSE 'keep' END,
               t.id, t.job, t.address, if(closes, 'Y', t.flag), t.version, t.hash_value, t.start_date,
               if(closes, s.start_date, t.end_date)
        FROM met
        UNION ALL
        SELECT load_no, 'succeed', s.id, s.job, s.address, 'N', t.version + 1, s.hash_value,
               s.start_date, DATE '9999-12-31'
        FROM met WHERE closes
        UNION ALL
        SELECT s.load_no, 'insert', s.id, s.job, s.address, 'N', 1, s.hash_value, s.start_date, DATE '9999-12-31'
        FROM incoming s JOIN due d ON d.load_no = s.load_no ANTI JOIN states t ON t.id = s.id))"""

MERGED_DIMENSION_SQL = f"""WITH {_SNAPSHOTS}
SELECT {_COLUMNS} FROM states WHERE action <> 'tick' AND load_no = (SELECT count(*) FROM loads)"""

CHANGE_FEED_SQL = f"""WITH {_SNAPSHOTS}
SELECT load_date, action, {_COLUMNS} FROM states JOIN loads USING (load_no) WHERE action NOT IN ('tick', 'keep')"""

SNAPSHOT_SUMMARY_SQL = f"""WITH {_SNAPSHOTS}
SELECT load_no::INTEGER AS snapshot_no, load_date, count(*) - 1 AS total_rows,
       count(*) FILTER (flag = 'N') AS current_rows,
       count(*) FILTER (flag = 'Y') AS history_rows, count(DISTINCT id) AS distinct_ids, max(version) AS max_version
FROM states LEFT JOIN loads USING (load_no) GROUP BY load_no, load_date"""

SOURCE_CHECKS_SQL = """
WITH sent AS (SELECT id, job, address, start_date, load_date, count(*) AS copies FROM customer_source GROUP BY ALL)
SELECT *, 'null_id' AS issue FROM sent WHERE id IS NULL
UNION ALL SELECT *, 'null_start' FROM sent WHERE start_date IS NULL
UNION ALL SELECT *, 'repeat' FROM sent WHERE copies > 1
UNION ALL SELECT *, 'conflict' FROM sent s
    WHERE (SELECT count(*) FROM sent o WHERE o.id = s.id AND o.load_date = s.load_date) > 1
UNION ALL SELECT *, 'closed_id' FROM sent s
    WHERE EXISTS (FROM customer_target t WHERE t.id = s.id)
      AND NOT EXISTS (FROM customer_target t WHERE t.id = s.id AND t.flag = 'N')
UNION ALL SELECT *, 'backdated' FROM sent s
    WHERE EXISTS (FROM customer_target t WHERE t.id = s.id AND t.start_date > s.start_date)
       OR EXISTS (FROM sent o WHERE o.id = s.id AND o.load_date < s.load_date AND o.start_date > s.start_date)"""

INTERVAL_AUDIT_SQL = """
WITH periods AS (SELECT DISTINCT id, start_date, end_date FROM customer_target WHERE id IS NOT NULL),
reached AS (
    SELECT *, max(end_date) OVER (PARTITION BY id ORDER BY start_date, end_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM periods WHERE end_date > start_date)
SELECT *, 'empty' AS issue, (start_date - end_date)::INTEGER AS days FROM periods WHERE end_date <= start_date
UNION ALL SELECT id, start_date, end_date, 'gap', (start_date - reach)::INTEGER FROM reached WHERE start_date > reach
UNION ALL SELECT id, start_date, end_date, 'overlap', (least(reach, end_date) - start_date)::INTEGER
    FROM reached WHERE start_date < reach"""

REBUILT_HISTORY_SQL = """
WITH observations AS (
    FROM (FROM customer_source UNION ALL BY NAME SELECT id, job, address, start_date FROM customer_target)
    WHERE id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, start_date ORDER BY load_date DESC, job DESC, address DESC) = 1),
changes AS (
    FROM observations WINDOW in_order AS (PARTITION BY id ORDER BY start_date)
    QUALIFY row_number() OVER in_order = 1 OR lag(job) OVER in_order IS DISTINCT FROM job
         OR lag(address) OVER in_order IS DISTINCT FROM address)
SELECT id, job, address, if(lead(start_date) OVER in_order IS NULL, 'N', 'Y') AS flag,
       row_number() OVER in_order::INTEGER AS version, sha1(concat_ws('||', job, address)) AS hash_value, start_date,
       coalesce(lead(start_date) OVER in_order, DATE '9999-12-31') AS end_date
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY start_date)"""

STALE_CUSTOMERS_SQL = f"""WITH {_SNAPSHOTS},
merged AS (
    FROM states JOIN loads USING (load_no) WHERE action IN ('succeed', 'insert')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no DESC) = 1),
latest AS (
    FROM (FROM customer_source UNION ALL BY NAME SELECT id, job, address, start_date FROM customer_target)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_date DESC, load_date DESC, job DESC, address DESC) = 1)
SELECT id, m.load_date, m.start_date, m.job, m.address,
       l.start_date AS latest_start_date, l.job AS latest_job, l.address AS latest_address
FROM merged m JOIN latest l USING (id)
WHERE m.start_date < l.start_date AND (m.job IS DISTINCT FROM l.job OR m.address IS DISTINCT FROM l.address)"""

CUSTOMERS_OF_OPPORTUNITIES_SQL = """
SELECT sls_oppty_src_oppty_sht_uid, geo_nm, oppty_close_cldr_dt, o.version, inserted_timestamp,
       c.id AS customer_id, c.version AS customer_version, job, address
FROM (SELECT *, row_number() OVER () AS row_no FROM oppty_target) o
LEFT JOIN customer_target c ON c.id::VARCHAR = o.othr_party_site_instnc_id
      AND c.start_date <= inserted_timestamp::DATE AND c.end_date > inserted_timestamp::DATE
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY start_date DESC, c.version DESC, job DESC, address DESC) = 1"""
