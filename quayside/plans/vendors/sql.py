"""Reference DuckDB queries for the vendor jobs. Used to verify job output in tests; not designed to scale."""

_DETAIL_COLUMNS = "vendor_name, vendor_add_street, vendor_add_city, vendor_add_state, vendor_add_country, vendor_add_zip"

ADDRESS_HISTORY_SQL = f"""
WITH dated AS (
    SELECT *, json_array({_DETAIL_COLUMNS})::VARCHAR AS details
    FROM vendor_master WHERE vendor_id IS NOT NULL AND vendor_updated_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, vendor_updated_date
                               ORDER BY {_DETAIL_COLUMNS.replace(",", " DESC,")} DESC) = 1),
changes AS (
    FROM dated QUALIFY lag(details) OVER (PARTITION BY vendor_id ORDER BY vendor_updated_date) IS DISTINCT FROM details)
SELECT vendor_id, row_number() OVER in_order::INTEGER AS version, {_DETAIL_COLUMNS}, vendor_updated_date AS valid_from,
       lead(vendor_updated_date) OVER in_order AS valid_to, if(valid_to IS NULL, 'N', 'Y') AS flag
FROM changes WINDOW in_order AS (PARTITION BY vendor_id ORDER BY vendor_updated_date)"""

# DuckDB computes edit distance in bytes, so each name pair is first mapped to its own single-byte alphabet.
DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT vendor_id, vendor_add_country, vendor_add_zip,
           regexp_extract_all(lower(replace(trim(vendor_name, ' '), 'İ', 'i' || chr(775))), '(?s).') AS letters
    FROM vendor_master WHERE vendor_id IS NOT NULL),
links AS (
    SELECT DISTINCT src, dst
    FROM (SELECT a.vendor_id AS src, b.vendor_id AS dst, a.letters AS one, b.letters AS other,
                 list_sort(list_distinct(a.letters || b.letters)) AS alphabet
          FROM entries a JOIN entries b USING (vendor_add_country, vendor_add_zip)
          WHERE len(a.letters) > 0 AND len(b.letters) > 0)
    WHERE levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                      array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')) <= 2),
connected AS (
    SELECT vendor_id, vendor_id AS other FROM entries
    UNION
    SELECT c.vendor_id, l.dst FROM connected c JOIN links l ON l.src = c.other)
SELECT vendor_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY vendor_id"""
