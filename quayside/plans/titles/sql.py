"""Reference DuckDB queries for the title jobs. Used to verify job output in tests; not designed to scale."""

from quayside.plans.titles.ratings import CRITICS_SOURCE

_CALL_LOG_CTES = f"""
cached AS (
    SELECT endpoint, title, call_id, fetched_at, body, CASE WHEN json_valid(body) THEN body END AS doc
    FROM title_calls WHERE title IS NOT NULL AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, title ORDER BY call_id DESC) = 1),
asked AS (
    SELECT request_id, title, min(call_id) AS call_id FROM title_calls
    WHERE endpoint = 'similar' AND request_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL),
edges AS (
    SELECT title, (place + 1)::INTEGER AS position,
           json_extract_string(doc, '$.Similar.Results[' || place || '].Name') AS related_title
    FROM (SELECT *, unnest(range(5)) AS place FROM cached WHERE endpoint = 'similar') WHERE related_title IS NOT NULL),
links AS (SELECT DISTINCT title AS src, related_title AS dst FROM edges),
source_values AS (
    SELECT title, item ->> 'Source' AS source, last(item ->> 'Value' ORDER BY place) AS value
    FROM (SELECT title, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM (SELECT title, json_extract(doc, '$.Ratings[*]') AS items FROM cached WHERE endpoint = 'details'))
    GROUP BY ALL),
ratings AS (
    SELECT title, regexp_replace(value, '(?s).$', '')::INTEGER AS rating FROM source_values
    WHERE source = '{CRITICS_SOURCE}' AND regexp_full_match(value, '(?s)[0-9]{{1,9}}.'))"""

RELATED_TITLE_EDGES_SQL = f"WITH {_CALL_LOG_CTES} SELECT * FROM edges"

TITLE_RATINGS_SQL = f"""WITH {_CALL_LOG_CTES}
SELECT title, coalesce(r.rating, 0) AS rating, r.rating IS NOT NULL AS rated
FROM cached LEFT JOIN ratings r USING (title) WHERE endpoint = 'details'"""

BLENDED_RATINGS_SQL = f"""WITH {_CALL_LOG_CTES},
scores AS (
    SELECT title,
           CASE WHEN regexp_full_match(value, '[0-9]+([.][0-9]+)?%') THEN rtrim(value, '%')::DOUBLE
                WHEN regexp_full_match(value, '[0-9]+([.][0-9]+)?/[0-9]+([.][0-9]+)?')
                THEN 100 * split_part(value, '/', 1)::DOUBLE / nullif(split_part(value, '/', 2)::DOUBLE, 0) END AS score
    FROM source_values WHERE source IS NOT NULL)
SELECT title, count(*)::INTEGER AS sources, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM scores WHERE score IS NOT NULL GROUP BY title"""

RANKED_RECOMMENDATIONS_SQL = f"""WITH {_CALL_LOG_CTES}
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rating DESC, title DESC)::INTEGER AS rank
FROM (SELECT DISTINCT request_id, dst AS title, coalesce(rating, 0) AS rating
      FROM asked a JOIN links ON src = a.title LEFT JOIN ratings r ON r.title = dst)"""

RELATED_IN_ORDER_SQL = f"""WITH {_CALL_LOG_CTES}
SELECT request_id, related_title AS title,
       row_number() OVER (PARTITION BY request_id ORDER BY call_id, place)::INTEGER AS position, asked_title
FROM (SELECT request_id, related_title, call_id, position AS place, title AS asked_title
      FROM asked JOIN edges USING (title)
      QUALIFY row_number() OVER (PARTITION BY request_id, related_title ORDER BY call_id, place) = 1)"""

MERGED_CACHE_SQL = f"""WITH {_CALL_LOG_CTES}
SELECT endpoint, title, c.call_id, c.fetched_at, c.body,
       count(DISTINCT t.call_id) FILTER (t.body IS NOT NULL) AS fetches,
       count(DISTINCT t.call_id) FILTER (t.body IS NULL) AS lookups
FROM cached c JOIN title_calls t USING (endpoint, title) GROUP BY ALL"""

FETCH_BACKLOG_SQL = f"""WITH {_CALL_LOG_CTES},
needs AS (
    SELECT request_id, 'similar' AS endpoint, title FROM asked
    UNION SELECT request_id, 'details', dst FROM asked JOIN links ON src = title)
SELECT endpoint, title, if(body IS NULL, 'missing', 'unreadable') AS reason, count(*) AS requests
FROM needs LEFT JOIN cached USING (endpoint, title) WHERE doc IS NULL GROUP BY ALL"""

REACHABLE_TITLES_SQL = f"""WITH RECURSIVE {_CALL_LOG_CTES},
walks AS (
    SELECT request_id, title, 0 AS hops, title AS asked_title FROM asked
    UNION SELECT request_id, dst, hops + 1, asked_title FROM walks JOIN links ON src = title WHERE hops < 3)
SELECT * FROM walks ANTI JOIN asked USING (request_id, title)
QUALIFY row_number() OVER (PARTITION BY request_id, title ORDER BY hops, asked_title) = 1"""

TITLE_PAGERANK_SQL = f"""WITH RECURSIVE {_CALL_LOG_CTES},
arcs AS (FROM links WHERE src <> dst),
nodes AS (
    SELECT title, count(*) FILTER (is_target) AS in_links, count(*) FILTER (NOT is_target)::INTEGER AS out_links,
           count(*) OVER () AS n
    FROM (SELECT src AS title, false AS is_target FROM arcs UNION ALL SELECT dst, true FROM arcs) GROUP BY title),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, title, in_links, out_links, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(out_links = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (SELECT dst, sum(score / out_links) AS inflow
                           FROM scores JOIN arcs ON src = title GROUP BY dst)
      ON dst = title
    WHERE iteration < 20)
SELECT title, score, in_links, out_links FROM scores WHERE iteration = 20"""

TITLE_COMPONENTS_SQL = f"""WITH RECURSIVE {_CALL_LOG_CTES},
neighbours AS (FROM links UNION SELECT dst, src FROM links),
offers AS (
    SELECT title, title AS family FROM (SELECT title FROM cached WHERE endpoint = 'similar' UNION SELECT dst FROM links)
    UNION SELECT dst, family FROM offers JOIN neighbours ON src = title WHERE family < dst)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT title, min(family) AS family FROM offers GROUP BY title)"""

CO_REQUESTED_SQL = f"""WITH {_CALL_LOG_CTES}
SELECT a.title, row_number() OVER (PARTITION BY a.title ORDER BY count(*) DESC, b.title)::INTEGER AS rank,
       b.title AS other_title, count(*) AS together,
       count(*) / (SELECT count(*) FROM asked c WHERE c.title = a.title) AS confidence
FROM asked a JOIN asked b ON b.request_id = a.request_id AND b.title <> a.title
GROUP BY a.title, b.title QUALIFY rank <= 5"""
