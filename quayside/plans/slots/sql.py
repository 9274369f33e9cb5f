"""DuckDB reference queries that tests use to verify the slot jobs. They are not designed to scale."""

from quayside.plans.slots.places import STATE_IDS

_RESPONSES_CTES = """
calls AS (
    SELECT *, CASE WHEN json_type(doc, '$.' || endpoint) = 'ARRAY'
                   THEN json_extract(doc, '$.' || endpoint)::JSON[] END AS items
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM slot_calls)),
polls AS (
    SELECT call_id, district_id, query_date, fetched_at, items,
           row_number() OVER (PARTITION BY district_id, query_date ORDER BY fetched_at, call_id) AS poll_no
    FROM calls WHERE endpoint = 'sessions' AND items IS NOT NULL),
entries AS (
    SELECT call_id, session_pos::INTEGER AS session_pos, (item ->> 'center_id')::BIGINT AS center_id,
           item ->> 'session_id' AS session_id, item ->> 'name' AS name, item ->> 'address' AS address,
           (item ->> 'pincode')::INTEGER AS pincode, (item ->> 'min_age_limit')::INTEGER AS min_age_limit,
           (item ->> 'available_capacity')::INTEGER AS available_capacity,
           (item ->> 'available_capacity_dose1')::INTEGER AS available_capacity_dose1,
           (item ->> 'available_capacity_dose2')::INTEGER AS available_capacity_dose2
    FROM (SELECT call_id, unnest(items) AS item, generate_subscripts(items, 1) AS session_pos FROM polls)),
audiences (age, dose) AS (VALUES (18, 1), (18, 2), (45, 1), (45, 2)),
open_entries AS (
    SELECT call_id, session_pos, age, dose, name, address, pincode,
           if(dose = 1, available_capacity_dose1, available_capacity_dose2) AS dose_capacity
    FROM entries JOIN audiences ON min_age_limit <= age WHERE available_capacity > 0 AND dose_capacity > 0),
checks AS (
    SELECT p.call_id, a.age, a.dose, district_id, query_date, fetched_at, poll_no,
           (SELECT count(*) FROM open_entries o
            WHERE o.call_id = p.call_id AND o.age = a.age AND o.dose = a.dose)::INTEGER AS open_sessions
    FROM polls p, audiences a),
lists AS (
    FROM calls WHERE endpoint = 'districts' AND items IS NOT NULL AND state_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY fetched_at DESC, call_id DESC) = 1),
districts AS (
    SELECT state_name, district_pos::INTEGER AS district_pos, state_id, item ->> 'district_id' AS district_id,
           item ->> 'district_name' AS district_name
    FROM (SELECT state_name, state_id, unnest(items) AS item, generate_subscripts(items, 1) AS district_pos
          FROM lists))"""

_SERIES_KEY_NOT_NULL = "district_id IS NOT NULL AND query_date IS NOT NULL"

_WATCHES_CTES = f"""{_RESPONSES_CTES},
watches AS (
    SELECT w.*, l.state_id, d.district_id, strftime(started_at::DATE + 1, '%d-%m-%y') AS query_date,
           CASE WHEN l.state_name IS NULL THEN 'unknown_state' WHEN d.district_name IS NULL THEN 'unknown_district'
                WHEN age IS NULL OR age NOT IN (18, 45) THEN 'bad_age'
                WHEN dose IS NULL OR dose NOT IN (1, 2) THEN 'bad_dose' ELSE 'ok' END AS status
    FROM slot_watches w LEFT JOIN lists l ON l.state_name = w.state_name
    LEFT JOIN districts d ON d.state_name = w.state_name AND d.district_name = w.district_name
    QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY district_pos) = 1),
watched AS (
    SELECT w.watch_id, w.district_id, w.age, w.dose, c.call_id, c.fetched_at, c.open_sessions
    FROM watches w LEFT JOIN checks c
      ON c.district_id = w.district_id AND c.query_date = w.query_date AND c.age = w.age AND c.dose = w.dose
     AND c.fetched_at >= w.started_at AND c.fetched_at < coalesce(w.stopped_at, TIMESTAMP 'infinity')
    WHERE status = 'ok')"""

SESSION_TABLE_SQL = f"""WITH {_RESPONSES_CTES}
SELECT call_id, session_pos, district_id,
       CASE WHEN regexp_full_match(query_date, '[0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
            THEN try_strptime(query_date[:6] || '20' || query_date[7:], '%d-%m-%Y')::DATE END AS session_date,
       fetched_at, e.* EXCLUDE (call_id, session_pos)
FROM polls JOIN entries e USING (call_id)"""

DISTRICT_DIRECTORY_SQL = f"""WITH {_RESPONSES_CTES}
SELECT *, district_name IS NOT NULL AND NOT EXISTS (FROM districts e WHERE e.state_name = d.state_name
              AND e.district_name = d.district_name AND e.district_pos < d.district_pos) AS is_first
FROM districts d"""

WATCH_VALIDATION_SQL = f"""WITH {_WATCHES_CTES}
SELECT watch_id, status, state_id, district_id, query_date,
       'district_id=' || district_id || '&date=' || query_date AS request_key
FROM watches WHERE status = 'ok'
UNION ALL BY NAME SELECT watch_id, status FROM watches WHERE status <> 'ok'"""

WATCH_SEARCH_SQL = f"""WITH {_WATCHES_CTES}
SELECT watch_id, session_pos, district_id, call_id, fetched_at, name, address, pincode, dose_capacity
FROM (FROM watched WHERE open_sessions > 0
      QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY fetched_at, call_id) = 1)
JOIN open_entries USING (call_id, age, dose)"""

WATCH_ALERT_SUMMARY_SQL = f"""WITH {_WATCHES_CTES}
SELECT watch_id, district_id, count(call_id) AS polls, count(*) FILTER (open_sessions > 0) AS alerts,
       min(fetched_at) FILTER (open_sessions > 0) AS first_alert_at,
       max(fetched_at) FILTER (open_sessions > 0) AS last_alert_at
FROM watched GROUP BY watch_id, district_id"""

POLL_BACKLOG_SQL = f"""WITH {_WATCHES_CTES},
known_states (state_name, known_id) AS (VALUES {", ".join(map(str, STATE_IDS.items()))}),
waiting AS (
    SELECT 'districts' AS endpoint, 'state_id=' || known_id AS request_key, started_at
    FROM watches JOIN known_states USING (state_name) WHERE status = 'unknown_state'
    UNION ALL
    SELECT 'sessions', 'district_id=' || district_id || '&date=' || query_date, started_at
    FROM watches ANTI JOIN polls USING (district_id, query_date) WHERE status = 'ok' AND district_id IS NOT NULL)
SELECT endpoint, request_key, count(*) AS watches, min(started_at) AS waiting_since FROM waiting GROUP BY ALL"""

THROTTLED_ALERTS_SQL = f"""WITH RECURSIVE {_RESPONSES_CTES},
walk AS (
    SELECT DISTINCT district_id, query_date, age, dose, 0::BIGINT AS poll_no, false AS looked,
           TIMESTAMP '-infinity' AS due
    FROM checks WHERE {_SERIES_KEY_NOT_NULL}
    UNION ALL
    SELECT district_id, query_date, age, dose, c.poll_no, fetched_at >= due,
           if(fetched_at >= due, fetched_at + to_seconds(if(open_sessions > 0, 20, 5)), due)
    FROM walk w JOIN checks c USING (district_id, query_date, age, dose) WHERE c.poll_no = w.poll_no + 1)
SELECT call_id, age, dose, district_id, query_date, fetched_at, open_sessions
FROM walk JOIN checks USING (district_id, query_date, age, dose, poll_no) WHERE looked AND open_sessions > 0"""

_OBSERVATIONS_CTE = f"""sightings AS (
    SELECT district_id, query_date, session_id, call_id, fetched_at, poll_no, max(available_capacity) AS capacity
    FROM polls JOIN entries USING (call_id)
    WHERE {_SERIES_KEY_NOT_NULL} AND session_id IS NOT NULL AND available_capacity IS NOT NULL GROUP BY ALL)"""

AVAILABILITY_PERIODS_SQL = f"""WITH {_RESPONSES_CTES}, {_OBSERVATIONS_CTE},
marked AS (
    SELECT *, lag(poll_no) OVER (PARTITION BY district_id, query_date, session_id ORDER BY poll_no)
              IS DISTINCT FROM poll_no - 1 AS opens
    FROM sightings WHERE capacity > 0),
spells AS (
    SELECT district_id, query_date, session_id, spell, max(call_id) FILTER (opens) AS first_call_id,
           min(fetched_at) AS opened_at, max(fetched_at) AS last_open_at, max(poll_no) + 1 AS poll_no,
           count(*) AS poll_count, max(capacity) AS peak_capacity
    FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY district_id, query_date, session_id ORDER BY poll_no) AS spell
          FROM marked)
    GROUP BY district_id, query_date, session_id, spell)
SELECT first_call_id, session_id, district_id, query_date, opened_at, last_open_at, fetched_at AS closed_at,
       poll_count AS polls, peak_capacity
FROM spells LEFT JOIN polls USING (district_id, query_date, poll_no)"""

CAPACITY_CHANGES_SQL = f"""WITH {_RESPONSES_CTES}, {_OBSERVATIONS_CTE}
SELECT district_id, query_date, session_id, count(*) AS observations,
       first(capacity ORDER BY poll_no) AS first_capacity,
       last(capacity ORDER BY poll_no) AS last_capacity, coalesce(sum(rise) FILTER (rise > 0), 0)::BIGINT AS released,
       coalesce(-sum(rise) FILTER (rise < 0), 0)::BIGINT AS booked
FROM (SELECT *, capacity::BIGINT
                - lag(capacity) OVER (PARTITION BY district_id, query_date, session_id ORDER BY poll_no) AS rise
      FROM sightings)
GROUP BY district_id, query_date, session_id"""

STATE_COVERAGE_SQL = f"""WITH {_RESPONSES_CTES},
listed AS (SELECT DISTINCT state_name, district_id FROM districts WHERE district_id IS NOT NULL),
peaks AS (
    SELECT district_id, query_date,
           max((SELECT coalesce(sum(available_capacity), 0) FROM entries e
                WHERE e.call_id = p.call_id AND available_capacity > 0)) AS peak
    FROM polls p WHERE {_SERIES_KEY_NOT_NULL} GROUP BY district_id, query_date)
SELECT l.state_name, query_date, (SELECT count(*) FROM listed a WHERE a.state_name = l.state_name) AS listed_districts,
       count(*) AS polled_districts, count(*) FILTER (peak > 0) AS open_districts, sum(peak)::BIGINT AS peak_capacity
FROM listed l JOIN peaks USING (district_id) GROUP BY l.state_name, query_date"""

POLL_ALERTS_SQL = f"WITH {_RESPONSES_CTES} SELECT * EXCLUDE (poll_no), open_sessions > 0 AS alert FROM checks"

OPEN_SESSIONS_SQL = f"""WITH {_RESPONSES_CTES}
SELECT call_id, session_pos, age, dose, district_id, query_date, fetched_at, name, address, pincode, dose_capacity
FROM open_entries JOIN polls USING (call_id)"""

LATEST_BOARD_SQL = f"""WITH {_RESPONSES_CTES}
SELECT district_id, query_date, call_id, fetched_at, count(session_pos)::INTEGER AS sessions,
       count(*) FILTER (available_capacity > 0)::INTEGER AS open_sessions,
       coalesce(sum(available_capacity_dose1)
                FILTER (available_capacity > 0 AND available_capacity_dose1 > 0), 0)::BIGINT AS dose1_capacity,
       coalesce(sum(available_capacity_dose2)
                FILTER (available_capacity > 0 AND available_capacity_dose2 > 0), 0)::BIGINT AS dose2_capacity
FROM (FROM polls WHERE {_SERIES_KEY_NOT_NULL} QUALIFY poll_no = max(poll_no) OVER (PARTITION BY district_id, query_date))
LEFT JOIN entries USING (call_id) GROUP BY district_id, query_date, call_id, fetched_at"""

CHANGE_ALERTS_SQL = f"""WITH {_RESPONSES_CTES}
SELECT call_id, age, dose, district_id, query_date, fetched_at, if(open_sessions > 0, 'opened', 'closed') AS event,
       open_sessions
FROM checks WHERE {_SERIES_KEY_NOT_NULL}
QUALIFY (open_sessions > 0)
     <> (lag(open_sessions, 1, 0) OVER (PARTITION BY district_id, query_date, age, dose ORDER BY poll_no) > 0)"""

FEED_HEALTH_SQL = f"""WITH {_RESPONSES_CTES}
SELECT district_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * quarters) AS window_start,
       count(*) AS calls, count(*) FILTER (items IS NULL) AS failed_calls,
       count(*) FILTER (len(items) = 0) AS empty_calls,
       count(*) FILTER (items IS NULL) / count(*) AS failure_rate
FROM (SELECT *, unnest(range(4)) AS quarters FROM calls WHERE endpoint = 'sessions')
GROUP BY district_id, window_start"""

FOLLOWED_WATCHES_SQL = f"""WITH {_WATCHES_CTES},
newest AS (FROM watched QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY fetched_at DESC, call_id DESC) = 1)
SELECT w.watch_id, coalesce(session_pos, 0) AS session_pos,
       CASE WHEN NOT EXISTS (FROM slot_states s WHERE s.state_name = w.state_name) THEN 'unknown_state'
            WHEN w.status = 'unknown_state' THEN 'no_list' WHEN w.status <> 'ok' THEN w.status
            WHEN n.call_id IS NULL THEN 'no_poll' WHEN open_sessions > 0 THEN 'open' ELSE 'no_slots' END AS status,
       n.call_id, fetched_at, name, address, pincode, dose_capacity
FROM watches w LEFT JOIN newest n USING (watch_id)
LEFT JOIN open_entries e ON e.call_id = n.call_id AND e.age = w.age AND e.dose = w.dose"""
