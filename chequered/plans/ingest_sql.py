"""DuckDB reference SQL for the ingest queries."""

from chequered.plans.sql_parts import (
    best_segment,
    format_columns,
    parse_lap_seconds,
    number,
    parse_integer,
)

RACES = "SELECT * FROM track_sessions WHERE meeting_key IS NOT NULL AND lower(session_name) = 'race'"

QUALIFYING_OF_2024 = (
    "SELECT * FROM track_sessions WHERE year = 2024 AND session_type = 'Qualifying'"
)

LANDED_RESULTS = "SELECT * FROM session_results"
LANDED_GRIDS = "SELECT * FROM starting_grids"
LANDED_DRIVERS = "SELECT * FROM session_drivers"

_EMPTY_TO_NULL = "nullif({0}, '') AS {0}"

LANDED_ARCHIVE_RESULTS = f"SELECT * REPLACE ({format_columns(_EMPTY_TO_NULL, ['grid', 'laps', 'time_text'])}) FROM archive_results"

LANDED_QUALIFYING_LINES = f"""
SELECT line_id, year, {format_columns(_EMPTY_TO_NULL, ["track", "car_no", "q1", "q2", "q3"])}
FROM season_quali_rows WHERE year BETWEEN 2022 AND 2025
"""

CHOSEN_QUALIFYING = """
WITH tested AS (
    SELECT *, coalesce(lower(session_type) = 'qualifying', false) AS by_type,
           coalesce(contains(lower(session_name), 'qualifying'), false) AS by_name
    FROM track_sessions WHERE meeting_key IS NOT NULL
), typed AS (
    SELECT * FROM tested QUALIFY by_type = max(by_type) OVER (PARTITION BY year, meeting_key)
), titled AS (
    SELECT * FROM typed QUALIFY by_name = max(by_name) OVER (PARTITION BY year, meeting_key)
)
SELECT year, meeting_key, session_key AS quali_session_key, session_name
FROM titled QUALIFY session_key = max(session_key) OVER (PARTITION BY year, meeting_key)
"""

TYPED_RESULTS = f"""
SELECT session_key, driver_number, {number("position")} AS position, dnf::INT AS dnf, dns::INT AS dns, dsq::INT AS dsq,
       {number("number_of_laps")} AS number_of_laps, {number("duration")} AS duration, gap_to_leader
FROM session_results
"""

BEST_SEGMENT_TIMES = f"""
SELECT session_key, driver_number, duration, {best_segment("duration")} AS best_qual_sec FROM session_results
"""

_RESULT_COLUMNS = f"r.session_key, r.driver_number, {number('r.position')} AS position"
_RACE_RESULTS_JOIN = (
    f"session_results r JOIN ({RACES}) race ON race.session_key = r.session_key"
)

RESULTS_WITH_RACE_DETAILS = f"SELECT {_RESULT_COLUMNS}, year, meeting_key, circuit_short_name, country_name FROM {_RACE_RESULTS_JOIN}"

RESULTS_WITH_GRID = f"""
SELECT {_RESULT_COLUMNS}, {number("g.position")} AS grid
FROM {_RACE_RESULTS_JOIN} LEFT JOIN starting_grids g ON g.session_key = r.session_key AND g.driver_number = r.driver_number
"""

RESULTS_WITH_QUALIFYING = f"""
SELECT {_RESULT_COLUMNS}, quali_session_key, {best_segment("q.duration")} AS best_qual_sec
FROM {_RACE_RESULTS_JOIN} JOIN ({CHOSEN_QUALIFYING}) USING (year, meeting_key)
LEFT JOIN session_results q ON q.session_key = quali_session_key AND q.driver_number = r.driver_number
"""

RESULTS_WITH_DRIVER_DETAILS = f"""
SELECT {_RESULT_COLUMNS}, name_acronym, team_name, broadcast_name
FROM {_RACE_RESULTS_JOIN} LEFT JOIN session_drivers d ON d.session_key = r.session_key AND d.driver_number = r.driver_number
"""


def feed_entries(results: str, grids: str, drivers: str) -> str:
    """Return SQL that builds race entries from the given feed tables."""
    return f"""
    SELECT race.year, race.meeting_key, race.session_key AS session_key_race, r.driver_number,
           {number("r.position")} AS position, {number("g.position")} AS grid,
           r.dnf::INT AS dnf, r.dns::INT AS dns, r.dsq::INT AS dsq,
           {number("r.number_of_laps")} AS number_of_laps, {number("r.duration")} AS duration, r.gap_to_leader,
           {best_segment("q.duration")} AS best_qual_sec, d.team_name, d.name_acronym, d.broadcast_name,
           race.circuit_short_name, race.country_name
    FROM ({RACES}) race
    JOIN ({CHOSEN_QUALIFYING}) chosen ON chosen.year = race.year AND chosen.meeting_key = race.meeting_key
    JOIN {results} r ON r.session_key = race.session_key
    LEFT JOIN {grids} g ON g.session_key = r.session_key AND g.driver_number = r.driver_number
    LEFT JOIN {drivers} d ON d.session_key = r.session_key AND d.driver_number = r.driver_number
    LEFT JOIN {results} q ON q.session_key = chosen.quali_session_key AND q.driver_number = r.driver_number"""


FEED_ENTRIES = feed_entries("session_results", "starting_grids", "session_drivers")

TYPED_RACE_LINES = f"""
SELECT line_id, year, nullif(track, '') AS track, {parse_integer("car_no")} AS driver_number, nullif(team, '') AS team,
       {number("position")} AS position, {number("starting_grid")} AS grid, {number("laps")} AS number_of_laps,
       nullif(time_retired, '') AS time_retired,
       CASE WHEN regexp_matches(time_retired, '^[+0-9]') THEN 0 ELSE 1 END AS dnf
FROM season_race_rows WHERE year BETWEEN 2019 AND 2025
"""

QUALIFYING_TIMES = f"""
SELECT *, coalesce(q3_sec, q2_sec, q1_sec) AS best_qual_sec
FROM (SELECT line_id, {parse_lap_seconds("q1")} AS q1_sec, {parse_lap_seconds("q2")} AS q2_sec, {parse_lap_seconds("q3")} AS q3_sec
      FROM season_quali_rows)
"""

MEETING_KEYS = f"""
SELECT row_number() OVER (ORDER BY year, first_line_id) AS meeting_key, 100 * meeting_key AS session_key_race, *
FROM (SELECT year, track, min(line_id) AS first_line_id FROM ({TYPED_RACE_LINES}) GROUP BY year, track)
"""

SEASON_ENTRIES_WITH_LINES = f"""
SELECT r.year, m.meeting_key, m.session_key_race, r.driver_number, r.position, r.grid, r.dnf, 0 AS dns, 0 AS dsq,
       r.number_of_laps, NULL::DOUBLE AS duration, r.time_retired AS gap_to_leader, q.best_qual_sec,
       r.team AS team_name, NULL::VARCHAR AS name_acronym, NULL::VARCHAR AS broadcast_name,
       r.track AS circuit_short_name, '' AS country_name, r.line_id AS race_line_id, q.line_id AS quali_line_id
FROM ({TYPED_RACE_LINES}) r
JOIN ({MEETING_KEYS}) m ON m.year = r.year AND m.track IS NOT DISTINCT FROM r.track
LEFT JOIN (SELECT line_id, year, track, {parse_integer("car_no")} AS driver_number, best_qual_sec
           FROM season_quali_rows JOIN ({QUALIFYING_TIMES}) USING (line_id) WHERE year BETWEEN 2022 AND 2025) q
       ON q.year = r.year AND q.track = r.track AND q.driver_number = r.driver_number
WHERE r.position BETWEEN 1 AND 20
"""

SEASON_ENTRIES = (
    f"SELECT * EXCLUDE (race_line_id, quali_line_id) FROM ({SEASON_ENTRIES_WITH_LINES})"
)

JOINED_ARCHIVE = """
SELECT result_id, r.race_id, driver_id, nullif(grid, '') AS grid, position_order, nullif(laps, '') AS laps,
       nullif(r.time_text, '') AS time_text_x, year, round_no, nullif(race_name, '') AS race_name,
       nullif(race.time_text, '') AS time_text_y
FROM archive_results r LEFT JOIN archive_races race ON race.race_id = r.race_id
WHERE isfinite(position_order)
"""

ARCHIVE_ENTRIES = f"""
SELECT * EXCLUDE (entry_id) FROM race_entries WHERE false
UNION ALL BY NAME
SELECT year, race_id AS meeting_key, race_id AS session_key_race, driver_id AS driver_number,
       position_order AS position, {number("grid")} AS grid, {number("laps")} AS number_of_laps
FROM ({JOINED_ARCHIVE})
"""

STORED_ENTRIES = "SELECT * FROM race_entries"

ENTRIES_OF_ALL_SOURCES = f"""
SELECT 'sessions' AS source, * FROM ({FEED_ENTRIES})
UNION ALL BY NAME
SELECT 'seasons' AS source, * FROM ({SEASON_ENTRIES})
UNION ALL BY NAME
SELECT 'archive' AS source, * FROM ({ARCHIVE_ENTRIES})
"""
