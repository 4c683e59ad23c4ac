"""DuckDB reference SQL for the feature queries."""

from chequered.plans.sql_parts import format_columns, points
from chequered.plans.upkeep_sql import FINITE_ENTRIES

_ENTRIES = f"({FINITE_ENTRIES})"
_FIELD_SIZE = "nullif(count(driver_number) OVER (PARTITION BY session_key_race), 0)"
_MEDIAN_FILL = "coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER ()) AS {0}"


def _preceding_window(extra_partition_keys: str = "", rows: str = "UNBOUNDED") -> str:
    return f"""OVER (PARTITION BY driver_number {extra_partition_keys} ORDER BY year, meeting_key, entry_id
                     ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING)"""


def _circuit_history(entries: str) -> str:
    return f"""
    SELECT entry_id, CASE WHEN driver_number IS NOT NULL AND circuit_short_name IS NOT NULL
                          THEN avg(position) {_preceding_window(", circuit_short_name")} END AS driver_circuit_avg
    FROM {entries}"""


def _dnf_rate(entries: str) -> str:
    return f"""
    SELECT entry_id, coalesce(dnf, 0) AS dnf,
           CASE WHEN driver_number IS NOT NULL THEN avg(coalesce(dnf, 0)) {_preceding_window()} END AS driver_dnf_rate
    FROM {entries}"""


def _standings(entries: str) -> str:
    return f"""
    SELECT entry_id, race_points, driver_season_points,
           CASE WHEN driver_number IS NOT NULL
                THEN rank() OVER (PARTITION BY year, meeting_key ORDER BY driver_season_points DESC NULLS LAST)
           END AS driver_season_rank
    FROM (SELECT *, CASE WHEN driver_number IS NOT NULL
                         THEN coalesce(sum(race_points) {_preceding_window(", year")}, 0)::BIGINT END AS driver_season_points
          FROM (SELECT *, {points("position")} AS race_points FROM {entries}))"""


GRID_FEATURES = f"""
SELECT entry_id, coalesce(grid, median(grid) OVER ()) AS grid_fill, grid_fill / {_FIELD_SIZE} AS grid_norm
FROM {_ENTRIES}
"""

QUALIFYING_RANKS = f"""
SELECT entry_id,
       CASE WHEN best_qual_sec IS NOT NULL
            THEN rank() OVER (PARTITION BY session_key_race ORDER BY best_qual_sec NULLS LAST) END AS best_qual_rank,
       best_qual_rank / {_FIELD_SIZE} AS qual_rank_norm
FROM {_ENTRIES}
"""

TEAM_STRENGTH = f"""
SELECT entry_id,
       CASE WHEN team_name IS NOT NULL THEN avg(position) OVER (PARTITION BY year, team_name) END AS team_mean_pos_year,
       -team_mean_pos_year AS team_strength
FROM {_ENTRIES}
"""

TEAM_STRENGTH_TO_DATE = f"""
SELECT entry_id, CASE WHEN team_name IS NULL THEN 0 ELSE count(position) OVER earlier END AS earlier_finishes,
       CASE WHEN team_name IS NOT NULL THEN avg(position) OVER earlier END AS team_mean_pos_to_date
FROM {_ENTRIES}
WINDOW earlier AS (PARTITION BY year, team_name ORDER BY meeting_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TEAM_INDICATORS = """
SELECT entry_id, team_name,
       list_transform(teams, lambda team: (team IS NOT DISTINCT FROM team_name)::INT) AS team_flags
FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT team_name)), []) FROM race_entries
                 WHERE team_name IS NOT NULL) AS teams
      FROM race_entries)
"""

DRIVER_FORM = f"""
SELECT entry_id,
       CASE WHEN driver_number IS NOT NULL THEN avg(position) {_preceding_window(rows="3")} END AS driver_form3,
       CASE WHEN driver_number IS NOT NULL THEN avg(position) {_preceding_window(rows="5")} END AS driver_form5
FROM {_ENTRIES}
"""

CIRCUIT_HISTORY = _circuit_history(_ENTRIES)
DNF_RATE = _dnf_rate(_ENTRIES)
SEASON_STANDINGS = _standings(_ENTRIES)

FINAL_CHAMPIONSHIP = f"""
SELECT year, driver_number, sum(scored)::BIGINT AS points, count(*) AS starts, count(*) FILTER (scored = 25) AS wins,
       rank() OVER (PARTITION BY year ORDER BY sum(scored) DESC) AS final_rank
FROM (SELECT *, {points("position")} AS scored FROM race_entries WHERE driver_number IS NOT NULL)
GROUP BY year, driver_number
"""

HISTORY_FROM_2025 = f"""
SELECT entry_id, driver_form3, driver_form5, driver_circuit_avg, driver_dnf_rate, driver_season_points
FROM race_entries JOIN ({DRIVER_FORM}) USING (entry_id) JOIN ({CIRCUIT_HISTORY}) USING (entry_id)
JOIN ({DNF_RATE}) USING (entry_id) JOIN ({SEASON_STANDINGS}) USING (entry_id)
WHERE year >= 2025
"""

_WEEKEND_MEASURES = (
    """pos_num dnf grid_fill grid grid_norm best_qual_sec best_qual_rank qual_rank_norm
    team_strength team_mean_pos_year driver_form3 driver_form5""".split()
)
_HISTORY_MEASURES = [
    "driver_circuit_avg",
    "driver_season_points",
    "driver_season_rank",
    "driver_dnf_rate",
]

WEEKEND_FEATURES = f"""
SELECT entry_id, year, meeting_key, driver_number, {format_columns(_MEDIAN_FILL, _WEEKEND_MEASURES)}, team_flags
FROM (SELECT *, position AS pos_num FROM {_ENTRIES})
JOIN ({GRID_FEATURES}) USING (entry_id) JOIN ({QUALIFYING_RANKS}) USING (entry_id) JOIN ({TEAM_STRENGTH}) USING (entry_id)
JOIN ({DRIVER_FORM}) USING (entry_id) JOIN ({TEAM_INDICATORS}) USING (entry_id)
"""

ALL_FEATURES = f"""
WITH weekend AS MATERIALIZED (
    SELECT w.*, pos_num AS position, circuit_short_name FROM ({WEEKEND_FEATURES}) w JOIN race_entries USING (entry_id)
), unfilled AS (
    SELECT weekend.*, coalesce(driver_circuit_avg, driver_form5) AS driver_circuit_avg,
           driver_season_points, driver_season_rank, driver_dnf_rate
    FROM weekend JOIN ({_circuit_history("weekend")}) USING (entry_id)
    JOIN ({_dnf_rate("weekend")}) USING (entry_id) JOIN ({_standings("weekend")}) USING (entry_id)
)
SELECT entry_id, year, meeting_key, driver_number,
       {format_columns("coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER (), 10) AS {0}", _WEEKEND_MEASURES + _HISTORY_MEASURES)},
       team_flags
FROM unfilled
"""

HISTORY_FEATURES = f"""
SELECT entry_id, year, meeting_key, driver_number, pos_num, driver_form5, {", ".join(_HISTORY_MEASURES)}
FROM ({ALL_FEATURES})
"""
