"""DuckDB reference SQL for the output of the streaming jobs after all input rows are processed."""

from chequered.plans.ingest_sql import RACES
from chequered.plans.sql_parts import regression_metrics, number, points
from chequered.plans.upkeep_sql import FINITE_ENTRIES, LATEST_RESULTS

CHAMPIONSHIP_POINTS = f"""
SELECT year, driver_number, count(*) AS races, sum({points("finish")})::BIGINT AS points
FROM (SELECT *, {number("position")} AS finish FROM ({LATEST_RESULTS})) JOIN ({RACES}) USING (session_key)
GROUP BY year, driver_number
"""

GRID_RESULT_PAIRS = f"""
SELECT session_key, driver_number, r.fetched_at AS result_fetched_at, g.fetched_at AS grid_fetched_at,
       {number("r.position")} AS position, {number("g.position")} AS grid,
       {number("g.position")} - {number("r.position")} AS places_gained
FROM session_results r JOIN starting_grids g USING (session_key, driver_number)
WHERE abs(epoch_us(r.fetched_at) - epoch_us(g.fetched_at)) <= 72 * 3600e6
"""

NEXT_RACE_FEATURES = f"""
SELECT driver_number, count(*) AS starts, avg(position) FILTER (recency <= 3) AS next_form3,
       avg(position) FILTER (recency <= 5) AS next_form5, avg(coalesce(dnf, 0)) AS next_dnf_rate, latest_year,
       (sum({points("position")}) FILTER (year = latest_year))::BIGINT AS season_points
FROM (SELECT *, row_number() OVER backwards AS recency, first(year) OVER backwards AS latest_year
      FROM ({FINITE_ENTRIES}) WHERE driver_number IS NOT NULL
      WINDOW backwards AS (PARTITION BY driver_number ORDER BY year DESC, meeting_key DESC, entry_id DESC))
GROUP BY driver_number, latest_year
"""

_DATED_FORECASTS = "(SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_day FROM forecast_log)"

DAILY_METRICS = f"SELECT * EXCLUDE (spearman) FROM ({regression_metrics(_DATED_FORECASTS, 'model_name, scored_day')})"
