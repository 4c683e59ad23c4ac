"""DuckDB reference SQL for the similarity queries. Compares all pairs, so it is only suitable for small tables."""

from itertools import product

from chequered.plans.sql_parts import format_columns, finite, folds

_PROFILE_COLUMNS = """meeting_key lap_km corners mean_speed top_speed speed_sd throttle_share brake_share gear_changes
    air_temp track_temp""".split()
_Z_SCORE_TEMPLATE = """CASE WHEN {0} IS NOT NULL AND min({0}) OVER season < max({0}) OVER season
    THEN ({0} - avg({0}) OVER season) / (stddev_pop({0}) OVER season + 1e-9) ELSE 0 END AS z_{0}"""

Z_SCORES = f"""
SELECT session_key, year, {format_columns(_Z_SCORE_TEMPLATE, _PROFILE_COLUMNS)}
FROM (SELECT session_key, year, {format_columns(finite("{0}") + " AS {0}", _PROFILE_COLUMNS)} FROM circuit_profiles)
WINDOW season AS (PARTITION BY year)
"""

_COSINE_SIMILARITIES = f"""
WITH vectors AS (
    SELECT session_key, [{format_columns("z_{0}", _PROFILE_COLUMNS)}] AS scores, sqrt(list_dot_product(scores, scores)) AS norm
    FROM ({Z_SCORES})
)
SELECT a.session_key AS target_key, b.session_key AS neighbor_key,
       coalesce(list_dot_product(a.scores, b.scores) / nullif(a.norm * b.norm, 0), 0) AS similarity
FROM vectors a JOIN vectors b ON a.session_key <> b.session_key
"""

SIMILAR_PAIRS = f"""
SELECT target_key AS key_a, neighbor_key AS key_b, similarity FROM ({_COSINE_SIMILARITIES})
WHERE target_key < neighbor_key AND round(similarity, 9) >= 0.95
"""


def _neighbors(k: int) -> str:
    return f"""
    SELECT target_key,
           row_number() OVER (PARTITION BY target_key ORDER BY round(similarity, 9) DESC, neighbor_key)::INT AS place,
           neighbor_key, similarity
    FROM ({_COSINE_SIMILARITIES}) QUALIFY place <= {k}"""


TOP_EIGHT_NEIGHBORS = _neighbors(8)

DECAYED_NEIGHBORS = f"""
SELECT target_key, neighbor_key, similarity, greatest(target.year - neighbor.year, 0) AS age,
       similarity / pow(2, age) AS weight
FROM ({TOP_EIGHT_NEIGHBORS})
JOIN circuit_profiles target ON target.session_key = target_key
JOIN circuit_profiles neighbor ON neighbor.session_key = neighbor_key
"""

RACE_CLUSTERS = f"""
WITH RECURSIVE close AS MATERIALIZED (
    SELECT target_key, neighbor_key FROM ({TOP_EIGHT_NEIGHBORS}) WHERE round(similarity, 9) >= 0.85
), links AS MATERIALIZED (
    SELECT * FROM close INTERSECT SELECT neighbor_key, target_key FROM close
), reached(session_key, member) AS (
    SELECT session_key, session_key FROM circuit_profiles
    UNION SELECT session_key, neighbor_key FROM reached JOIN links ON target_key = member
)
SELECT session_key, min(member) AS family_key, count(*) AS family_size FROM reached GROUP BY session_key
"""

_LABELLED = "(SELECT * FROM weekend_rows WHERE final_position IS NOT NULL)"
_BY_SEASON = f"SELECT *, (year = 2025)::INT AS fold, year = 2025 AS tested FROM {_LABELLED} WHERE year <= 2025"
_BY_FOLD = f"SELECT *, true AS tested FROM {_LABELLED} JOIN ({folds(_LABELLED)}) USING (meeting_key)"


def _history(
    split_sql: str, alpha: str = "0", neighbors_sql: str = TOP_EIGHT_NEIGHBORS
) -> str:
    """Build a query that computes out-of-fold history features for each test row in ``split_sql``."""
    return f"""
    WITH folded AS MATERIALIZED ({split_sql}), remaining AS MATERIALIZED (
        SELECT row_id, fold, driver_key, neighbor_key,
               similarity * exp(-{alpha} * greatest(target.year - neighbor.year, 0)) AS weight
        FROM folded JOIN ({neighbors_sql}) ON target_key = race_session_key
        JOIN circuit_profiles target ON target.session_key = target_key
        JOIN circuit_profiles neighbor ON neighbor.session_key = neighbor_key
        WHERE tested AND neighbor.meeting_key IS DISTINCT FROM folded.meeting_key
    ), met AS MATERIALIZED (
        SELECT r.row_id, r.fold, weight, past.final_position, past.driver_key = r.driver_key AS same_driver
        FROM remaining r JOIN folded past ON past.race_session_key = neighbor_key AND past.fold <> r.fold
        WHERE past.driver_key IS NOT NULL
    ), own AS (
        SELECT row_id, count(*) AS races,
               CASE WHEN sum(weight) > 0 THEN sum(weight * final_position) / sum(weight) END AS average
        FROM met WHERE same_driver GROUP BY row_id
    ), fallback AS (
        SELECT fold, (SELECT avg(final_position) FROM folded WHERE folded.fold <> turn.fold) AS mean
        FROM (SELECT DISTINCT fold FROM met) turn
    )
    SELECT row_id, fold, final_position, coalesce(average, mean) AS hist_avg_finish_simk,
           coalesce(races, 0) AS hist_count_simk
    FROM folded LEFT JOIN own USING (row_id) LEFT JOIN fallback USING (fold) WHERE tested"""


SIMILARITY_HISTORY = (
    f"SELECT * EXCLUDE (fold, final_position) FROM ({_history(_BY_SEASON)})"
)
DECAYED_HISTORY = (
    f"SELECT * EXCLUDE (fold, final_position) FROM ({_history(_BY_SEASON, 'ln(2)')})"
)
OUT_OF_FOLD_HISTORY = f"SELECT * EXCLUDE (final_position) FROM ({_history(_BY_FOLD)})"

PARAM_SWEEP_SCORES = f"WITH nearest AS MATERIALIZED ({_neighbors(16)})" + " UNION ALL ".join(
    f"""
    SELECT {k} AS k, {alpha}::DOUBLE AS alpha, count(*) AS n, count(*) FILTER (hist_count_simk > 0) AS with_history,
           avg(abs(final_position - hist_avg_finish_simk)) AS mae
    FROM ({_history(_BY_SEASON, alpha, f"FROM nearest WHERE place <= {k}")})"""
    for k, alpha in product((5, 8, 16), ("0", "0.5", "1"))
)

NEIGHBORS_OF_2025_RACES = f"""
SELECT target_key, place, neighbor_key, similarity, year, location, session_name
FROM ({TOP_EIGHT_NEIGHBORS}) JOIN circuit_profiles ON session_key = neighbor_key
WHERE place <= 5 AND target_key IN (
    SELECT session_key FROM track_sessions WHERE year = 2025 AND lower(session_name) = 'race')
"""
