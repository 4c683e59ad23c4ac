"""DuckDB reference SQL for the preparation queries."""

from chequered.plans.features_sql import ALL_FEATURES
from chequered.plans.sql_parts import format_columns, finite, folds, number
from chequered.plans.upkeep_sql import FINITE_ENTRIES
from chequered.schemas import ENTRY_NUMERIC_COLUMNS, FEATURES

_ROW_NO = (
    "row_number() OVER (ORDER BY year, meeting_key, driver_number NULLS LAST, entry_id)"
)
_CHRONOLOGICAL_SPLIT_EXPR = f"CASE WHEN {_ROW_NO} <= greatest(1, 4 * count(*) OVER () // 5) THEN 'train' ELSE 'test' END"

SESSION_MEASURES = [
    *(
        f"fp{practice}_{measure}"
        for practice in (1, 2, 3)
        for measure in ("best_sec", "mean_sec", "laps", "place")
    ),
    *(f"quali_{measure}" for measure in ("best_sec", "gap_sec", "laps", "place")),
]

TRAINING_TABLE = f"""
SELECT * FROM (
    SELECT entry_id, year, meeting_key,
           CASE WHEN NOT (bool_or(year < 2025) OVER () AND bool_or(year = 2025) OVER ()) THEN {_CHRONOLOGICAL_SPLIT_EXPR}
                WHEN year < 2025 THEN 'train' WHEN year = 2025 THEN 'test' END AS side,
           pos_num, {", ".join(FEATURES)}, team_flags
    FROM ({ALL_FEATURES}) WHERE pos_num BETWEEN 1 AND 20
) WHERE side IS NOT NULL
"""

MEDIAN_FILLED_ENTRIES = f"""
SELECT entry_id, driver_number, {format_columns("coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER ()) AS {0}", ENTRY_NUMERIC_COLUMNS)}
FROM ({FINITE_ENTRIES})
"""

WEEKENDS_FILLED_FROM_TRAIN = f"""
SELECT row_id, side, {format_columns("coalesce({0}, median({0}) FILTER (side = 'train') OVER ()) AS {0}", SESSION_MEASURES)}
FROM (SELECT row_id, CASE WHEN year < 2025 THEN 'train' ELSE 'test' END AS side,
             {format_columns(finite("{0}") + " AS {0}", SESSION_MEASURES)}
      FROM weekend_rows WHERE final_position IS NOT NULL AND year <= 2025)
"""

TRAINABLE_ROWS = f"""
SELECT entry_id, position, grid, best_qual_sec FROM ({FINITE_ENTRIES})
WHERE position BETWEEN 1 AND 20 AND coalesce(grid, best_qual_sec) IS NOT NULL
"""

SEASON_SPLIT = """
SELECT entry_id, year, CASE WHEN year = 2025 THEN 'test' ELSE 'train' END AS side FROM race_entries WHERE year <= 2025
"""

CHRONOLOGICAL_SPLIT = f"SELECT entry_id, {_ROW_NO} AS row_no, {_CHRONOLOGICAL_SPLIT_EXPR} AS side FROM race_entries"

MEETING_FOLDS = folds("race_entries")

ARCHIVE_MATRIX = f"""
SELECT result_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS feature_value, label
FROM (SELECT result_id, position_order AS label, unnest(['grid', 'laps', 'round_no', 'race_name']) AS feature,
             unnest([{number("grid")}, {number("laps")}, round_no::DOUBLE, {number("race_name")}]) AS value
      FROM archive_results LEFT JOIN archive_races USING (race_id) WHERE isfinite(position_order))
QUALIFY feature_value IS NOT NULL
"""
