"""DuckDB reference SQL for the evaluation queries."""

from chequered.plans.preparation_sql import TRAINING_TABLE
from chequered.plans.sql_parts import (
    regression_metrics,
    grid_baseline,
    nearest_position,
)
from chequered.schemas import FEATURES

MODEL_METRICS = regression_metrics("forecast_log", "model_name")

RACE_METRICS = f"""
SELECT model_name, session_key_race, n, mae, CASE WHEN abs(spearman) < 1e-12 THEN 0 ELSE spearman END AS spearman
FROM ({regression_metrics("forecast_log", "model_name, session_key_race")}) WHERE session_key_race IS NOT NULL
"""

TOP_THREE_ACCURACY = """
WITH placed AS (
    SELECT model_name, proba,
           CASE WHEN y_true = floor(y_true) AND y_true BETWEEN 1 AND len(proba)
                 AND len(list_filter(proba, lambda p: isfinite(p))) = len(proba) THEN y_true::INT END AS truth
    FROM forecast_log
), judged AS (
    SELECT model_name, truth,
           len(list_filter(proba, lambda p, place: p > proba[truth] OR (p = proba[truth] AND place > truth))) AS beaten
    FROM placed
)
SELECT model_name, count(truth) AS n, count(truth) FILTER (beaten < 3) AS hits, hits / nullif(n, 0) AS top3
FROM judged GROUP BY model_name
"""

PREDICTED_POSITIONS = f"SELECT forecast_id, {nearest_position('y_pred')} AS predicted_position FROM forecast_log"

GAIN_OVER_GRID = f"""
SELECT model_name, year, team_name, count(*) AS n, avg(model_error) AS model_mae, avg(baseline_error) AS baseline_mae,
       count(*) FILTER (model_error < baseline_error) AS rows_better
FROM (SELECT *, abs(y_true - {nearest_position("y_pred")}) AS model_error,
             abs(y_true - {grid_baseline("grid")}) AS baseline_error
      FROM forecast_log WHERE isfinite(y_pred) AND y_true BETWEEN 1 AND 20)
GROUP BY model_name, year, team_name
"""

GRID_BASELINE_ERROR = f"""
SELECT year, count(*) AS n, avg(abs(position - {grid_baseline("grid")})) AS mae
FROM race_entries WHERE position BETWEEN 1 AND 20 GROUP BY year
"""

_FEATURE_VALUES = f"""(
    SELECT unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS y_pred, pos_num AS y_true
    FROM ({TRAINING_TABLE}) WHERE side = 'train')"""

FEATURE_CORRELATIONS = f"SELECT feature, n, spearman FROM ({regression_metrics(_FEATURE_VALUES, 'feature')})"
