"""Shared DuckDB SQL fragments for the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LIST_ELEMENT = (
    r"[ \t\r\n]*(null|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*"
)


def format_columns(template: str, columns: Iterable[str]) -> str:
    """Format ``template`` with each column name and join the results with commas."""
    return ", ".join(template.format(column) for column in columns)


def finite(expr: str) -> str:
    """Cast ``expr`` to a double, replacing NaN and infinities with null."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def number(expr: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid."""
    return finite(
        f"(CASE WHEN regexp_full_match({expr}, ' *{_DECIMAL} *') THEN try_cast(trim({expr}) AS DOUBLE) END)"
    )


def parse_integer(expr: str) -> str:
    """Parse a string as a 64-bit integer, or null if it is not a whole number."""
    decimal = f"try_cast(trim({expr}) AS DECIMAL(38, 18))"
    return f"(CASE WHEN {number(expr)} IS NOT NULL AND {decimal} = floor({decimal}) THEN try_cast({decimal} AS BIGINT) END)"


def parse_lap_seconds(expr: str) -> str:
    """Parse a lap time (``M:SS.mmm`` or plain seconds) into seconds, or null if invalid."""
    minutes = f"split_part({expr}, ':', 1)"
    seconds = f"substr({expr}, strpos({expr}, ':') + 1)"
    return f"""(CASE WHEN NOT contains({expr}, ':') THEN {number(expr)}
        WHEN regexp_full_match({minutes}, ' *[+-]?[0-9]+ *') THEN {number(minutes)} * 60 + {number(seconds)} END)"""


def is_segment_list(expr: str) -> str:
    """Check whether a string is a JSON array of numbers and nulls."""
    return rf"regexp_full_match({expr}, '\s*\[(\s*|{_LIST_ELEMENT}(,{_LIST_ELEMENT})*)\]\s*')"


def best_segment(expr: str) -> str:
    """Extract the fastest time from an array of segment times, or parse a single time."""
    min_time = f"list_min(try_cast({expr} AS DOUBLE[]))"
    return (
        f"(CASE WHEN {is_segment_list(expr)} THEN {min_time} ELSE {number(expr)} END)"
    )


def points(position: str) -> str:
    """Map a finishing position to championship points."""
    points_lookup = (
        f"[25, 18, 15, 12, 10, 8, 6, 4, 2, 1][try_cast(trunc({position}) AS INT)]"
    )
    return f"(CASE WHEN {position} >= 1 AND {position} < 11 THEN {points_lookup} ELSE 0 END)"


def nearest_position(prediction: str) -> str:
    """Clip a prediction to 1-20 and round half to even."""
    return f"(CASE WHEN isfinite({prediction}) THEN round_even(least(greatest({prediction}, 1), 20), 0)::INT END)"


def grid_baseline(grid: str) -> str:
    """Use the starting grid position as a baseline prediction."""
    return f"trunc(least(greatest(coalesce({finite(grid)}, 20), 1), 20))::INT"


def latest_records(table: str, tiebreak_columns: Iterable[str]) -> str:
    """Deduplicate a feed to the latest record per session and driver, adding a delivery count."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY session_key, driver_number) AS deliveries
    FROM {table} WHERE driver_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number
                               ORDER BY fetched_at DESC, {format_columns("{0} DESC NULLS LAST", tiebreak_columns)}) = 1"""


def regression_metrics(relation: str, group_by: str) -> str:
    """Compute regression metrics of ``y_pred`` against ``y_true`` for each group in ``relation``."""
    ranks = format_columns(
        f"rank() OVER (PARTITION BY {group_by} ORDER BY {{0}})"
        f" + (count(*) OVER (PARTITION BY {group_by}, {{0}}) - 1) / 2 AS {{0}}_rank",
        ["y_true", "y_pred"],
    )
    return f"""
    SELECT {group_by}, count(*) AS n, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
           coalesce({finite("corr(y_true_rank, y_pred_rank)")}, 0) AS spearman,
           avg((error <= 1)::INT) AS within1, avg((error <= 3)::INT) AS within3
    FROM (SELECT {group_by}, abs(y_true - y_pred) AS error, {ranks}
          FROM {relation} WHERE isfinite(y_true) AND isfinite(y_pred))
    GROUP BY {group_by}"""


def folds(relation: str) -> str:
    """Split meetings into five folds, greedily assigning each (largest first) to the fold with the fewest rows."""
    return f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT meeting_key, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, meeting_key DESC) AS turn
        FROM {relation} GROUP BY meeting_key
    ), dealt(turn, meeting_key, row_count, fold, loads) AS (
        SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT queue.turn, queue.meeting_key, queue.row_count, list_position(loads, list_min(loads)) - 1,
               list_transform(loads, lambda held, slot:
                   held + CASE WHEN slot = list_position(loads, list_min(loads)) THEN queue.row_count ELSE 0 END)
        FROM dealt JOIN queue ON queue.turn = dealt.turn + 1
    )
    SELECT meeting_key, row_count, fold FROM dealt WHERE turn > 0"""
