"""Bounded per-driver state for computing history features incrementally, without rereading old rows.

State merges are order-independent, so late and out-of-order entries give the same state as a batch over all rows.
Merges pre-aggregate before the shuffle, so no task ever receives all the rows for a hot driver key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from chequered.functions.numbers import finite_or_null, mean_ignoring_nulls
from chequered.functions.positions import position_points
from chequered.operators.driver_features import (
    CIRCUIT,
    DRIVER,
    FORM_WINDOW_SIZES,
    group_by_driver,
    when_keys_not_null,
)
from chequered.operators.ordered import top_n_per_group
from chequered.operators.skew import find_hot_keys, salted_join
from chequered.schemas import DOUBLE, INT, LONG, TEXT, make_schema

TIME_ORDER_COLUMNS = ("year", "meeting_key", "entry_id")
RECENT_ROWS = max(FORM_WINDOW_SIZES)

# ``recent`` holds a driver's most recent rows, newest first.
CAREER_STATE_SCHEMA = make_schema(
    driver_number=LONG,
    starts=LONG,
    retirements=DOUBLE,
    latest_year=INT,
    season_points=LONG,
    recent=ArrayType(
        make_schema(year=INT, meeting_key=LONG, entry_id=LONG, position=DOUBLE)
    ),
)
CIRCUIT_STATE_SCHEMA = make_schema(
    driver_number=LONG, circuit_short_name=TEXT, finish_sum=DOUBLE, finishes=LONG
)


def _dnf_flag() -> Column:
    return coalesce(finite_or_null("dnf"), lit(0.0))


def build_career_state(
    entries: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``entries`` into one state row per driver, merging in ``previous_state`` if given."""
    state_df = entries.where(col(DRIVER).isNotNull()).select(
        DRIVER,
        lit(1).alias("starts"),
        _dnf_flag().alias("retirements"),
        col("year").alias("latest_year"),
        position_points("position").alias("season_points"),
        array(
            struct(*TIME_ORDER_COLUMNS, finite_or_null("position").alias("position"))
        ).alias("recent"),
    )
    state_df = (
        state_df if previous_state is None else state_df.unionByName(previous_state)
    )
    career_aggs = [F.sum(name).alias(name) for name in ("starts", "retirements")]
    latest_season_aggs = [F.max("latest_year"), max_by("season_points", "latest_year")]
    totals_df = (
        state_df.groupBy(DRIVER, "latest_year")
        .agg(*career_aggs, F.sum("season_points").alias("season_points"))
        .groupBy(DRIVER)
        .agg(*career_aggs, *latest_season_aggs)
    )
    latest_entries = top_n_per_group(
        state_df.select(DRIVER, inline("recent")),
        [DRIVER],
        [*map(desc, TIME_ORDER_COLUMNS)],
        RECENT_ROWS,
    )
    recent_df = latest_entries.groupBy(DRIVER).agg(
        sort_array(collect_list(struct(*TIME_ORDER_COLUMNS, "position")), asc=False)
    )
    return totals_df.join(recent_df, DRIVER).toDF(*CAREER_STATE_SCHEMA.names)


def build_circuit_state(
    entries: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Aggregate the sum and count of finishes per driver and circuit, merging in ``previous_state`` if given."""
    state_df = entries.select(
        DRIVER,
        CIRCUIT,
        finite_or_null("position").alias("finish_sum"),
        lit(1).alias("finishes"),
    )
    state_df = (
        state_df.dropna()
        if previous_state is None
        else state_df.dropna().unionByName(previous_state)
    )
    return state_df.groupBy(DRIVER, CIRCUIT).agg(
        *(F.sum(name).alias(name) for name in ("finish_sum", "finishes"))
    )


def compute_next_race_features(career_state: DataFrame) -> DataFrame:
    """Compute each driver's form, DNF rate and season points going into the next race."""
    recent_finishes = [get("recent", index)["position"] for index in range(RECENT_ROWS)]
    return career_state.select(
        DRIVER,
        "starts",
        *(
            mean_ignoring_nulls(*recent_finishes[:span]).alias(f"next_form{span}")
            for span in FORM_WINDOW_SIZES
        ),
        (col("retirements") / col("starts")).alias("next_dnf_rate"),
        "latest_year",
        "season_points",
    )


def add_incremental_history(
    entries: DataFrame, career_state: DataFrame, circuit_state: DataFrame
) -> DataFrame:
    """Add form, circuit history, DNF rate and season points to entries, which must all be newer than both states.

    The values match a full recomputation, regardless of where the batch boundary falls. Nulls are not imputed.
    """
    hot_drivers = find_hot_keys(entries, [DRIVER])
    by_driver = group_by_driver(entries, ["entry_id"], hot_drivers)
    finish = finite_or_null("position")
    batch_columns = {
        "_starts": by_driver.sum_before(lit(1)),
        "_retirements": by_driver.sum_before(_dnf_flag()),
        "_recent": array(*by_driver.previous(finish, RECENT_ROWS)),
        "_points": by_driver.sum_before(position_points(finish), ["year"]),
        "_finish_sum": by_driver.sum_before(finish, [CIRCUIT]),
        "_finishes": by_driver.sum_before(finish.isNotNull().cast("int"), [CIRCUIT]),
    }
    joined_df = salted_join(
        by_driver.attach(entries, batch_columns),
        career_state,
        [DRIVER],
        hot=hot_drivers,
    )
    joined_df = salted_join(
        joined_df,
        circuit_state,
        [DRIVER, CIRCUIT],
        hot=find_hot_keys(entries, [DRIVER, CIRCUIT]),
    )

    def running_total(name: str) -> Column:
        return col(f"_{name}") + coalesce(name, lit(0))

    n_batch_lags = least("_starts", lit(RECENT_ROWS)).cast("int")
    lags = [
        when(n_batch_lags > i, get("_recent", i)).otherwise(
            get("recent", i - n_batch_lags)["position"]
        )
        for i in range(RECENT_ROWS)
    ]
    state_points = when(
        col("latest_year") == col("year"), col("season_points")
    ).otherwise(0)
    return joined_df.select(
        *entries.columns,
        *(
            when_keys_not_null(mean_ignoring_nulls(*lags[:span])).alias(
                f"driver_form{span}"
            )
            for span in FORM_WINDOW_SIZES
        ),
        when_keys_not_null(
            try_divide(running_total("finish_sum"), running_total("finishes")), CIRCUIT
        ).alias("driver_circuit_avg"),
        when_keys_not_null(
            try_divide(running_total("retirements"), running_total("starts"))
        ).alias("driver_dnf_rate"),
        when_keys_not_null(col("_points") + state_points).alias("driver_season_points"),
    )
