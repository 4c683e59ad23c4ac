"""Tests that skew-aware windows and salted joins match standard Spark results while spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    lag,
    lit,
    rank,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from chequered.operators import skew
from chequered.operators.ordered import OrderedGroups, number_rows
from tests.comparison import assert_tables_equal, get_physical_plan, values


@pytest.fixture(scope="module", params=[40, 600])
def rows(request, table):
    """Build skewed data. The small case has blocks shorter than the lookback; the large case has ties across blocks."""
    rng = random.Random(request.param)
    records = [
        (
            row_id,
            rng.choice([1, 1, 1, 1, 2, 3, None]),
            rng.choice([None, 0.0, -0.0, 1.5, 1.5, 1.5, rng.random()]),
            rng.choice([None, "a", "b"]),
            rng.choice([None, 1, 2, 7]),
        )
        for row_id in range(request.param)
    ]
    return table("id long, key long, time double, place string, value long", *records)


@pytest.mark.usefixtures("either_size")
def test_ordered_groups_match_standard_windows(rows):
    groups = OrderedGroups(rows, ["key"], ["time", "id"])
    actual = {
        "sum": groups.sum_before("value"),
        "mean_at_place": groups.mean_before("value", ["place"]),
        "number": groups.row_number(),
        "previous": array(*groups.previous("value", 5)),
        "total": groups.total("value"),
        "rank": groups.rank(),
        "balance": groups.balance(lit(1)),
    }
    window = Window.partitionBy("key")
    time_asc = asc_nulls_last("time")
    place_window = Window.partitionBy("key", "place")
    preceding_frame = (Window.unboundedPreceding, -1)
    expected = {
        "sum": coalesce(
            F.sum("value").over(
                window.orderBy(time_asc, "id").rowsBetween(*preceding_frame)
            ),
            lit(0),
        ),
        "mean_at_place": avg("value").over(
            place_window.orderBy(time_asc, "id").rowsBetween(*preceding_frame)
        ),
        "number": row_number().over(window.orderBy(time_asc, "id")).cast("long"),
        "previous": array(
            *(
                lag("value", offset).over(window.orderBy(time_asc, "id"))
                for offset in range(1, 6)
            )
        ),
        "total": coalesce(F.sum("value").over(window), lit(0)),
        "rank": when(
            col("time").isNotNull(), rank().over(window.orderBy(time_asc))
        ).cast("long"),
        "balance": rank().over(window.orderBy(time_asc)).cast("long")
        - rank().over(window.orderBy(desc_nulls_first("time"))),
    }
    assert_tables_equal(groups.attach(rows, actual), rows.withColumns(expected))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("season", [None, "key"])
def test_rows_are_numbered_without_gaps(rows, season):
    numbered_df, row_count = number_rows(rows, ["time", "id"], "number", season)
    sort_order = [asc_nulls_last(name) for name in (season, "time", "id") if name]
    assert values(numbered_df, "number", *sort_order) == list(range(1, row_count + 1))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(rows, table, how):
    right_df = table(
        "key int, note string",
        (1, "one"),
        (1, "again"),
        (3, "three"),
        (9, "unused"),
        (None, "null"),
    )
    assert_tables_equal(
        skew.salted_join(rows, right_df, ["key"], how), rows.join(right_df, "key", how)
    )


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(1_200_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert list(hot_keys.sizes.values()) == [pytest.approx(400_000, rel=0.25)]

    groups = OrderedGroups(df, ["key"], ["id"], hot_keys)
    numbered_df = groups.attach(df, {"number": groups.row_number()}).withColumn(
        "task", spark_partition_id()
    )
    misnumbered = count_if(col("number") != col("id") / 3 + 1)
    stats_df = (
        numbered_df.where("key = -1")
        .groupBy("task")
        .agg(count("*").alias("rows"), misnumbered.alias("wrong"))
    )
    max_partition_rows, n_misnumbered = stats_df.agg(
        F.max("rows"), F.sum("wrong")
    ).first()
    assert n_misnumbered == 0
    assert max_partition_rows < 200_000


def test_broadcasts_only_tables_within_size_limits(spark):
    small_df = spark.range(10)
    large_df = spark.range(skew.DEFAULT_BROADCAST_ROWS + 1)
    wide_df = spark.range(70).withColumn("note", repeat(lit("x"), 1 << 20))
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.hint("merge").join(skew.broadcast_if_small(small_df), "id")
    )
    for df in (large_df, wide_df):
        assert "BroadcastHashJoin" not in get_physical_plan(
            large_df.hint("merge").join(skew.broadcast_if_small(df), "id")
        )


@pytest.mark.parametrize(
    ("keys", "join"), [(10, "BroadcastHash"), (80, "ShuffledHash"), (81, "SortMerge")]
)
def test_lookup_size_determines_join_strategy_without_changing_result(
    spark, as_if_huge, keys, join
):
    spark.conf.set(skew.BROADCAST_ROWS_CONF, 10)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    df = spark.range(300).withColumn(
        "key", when(col("id") < 100, col("id")).when(col("id") < 290, 1)
    )
    lookup_df = spark.range(keys).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"])
    assert f"{join}Join" in get_physical_plan(joined_df)
    assert_tables_equal(joined_df, df.join(lookup_df, "key", "left"))


def test_lookup_is_computed_once_regardless_of_size(spark, either_size):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lookup_df = spark.range(20).mapInArrow(count_rows, "id long")
    assert skew.lookup_join(spark.range(50), lookup_df, ["id"], "inner").count() == 20
    assert rows_computed.value == 20


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 seasons"):
        skew.collect_bounded(spark.range(4), 3, "seasons")
