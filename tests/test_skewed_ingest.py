"""Ingest joins skip sampling for salting so that files are parsed only once; AQE must split their skewed partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5
from chequered.operators.feeds import build_entries_from_feeds
from chequered.operators.seasons import build_entries_from_lines, number_meetings
from chequered.operators.sessions import build_race_calendar
from chequered.operators.skew import BROADCAST_ROWS_CONF
from chequered.plans.tables import load_tables, load_feeds
from chequered.workspace import materialize
from tests.comparison import get_physical_plan

# Use Spark's built-in skew detection, with byte thresholds scaled down to the test tables and no forced split.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_CONF: "0",
}
HOT_KEY_ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def small_partitions(spark):
    original_conf = {
        name: spark.conf.get(name, None) for name in SMALL_PARTITION_SETTINGS
    }
    for name, value in SMALL_PARTITION_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


def with_hot_key(df, template_row, unique_col):
    """Append many copies of ``template_row`` to ``df``, each with a distinct string in ``unique_col``."""
    literals = {name: lit(template_row[name]).cast(dtype) for name, dtype in df.dtypes}
    hot_key_df = df.sparkSession.range(HOT_KEY_ROW_COUNT, numPartitions=8).withColumns(
        literals | {unique_col: md5(F.hex("id"))}
    )
    return materialize(df.unionByName(hot_key_df.drop("id")))


def get_left_join_skew_flags(df):
    """Execute ``df`` and return, for each left join in the final plan, whether AQE split a skewed partition."""
    df.toArrow()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return [
        bool(skew_marker)
        for skew_marker in re.findall(r"Join(\(skew=true\))? LeftOuter", final_plan)
    ]


def test_aqe_splits_skewed_partition_in_season_join(spark, tiny_dir):
    races, qualifying = load_tables(
        spark, tiny_dir, "season_race_rows", "season_quali_rows"
    )
    races = with_hot_key(
        races, races.where("position = '1' and year = 2024").first(), "time_retired"
    )
    assert get_left_join_skew_flags(
        build_entries_from_lines(races, qualifying, number_meetings(races))
    ) == [True]


def test_aqe_splits_skewed_partition_in_each_feed_join(spark, tiny_dir):
    feeds = load_feeds(spark, tiny_dir)
    template_row = (
        feeds.results.dropna()
        .join(build_race_calendar(feeds.sessions), "session_key", "left_semi")
        .first()
    )
    entries = build_entries_from_feeds(
        feeds._replace(
            results=with_hot_key(feeds.results, template_row, "gap_to_leader")
        )
    )
    assert get_left_join_skew_flags(entries) == [True] * 3
