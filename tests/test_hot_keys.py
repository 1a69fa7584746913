"""Tests that skew-aware joins and windows match the standard ones and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskdesk.operators.records import build_id_range_filter
from riskdesk.operators.running import (
    exact_percentile,
    group_min,
    group_sum,
    preceding_max,
    running_row_number,
    running_sum,
    with_ranks,
    with_running_aggregates,
)
from riskdesk.operators.skew import salted_join
from riskdesk.session import session_settings
from riskdesk.sinks.copies import BucketedRecordCopy
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import LONG_MIN, make_record, write_tables

NUM_ROWS = 12_000

# Use 16 shuffle partitions and disable AQE coalescing and auto-broadcast so skew stays visible.
FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id * 7919 % 12007 AS step",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        "CASE WHEN id % 5 > 0 THEN hash(id) % 1000 END AS value",
    )


@pytest.fixture
def table(spark):
    rows = [(key, f"row {key}") for key in [None, *range(1, 400, 2)]]
    return create_small_dataframe(spark, rows, "key long, label string")


def get_max_partition_share(df, column):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(column)
    )
    return max(partition.rows for partition in partition_stats_df.collect()) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, table, how):
    salted_df = salted_join(skewed, table, "key", how, salt_by="step")
    assert_same_rows(salted_df.toArrow(), skewed.join(table, "key", how).toArrow())


def test_salted_join_supports_null_safe_matching(skewed, table):
    joined_df = salted_join(
        skewed, table, "key", "inner", salt_by="step", match_null=True
    )
    assert joined_df.filter("label = 'row None'").count() == NUM_ROWS / 3


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed, table):
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_share(skewed.join(table, "key", "left"), "label") > 0.33
        )
        salted_df = salted_join(skewed, table, "key", "left", salt_by="step")
        assert get_max_partition_share(salted_df, "label") < 0.17


def test_bucketed_lookup_avoids_skew_from_hot_key(spark, skewed, folder, tmp_path):
    reader = TableReader(
        spark, write_tables(tmp_path, needs=[make_record(n) for n in range(1, 400, 2)])
    )
    requests_df = (
        skewed.withColumnRenamed("key", "id")
        .dropna(subset="id")
        .repartition(16, "step")
    )
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        matched_df = BucketedRecordCopy(reader, folder).lookup_skewed(requests_df)
        assert_same_rows(
            matched_df.toArrow(), requests_df.join(reader.read("needs"), "id").toArrow()
        )
        assert get_max_partition_share(matched_df, "age") < 0.17


def test_id_range_filter_covers_batch_ids_and_excludes_gaps(spark):
    ids = [LONG_MIN, 5, *range(90_000, 100_000, 3)]
    batch_df = create_small_dataframe(
        spark, [(record_id,) for record_id in ids], "id long"
    )
    assert batch_df.filter(build_id_range_filter(batch_df)).count() == len(ids)
    assert (
        spark.range(100_000)
        .filter(build_id_range_filter(batch_df, (0, 99_999)))
        .count()
        <= 10_001
    )


@pytest.mark.parametrize(
    "key", ["key", "step", None], ids=["hot keys", "no hot key", "no key"]
)
def test_running_aggregates_match_standard_window_functions(skewed, key):
    window = Window.partitionBy(*[key] if key else []).orderBy("step")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    expected_df = skewed.select(
        "*",
        F.row_number().over(window).cast("long").alias("number"),
        F.sum("value").over(window).alias("so_far"),
        F.max("value").over(window.rowsBetween(start, -1)).alias("peak"),
        F.sum("value").over(window.rowsBetween(start, end)).alias("total"),
        F.min("value").over(window.rowsBetween(start, end)).alias("least"),
    )
    actual_df = with_running_aggregates(
        skewed,
        key,
        ["step"] if key != "step" else ["value"],
        number=running_row_number(),
        so_far=running_sum("value"),
        peak=preceding_max("value"),
        total=group_sum("value"),
        least=group_min("value"),
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_distribute_skewed_groups_across_partitions(
    spark, skewed, key
):
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        numbered_df = with_running_aggregates(
            skewed, key, ["step"], number=running_row_number()
        )
        assert get_max_partition_share(numbered_df, "number") < 0.17


def test_percentiles_are_exact_and_skip_nulls(spark):
    histogram = [
        (1, 10, 18),
        (1, 20, 1),
        (1, 30, 1),
        (1, None, 50),
        (2, 5, 1),
        (3, None, 1),
    ]
    histogram_df = create_small_dataframe(
        spark, histogram, "key int, value int, count long"
    )
    ranked_df = with_ranks(histogram_df, "key", weight="count")
    percentiles_df = ranked_df.groupBy("key").agg(*map(exact_percentile, (90, 95, 96)))
    assert collect_sorted_rows(percentiles_df) == [
        (1, 10, 20, 30),
        (2, 5, 5, 5),
        (3, None, None, None),
    ]
