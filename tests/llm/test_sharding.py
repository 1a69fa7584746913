import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskdesk.llm.sharding import assign_shards, write_shards
from riskdesk.workspace import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import assert_columns_unchanged, add_conflicting_columns

RECORD_SCHEMA = "id long, kind long, size long"


def shard(df, num_shards):
    return assign_shards(df, num_shards, size=F.col("size"), group="kind", row_id="id")


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with a third of its rows in one group and the rest in groups of about 3."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            -1 if row_id % 3 == 0 else rng.randrange(4000),
            int(rng.lognormvariate(5, 1)),
        )
        for row_id in range(20_000)
    ]
    return create_small_dataframe(spark, rows, RECORD_SCHEMA)


def test_shards_are_balanced_and_only_hot_group_is_split(skewed):
    assignments = shard(skewed, 12).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(12)) and len(assignments) == 20_000
    assert (sizes / sizes.mean() - 1).abs().max() < 0.02
    shards_per_group = assignments.groupby("kind")["shard"].nunique()
    assert list(shards_per_group[shards_per_group > 1].index) == [-1]
    assert_contiguous_slots(assignments)


def test_shard_assignment_is_independent_of_input_partitioning(skewed):
    assert collect_sorted_rows(shard(skewed, 5)) == collect_sorted_rows(
        shard(skewed.repartition(3, "size"), 5)
    )


def test_written_shards_are_sorted_by_slot(skewed, output):
    write_shards(shard(skewed, 2), output)
    for shard_id in range(2):
        files = sorted(Path(output).glob(f"shard={shard_id}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) > 9000


@pytest.mark.parametrize("shards", [1, 50])
def test_handles_edge_case_rows(spark, shards):
    rows = [
        (None, None, None),
        (None, None, 0),
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, -3),
        (3, 2, 10**12),
    ]
    input_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, RECORD_SCHEMA), "_range", "range"
    )
    sharded_df = shard(input_df.withColumn("shard", F.lit("replaced")), shards)
    assert_columns_unchanged(sharded_df, input_df)
    assert collect_sorted_rows(sharded_df, "id", "kind", "size") == collect_sorted_rows(
        input_df, "id", "kind", "size"
    )
    assert sharded_df.where(~F.col("shard").between(0, shards - 1)).isEmpty()
    assert_contiguous_slots(sharded_df.toPandas())


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard(create_small_dataframe(spark, [], RECORD_SCHEMA), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        shard(create_small_dataframe(spark, [], RECORD_SCHEMA), 0)
