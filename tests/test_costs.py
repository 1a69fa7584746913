"""Tests for the shuffle, write and memory costs of jobs on synthetic tables."""

from collections import Counter
from contextlib import contextmanager

import pytest

from riskdesk.plans.clients import latest_client_profile
from riskdesk.plans.learning import cluster_client_profiles
from riskdesk.plans.quotas import quota_limit_sweep
from riskdesk.plans.records import record_write_history
from riskdesk.plans.records_sql import WRITE_HISTORY
from riskdesk.plans.requests import request_funnel_daily
from riskdesk.plans.serving import catch_up_missed_inserts
from riskdesk.plans.write_back import apply_risk_updates
from riskdesk.session import session_settings
from riskdesk.sinks.copies import BucketedRecordCopy
from riskdesk.sinks.tables import KeyedTable
from riskdesk.sources import tables as input_tables
from riskdesk.sources.tables import TableReader
from riskdesk.streaming.quotas import admit_and_lookup_stream, stream_dedup_before_quota
from riskdesk.streaming.serving import serve_requests_stream
from riskdesk.workspace import create_small_dataframe
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import (
    LONG_MAX,
    LONG_MIN,
    append_file,
    make_timestamp,
    make_message,
    make_record,
    update,
    write_tables,
)

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables where 2% of records have no notification and another 2% have a risk update."""
    return write_tables(
        tmp_path_factory.mktemp("costs"),
        files=16,
        needs=[make_record(n, n % 20) for n in range(NUM_ROWS)],
        notifications=[
            make_message(n, n, n % 20, make_timestamp(seconds=n))
            for n in range(NUM_ROWS)
            if n % 50
        ],
        risk_updates=[update(n, n, 0.5) for n in range(1, NUM_ROWS, 50)],
    )


@contextmanager
def stage_metrics(spark):
    """Aggregate metrics for the stages run in the block, with automatic broadcast joins disabled."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if task_metrics.isDefined():
                task_metrics = task_metrics.get()
                rows_read = (
                    task_metrics.inputMetrics().recordsRead()
                    + task_metrics.shuffleReadMetrics().recordsRead()
                )
                metrics[
                    "rows shuffled"
                ] += task_metrics.shuffleWriteMetrics().recordsWritten()
                if task_metrics.peakExecutionMemory():
                    metrics["most rows held"] = max(
                        metrics["most rows held"], rows_read
                    )


@pytest.fixture
def large_table(spark, monkeypatch):
    """Treat tables as large in a session that would otherwise process each in a single task."""
    monkeypatch.setattr(input_tables, "_SPLIT_BYTES", 16 << 10, raising=False)
    monkeypatch.setattr(input_tables, "_PARTITION_BYTES", 48 << 10, raising=False)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, single_partition_conf):
        yield


def test_a_few_appends_do_not_rewrite_existing_files(spark, folder, tmp_path):
    data_dir = write_tables(tmp_path, needs=[make_record(0)])
    bucketed_copy = BucketedRecordCopy(TableReader(spark, data_dir), folder)
    initial_files = set(bucketed_copy.read().inputFiles())
    for record_id in (1, 2, 3):
        append_file(data_dir, "needs", [make_record(record_id)])
        assert initial_files < set(bucketed_copy.read().inputFiles())
    assert collect_sorted_rows(bucketed_copy.lookup(spark.range(9)), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_keys_written_since_tracks_later_batches_across_compaction(spark, folder):
    table = KeyedTable(folder, "id long", ["id"], merge_every=2)
    table.upsert(spark.range(3), 0)
    snapshot = KeyedTable(folder, "id long", ["id"])
    assert collect_sorted_rows(table.keys_written_since(snapshot)) == []
    table.upsert(spark.range(2, 4), 1)
    assert collect_sorted_rows(table.keys_written_since(snapshot)) == [(2,), (3,)]


def test_bounded_tasks_applies_only_within_context(spark, data_dir, large_table):
    reader = TableReader(spark, data_dir)
    with reader.bounded_tasks("notifications"):
        assert reader.read("notifications").rdd.getNumPartitions() >= 16
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert reader.read("notifications").rdd.getNumPartitions() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_read_in_place_avoids_shuffling_most_unchanged_keys(spark, folder):
    table = KeyedTable(folder, "id long, batch int", ["id"])
    table.upsert(spark.range(200_000).selectExpr("id", "0 AS batch"), 0)
    second_batch_df = spark.range(200_000, 400_000).union(spark.range(0, 200_000, 500))
    table.upsert(second_batch_df.selectExpr("id", "1 AS batch"), 1)
    with stage_metrics(spark) as metrics:
        counts = collect_sorted_rows(table.read_in_place("id").groupBy("batch").count())
    assert counts == [(0, 199_600), (1, 200_400)]
    assert metrics["rows shuffled"] < 20_000


@pytest.mark.parametrize(
    "ids", [[7], [None, LONG_MIN, 0, 1, LONG_MAX]], ids=["one", "extremes"]
)
def test_read_in_place_returns_latest_rows_for_any_key_distribution(spark, folder, ids):
    schema = "owner long, id long, batch int"
    table = KeyedTable(folder, schema, ["owner", "id"], merge_every=2)
    for batch_id, owners in enumerate([[None, 1, 2], [2, 3], [None, 3, 4]]):
        rows = [(owner, record_id, batch_id) for owner in owners for record_id in ids]
        table.upsert(create_small_dataframe(spark, rows, schema), batch_id)
    assert collect_sorted_rows(table.read_in_place("id")) == collect_sorted_rows(
        table.read()
    )


def test_deduplication_has_bounded_task_size(spark, data_dir, large_table):
    with stage_metrics(spark) as metrics:
        assert stream_dedup_before_quota(spark, data_dir).count() == NUM_ROWS * 49 / 50
    assert metrics["most rows held"] < NUM_ROWS / 2


def test_serving_shuffles_each_record_and_request_once(spark, data_dir):
    with stage_metrics(spark) as metrics:
        assert serve_requests_stream(spark, data_dir).count() == NUM_ROWS * 49 / 50
    assert metrics["rows shuffled"] < 2.5 * NUM_ROWS


def test_reading_fetched_records_avoids_full_reshuffle(spark, data_dir):
    fetched_df = admit_and_lookup_stream(spark, data_dir, batches=2)
    with stage_metrics(spark) as metrics:
        assert fetched_df.toArrow().num_rows == NUM_ROWS * 49 / 50
    assert metrics["rows shuffled"] < NUM_ROWS / 2


def test_write_history_does_not_reshuffle_after_join(spark, data_dir):
    with stage_metrics(spark) as metrics:
        assert record_write_history(spark, data_dir).count() == 2 * NUM_ROWS
    assert metrics["rows shuffled"] < 3.2 * NUM_ROWS


def test_write_history_matches_sql_for_hot_and_regular_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        needs=[make_record(n) for n in range(100)],
        notifications=[
            make_message(n, n if n % 2 else 7, n, make_timestamp(hours=n % 9 - 2))
            for n in range(200)
        ],
        risk_updates=[
            update(n, n % 10, n / 64, make_timestamp(hours=n % 5 - 1))
            for n in range(40)
        ],
    )
    assert_matches_sql(record_write_history(spark, data_dir), WRITE_HISTORY, data_dir)


def test_catch_up_shuffle_volume_stays_close_to_id_count(spark, data_dir):
    with stage_metrics(spark) as metrics:
        assert catch_up_missed_inserts(spark, data_dir).count() == NUM_ROWS / 50
    assert metrics["rows shuffled"] < 2.3 * NUM_ROWS


def test_request_funnel_has_bounded_task_size(spark, data_dir, large_table):
    with stage_metrics(spark) as metrics:
        assert collect_sorted_rows(
            request_funnel_daily(spark, data_dir), "scored_ids"
        ) == [(NUM_ROWS * 49 / 50,)]
    assert metrics["most rows held"] < NUM_ROWS / 2


def test_quota_sweep_has_bounded_task_size(spark, data_dir, large_table):
    with stage_metrics(spark) as metrics:
        assert collect_sorted_rows(
            quota_limit_sweep(spark, data_dir, quotas=[10]), "ids_served"
        ) == [(200,)]
    assert metrics["most rows held"] < NUM_ROWS / 2


def test_client_clustering_has_bounded_task_size(spark, data_dir, large_table):
    with stage_metrics(spark) as metrics:
        assert len(cluster_client_profiles(spark, data_dir).collect()) == 20
    assert metrics["most rows held"] < NUM_ROWS / 2


def test_latest_client_profile_has_bounded_task_size(spark, data_dir, large_table):
    with stage_metrics(spark) as metrics:
        assert len(latest_client_profile(spark, data_dir).collect()) == 20
    assert metrics["most rows held"] < NUM_ROWS / 2


def test_records_without_an_update_are_not_shuffled(spark, data_dir):
    with stage_metrics(spark) as metrics:
        result_df = apply_risk_updates(spark, data_dir)
    assert collect_sorted_rows(
        result_df.selectExpr("count(*) AS n", "count(update_id) AS m")
    ) == [(NUM_ROWS, 400)]
    assert metrics["rows shuffled"] < NUM_ROWS / 5
