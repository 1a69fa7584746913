"""Test input validation, the shared folder, and output tables under failed and retried writes."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskdesk import workspace
from riskdesk.plans.scoring import score_needs
from riskdesk.session import session_settings
from riskdesk.sinks.copies import BucketedRecordCopy
from riskdesk.sinks.tables import (
    RETENTION_SETTING,
    AppendTable,
    KeyedTable,
    PlainTable,
    VersionedTable,
)
from riskdesk.sources.tables import SchemaError, TableReader
from riskdesk.workspace import (
    Folder,
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    append_file,
    make_arrow_table,
    make_dataframe,
    make_record,
    update,
    write_tables,
)

SCHEMA = "key long, value long"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that simulates a partial write: one task succeeds before another fails."""
    return spark.range(4, numPartitions=2).selectExpr(
        "id AS key", "if(id = 3, raise_error('disk full'), id) AS value"
    )


def test_versioned_table_reads_latest_committed_version(folder, rows, failing_rows):
    VersionedTable(folder, SCHEMA).publish(rows((1, 1)))
    VersionedTable(folder, SCHEMA).publish(rows((2, 2)))
    with pytest.raises(PySparkException, match="disk full"):
        VersionedTable(folder, SCHEMA).publish(failing_rows)
    assert collect_sorted_rows(VersionedTable(folder, SCHEMA).read()) == [(2, 2)]
    assert collect_sorted_rows(
        VersionedTable(folder, SCHEMA).publish_once(rows((3, 3)))
    ) == [(2, 2)]


def test_append_is_idempotent_across_retries(folder, rows, failing_rows):
    AppendTable(folder, SCHEMA).append(rows((1, 1)), 0)
    with pytest.raises(PySparkException, match="disk full"):
        AppendTable(folder, SCHEMA).append(failing_rows, 1)
    for _ in range(2):
        AppendTable(folder, SCHEMA).append(rows((2, 2)), 1)
        assert collect_sorted_rows(AppendTable(folder, SCHEMA).read_newest()) == [
            (2, 2)
        ]
    assert collect_sorted_rows(AppendTable(folder, SCHEMA).read()) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(AppendTable(folder, SCHEMA).read(before=1)) == [(1, 1)]


def test_upsert_keeps_latest_row_per_key_across_compactions(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"], merge_every=2)
    for batch_id, keys in enumerate([[1, 2, None], [2], [3, None], [], [1]]):
        table.upsert(rows(*((key, batch_id) for key in keys)), batch_id)
    table.upsert(rows((3, 99)), 2)

    reopened = KeyedTable(folder, SCHEMA, ["key"])
    assert collect_sorted_rows(reopened.read()) == [(None, 2), (1, 4), (2, 1), (3, 2)]
    assert collect_sorted_rows(reopened.read(before=2)) == [(None, 0), (1, 0), (2, 1)]
    assert len({path.rpartition("/")[0] for path in reopened.read().inputFiles()}) == 2


@pytest.mark.parametrize("every", [1, 3], ids=["every batch", "with gaps"])
def test_directory_count_grows_logarithmically_with_batches(folder, rows, every):
    table = AppendTable(folder, SCHEMA, merge_every=2)
    batch_ids = range(0, 33, every)
    for batch_id in batch_ids:
        table.append(rows((batch_id, 0)), batch_id)
        assert len(folder.entries()) <= 2 * (batch_id + 1).bit_length()
        if batch_id == 15:
            reopened = AppendTable(folder, SCHEMA)
            assert collect_sorted_rows(reopened.read_newest()) == [(15, 0)]
            assert reopened.read(before=15).count() == 15 / every
    assert collect_sorted_rows(AppendTable(folder, SCHEMA).read()) == [
        (key, 0) for key in batch_ids
    ]


def test_compaction_keeps_parts_from_other_runs_or_within_retention(spark, folder):
    def put_values(count):
        table = KeyedTable(folder, SCHEMA, ["key"], merge_every=2)
        for value in range(count):
            table.put((1, value))
        return table

    put_values(1)
    (previous_run_part,) = folder.entries()
    assert (
        collect_sorted_rows(put_values(7).read()) == [(1, 6)]
        and previous_run_part.exists()
    )
    count_before = len(folder.entries())
    with session_settings(spark, {RETENTION_SETTING: "3600"}):
        put_values(6)
    assert len(folder.entries()) == count_before + 6 + 3


def test_plain_table_overwrite_is_atomic(spark, folder, rows, failing_rows):
    table = PlainTable(folder, "scores")
    table.publish(rows((1, 1)))
    assert collect_sorted_rows(table.publish(rows((2, 2)))) == [(2, 2)]
    with pytest.raises(PySparkException, match="disk full"):
        table.publish(failing_rows)
    assert collect_sorted_rows(spark.read.parquet(f"{folder.path}/scores.parquet")) == [
        (2, 2)
    ]

    rows((3, 3)).write.parquet(f"{folder.path}/theirs.parquet")
    with pytest.raises(FileExistsError, match="not published"):
        PlainTable(folder, "theirs")


def test_bucketed_copy_syncs_added_modified_and_deleted_files(spark, folder, tmp_path):
    data_dir = write_tables(tmp_path, needs=[make_record(100)])
    bucketed_copy = BucketedRecordCopy(TableReader(spark, data_dir), folder)
    lookup_ids = spark.range(200)
    for record_id in range(1, 9):
        append_file(data_dir, "needs", [make_record(record_id)])
        assert bucketed_copy.lookup(lookup_ids).count() == record_id + 1
    assert (
        len({path.rpartition("/")[0] for path in bucketed_copy.read().inputFiles()})
        <= 3
    )

    os.remove(f"{data_dir}/needs.parquet/8.parquet")
    modified_table = make_arrow_table("needs", [make_record(100, age=1)])
    pq.write_table(modified_table, f"{data_dir}/needs.parquet/0.parquet")
    assert collect_sorted_rows(
        bucketed_copy.lookup(lookup_ids.filter("id > 6")), "id", "age"
    ) == [(7, 37), (100, 1)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda needs: needs.drop("wealth"), "wealth should be float but is missing"),
        (
            lambda needs: needs.withColumn("age", F.lit("old")),
            "age should be int but is string",
        ),
    ],
)
def test_rejects_input_with_schema_mismatch(spark, output, change, complaint):
    change(make_dataframe(spark, "needs", [make_record(1)])).write.parquet(
        f"{output}/needs.parquet"
    )
    for reader_method in (TableReader.check, TableReader.read, TableReader.stream):
        with pytest.raises(SchemaError, match=complaint):
            reader_method(TableReader(spark, output), "needs")
    with pytest.raises(SchemaError, match=complaint):
        score_needs(spark, output)


def test_int_ids_and_ntz_timestamps_are_read_as_declared_types(spark, output):
    needs = make_dataframe(spark, "needs", [make_record(1)])
    column_overrides = {
        "id": F.col("id").cast("int"),
        "inserted_at": F.expr("TIMESTAMP_NTZ '2025-03-10'"),
    }
    needs.withColumns(column_overrides).write.parquet(f"{output}/needs.parquet")
    TableReader(spark, output).check("needs")
    assert collect_sorted_rows(
        TableReader(spark, output).read("needs")
    ) == collect_sorted_rows(needs)


def test_materialize_writes_to_shared_folder(spark, rows):
    (path,) = materialize(rows((1, 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark, rows):
    outer_df = materialize(rows((1, 1)))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(rows((2, 2))))
    assert (
        outer_df.count() == 1 and not Folder(spark, scoped_df.inputFiles()[0]).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda session: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)


def test_run_concurrently_waits_for_all_actions_before_raising(
    spark, folder, rows, failing_rows
):
    table = VersionedTable(folder, SCHEMA)
    with pytest.raises(PySparkException, match="disk full"):
        run_concurrently(
            spark, failing_rows.collect, lambda: table.publish(rows((1, 1)))
        )
    assert table.exists()


def test_session_settings_are_restored_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "spark.riskdesk.example": "on"}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with session_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings
