"""Test the scoring service's persisted output and recovery."""

import logging
from datetime import datetime

import pytest

from riskdesk.model.network import ModelError
from riskdesk.plans.runs import run_performance_summary
from riskdesk.streaming.serving import (
    serve_requests_stream,
    stream_live_throughput,
    stream_model_switch,
)
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    MODEL_TABLES,
    START_TIME,
    append_file,
    make_message,
    make_record,
    write_tables,
)

QUOTA = 3
NEEDS = [
    make_record(1),
    make_record(2, wealth=0.0),
    *(make_record(n, risk_propensity=2.0) for n in range(3, 9)),
]

# Client 1 exhausts its quota on valid, unscorable and unknown records; client 2 sends a duplicate request.
MESSAGES = [
    make_message(0, 1),
    make_message(1, 2),
    # Synthetic corrupt payload.
    {"msg_offset": 2, "payload": b"made-up junk", "sent_at": START_TIME},
    make_message(3, 4, client_id=2),
    make_message(4, 99),
    make_message(5, 3),
    make_message(6, 4, client_id=2),
    make_message(7, 5, client_id=None),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, needs=NEEDS, notifications=MESSAGES)


def test_spark_job_count_per_additional_batch_is_bounded(spark, sample_dir):
    def count_spark_jobs(batches):
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        serve_requests_stream(spark, sample_dir, batches=batches)
        return scheduler.numTotalJobs() - jobs_before

    assert count_spark_jobs(4) - count_spark_jobs(2) <= 2 * 9


@pytest.mark.parametrize("batches", [1, 2], ids=["one batch", "several"])
def test_restart_serves_new_messages_and_preserves_quota_usage(
    spark, data_dir, output, batches
):
    serve_requests_stream(spark, data_dir, quota=QUOTA, output=output, batches=batches)
    new_messages = [
        make_message(8, 6),
        make_message(9, 7, client_id=2),
        make_message(10, 8, client_id=2),
    ]
    append_file(data_dir, "notifications", new_messages)
    served = serve_requests_stream(spark, data_dir, quota=QUOTA, output=output)
    assert collect_sorted_rows(served, "id") == [(1,), (4,), (5,), (7,)]


def test_rejects_resuming_output_with_different_checkpoint(
    spark, data_dir, output, tmp_path
):
    serve_requests_stream(
        spark, data_dir, output=output, checkpoint=str(tmp_path / "first")
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        serve_requests_stream(
            spark, data_dir, output=output, checkpoint=str(tmp_path / "second")
        )


def test_live_throughput_accumulates_across_batches(spark, data_dir):
    report = stream_live_throughput(spark, data_dir).orderBy("batch_id").collect()
    assert [(row.row_count, row.rows_done) for row in report] == [(3, 3), (3, 6)]
    assert 0 < report[0].elapsed_seconds < report[1].elapsed_seconds
    assert report[1].rows_per_second == pytest.approx(6 / report[1].elapsed_seconds)


def test_model_switch_fails_fast_on_invalid_candidate(spark, tmp_path, folder):
    layers = [
        layer | ({"activation": "swish"} if layer["model"] == "candidate" else {})
        for layer in MODEL_TABLES["model_layers"]
    ]
    data_dir = write_tables(
        tmp_path, needs=NEEDS, notifications=MESSAGES, model_layers=layers
    )
    with pytest.raises(ModelError, match="swish"):
        stream_model_switch(spark, data_dir, output=folder.path)
    assert not folder.exists()


def test_model_switch_rejects_naive_datetime(spark, data_dir):
    with pytest.raises(ValueError, match="time zone"):
        stream_model_switch(spark, data_dir, switch_at=datetime(2025, 3, 17))
