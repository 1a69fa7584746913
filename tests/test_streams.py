"""Test how streaming jobs handle crashes, restarts and late data."""

import os
import re
from datetime import timedelta

import pytest
from riskdesk.sinks.tables import KeyedTable
from riskdesk.streaming import (
    monitors,
    quotas,
    updates,
)
from riskdesk.streaming.queries import read_state
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.datasets import (
    append_file,
    make_timestamp,
    make_message,
    make_record,
    update,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [quotas.admit_and_lookup_stream, monitors.stream_product_demand]
)
def test_micro_batch_uses_bucketed_join_without_shuffling_records(
    spark, sample_dir, monkeypatch, job
):
    plans, original_upsert = [], KeyedTable.upsert

    def capture_plan_and_upsert(table, df, batch_id):
        plans.append(get_query_plan(df))
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    job(spark, sample_dir)
    (plan,) = plans
    assert "Bucketed: true" in plan and "needs.parquet" not in plan
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert shuffles and not any("wealth" in node for node in shuffles)


def test_late_update_does_not_overwrite_newer_update(spark, tmp_path, output):
    initial_updates = [update(5, 1, 0.5, make_timestamp(days=2)), update(6, 2, 0.5)]
    data_dir = write_tables(
        tmp_path, needs=[make_record(1), make_record(2)], risk_updates=initial_updates
    )
    updates.stream_apply_risk_updates(spark, data_dir, output=output)
    append_file(
        data_dir,
        "risk_updates",
        [update(7, 1, 0.25), update(8, 2, None), update(9, 3, 1.0)],
    )
    stored = updates.stream_apply_risk_updates(spark, data_dir, output=output)
    assert collect_sorted_rows(stored, "id", "update_id", "risk_propensity") == [
        (1, 5, 0.5),
        (2, 8, None),
    ]


def test_saved_counts_are_not_reapplied_on_restart(spark, tmp_path, output):
    saved_state = [{"client_id": 1, "cnt": 1}, {"client_id": 2, "cnt": 3}]
    data_dir = write_tables(
        tmp_path, quota_state=saved_state, notifications=[make_message(0, 1)]
    )
    quotas.stream_quota_from_saved_state(spark, data_dir, quota=3, output=output)
    append_file(
        data_dir,
        "notifications",
        [make_message(1, 1), make_message(2, 1), make_message(3, 1, client_id=2)],
    )
    decisions = quotas.stream_quota_from_saved_state(
        spark, data_dir, quota=3, output=output
    )
    assert collect_sorted_rows(decisions, "msg_offset", "admitted", "cnt") == [
        (0, True, 2),
        (1, True, 3),
        (2, False, 3),
        (3, False, 3),
    ]


def test_late_message_merges_sessions_and_expired_sessions_are_evicted(
    spark, tmp_path, folder
):
    def append_and_collect_sessions(*messages):
        append_file(data_dir, "notifications", list(messages))
        settings = {
            "idle": timedelta(hours=1),
            "lateness": timedelta(hours=5),
            "quota": 2,
        }
        sessions = quotas.stream_quota_idle_expiry(
            spark, data_dir, output=folder.path, **settings
        )
        return collect_sorted_rows(sessions, "client_id", "requests", "admitted")

    data_dir = write_tables(tmp_path)
    assert append_and_collect_sessions(
        make_message(0, 1), make_message(1, 1, 1, make_timestamp(hours=2))
    ) == [(1, 1, 1), (1, 1, 1)]
    assert append_and_collect_sessions(
        make_message(2, 1, 1, make_timestamp(hours=1))
    ) == [(1, 3, 2)]
    assert append_and_collect_sessions(
        make_message(3, 1, 2, make_timestamp(days=1))
    ) == [(1, 3, 2), (2, 1, 1)]
    assert collect_sorted_rows(
        read_state(folder / "checkpoint", "client_id long", "key.client_id")
    ) == [(2,)]


def test_late_request_triggers_burst_alert(spark, tmp_path, output):
    initial_messages = [
        make_message(4, 1, sent_at=make_timestamp(minutes=1)),
        make_message(5, 1, sent_at=make_timestamp(days=9)),
    ]
    data_dir = write_tables(tmp_path, notifications=initial_messages)
    assert monitors.stream_client_bursts(
        spark, data_dir, min_requests=2, output=output
    ).isEmpty()
    append_file(
        data_dir,
        "notifications",
        [make_message(6, 1, sent_at=make_timestamp(minutes=6))],
    )
    alerts = monitors.stream_client_bursts(
        spark, data_dir, min_requests=2, output=output
    )
    assert collect_sorted_rows(alerts, "client_id", "requests", "first_offset") == [
        (1, 2, 4)
    ]


def test_watermark_drops_late_messages_for_closed_windows(
    spark, tmp_path, output, caplog
):
    data_dir = write_tables(
        tmp_path,
        notifications=[
            make_message(0, 1),
            make_message(1, 1, 1, make_timestamp(days=9)),
        ],
    )
    settings = {"lateness": timedelta(days=1), "output": output}
    monitors.stream_request_rate(spark, data_dir, **settings)
    append_file(
        data_dir,
        "notifications",
        [make_message(2, 1), make_message(3, 1, 1, make_timestamp(days=9))],
    )
    rates = monitors.stream_request_rate(spark, data_dir, **settings)
    assert [
        count for _, count in collect_sorted_rows(rates, "window_start", "messages")
    ] == [1, 2]
    assert caplog.messages[-1].endswith("ignored late messages of 1 windows")


def test_late_message_is_counted_after_restart_by_default(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        notifications=[
            make_message(0, 1),
            make_message(1, 1, 1, make_timestamp(hours=1)),
        ],
    )
    quotas.stream_quota_idle_expiry(spark, data_dir, output=output)
    append_file(
        data_dir, "notifications", [make_message(2, 1, 1, make_timestamp(days=-3))]
    )
    sessions = quotas.stream_quota_idle_expiry(spark, data_dir, output=output)
    assert collect_sorted_rows(sessions, "requests") == [(1,), (2,)]


@pytest.mark.parametrize("batches", [1, 4])
@pytest.mark.parametrize(
    ("job", "settings", "rows", "open_rows"),
    [
        (monitors.stream_request_rate, {}, 4, 1),
        (monitors.stream_client_bursts, {"min_requests": 2}, 8, 2),
        (quotas.stream_quota_idle_expiry, {}, 4, 1),
    ],
    ids=["rate", "bursts", "spells"],
)
def test_watermark_keeps_on_time_messages_regardless_of_file_order(
    spark, tmp_path, folder, job, settings, rows, open_rows, batches
):
    for week in range(4):
        messages = [
            make_message(2 * week + i, 1, 1, make_timestamp(weeks=week))
            for i in range(2)
        ]
        append_file(tmp_path, "notifications", messages)
        os.utime(
            tmp_path / f"notifications.parquet/{week}.parquet", (0, 1e9 - 100 * week)
        )
    settings = settings | {"lateness": timedelta(days=4)}
    result = job(spark, tmp_path, output=folder.path, batches=batches, **settings)
    assert collect_sorted_rows(result, "requests") == [(2,)] * rows
    assert (
        spark.read.load((folder / "checkpoint").path, "statestore").count() == open_rows
    )
