"""Tests for batch job outputs and their behavior on reruns."""

import pytest

from riskdesk import schemas
from riskdesk.operators.advice import ADVICE_SCHEMA
from riskdesk.operators.messages import INVALID_MESSAGE_SCHEMA
from riskdesk.operators.scoring import UNSCORABLE_SCHEMA
from riskdesk.plans.advice import count_recommendations, recommend_products
from riskdesk.plans.feed import late_notifications
from riskdesk.plans.quotas import merge_quota_state
from riskdesk.plans.scoring import score_needs
from riskdesk.plans.serving import (
    catch_up_missed_inserts,
    rescore_needs_table,
    serve_requests_backfill,
)
from riskdesk.plans.write_back import write_back_and_advise
from riskdesk.sinks.tables import VersionedTable
from riskdesk.sources.tables import TableReader
from tests.comparison import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.datasets import (
    START_TIME,
    append_file,
    make_message,
    make_product,
    make_record,
    update,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    empty_message = {"msg_offset": 9, "payload": b"", "sent_at": START_TIME}
    return write_tables(
        tmp_path,
        needs=[
            make_record(1, income_investment=None),
            make_record(2, wealth=None),
            make_record(3),
            make_record(4, 2),
        ],
        notifications=[
            make_message(0, 1),
            make_message(1, 2),
            make_message(2, 3),
            empty_message,
        ],
        risk_updates=[update(1, 3, 0.5), update(2, 99, 0.5)],
        quota_state=[{"client_id": 1, "cnt": 10}],
        products=[make_product(1, 0, 1, 0.0), make_product(2, 1, 1, 0.0)],
    )


def read_table(folder, name, schema):
    return VersionedTable(folder / name, schema).read()


def get_ids_with_risk_score(folder):
    needs_df = read_table(folder, "needs", schemas.NEEDS)
    assert needs_df.count() == 4
    return [
        row[0]
        for row in collect_sorted_rows(
            needs_df.filter("risk_propensity IS NOT NULL"), "id"
        )
    ]


def test_backfill_is_idempotent(spark, data_dir, folder):
    for _ in range(2):
        serve_requests_backfill(spark, data_dir, quota=2, output=folder.path)
        assert get_ids_with_risk_score(folder) == [1]
        assert collect_sorted_rows(
            read_table(folder, "advice", ADVICE_SCHEMA), "id", "product_ids"
        ) == [(1, [1])]
        assert collect_sorted_rows(
            read_table(folder, "unscorable_records", UNSCORABLE_SCHEMA), "id"
        ) == [(2,)]
        invalid_df = read_table(folder, "invalid_messages", INVALID_MESSAGE_SCHEMA)
        assert collect_sorted_rows(invalid_df, "msg_offset", "problem") == [
            (9, "empty")
        ]


def test_write_back_is_idempotent(spark, data_dir, folder):
    for _ in range(2):
        write_back_and_advise(spark, data_dir, output=folder.path)
        assert get_ids_with_risk_score(folder) == [3]
        advice = collect_sorted_rows(
            read_table(folder, "advice", ADVICE_SCHEMA), "id", "product_ids"
        )
        assert advice == [(3, [1, 2]), (99, [1, 2])]


def test_catch_up_updates_only_missed_records(spark, data_dir, folder):
    catch_up_missed_inserts(spark, data_dir, output=folder.path)
    assert get_ids_with_risk_score(folder) == [4]


def test_rescoring_is_idempotent(spark, awkward_dir, output):
    first_run_df = rescore_needs_table(spark, awkward_dir)
    TableReader(spark, output).create("needs", first_run_df)
    second_run_df = rescore_needs_table(spark, output, models_dir=awkward_dir)
    assert_same_rows(second_run_df.toArrow(), first_run_df.toArrow())


def test_quota_merge_counts_only_new_messages_on_rerun(spark, data_dir, output):
    def run_merge():
        counts_df = merge_quota_state(spark, data_dir, output=output)
        return collect_sorted_rows(counts_df, "client_id", "cnt", "change")

    assert run_merge() == [(1, 13, "updated")]
    assert run_merge() == [(1, 13, "kept")]
    append_file(
        data_dir,
        "notifications",
        [make_message(10, 1), make_message(11, 1, client_id=2)],
    )
    assert run_merge() == [(1, 14, "updated"), (2, 1, "inserted")]


@pytest.mark.parametrize(
    "job", [score_needs, count_recommendations, recommend_products]
)
def test_scoring_and_advice_run_in_one_pass_without_shuffle(spark, data_dir, job):
    plan = get_query_plan(job(spark, data_dir))
    assert "hashpartitioning" not in plan
    assert plan.count(") ArrowEvalPython") == plan.count("ReadSchema") == 1
    assert "client_id" not in plan and "inserted_at" not in plan


def test_late_notifications_prunes_payload_column(spark, data_dir):
    assert "payload" not in get_query_plan(late_notifications(spark, data_dir))
