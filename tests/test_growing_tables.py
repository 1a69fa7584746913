"""Tests for resuming jobs after records and messages are appended, including out-of-order keys."""

import pyarrow.parquet as pq
import pytest

from riskdesk import schemas
from riskdesk.plans.data_quality import profile_needs_columns
from riskdesk.plans.exports import export_needs
from riskdesk.streaming import monitors, quotas, serving, updates
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    append_file,
    make_message,
    make_product,
    make_record,
    update,
    write_tables,
)


def append_risk_updates(data_dir, *ids):
    append_file(data_dir, "needs", [make_record(record_id) for record_id in ids])
    append_file(
        data_dir,
        "notifications",
        [make_message(record_id, record_id) for record_id in ids],
    )
    append_file(
        data_dir,
        "risk_updates",
        [update(record_id, record_id, 0.5) for record_id in ids],
    )


@pytest.fixture
def data_dir(tmp_path):
    data_dir = write_tables(tmp_path / "tables", products=[make_product(1, 1, 1, 0.0)])
    append_risk_updates(data_dir, 10, 11)
    return data_dir


# Maps each job to a SQL expression that, summed over its result, counts the records served.
SERVING_JOB_EXPRS = {
    serving.serve_requests_stream: "1",
    serving.serve_requests_restart: "int(rescored)",
    serving.serve_inserts_end_to_end: "scored",
    serving.stream_model_switch: "1",
    serving.stream_live_throughput: "row_count",
    serving.export_served_needs: "int(risk_propensity IS NOT NULL)",
    updates.stream_apply_risk_updates: "1",
    quotas.admit_and_lookup_stream: "1",
    monitors.stream_product_demand: "advised",
}
CASES = [(job, 1) for job in SERVING_JOB_EXPRS] + [
    (job, 2) for job in list(SERVING_JOB_EXPRS)[:3]
]


@pytest.mark.parametrize(
    ("job", "batches"), CASES, ids=lambda x: getattr(x, "__name__", x)
)
def test_resumed_job_serves_appended_records(spark, data_dir, output, job, batches):
    def run_and_count_served():
        result_df = job(spark, data_dir, output=output, batches=batches)
        return result_df.selectExpr(f"sum({SERVING_JOB_EXPRS[job]})").first()[0]

    assert run_and_count_served() == 2
    append_risk_updates(data_dir, 1, 2, 20)
    assert run_and_count_served() == 5


def test_reports_run_on_exported_served_records(spark, data_dir, folder, tmp_path):
    target_dir = tmp_path / "published"
    serving.export_served_needs(
        spark, data_dir, target_dir=str(target_dir), output=folder.path
    )
    final_export = pq.read_table(target_dir / "needs.parquet")
    interim_export = pq.read_table(target_dir / "replaced")
    assert final_export.column_names == schemas.NEEDS.names
    assert [
        table["risk_propensity"].null_count for table in (interim_export, final_export)
    ] == [1, 0]
    profiles = [
        collect_sorted_rows(profile_needs_columns(spark, path))
        for path in (target_dir, data_dir)
    ]
    assert profiles[0] == profiles[1]
    with pytest.raises(FileNotFoundError):
        export_needs(spark, service_dir=data_dir, target_dir=str(target_dir))
