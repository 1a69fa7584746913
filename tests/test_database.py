import math
import sqlite3
import sys

import pytest

from riskdesk.plans.exports import export_database_table
from riskdesk.plans.write_back import write_back_to_database
from tests.comparison import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.datasets import (
    LONG_MAX,
    LONG_MIN,
    make_timestamp,
    make_dataframe,
    make_record,
    update,
    write_tables,
)

ROWS = [
    (LONG_MIN, 0.5, None),
    (1, 0.25, 2.0),
    (2, None, None),
    (3, 1.0, 1.0),
    (LONG_MAX, 0.0, 0.0),
]


@pytest.mark.parametrize("ids", [[], [-5, 1, 2, 2**40]], ids=["empty", "filled"])
def test_jdbc_export_preserves_rows_and_pushes_down_filters(spark, tmp_path, ids):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    needs_df = make_dataframe(
        spark, "needs", [make_record(record_id, income=None) for record_id in ids]
    )
    needs_df.toDF(*map(str.upper, needs_df.columns)).write.jdbc(url, "forms")
    exported_df = export_database_table(
        spark, jdbc_url=url, table="forms", connections=3
    )
    assert_same_rows(exported_df.toArrow(), needs_df.toArrow())
    assert "PushedFilters: [*In(ID, [1,2])]" in get_query_plan(
        exported_df.filter("id IN (1, 2)")
    )


def test_write_back_is_idempotent_across_connection_counts(
    spark, tmp_path, database_url
):
    data_dir = write_tables(
        tmp_path,
        needs=[
            make_record(1),
            make_record(2, risk_propensity=0.5),
            make_record(3, risk_propensity=math.nan),
        ],
        risk_updates=[
            update(1, 1, 0.25, make_timestamp(days=1)),
            update(2, 1, 0.75),
            update(3, 2, math.inf),
        ],
    )
    for num_connections in (1, 3):
        result_df = write_back_to_database(
            spark, data_dir, database_url=database_url, connections=num_connections
        )
        assert collect_sorted_rows(result_df) == [
            (1, 0.25, 0.25),
            (2, None, None),
            (3, None, None),
        ]


def test_write_back_never_returns_stale_rows_from_previous_input(
    spark, tmp_path, database_url
):
    def run_write_back(dir_name, needs, **options):
        data_dir = write_tables(tmp_path / dir_name, needs=needs)
        result_df = write_back_to_database(
            spark, data_dir, database_url=database_url, **options
        )
        return collect_sorted_rows(result_df, "id", "risk_propensity")

    assert run_write_back("first", [make_record(1, risk_propensity=0.5)]) == [(1, 0.5)]
    assert run_write_back("grown", [make_record(1), make_record(2)]) == [
        (1, None),
        (2, None),
    ]
    with pytest.raises(ValueError, match="not in needs"):
        run_write_back("other", [make_record(3)])
    assert run_write_back("replacing", [make_record(3)], replace=True) == [(3, None)]
