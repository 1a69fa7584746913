"""Data governance jobs: the score audit trail and retention-based erasure of client data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.features import is_scorable
from riskdesk.functions.values import zero_if_null
from riskdesk.operators.messages import parse_messages
from riskdesk.operators.quota import DEFAULT_QUOTA, apply_quota, filter_admitted
from riskdesk.operators.running import (
    group_sum,
    preceding_max,
    running_row_number,
    with_window_aggregates,
    with_running_aggregates,
)
from riskdesk.operators.scoring import compute_score_columns
from riskdesk.operators.skew import (
    sample_range_boundaries,
    find_hot_keys,
    join_by_client,
    get_salt_bucket_count,
    salted_join,
)
from riskdesk.sinks.tables import PlainTable, VersionedTable
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import get_job_folder, materialize

# Default cutoff: clients with no activity since this time are erased.
RETENTION_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)

# Sources of score writes, in tie-break order for equal timestamps.
_WRITE_SOURCES = ("insert", "adviser", "model")
_INSERT, _ADVISER, _MODEL = range(len(_WRITE_SOURCES))

_HISTORY_SCHEMA = (
    "id long, version long, source string, source_id long, risk_propensity float, "
    "financial_status float, valid_from timestamp, valid_to timestamp"
)

# Maps each table containing personal data to the report column that counts its erased rows.
_ERASED_COUNT_COLUMNS = {
    "needs": "records",
    "notifications": "messages",
    "risk_updates": "updates",
}


def record_write_history(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    output: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of record scores, with each write's source and validity period.

    Scores are written by the initial insert, by adviser updates and by the model on each admitted
    request. No write takes effect before the insert. Writes ``write_history`` under ``output``.
    """
    tables = TableReader(spark, data_dir)
    history_table = VersionedTable(
        get_job_folder(spark, output) / "write_history", _HISTORY_SCHEMA
    )
    with tables.bounded_tasks("needs"):
        history = _number_writes(tables, quota).withColumns(
            {
                "version": F.col("writes") - F.col("from_last") + 1,
                "source": F.get(
                    F.lit(list(_WRITE_SOURCES)), F.bitwise_not("reverse_writer")
                ),
                "source_id": F.bitwise_not("reverse_id"),
                "valid_from": F.timestamp_micros(F.bitwise_not("reverse_time")),
                "valid_to": F.timestamp_micros(F.bitwise_not("next_time")),
            }
        )
        return history_table.publish(history)


def _number_writes(tables: TableReader, quota: int) -> DataFrame:
    """Number each existing record's writes, latest first, and add the next write's timestamp.

    The join and the window share one shuffle by id. Only writes to hot ids are shuffled twice,
    because the two steps partition them differently to mitigate skew.
    """
    spark = tables.spark
    updates = tables.read("risk_updates")
    requests = materialize(tables.requests(), compact=True)
    score_cols = compute_score_columns(tables.model())
    adviser_writes = updates.select(
        *_build_audit_columns(_ADVISER, F.col("update_id"), "issued_at"), *score_cols
    )
    admitted_requests = filter_admitted(apply_quota(requests, quota))
    model_writes = admitted_requests.select(
        _build_audit_columns(_MODEL, F.col("msg_offset"), "sent_at")
    )
    events = adviser_writes.dropDuplicates(["source_id"]).unionByName(
        model_writes, allowMissingColumns=True
    )
    inserts = tables.read("needs").select(
        *_build_audit_columns(_INSERT, F.lit(None), "inserted_at"), *score_cols
    )
    prediction_cols = [
        value.alias(f"predicted_{name}") for name, value in score_cols.items()
    ]

    def filter_inputs(predicate: Column) -> list[DataFrame]:
        needs = tables.read_spread("needs").filter(predicate)
        records = needs.select(
            "id", "inserted_at", is_scorable().alias("scorable"), *prediction_cols
        )
        return [inserts.filter(predicate), events.filter(predicate), records]

    boundaries = sample_range_boundaries(
        updates.select("id").union(requests.select("id")), get_salt_bucket_count(spark)
    )
    hot_ids = list(find_hot_keys(boundary.id for boundary in boundaries))
    is_hot = F.coalesce(F.col("id").isin(hot_ids), F.lit(False))
    order_by = ["reverse_time", "reverse_writer", "reverse_id"]
    aggregates = {
        "from_last": running_row_number(),
        "writes": group_sum(F.lit(1)),
        "next_time": preceding_max("reverse_time"),
    }
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial_writes, later_writes, records = (
        df.repartition(num_partitions, "id") for df in filter_inputs(~is_hot)
    )
    joined_writes = later_writes.join(records.hint("merge"), "id")
    numbered_writes = with_window_aggregates(
        _union_writes(initial_writes, joined_writes), ["id"], order_by, aggregates
    )
    if not hot_ids:
        return numbered_writes
    initial_writes, later_writes, records = map(materialize, filter_inputs(is_hot))
    joined_writes = salted_join(
        later_writes, records, "id", "inner", salt_by="source_id"
    )
    hot_writes = materialize(_union_writes(initial_writes, joined_writes), compact=True)
    return numbered_writes.unionByName(
        with_running_aggregates(hot_writes, "id", order_by, **aggregates)
    )


def _build_audit_columns(
    writer: int, source_id: Column, timestamp_col: str
) -> list[Column]:
    source_cols = F.lit(writer).alias("writer"), source_id.cast("long").alias(
        "source_id"
    )
    return [F.col("id"), *source_cols, F.col(timestamp_col).alias("valid_from")]


def _union_writes(inserts: DataFrame, joined_writes: DataFrame) -> DataFrame:
    """Union inserts with later writes (already joined to their records) and invert the sort keys.

    In reverse order, the next write's time is a running max, which can be computed across
    partitions for a hot id.
    """
    is_model_write = F.col("writer") == _MODEL
    score_cols = {
        name: F.when(is_model_write, F.col(f"predicted_{name}")).otherwise(F.col(name))
        for name in schemas.SCORE_COLUMNS
    }
    later_writes = joined_writes.filter(
        ~is_model_write | F.col("scorable")
    ).withColumns(score_cols | {"valid_from": F.greatest("valid_from", "inserted_at")})
    return inserts.union(later_writes.select(*inserts.columns)).select(
        "id",
        *schemas.SCORE_COLUMNS,
        F.bitwise_not(F.unix_micros("valid_from")).alias("reverse_time"),
        F.bitwise_not("writer").alias("reverse_writer"),
        F.bitwise_not("source_id").alias("reverse_id"),
    )


def erase_inactive_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RETENTION_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Erase clients with no records or messages since ``cutoff`` and return an erasure report.

    Writes filtered copies of ``needs``, ``notifications`` and ``risk_updates`` under ``output``,
    in the same layout as ``data_dir``. They are published only if every table's retained and
    erased row counts reconcile with its input. The input and any replaced output still contain
    the erased data and must be deleted by the caller. Rows without a client are retained.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    targets = {name: PlainTable(folder, name) for name in _ERASED_COUNT_COLUMNS}
    inputs = {name: tables.read_all_columns(name) for name in _ERASED_COUNT_COLUMNS}
    needs = inputs["needs"]
    updates = inputs["risk_updates"]
    row_struct = F.struct("*").alias("row")
    raw_messages = inputs["notifications"].select(
        *schemas.NOTIFICATIONS.names, row_struct
    )
    messages = parse_messages(raw_messages)

    is_inactive = F.col("last_active_at") < F.lit(cutoff)
    inactive_clients = materialize(
        _aggregate_client_activity(needs, messages).filter(is_inactive)
    )
    client_ids = inactive_clients.select("client_id")
    erased_ids = join_by_client(
        needs.select("id", "client_id"), client_ids, "left_semi", salt_by="id"
    )
    erased_updates = (
        updates.groupBy("id").count().join(erased_ids, "id").groupBy("client_id")
    )
    report = materialize(
        inactive_clients.join(
            erased_updates.agg(F.sum("count").alias("updates")), "client_id", "left"
        )
    ).fillna(0, ["updates"])

    retained_dfs = {
        "needs": join_by_client(needs, client_ids, "left_anti", salt_by="id"),
        "notifications": join_by_client(
            messages, client_ids, "left_anti", salt_by="msg_offset"
        ),
        "risk_updates": salted_join(
            updates, erased_ids, "id", "left_anti", salt_by="update_id"
        ),
    }
    retained_dfs["notifications"] = retained_dfs["notifications"].select("row.*")
    staging_dirs = {
        name: targets[name].draft(retained_dfs[name].select(inputs[name].columns))
        for name in retained_dfs
    }
    erased_counts = report.agg(
        *(zero_if_null(F.sum(column)) for column in _ERASED_COUNT_COLUMNS.values())
    ).first()
    for name, erased_count in zip(_ERASED_COUNT_COLUMNS, erased_counts):
        written_count = spark.read.parquet(staging_dirs[name].path).count()
        input_count = inputs[name].count()
        if written_count + erased_count != input_count:
            raise RuntimeError(
                f"{name}: {written_count} rows kept and {erased_count} erased, of {input_count}"
            )
    for name, staging_dir in staging_dirs.items():
        targets[name].swap_in(staging_dir)
    return report


def _aggregate_client_activity(needs: DataFrame, messages: DataFrame) -> DataFrame:
    events = needs.select("client_id", "inserted_at").unionByName(
        messages.select("client_id", "sent_at"), allowMissingColumns=True
    )
    return (
        events.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.max(F.coalesce("inserted_at", "sent_at")).alias("last_active_at"),
            F.count("inserted_at").alias("records"),
            F.count("sent_at").alias("messages"),
        )
    )
