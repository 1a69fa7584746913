"""Jobs that write queued adviser assessments back to records, using the latest update per id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.operators.advice import ADVICE_SCHEMA
from riskdesk.operators.records import (
    apply_sparse_updates,
    apply_updates,
    get_latest_updates,
)
from riskdesk.sinks.records import SCORES, storable_scores
from riskdesk.sinks.tables import VersionedTable
from riskdesk.sources.database import DatabaseTable, get_database_url
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import get_job_folder


def apply_risk_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the updates into the records and return each record's published scores.

    Writes a new version of ``needs`` under ``output``, with the applied ``update_id`` as
    an extra column. Updates with no matching record are ignored.
    """
    tables = TableReader(spark, data_dir)
    tables.check("needs", "risk_updates")
    merged_df = apply_sparse_updates(
        tables.read("needs"), get_latest_updates(tables.read("risk_updates"))
    )
    schema = f"{schemas.NEEDS.toDDL()}, update_id long"
    published_df = VersionedTable(
        get_job_folder(spark, output) / "needs", schema
    ).publish(merged_df)
    return published_df.select("id", "client_id", *schemas.SCORE_COLUMNS, "update_id")


def write_back_and_advise(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the updates and generate advice from each update's own flags and risk.

    Writes ``needs`` and ``advice`` under ``output``. An id with no matching record still
    gets advice and is returned with ``rows_updated`` set to 0.
    """
    tables = TableReader(spark, data_dir)
    folder = get_job_folder(spark, output)
    tables.check("needs", "risk_updates")
    needs_df = tables.read("needs")
    advice_df = VersionedTable(
        folder / "advice", f"{ADVICE_SCHEMA}, update_id long"
    ).publish(
        tables.catalogue().advise(get_latest_updates(tables.read("risk_updates")))
    )
    published_df = VersionedTable(folder / "needs", schemas.NEEDS).publish(
        apply_updates(needs_df, advice_df)
    )
    return advice_df.join(
        published_df.select("id", F.lit(1).alias("rows_updated")), "id", "left"
    ).select(
        "id",
        "update_id",
        *schemas.SCORE_COLUMNS,
        F.coalesce("rows_updated", F.lit(0)).alias("rows_updated"),
        "product_count",
    )


def write_back_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database_url: str | None = None,
    table: str = "need_scores",
    connections: int = 8,
    replace: bool = False,
) -> DataFrame:
    """Upsert the records' scores into a database, apply the updates by key, and read them back.

    The upsert overwrites existing rows for these records. If the table contains other ids, the job
    fails before changing anything, unless ``replace`` is set to clear the table first. NaN and
    infinities are stored as null. ``database_url`` defaults to the session's database.
    """
    tables = TableReader(spark, data_dir)
    scores_table = DatabaseTable(
        database_url or get_database_url(spark), table, SCORES, connections
    )
    needs_df = tables.read("needs")
    updates_df = get_latest_updates(tables.read("risk_updates"))
    scores_table.create()
    if replace:
        scores_table.clear()
    elif (
        scores_table.key_span()
        and not scores_table.read(spark).join(needs_df, "id", "left_anti").isEmpty()
    ):
        raise ValueError(
            f"{table} holds ids that are not in needs; pass replace to discard them"
        )
    scores_table.insert(storable_scores(needs_df), overwrite=True)
    scores_table.update(storable_scores(updates_df), schemas.SCORE_COLUMNS)
    return scores_table.read(spark)
