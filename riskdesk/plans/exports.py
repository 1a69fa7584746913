"""Export tables from a live deployment using the schemas that the other jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.operators.quota import DEFAULT_QUOTA
from riskdesk.session import SORTED_BUCKET_SETTINGS, session_settings
from riskdesk.sinks.records import ParquetRecords
from riskdesk.sinks.tables import PlainTable
from riskdesk.sources.jdbc import read_jdbc
from riskdesk.streaming.admission import client_counts
from riskdesk.streaming.service import ServiceTables
from riskdesk.workspace import Folder


def export_database_table(
    spark: SparkSession,
    *,
    jdbc_url: str,
    name: str = "needs",
    table: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read input table ``name`` over JDBC; pass ``table`` if its name in the database differs."""
    if name not in schemas.TABLES:
        raise ValueError(
            f"{name!r} is none of the input tables {sorted(schemas.TABLES)}"
        )
    return read_jdbc(spark, jdbc_url, table or name, schemas.TABLES[name], connections)


def export_needs(
    spark: SparkSession, *, service_dir: str, target_dir: str
) -> DataFrame:
    """Publish a service's stored records and scores to ``<target_dir>/needs.parquet``.

    Records are not rescored. The output is plain Parquet with the ``needs`` schema, as of the last
    batch whose write-back completed. A previous export is replaced only after the write finishes.
    """
    needs_dir = Folder(spark, service_dir) / "needs"
    if not (needs_dir / "copy").exists():
        raise FileNotFoundError(f"no service keeps its records in {service_dir}")
    records_df = ParquetRecords(None, needs_dir).read().select(*schemas.NEEDS.names)
    with session_settings(spark, SORTED_BUCKET_SETTINGS):
        return PlainTable(Folder(spark, target_dir), "needs").publish(records_df)


def export_batch_log(spark: SparkSession, *, service_dir: str) -> DataFrame:
    """Read a service's log of batch attempts, the input to the run reports."""
    return ServiceTables(Folder(spark, service_dir)).batch_log.read()


def export_quota_state(
    spark: SparkSession, *, checkpoint: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Read quota usage from a service's checkpoint, using the ``quota_state`` schema.

    A checkpoint is tied to its source and shuffle partition count. To change either, seed a new
    deployment with these counts. Requests without a client id have no saved count.
    """
    quota_used = F.greatest(
        "saved", F.least(F.col("saved") + F.col("received"), F.lit(quota))
    )
    counts_df = client_counts(Folder(spark, checkpoint)).filter(
        F.col("client_id").isNotNull()
    )
    return counts_df.select("client_id", quota_used.cast("int").alias("cnt"))
