"""Streaming source that captures inserts into a database table through a transactional outbox.

A trigger copies each new row into the outbox within the inserting transaction. The stream assigns
offsets to outbox rows that have none, and its position is the last offset assigned. Rows are thus
streamed in the order in which they became visible, regardless of their ids or transaction
duration, and nothing is lost while the stream is down.

Rows that predate the trigger never enter the outbox: the executors read them as an initial
snapshot and assign their offsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StructField, StructType

from riskdesk.operators.running import running_row_number, with_running_aggregates
from riskdesk.sources.database import DatabaseTable, split_key_range
from riskdesk.workspace import materialize


def open_outbox(table: DatabaseTable, name: str) -> DatabaseTable:
    """Return the outbox for a table's inserts, keyed by ``msg_offset``.

    Only one stream may read it. The first call creates the outbox, its trigger and the
    ``<name>_counter`` table in one transaction.
    """
    schema = StructType([StructField("msg_offset", LongType()), *table.schema])
    outbox = DatabaseTable(table.url, name, schema, table.connections)
    columns = ", ".join(table.schema.names)
    unqualified_name = name.rpartition(".")[2]
    new_values = ", ".join(f"NEW.{column}" for column in table.schema.names)
    insert_sql = f"INSERT INTO {name} ({columns}) VALUES ({new_values});"
    trigger_sql = f"CREATE TRIGGER {unqualified_name}_fill AFTER INSERT ON {table.name} FOR EACH ROW"
    if table.is_sqlite:
        entry_type = "INTEGER"
        trigger_statements = [f"{trigger_sql} BEGIN {insert_sql} END"]
    else:
        body = f"LANGUAGE plpgsql AS $$ BEGIN {insert_sql} RETURN NULL; END $$"
        function_sql = f"CREATE FUNCTION {name}_fill() RETURNS trigger {body}"
        entry_type = "BIGSERIAL"
        trigger_statements = [
            function_sql,
            f"{trigger_sql} EXECUTE FUNCTION {name}_fill()",
        ]
    statements = [
        f"CREATE TABLE {name} (entry {entry_type} PRIMARY KEY, {outbox.column_definitions()})",
        f"CREATE INDEX {unqualified_name}_order ON {name} (msg_offset, entry)",
        *trigger_statements,
        f"INSERT INTO {name}_counter VALUES (0)",
    ]
    with table.transaction() as connection:
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {name}_counter (last_offset BIGINT)"
        )
        if connection.execute(f"SELECT 1 FROM {name}_counter").fetchone() is None:
            for statement in statements:
                connection.execute(statement)
    return outbox


def read_initial_snapshot(
    spark: SparkSession, table: DatabaseTable, outbox: DatabaseTable
) -> DataFrame:
    """Read the table's rows that are not in its outbox, assigning ``msg_offset`` from 1 in key order.

    Must be called before any stream reads the outbox, because streams delete consumed rows.
    """
    key_field = table.schema[0]
    # Read the table first, so that any concurrently inserted row is guaranteed to be in the outbox.
    table_df = materialize(table.read(spark))
    outbox_keys = replace(
        outbox, schema=StructType([StructField("entry", LongType()), key_field])
    )
    snapshot_df = materialize(
        table_df.join(outbox_keys.read(spark), key_field.name, "left_anti")
    )
    return with_running_aggregates(
        snapshot_df, None, [key_field.name], msg_offset=running_row_number()
    )


@dataclass(frozen=True)
class OutboxReader(DataSourceStreamReader):
    """Assigns offsets to at most ``rows_per_batch`` pending rows at a time, for tasks to fetch."""

    outbox: DatabaseTable
    rows_per_batch: int

    def initialOffset(self) -> dict:
        return {"offset": 0}

    def latestOffset(self) -> dict:
        name = self.outbox.name
        with self.outbox.transaction() as connection:
            (last_offset,) = connection.execute(
                f"SELECT last_offset FROM {name}_counter"
            ).fetchone()
            assigned_count = connection.execute(f"""
                UPDATE {name} SET msg_offset = {last_offset:d} + numbered.place FROM (
                    SELECT entry, ROW_NUMBER() OVER (ORDER BY entry) AS place FROM (
                        SELECT entry FROM {name} WHERE msg_offset IS NULL
                        ORDER BY entry LIMIT {self.rows_per_batch:d}
                    ) AS waiting
                ) AS numbered WHERE {name}.entry = numbered.entry
            """).rowcount
            if assigned_count:
                connection.execute(
                    f"UPDATE {name}_counter SET last_offset = {last_offset + assigned_count:d}"
                )
        return {"offset": last_offset + assigned_count}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        offset_ranges = split_key_range(
            start["offset"] + 1, end["offset"], self.outbox.connections
        )
        return [InputPartition(offset_range) for offset_range in offset_ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.outbox.fetch_span(*partition.value)

    def commit(self, end: dict) -> None:
        """Delete committed rows from the outbox, since Spark will not request them again."""
        with self.outbox.transaction() as connection:
            committed_condition = f"msg_offset <= {end['offset']:d}"
            connection.execute(
                f"DELETE FROM {self.outbox.name} WHERE {committed_condition}"
            )


class _OutboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "riskdesk_inserts"

    def streamReader(self, schema: StructType) -> OutboxReader:
        options = self.options
        table = DatabaseTable(
            options["url"], options["table"], schema, int(options["connections"])
        )
        return OutboxReader(table, int(options["rows_per_batch"]))


def stream_inserts(
    spark: SparkSession, outbox: DatabaseTable, rows_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame of outbox rows, each with its ``msg_offset``."""
    spark.dataSource.register(_OutboxSource)
    return spark.readStream.load(
        format=_OutboxSource.name(),
        schema=outbox.schema,
        url=outbox.url,
        table=outbox.name,
        connections=outbox.connections,
        rows_per_batch=rows_per_batch,
    )
