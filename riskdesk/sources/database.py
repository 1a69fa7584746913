"""Key-based reads and writes against a relational database, run on the executors.

Spark's JDBC connector can neither update by key nor push join keys down to the database,
so tasks use Python's DB-API instead, with one connection per task and bounded transaction
sizes. All writes are idempotent, so task retries are safe.

SQLite allows only one writer at a time, so each task stages its rows in its own temporary table
and holds the write lock only for the single statement that applies them to the target table.

Supported URLs are ``postgresql://user@host:port/name``, which requires the ``psycopg`` package
on the executors, and ``sqlite:///path/to/file`` for development.
"""

import re
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskdesk.workspace import Folder

DATABASE_SETTING = "spark.riskdesk.database.url"

_SQLITE_PREFIX = "sqlite://"
_POSTGRESQL_PREFIX = "postgresql://"
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "float": "REAL",
    "string": "TEXT",
}
_KEYS_PER_QUERY = 5000
_ROWS_PER_PAGE = 50_000
_LOCK_TIMEOUT_SECONDS = 600
_STAGING_TABLE = "riskdesk_stage"
_ROWS_PER_STAGING_BATCH = 250_000


def get_database_url(spark: SparkSession) -> str:
    """Return the URL configured in ``spark.riskdesk.database.url``.

    If unset, fall back to a new SQLite file in the shared folder, provided that the folder
    is mounted on the executors.
    """
    if url := spark.conf.get(DATABASE_SETTING, None):
        return url
    if path := Folder.scratch(spark, "database").mounted_path():
        return f"{_SQLITE_PREFIX}{path}/records.sqlite"
    raise RuntimeError(
        f"set {DATABASE_SETTING} to a database that all executors can reach"
    )


def check_table_name(name: str) -> None:
    """Raise ``ValueError`` unless the name is safe to interpolate into SQL unquoted."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")


def split_key_range(
    min_key: int, max_key: int, num_splits: int
) -> list[tuple[int, int]]:
    """Split an inclusive key range evenly into at most ``num_splits`` ranges, avoiding tiny ones."""
    width = max_key - min_key + 1
    num_splits = min(num_splits, 1 + width // _ROWS_PER_PAGE)
    boundaries = [min_key + width * i // num_splits for i in range(num_splits + 1)]
    return [(start, end - 1) for start, end in pairwise(boundaries)]


def _to_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list of bind values.

    NaN is sent as text, which PostgreSQL parses as a number and SQLite does not convert to null.
    """
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.to_pylist()
    filled = column.fill_null(0)
    values = filled.to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    if pa.types.is_floating(column.type):
        values[pc.is_nan(filled).to_numpy(zero_copy_only=False)] = "NaN"
    return values.tolist()


def _to_rows(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*map(_to_values, batch.columns)))


def _to_column(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Convert database values to an Arrow array.

    Floats may be returned as text or decimals, which NumPy converts in one step.
    """
    if not pa.types.is_floating(kind):
        return pa.array(values, kind)
    objects = np.array(values, object)
    return pa.array(objects.astype(np.float64), mask=np.equal(objects, None)).cast(kind)


def _to_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    if not rows:
        return schema.empty_table()
    return pa.table(list(map(_to_column, zip(*rows), schema.types)), schema=schema)


def _execute_per_row(
    connection, statement: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[int]:
    """Execute a statement once per row, yielding the affected row count of each transaction."""
    for batch in batches:
        cursor = connection.cursor()
        cursor.executemany(statement, _to_rows(batch))
        connection.commit()
        yield cursor.rowcount


def _execute_staged(
    connection, statement: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[int]:
    """Like ``_execute_per_row``, but for a bulk statement that reads the SQLite staging table."""

    def flush() -> int:
        connection.execute("BEGIN IMMEDIATE")
        affected_count = connection.execute(statement).rowcount
        connection.commit()
        connection.execute(f"DELETE FROM {_STAGING_TABLE}")
        return affected_count

    connection.execute("PRAGMA temp_store = MEMORY")
    staged_count = 0
    for batch_index, batch in enumerate(batches):
        if batch_index == 0:
            connection.execute(
                f"CREATE TEMP TABLE {_STAGING_TABLE} ({', '.join(batch.schema.names)})"
            )
        placeholders = ", ".join("?" * batch.num_columns)
        connection.executemany(
            f"INSERT INTO {_STAGING_TABLE} VALUES ({placeholders})", _to_rows(batch)
        )
        connection.commit()
        staged_count += batch.num_rows
        if staged_count >= _ROWS_PER_STAGING_BATCH:
            yield flush()
            staged_count = 0
    if staged_count:
        yield flush()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table whose first column is its integer primary key.

    ``connections`` is the maximum number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    name: str
    schema: StructType
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url.startswith((_SQLITE_PREFIX, _POSTGRESQL_PREFIX)):
            raise ValueError(
                f"a database address starts with {_POSTGRESQL_PREFIX} or {_SQLITE_PREFIX}"
            )
        check_table_name(self.name)

    @property
    def is_sqlite(self) -> bool:
        return self.url.startswith(_SQLITE_PREFIX)

    @property
    def _key(self) -> str:
        return self.schema.names[0]

    @property
    def _select(self) -> str:
        return f"SELECT {', '.join(self.schema.names)} FROM {self.name}"

    def _slots(self, count: int = 1) -> str:
        return ", ".join(["?" if self.is_sqlite else "%s"] * count)

    def _connect(self) -> closing:
        """Open a connection that closes on context exit, rolling back uncommitted changes."""
        if self.is_sqlite:
            path = self.url.removeprefix(_SQLITE_PREFIX)
            return closing(sqlite3.connect(path, timeout=_LOCK_TIMEOUT_SECONDS))
        try:
            import psycopg
        except ImportError as error:
            raise RuntimeError(
                "PostgreSQL needs the psycopg package on every machine"
            ) from error
        return closing(psycopg.connect(self.url))

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a connection whose statements, including DDL, commit atomically."""
        with self._connect() as connection:
            if self.is_sqlite:
                connection.execute("BEGIN IMMEDIATE")
            yield connection
            connection.commit()

    def column_definitions(self) -> str:
        definitions = (
            f"{c.name} {_COLUMN_TYPES[c.dataType.simpleString()]}" for c in self.schema
        )
        return ", ".join(definitions)

    def create(self) -> None:
        """Create the table if it does not exist."""
        definition = f"{self.column_definitions()}, PRIMARY KEY ({self._key})"
        with self.transaction() as connection:
            connection.execute(f"CREATE TABLE IF NOT EXISTS {self.name} ({definition})")

    def clear(self) -> None:
        with self.transaction() as connection:
            connection.execute(f"DELETE FROM {self.name}")

    def insert(self, df: DataFrame, *, overwrite: bool = False) -> int:
        """Insert rows with new keys, or upsert if ``overwrite``; return the affected row count."""
        columns = self.schema.names
        assignments = ", ".join(f"{name} = excluded.{name}" for name in columns[1:])
        values = f"VALUES ({self._slots(len(columns))})"
        if self.is_sqlite:
            values = f"SELECT * FROM {_STAGING_TABLE} WHERE true"
        statement = (
            f"INSERT INTO {self.name} ({', '.join(columns)}) {values} "
            f"ON CONFLICT ({self._key}) DO {f'UPDATE SET {assignments}' if overwrite else 'NOTHING'}"
        )
        return self._execute(statement, df.select(*columns))

    def update(self, df: DataFrame, columns: Sequence[str]) -> int:
        """Update the given columns by key and return the number of matched keys."""

        def value_sql(name: str) -> str:
            return f"{_STAGING_TABLE}.{name}" if self.is_sqlite else self._slots()

        assignments = ", ".join(f"{name} = {value_sql(name)}" for name in columns)
        from_clause = f" FROM {_STAGING_TABLE}" if self.is_sqlite else ""
        key_condition = f"{self.name}.{self._key} = {value_sql(self._key)}"
        statement = (
            f"UPDATE {self.name} SET {assignments}{from_clause} WHERE {key_condition}"
        )
        return self._execute(statement, df.select(*columns, self._key))

    def _execute(self, statement: str, params_df: DataFrame) -> int:
        execute_batches = _execute_staged if self.is_sqlite else _execute_per_row

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connect() as connection:
                affected_count = sum(execute_batches(connection, statement, batches))
            yield pa.record_batch({"changed": [affected_count]})

        # Range-partition by key so that tasks do not contend for index pages.
        partitioned_df = params_df.repartitionByRange(self.connections, self._key)
        counts_df = partitioned_df.sortWithinPartitions(self._key).mapInArrow(
            write_partition, "changed long"
        )
        return counts_df.agg(F.sum("changed")).first()[0] or 0

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Inner-join ``keys_df`` to the table on its primary key, fetching only matching rows."""
        arrow_schema = to_arrow_schema(self.schema)
        output_schema = StructType([*keys_df.schema, *self.schema.fields[1:]])

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connect() as connection:
                for batch in batches:
                    rows = []
                    for keys in batched(
                        _to_values(batch[self._key].unique()), _KEYS_PER_QUERY
                    ):
                        query = f"{self._select} WHERE {self._key} IN ({self._slots(len(keys))})"
                        rows += connection.execute(query, keys).fetchall()
                    joined = pa.table(batch).join(
                        _to_table(rows, arrow_schema),
                        self._key,
                        join_type="inner",
                        use_threads=False,
                    )
                    yield from joined.select(output_schema.names).to_batches()

        return keys_df.repartition(self.connections, self._key).mapInArrow(
            lookup_partition, output_schema
        )

    def key_span(self) -> tuple[int, int] | None:
        """Return the minimum and maximum key, or None if the table is empty."""
        bounds_sql = ", ".join(
            f"(SELECT {agg}({self._key}) FROM {self.name})" for agg in ("MIN", "MAX")
        )
        with self._connect() as connection:
            min_key, max_key = connection.execute(f"SELECT {bounds_sql}").fetchone()
        return None if min_key is None else (min_key, max_key)

    def fetch_span(self, min_key: int, max_key: int) -> Iterator[pa.RecordBatch]:
        """Fetch one task's inclusive key range using keyset pagination."""
        arrow_schema = to_arrow_schema(self.schema)
        query = (
            f"{self._select} WHERE {self._key} BETWEEN {self._slots()} AND {self._slots()} "
            f"ORDER BY {self._key} LIMIT {_ROWS_PER_PAGE}"
        )
        with self._connect() as connection:
            while min_key <= max_key:
                page = connection.execute(query, (min_key, max_key)).fetchall()
                if not page:
                    return
                yield from _to_table(page, arrow_schema).to_batches()
                min_key = page[-1][0] + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table in parallel on the executors."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key_range in _to_rows(batch):
                    yield from self.fetch_span(*key_range)

        bounds = self.key_span()
        key_ranges = split_key_range(*bounds, self.connections) if bounds else []
        # With a local list, Spark would estimate the table's size from the list of ranges and
        # broadcast the whole table in a join. An RDD's size is treated as unknown until measured.
        ranges_rdd = spark.sparkContext.parallelize(key_ranges, max(1, len(key_ranges)))
        ranges_df = spark.createDataFrame(ranges_rdd, "least long, greatest long")
        return ranges_df.mapInArrow(read_partition, self.schema)
