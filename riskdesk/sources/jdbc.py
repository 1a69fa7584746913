"""Full-table reads from any database with a JDBC driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskdesk.sources.database import check_table_name

# Without a fetch size, the PostgreSQL driver buffers a task's entire result set in memory.
_JDBC_PROPERTIES = {"fetchsize": "10000"}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table over JDBC in parallel, selecting and casting columns to match ``schema``.

    The read is range-partitioned on the schema's first column, which must be an integer.
    Filters on the result are pushed down to the database.
    """
    check_table_name(table)
    key = schema.names[0]
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends"
    min_key, max_key = (
        int(bound or 0) for bound in spark.read.jdbc(url, bounds_query).first()
    )
    df = spark.read.jdbc(
        url, table, key, min_key, max_key, num_partitions, properties=_JDBC_PROPERTIES
    )
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
