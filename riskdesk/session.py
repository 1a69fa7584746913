"""Spark session helpers and recommended settings for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Lets a task write to multiple partition directories without sorting its rows first.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Prevents a sort-merge join from re-sorting buckets that are already sorted on disk.
SORTED_BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **PARQUET_TIMESTAMP_SETTINGS,
}

# Avoid two sources of overhead in every micro-batch: capturing the Python call site of each
# column, and recompiling classes evicted from the codegen cache (100 entries by default). These
# settings can only be changed before the session starts.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``128MB``, in bytes."""
    size_str = spark.conf.get(key).strip().lower()
    number = size_str.rstrip("bkmgtp")
    return int(number) << 10 * "bkmgtp".index(size_str[len(number) :][:1] or "b")


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session and apply recommended settings not already set."""
    builder = SparkSession.builder.appName("riskdesk")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with minimal logging for development, tests and benchmarks."""
    spark = get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings; streaming queries started in the block keep them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
