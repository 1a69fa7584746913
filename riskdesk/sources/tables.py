"""Access to the input tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

import math
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskdesk import schemas
from riskdesk.model.network import Model, Scaler
from riskdesk.model.registry import (
    LIVE,
    layers_to_dataframe,
    load_models,
    load_scalers,
    scalers_to_dataframe,
)
from riskdesk.operators.advice import Catalogue
from riskdesk.operators.messages import parse_requests
from riskdesk.operators.scoring import score
from riskdesk.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    session_settings,
    get_setting_bytes,
)
from riskdesk.workspace import Folder, run_concurrently

# Parquet bytes read per micro-batch, regardless of table size. The default is the per-core
# amount below, which is a few million rows.
BATCH_BYTES_SETTING = "spark.riskdesk.batch.bytes"
_BATCH_BYTES_PER_CORE = 32 << 20

# By default, a file stream skips files more than a week older than the newest one it has read.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Spark reads files in splits of at least _MIN_SPLIT_BYTES. Parsing or scoring _MIN_TASK_BYTES
# already costs more than a shuffle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10

# Narrow numeric rows are ten times larger in memory than in Parquet. With Spark's defaults a task
# would sort or hash about ten million rows; these sizes reduce that to about one million.
_SPLIT_BYTES = 8 << 20
_PARTITION_BYTES = 16 << 20
_MAX_PARTITIONS_PER_CORE = 64

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")

# Lossless promotions from stored to declared types. Timestamps without a time zone are UTC.
_TYPE_PROMOTIONS = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaError(ValueError):
    """A declared column is missing from a stored table or has an incompatible type."""


class StoredFile(NamedTuple):
    path: str
    size: int
    modified: int


def total_size(files: Iterable[StoredFile]) -> int:
    return sum(file.size for file in files)


def get_batch_bytes(spark: SparkSession) -> int:
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


class TableReader:
    """Reads a folder's tables with their declared schemas, validating each on first use.

    The two model tables may be read from a separate ``models_dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, models_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._models_dir = models_dir or data_dir
        self._stored_schemas: dict[str, StructType] = {}
        self._catalogue: tuple[tuple, Catalogue] | None = None

    def _path(self, name: str) -> str:
        folder = (
            self._models_dir
            if name in ("scaler_params", "model_layers")
            else self._data_dir
        )
        return f"{str(folder).rstrip('/')}/{name}.parquet"

    def create(self, name: str, df: DataFrame) -> None:
        """Write a table that does not exist yet."""
        df.to(schemas.TABLES[name]).write.parquet(self._path(name))

    def create_model(self, model: Model) -> None:
        """Write both model tables, the scaler last because models are discovered by their scaler."""
        self.create("model_layers", layers_to_dataframe(self.spark, model))
        self.create(
            "scaler_params",
            scalers_to_dataframe(self.spark, {model.name: model.scaler}),
        )

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` unless the tables match their declared schemas.

        A missing column would otherwise be read as null and scored as 0.
        """
        unchecked = [name for name in names if name not in self._stored_schemas]
        run_concurrently(
            self.spark, *(partial(self._check, name) for name in unchecked)
        )

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(schemas.TABLES[name]).parquet(self._path(name))
        if name not in self._stored_schemas:
            self._check(name)
        return df

    def _check(self, name: str) -> None:
        try:
            stored_df = self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return  # The folder has no files yet.
            raise
        stored_types = dict(stored_df.dtypes)
        for field in schemas.TABLES[name]:
            expected = field.dataType.simpleString()
            actual = stored_types.get(field.name, "missing")
            if expected not in (actual, _TYPE_PROMOTIONS.get(actual)):
                raise SchemaError(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
        self._stored_schemas[name] = stored_df.schema

    def read_all_columns(self, name: str) -> DataFrame:
        """Read a table, including stored columns that are not in its declared schema."""
        schema = self.read(name).schema
        extra_fields = [
            f for f in self._stored_schemas.get(name, []) if f.name not in schema.names
        ]
        return self.spark.read.schema(StructType([*schema, *extra_fields])).parquet(
            self._path(name)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed for CPU-heavy work; see ``spread``."""
        return self.spread(self.read(name), self._size(name))

    def spread(self, df: DataFrame, size: int) -> DataFrame:
        """Repartition ``df`` if its ``size`` bytes of input yield too few splits to use the cores."""
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES
        )
        num_splits = size // _MIN_SPLIT_BYTES + 1
        return (
            df.repartition(num_tasks, df.columns[0])
            if num_tasks >= 2 * num_splits
            else df
        )

    def bounded_tasks(self, name: str) -> AbstractContextManager:
        """Return a context manager that scales task count, rather than task size, with a table.

        It applies to actions run and queries started in the context. Session settings that already
        give smaller partitions are preserved.
        """
        self.check(name)
        spark = self.spark
        settings = dict(PARQUET_TIMESTAMP_SETTINGS)
        for key, size in {
            "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _PARTITION_BYTES,
        }.items():
            if size < get_setting_bytes(spark, key):
                settings[key] = str(size)
        max_partitions = (
            _MAX_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        num_partitions = min(
            math.ceil(self._size(name) / _PARTITION_BYTES), max_partitions
        )
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        return session_settings(spark, settings)

    def state(self, name: str) -> tuple[int, int]:
        """Return a cheap fingerprint for detecting changes to the table's files."""
        return Folder(self.spark, self._path(name)).state()

    def files(self, name: str) -> frozenset[StoredFile]:
        paths = map(unquote, self.read(name).inputFiles())
        return frozenset(
            StoredFile(path, *Folder(self.spark, path).state()) for path in paths
        )

    def read_files(self, name: str, files: Iterable[StoredFile]) -> DataFrame:
        """Read a subset of a table's files."""
        paths = sorted(file.path for file in files)
        reader = self.spark.read.schema(schemas.TABLES[name])
        if any("=" in path.rpartition(f"/{name}.parquet")[2] for path in paths):
            reader.option("basePath", self._path(name))
        return reader.parquet(
            *(_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths)
        )

    def stream(self, name: str, batches: int | None = None) -> DataFrame:
        """Stream a table's files in place, with no guarantee of row order.

        Micro-batches are limited by size unless ``batches`` is given, in which case the files are
        split across that many micro-batches.
        """
        stored_df = self.read(name)
        reader = self.spark.readStream.schema(schemas.TABLES[name]).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        if batches is None:
            reader.option("maxBytesPerTrigger", get_batch_bytes(self.spark))
        elif batches > 1:
            num_files = len(stored_df.inputFiles())
            reader.option("maxFilesPerTrigger", max(1, math.ceil(num_files / batches)))
        # A file stream accepts a single file only if its path is a glob pattern.
        stream_df = reader.parquet(self._path(name).removesuffix("t") + "[t]")
        return self.spread(stream_df, self._size(name))

    def batch_count(self, name: str) -> int:
        """Return the number of micro-batches needed to read the table."""
        return self.batches_for(self._size(name))

    def batches_for(self, size: int) -> int:
        return max(1, math.ceil(size / get_batch_bytes(self.spark)))

    def _size(self, name: str) -> int:
        return Folder(self.spark, self._path(name)).size()

    def requests(self) -> DataFrame:
        """Parse the stored notifications and return those that reference a record."""
        return parse_requests(self.read_spread("notifications"))

    def scored(self, model: str = LIVE) -> DataFrame:
        """Return a prediction row for every scorable record."""
        loaders = partial(self.read_spread, "needs"), partial(self.model, model)
        return score(*run_concurrently(self.spark, *loaders))

    def scaler(self, name: str = LIVE) -> Scaler:
        return load_scalers(self.read("scaler_params"), name)[name]

    def models(self, *names: str) -> dict[str, Model]:
        """Load the named models, or all models if no names are given."""
        self.check("scaler_params", "model_layers")
        return load_models(
            self.read("scaler_params"), self.read("model_layers"), *names
        )

    def model(self, name: str = LIVE) -> Model:
        return self.models(name)[name]

    def catalogue(self) -> Catalogue:
        """Return the current product catalogue, reloading it only if its files have changed."""
        fingerprint = self.state("products")
        if self._catalogue is None or self._catalogue[0] != fingerprint:
            self._catalogue = fingerprint, Catalogue(self.read("products"))
        return self._catalogue[1]
