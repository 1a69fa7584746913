import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from riskdesk.session import get_local_session
from riskdesk.workspace import Folder
from tests.datasets import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        # Prevent Python workers from importing the package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Disable the optimising JIT compiler: generated code runs too briefly in tests to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_local_session(cores=8, memory="6g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for a job's tables and checkpoint."""
    return str(tmp_path / "output")


@pytest.fixture
def folder(spark, output):
    return Folder(spark, output)


@pytest.fixture
def database_url(tmp_path):
    return f"sqlite://{tmp_path}/records.sqlite"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample dataset with enough labels to evaluate a fitted model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a dataset in which all tables are empty except the models and the catalogue."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def crash():
    """Return a context manager that injects a failure between a batch's writes and its commit.

    The enclosed block must raise the resulting ``StreamingQueryException``.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    @contextmanager
    def inject_failure(after_batch):
        def patched_foreach_batch(writer, process_batch):
            def process_batch_and_fail(batch, batch_id):
                process_batch(batch, batch_id)
                if batch_id == after_batch:
                    raise RuntimeError("power cut")

            return original_foreach_batch(writer, process_batch_and_fail)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                yield

    return inject_failure
