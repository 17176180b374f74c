import os

import pytest
from pyspark.sql import SparkSession

from orderhouse.plans.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a fractional-hour UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Darwin")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample snapshots."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-data code paths by disabling auto-broadcast and lowering the hot key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("orderhouse.operators.skew._MIN_HOT_ROWS", 2)


@pytest.fixture(params=["whole files", "files in blocks"])
def any_file_size(request, configure, monkeypatch):
    """Run a test with both whole-file CSV reads and the block reads used for large files."""
    if request.param == "files in blocks":
        monkeypatch.setattr("orderhouse.sources.csv_blocks._WHOLE_FILE_BYTES", 0)
        configure("spark.sql.files.maxPartitionBytes", 20_000)
