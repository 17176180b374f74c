"""Predefined snapshot queries that run the streaming jobs.

Each query replays a full table over several runs, restarting the job between runs, and then
reads the result from the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderhouse.folders import Folder
from orderhouse.plans.warehouse import Warehouse
from orderhouse.runtime import new_scratch_path
from orderhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, TableSpec
from orderhouse.sources.snapshot import export_deliveries, read_table
from orderhouse.streaming import changes, deliveries, settlement

_Job = Callable[[DataFrame, Warehouse], StreamingQuery]


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")
