"""Warehouse access: staging, star schema and job state tables under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse import schemas
from orderhouse.folders import Folder
from orderhouse.runtime import new_scratch_path
from orderhouse.schemas import TableSpec
from orderhouse.sources.snapshot import STORED_TABLES, table_path
from orderhouse.sources.tables import StoredTable
from orderhouse.sources.versions import VersionHistory, obsolete_paths, parse_versions


class Warehouse:
    """The tables under ``root``. All state lives in storage, so any process can reopen them.

    A warehouse supports a single writer and any number of concurrent readers.

    Args:
        buckets: Number of buckets for the large tables; use about one per gigabyte of facts.
            By default, existing tables keep their count and new ones get one per shuffle partition.
        sole_writer: See :meth:`as_sole_writer`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self._sole_writer = sole_writer
        self._tables: dict[TableSpec, StoredTable] = {}
        self.staging = self.table(schemas.STAGED_ORDERS)
        self.dim_customer = self.table(schemas.DIM_CUSTOMER)
        self.dim_product = self.table(schemas.DIM_PRODUCT)
        self.dim_date = self.table(schemas.DIM_DATE)
        self.facts = self.table(schemas.FACT_ORDERS)
        self.watermarks = self.table(schemas.JOB_WATERMARKS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *tables: TableSpec
    ) -> "Warehouse":
        """Create a scratch warehouse seeded from a snapshot's tables, without modifying them.

        If ``tables`` is given, only those are seeded. Tables missing from the snapshot start empty.
        """
        warehouse = cls.scratch(spark)
        for spec in tables or STORED_TABLES:
            source_folder = Folder(spark.sparkContext, table_path(data_dir, spec.name))
            if source_folder.exists():
                warehouse.table(spec).adopt(source_folder.path)
        return warehouse

    def as_sole_writer(self) -> "Warehouse":
        """Return an instance for a single load that lists each table's directories only once."""
        return Warehouse(self.spark, self.root, self.buckets, sole_writer=True)

    def table(self, spec: TableSpec) -> StoredTable:
        if spec not in self._tables:
            path = f"{self.root}/{spec.name}"
            buckets = self.buckets if spec.is_bucketed else None
            self._tables[spec] = StoredTable(
                self.spark, path, spec, buckets, self._sole_writer
            )
        return self._tables[spec]

    def create_tables(self) -> None:
        """Create the staging, star schema and watermark tables if they do not exist."""
        for spec in STORED_TABLES:
            self.table(spec).create()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the table ``name`` with ``df``, and read it back."""
        table = self.table(TableSpec(name, df.schema))
        table.replace(df)
        return table.read()

    def append(self, name: str, df: DataFrame, position: int) -> None:
        """Append ``df`` to the log table ``name``, unless it has already reached ``position``."""
        self.table(TableSpec(name, df.schema)).append(df, position)

    def read(self, name: str) -> DataFrame:
        """Read a table written by :meth:`publish` or :meth:`append`."""
        folder = Folder(self.spark.sparkContext, f"{self.root}/{name}")
        latest = VersionHistory(folder).latest
        if not latest.number:
            raise FileNotFoundError(f"No table has been written to {folder.path}")
        latest_df = self.spark.read.parquet(f"{folder.path}/{latest.name}")
        return self.table(TableSpec(name, latest_df.drop("_version").schema)).read()

    def obsolete_paths(self) -> list[str]:
        """List all tables' superseded directories, which can be deleted once no job reads them.

        Every read lists a table's directories, so a long-running stream needs regular cleanup.
        """
        tables = Folder(self.spark.sparkContext, self.root).subfolders()
        groups = [
            folder for folder in tables if not parse_versions(folder.folder_names())
        ]
        tables += [table for group in groups for table in group.subfolders()]
        return [path for table in tables for path in obsolete_paths(table)]
