"""Merge-on-read Parquet tables with atomic upserts whose cost scales with the delta size.

Rewriting a large table for every delta would dominate load time. Instead, an upsert writes only its
rows as a new version, and reads merge those deltas with the latest base version using an anti join.
A failed write leaves the table unchanged, and previously read DataFrames remain valid.

Each table supports one writer at a time. This module never deletes data;
:func:`orderhouse.sources.versions.obsolete_paths` lists the paths a retention job may remove.
"""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.folders import Folder
from orderhouse.operators.skew import shuffle_partitions
from orderhouse.schemas import LONG, TableSpec, schema_of
from orderhouse.sources.versions import SUCCESS_MARKER, VersionHistory, Version

_ADOPTED_PATH = "_ADOPTED_PATH"

# Compact deltas into a new base version once their estimated read cost exceeds both thresholds.
# The cost is a fixed overhead for opening each delta, plus its size if it must be merged by key.
_COMPACT_ABOVE_BYTES = 128 * 2**20
_COMPACTION_THRESHOLD_RATIO = 0.1
_DELTA_OVERHEAD_BYTES = 4 * 2**20


class StoredTable:
    """A versioned table stored at ``path``. A table that has never been written reads as empty.

    A write can record a *position*: the source offset processed so far, such as a streaming
    batch ID. The position is committed atomically with the rows, so a retried job can determine
    exactly what it has already applied.

    Args:
        buckets: Number of key buckets for base versions, so that merging shuffles only the deltas.
            Spark reads bucketing metadata only from its catalog, so they are registered there.
        sole_writer: Cache the version listing, assuming all later writes go through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        buckets: int | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.spec = spec
        self._buckets = buckets
        self._folder = Folder(spark.sparkContext, path)
        self._history = lru_cache(maxsize=int(sole_writer))(
            partial(VersionHistory, self._folder)
        )

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table does not exist."""
        return self._history().latest.number

    @property
    def position(self) -> int | None:
        """The source position recorded by the latest commit, if any."""
        return self._history().latest.position

    def has_reached(self, position: int) -> bool:
        """Return whether source data up to ``position`` has already been committed."""
        committed_position = self.position
        return committed_position is not None and committed_position >= position

    def read(self, *, version: int | None = None, lineage: bool = False) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        base, deltas = self._history().content(version)
        df = self._read_base(base)
        if deltas:
            df = self._not_overwritten(df, deltas).unionByName(
                self._latest_rows(deltas)
            )
        return df.select(
            *(self.spec.stored_schema if lineage else self.spec.schema).names
        )

    def changes_since(self, version: int | None) -> DataFrame | None:
        """Return the rows written after ``version``, keeping the latest per key.

        Returns None if an incremental read is not possible, for example because the table was
        replaced or delta directories were deleted. The caller must then fall back to a full read.
        """
        deltas = None if version is None else self._history().deltas_after(version)
        return (
            None
            if deltas is None
            else self._latest_rows(deltas).select(*self.spec.columns)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._write("empty")

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        self._write(
            "adopted", notes={_ADOPTED_PATH: Folder(self.spark.sparkContext, path).path}
        )

    def skip_to(self, position: int) -> None:
        """Advance the source position to ``position`` without writing any rows."""
        self._write("unchanged", position)

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write("full", position, self._conform(df))

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Upsert the rows in ``df``, which must have unique keys."""
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert by")
        self._save_delta(df, position)

    def append(self, df: DataFrame, position: int) -> None:
        """Append ``df`` to a table without a key, unless it has already reached ``position``."""
        if self.spec.key:
            raise ValueError(f"{self.spec.name} has a key; upsert into it instead")
        if not self.has_reached(position):
            self._save_delta(df, position)

    def compact(self) -> None:
        """Compact the deltas into a new base version so that reads are plain Parquet scans."""
        base, deltas = self._history().content()
        versions = [v for v in (base, *deltas) if v.kind != "empty"]
        if len(versions) > 1 or any(
            v.buckets != self._bucket_count(base) for v in versions
        ):
            self._write("compacted", self.position, self.read(lineage=True))

    def _read_base(self, base: Version) -> DataFrame:
        schema = schema_of(self.spec.stored_schema, _version=LONG)
        if base.kind == "empty":
            return self._no_rows(schema)
        if not base.buckets:
            return self.spark.read.schema(schema).parquet(self._data_path(base))
        location = self._path(base).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(base)} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.spec.key)}) INTO {base.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return self.spark.table(_catalog_name(base))

    def _read_deltas(self, deltas: list[Version]) -> DataFrame:
        schema = schema_of(self.spec.stored_schema, _version=LONG)
        if not deltas:
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(delta) for delta in deltas)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def _latest_rows(self, deltas: list[Version]) -> DataFrame:
        df = self._read_deltas(deltas)
        return self._not_overwritten(df, deltas) if len(deltas) > 1 else df

    def _not_overwritten(self, df: DataFrame, deltas: list[Version]) -> DataFrame:
        """Drop rows superseded by a newer delta. Keys are unique per delta, so there is no skew.

        Unlike an aggregation, an anti join allows predicate pushdown and column pruning.
        """
        if not self.spec.key:
            return df
        columns = [*self.spec.key, "_version"]
        keys_df = (
            self._read_deltas(deltas)
            .select(columns)
            .toDF(*(f"_later{c}" for c in columns))
        )
        key_conditions = [F.col(c) == F.col(f"_later{c}") for c in self.spec.key]
        is_newer = F.col("_later_version") > F.zeroifnull("_version")
        return df.join(keys_df, [*key_conditions, is_newer], "left_anti")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Enforce the stored schema. Parquet would accept wrong types and fail only on read."""
        input_types = {field.name: field.dataType for field in df.schema}
        columns = []
        for field in self.spec.stored_schema:
            if input_types.get(field.name) == field.dataType:
                columns.append(field.name)
            elif (
                field.name not in input_types and field.name in self.spec.lineage.names
            ):
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            else:
                raise TypeError(
                    f"{self.spec.name} needs the column {field.simpleString()}"
                )
        return df.select(*columns)

    def _bucket_count(self, base: Version) -> int | None:
        default = shuffle_partitions(self.spark) if self.spec.is_bucketed else None
        return self._buckets or base.buckets or default

    def _save_delta(self, df: DataFrame, position: int | None) -> None:
        self._write("changes", position, self._conform(df))
        if self._is_due_for_compaction():
            self.compact()

    def _write(
        self,
        kind: str,
        position: int | None = None,
        df: DataFrame | None = None,
        notes=(),
    ) -> None:
        history = self._history()
        is_full_write = df is not None and kind != "changes"
        buckets = self._bucket_count(history.content()[0]) if is_full_write else None
        version = history.next(kind, position, buckets)
        if df is None:
            for name, text in {**dict(notes), SUCCESS_MARKER: ""}.items():
                self._folder.write_text(f"{version.name}/{name}", text)
        else:
            self._save(
                df.withColumn("_version", F.lit(version.number).cast(LONG)), version
            )
        history.add(version)

    def _save(self, df: DataFrame, version: Version) -> None:
        if version.buckets:
            df = df.repartition(version.buckets, *self.spec.key)
        writer = df.write.format("parquet").option("path", self._path(version))
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if self.spec.partition_by and version.kind != "changes":
            writer = writer.partitionBy(*self.spec.partition_by)
        if version.buckets:
            writer.bucketBy(version.buckets, *self.spec.key).saveAsTable(
                _catalog_name(version)
            )
        else:
            writer.save()

    def _is_due_for_compaction(self) -> bool:
        base, deltas = self._history().content()
        read_cost_bytes = _DELTA_OVERHEAD_BYTES * len(deltas)
        if self.spec.key:
            read_cost_bytes += sum(self._folder.size(delta.name) for delta in deltas)
        if read_cost_bytes <= _COMPACT_ABOVE_BYTES:
            return False
        if base.kind == "empty":
            return True
        base_bytes = Folder(self.spark.sparkContext, self._data_path(base)).size()
        return read_cost_bytes > base_bytes * _COMPACTION_THRESHOLD_RATIO

    def _path(self, version: Version) -> str:
        return f"{self._folder.path}/{version.name}"

    def _data_path(self, version: Version) -> str:
        if version.kind == "adopted":
            return self._folder.read_text(f"{version.name}/{_ADOPTED_PATH}")
        return self._path(version)


def _catalog_name(version: Version) -> str:
    return "orderhouse_" + version.name.replace("-", "_")
