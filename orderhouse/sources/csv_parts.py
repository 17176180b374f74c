"""Copy large CSV files into parts that Spark's built-in reader can read in parallel.

That reader needs one task per file if fields may contain line breaks. The parts keep the same
records and headers, so validation, type conversion and filtering behave as on the original files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.csv_text import ends_in_quotes
from orderhouse.operators.skew import lookup
from orderhouse.quality.rules import Verdict
from orderhouse.runtime import estimated_bytes, materialize, new_scratch_path
from orderhouse.sources.csv_blocks import read_records_with_paths
from orderhouse.sources.csv_records import describe_position

# Each part is written to its own directory, which readers see as this partition column.
PART_COLUMN = "_part"

_ONE_TASK_BYTES = 1 << 30
_RECORDS_PER_PART = 500_000


def has_oversized_file(spark: SparkSession, location: str) -> bool:
    """Return whether any file at ``location`` is too large for one task, using only the listing."""
    lines = spark.read.text(location)
    if estimated_bytes(lines) <= _ONE_TASK_BYTES:
        return False
    return (
        lines.filter(
            F.col("_metadata.file_size") > _ONE_TASK_BYTES
        ).rdd.getNumPartitions()
        > 0
    )


def split_files_into_parts(spark: SparkSession, location: str) -> str:
    """Split the files at ``location`` into parts in a shared scratch directory and return its path.

    No task reads or writes a whole file. Partition directories (``name=value``) are preserved.

    Raises:
        Refused: A quote is not properly closed, so record boundaries cannot be determined.
    """
    text = F.col("record_text")
    records = materialize(
        read_records_with_paths(spark, location).filter(text != ""), "csv-records"
    )
    unterminated_df = records.filter(ends_in_quotes(text)).select(
        describe_position().alias("position")
    )
    Verdict.of(f"The check of the quotes in {location}", unterminated_df).require()

    parts_df = _with_header_in_each_part(records)
    columns = [
        F.format_string("file%d-%d", "file_id", "part").alias(PART_COLUMN),
        F.col("record_no").alias("_place"),
        text.alias("value"),
    ]
    lines = spark.read.text(location)
    partition_cols = lines.columns[1:]
    if partition_cols:
        partition_values_df = lines.select(
            "_metadata.file_path", F.struct(*partition_cols).alias("folders")
        )
        parts_df = lookup(
            parts_df,
            materialize(partition_values_df.distinct(), "csv-folders"),
            "file_path",
        )
        columns.append("folders.*")

    path = new_scratch_path(spark, "csv-parts")
    sorted_df = (
        parts_df.select(*columns)
        .repartition(PART_COLUMN)
        .sortWithinPartitions(*partition_cols, PART_COLUMN, "_place")
    )
    sorted_df.drop("_place").write.partitionBy(*partition_cols, PART_COLUMN).text(path)
    return path


def _with_header_in_each_part(records: DataFrame) -> DataFrame:
    """Assign each record a ``part`` number and copy each file's header into its later parts."""
    numbered_df = records.withColumn(
        "part", F.floor(F.col("record_no") / _RECORDS_PER_PART)
    )
    header = F.min_by(F.struct(*numbered_df.columns), "record_no").alias("header")
    header_copies_df = (
        numbered_df.groupBy("file_id")
        .agg(header, F.max("part").alias("last"))
        .select("header.*", F.explode(F.sequence("header.part", "last")).alias("later"))
        .filter(F.col("later") > F.col("part"))
        .select(*records.columns, F.col("later").alias("part"))
    )
    return numbered_df.unionByName(header_copies_df)
