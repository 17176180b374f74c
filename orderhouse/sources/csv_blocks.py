"""Split CSV files of any size into records in parallel, even with multiline fields.

Spark reads a multiline file in one task, because a task that starts mid-file cannot know whether
it is inside quotes. This module scans every block for both possible starting quote states at once.
A small second pass over one summary row per block then resolves the actual state.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderhouse.functions.csv_text import ends_in_quotes, is_well_quoted, split_records
from orderhouse.operators.columns import compute_once
from orderhouse.runtime import materialize, materialize_if_large
from orderhouse.sources import csv_records

_BLOCK_KEY = ("source", "file_path", "block_start")
_RECORD_KEY = ("source", "file_path", "file_id", "record_no")
# Files up to this size fit in one block, so a single task splits them without a shuffle.
_WHOLE_FILE_BYTES = 16 << 20
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$"

Location = str | list[str]


def read_records(spark: SparkSession, location: Location) -> DataFrame:
    """Read files, directories or globs as ``file_id``, ``record_no`` and ``record_text``.

    Files are numbered from 1 by modification time and then by path. Lines may end in LF or CRLF;
    line breaks inside quoted fields are preserved. A record with invalid quoting may extend to the
    end of its file, so it is never reassembled and only its first line is returned.
    """
    return read_records_with_paths(spark, location).drop("file_path")


def read_records_with_paths(spark: SparkSession, location: Location) -> DataFrame:
    """Read records like :func:`read_records`, with an additional ``file_path`` column."""
    return _split_files_by_block([_scan_lines(spark, location, 0)]).drop("source")


def read_parsed_records(
    spark: SparkSession,
    sources: Sequence[Location],
    accepts: csv_records.HeaderRule = csv_records.names_each_column_once,
) -> DataFrame:
    """Strictly parse the files in one or more ``sources``, using each file's own header.

    Returns:
        One row per record, headers included, with its ``source`` index, ``file_path``,
        ``record_no``, ``record_text`` and the columns from :func:`.csv_records.extract_order_fields`.
    """
    files = reduce(
        DataFrame.union, (_scan_files(spark, loc, i) for i, loc in enumerate(sources))
    )
    with_layout_df = _split_whole_files(files.filter(_is_small_file()), accepts)

    # Filters on file size and name are resolved from the file listing, so this check reads no data.
    if files.filter(~_is_small_file()).rdd.getNumPartitions():
        large_file_scans = [
            _scan_lines(spark, loc, i, ~_is_small_file())
            for i, loc in enumerate(sources)
        ]
        records = materialize(_split_files_by_block(large_file_scans), "csv-records")
        with_layout_df = with_layout_df.unionByName(
            csv_records.with_layouts(records, accepts).drop("file_id")
        )
    return csv_records.extract_order_fields(with_layout_df)


def _is_small_file() -> Column:
    is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    return (F.col("_metadata.file_size") <= _WHOLE_FILE_BYTES) & ~is_compressed


def _scan_files(spark: SparkSession, location: Location, source: int) -> DataFrame:
    files = spark.read.text(location, wholetext=True)
    return files.selectExpr(
        f"{source} AS source", "_metadata", "_metadata.file_path", "value"
    )


def _scan_lines(
    spark: SparkSession, location: Location, source: int, of_files: Column | bool = True
) -> DataFrame:
    lines = spark.read.text(location, lineSep="\n").filter(F.lit(of_files))
    return lines.selectExpr(
        f"{source} AS source",
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    )


def _split_whole_files(files: DataFrame, accepts: csv_records.HeaderRule) -> DataFrame:
    split_df = compute_once(files, {"records": split_records(F.col("value"))})
    layout = csv_records.parse_header_layout(
        _strip_line_ending(F.get("records", 0)), accepts
    )
    text = F.col("text")
    is_malformed_multiline = text.contains("\n") & ~is_well_quoted(
        _strip_line_ending(text)
    )
    text = F.when(is_malformed_multiline, F.substring_index(text, "\n", 1)).otherwise(
        text
    )
    return (
        compute_once(split_df, layout)
        .select(
            "source",
            "file_path",
            *layout,
            F.posexplode("records").alias("place", "text"),
        )
        .withColumn("record_no", F.col("place").cast("bigint") + 1)
        .transform(compute_once, {"record_text": _strip_line_ending(text)})
        .drop("place", "text")
    )


def _split_files_by_block(scans: Sequence[DataFrame]) -> DataFrame:
    lines = materialize(_scan_blocks(reduce(DataFrame.union, scans)), "csv-lines")
    lines = lines.join(
        materialize(_compute_block_start_states(lines), "csv-blocks"), list(_BLOCK_KEY)
    )
    block_state = F.col("block_starts_quoted")
    starts_quoted = _select_by_quote_state(block_state, "starts")
    ends_quoted = _select_by_quote_state(block_state, "ends")
    record_no = F.col("records_before") + _select_by_quote_state(block_state, "records")
    lines = lines.withColumn("record_no", record_no)
    single_line_df = lines.filter(~starts_quoted & ~ends_quoted)
    multiline_df = lines.filter(starts_quoted | ends_quoted)

    # A multiline record is valid if it terminates and each line is valid after balancing its quotes.
    balanced_line = F.concat_ws(
        "", F.when(starts_quoted, '"'), "line", F.when(ends_quoted, '"')
    )
    is_valid = F.bool_or(~ends_quoted) & F.bool_and(
        is_well_quoted(_strip_line_ending(balanced_line))
    )
    first_line = F.max(F.when(~starts_quoted, F.col("line"))).alias("line")
    validation_df = multiline_df.groupBy(*_RECORD_KEY).agg(
        is_valid.alias("is_sound"), first_line
    )
    malformed_df = materialize_if_large(
        validation_df.filter("NOT is_sound"), "runaway-records"
    )

    sorted_lines = F.array_sort(
        F.collect_list(F.struct("block_start", "line_no", "line"))
    )
    reassembled_df = (
        multiline_df.join(malformed_df, list(_RECORD_KEY), "left_anti")
        .groupBy(*_RECORD_KEY)
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    record_text = _strip_line_ending(F.col("line")).alias("record_text")
    record_dfs = (
        df.select(*_RECORD_KEY, record_text)
        for df in (single_line_df, reassembled_df, malformed_df)
    )
    return reduce(DataFrame.union, record_dfs)


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state for both cases: its block starts outside or inside quotes.

    ``starts_*`` and ``ends_*`` indicate whether the line starts and ends inside quotes, and
    ``records_*`` counts the records started in the block up to and including the line.
    """
    stays_open = ends_in_quotes(F.concat(F.lit('"'), "line"))
    lines = lines.withColumns(
        {"opens": ends_in_quotes(F.col("line")), "stays_open": stays_open}
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    lines = _propagate_quote_state(lines, block_window)
    start_states = {
        f"starts_{state}": F.lag(f"ends_{state}", 1, state == "inside").over(
            block_window
        )
        for state in ("outside", "inside")
    }
    record_counts = {
        f"records_{state}": F.count_if(~F.col(f"starts_{state}")).over(block_window)
        for state in ("outside", "inside")
    }
    is_last = F.lead("line_no").over(block_window).isNull()
    return lines.withColumns({**start_states, "is_last": is_last}).withColumns(
        record_counts
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's file ID, starting quote state and number of preceding records."""
    blocks = lines.filter("is_last").select(
        *_BLOCK_KEY,
        "modified_at",
        "records_outside",
        "records_inside",
        F.col("ends_outside").alias("opens"),
        F.col("ends_inside").alias("stays_open"),
    )
    file_window = Window.partitionBy("source", "file_path").orderBy("block_start")
    # An unpartitioned window is safe: one row per block is no larger than Spark's file listing.
    global_window = Window.orderBy("source", "modified_at", "file_path")
    records_started = _select_by_quote_state(F.col("block_starts_quoted"), "records")
    return (
        _propagate_quote_state(blocks, file_window)
        .withColumn(
            "block_starts_quoted", F.lag("ends_outside", 1, False).over(file_window)
        )
        .select(
            *_BLOCK_KEY,
            "block_starts_quoted",
            (F.sum(records_started).over(file_window) - records_started).alias(
                "records_before"
            ),
            F.dense_rank().over(global_window).cast("bigint").alias("file_id"),
        )
    )


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state at the end of each text segment, in ``window`` order.

    ``opens`` and ``stays_open`` indicate whether a segment ends inside quotes when it starts outside
    or inside them, respectively. A segment therefore sets, flips or preserves the state, and its
    end state is the most recently set state, inverted once for each subsequent flip.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    has_odd_flips = F.count_if(opens & ~stays_open).over(window).bitwiseAND(1) == 1
    last_set_state = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    )
    end_states = {
        f"ends_{state}": F.coalesce("last_set", F.lit(state == "inside")) != flipped
        for state in ("outside", "inside")
    }
    return (
        segments.withColumn("flipped", has_odd_flips)
        .withColumn("last_set", last_set_state.over(window))
        .withColumns(end_states)
        .drop("opens", "stays_open", "flipped", "last_set")
    )


def _select_by_quote_state(starts_quoted: Column, prefix: str) -> Column:
    return F.when(starts_quoted, F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )
