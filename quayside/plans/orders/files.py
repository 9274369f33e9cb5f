"""Read order files, preserving each line's position in the feed to determine precedence during deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.joins import anti_join, lookup_join
from quayside.operators.ordered import running_total, with_running_aggregates
from quayside.sinks.versioned import VersionedTable
from quayside.sources.delimited import DelimitedFormat
from quayside.sources.scratch import materialize

# CSV files in which each raw line already has a line ID and source file name.
FEED_FORMAT = DelimitedFormat(
    "line_id StringType,file_name StringType,line StringType", ",", True, multiline=True
)

# Files are identified by path and content, so a file that differs from the latest version at its path counts as new.
FILE_COLUMNS = ["file_name", "file_lines", "checksum"]


def read_numbered_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from a directory of `FEED_FORMAT` files."""
    return (
        FEED_FORMAT.read(spark, input_dir)
        .withColumn("line_id", col("line_id").cast("bigint"))
        .fillna("")
    )


def read_branch_files(
    spark: SparkSession, path: str, registry: VersionedTable
) -> DataFrame:
    """Read raw branch files and assign sequential line IDs across them.

    New files are numbered in path order, after all files already in `registry`. Rereading an
    unchanged file yields the same IDs. Only one summary row per file split is shuffled.
    """
    split_key = ["file_name", "piece_start"]
    raw_lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece_start"),
            monotonically_increasing_id().alias("row_no"),
            col("value").alias("line"),
        )
    )
    split_window = Window.partitionBy("file_name").orderBy("piece_start")
    row_offset = F.sum("lines").over(split_window) - col("lines") - col("first_row_no")
    split_stats = raw_lines.groupBy(split_key).agg(
        count("*").alias("lines"), F.min("row_no").alias("first_row_no")
    )
    with_offsets = lookup_join(
        raw_lines,
        materialize(split_stats.select(*split_key, row_offset.alias("shift"))),
        split_key,
        "inner",
    )
    line_index = col("row_no") + col("shift")
    files = with_offsets.groupBy("file_name").agg(
        count("*").alias("file_lines"),
        bit_xor(xxhash64(line_index, "line")).alias("checksum"),
    )
    _register_files(materialize(files), registry)
    line_id = (col("end_id") - col("file_lines") + line_index).alias("line_id")
    return lookup_join(
        with_offsets, materialize(_latest(registry)), ["file_name"], "inner"
    ).select(line_id, "file_name", "line")


def _latest(registry: VersionedTable) -> DataFrame:
    return deduplicate_by_max(registry.read(), ["file_name"], ["end_id"])


def _register_files(files: DataFrame, registry: VersionedTable) -> None:
    """Register each new file with the next available range of line IDs, ending at `end_id` (exclusive)."""
    next_line_id = lit(0)
    if registry.exists():
        files = anti_join(files, _latest(registry), FILE_COLUMNS)
        next_line_id = registry.read().agg(zeroifnull(F.max("end_id"))).scalar()
    id_ranges = with_running_aggregates(
        files, [], FILE_COLUMNS, end_id=running_total("file_lines")
    )
    registry.add(id_ranges.withColumn("end_id", col("end_id") + next_line_id))
