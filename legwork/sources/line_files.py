"""Read and write text files as DataFrames of numbered lines (file_name, line_no, line_text)."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from legwork.operators.joins import skew_join
from legwork.scratch import materialize

LINES_PER_PART = 500_000
BYTE_ORDER_MARK = "\ufeff"


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the files at ``path``, tagging each line with its file path and input split offset."""
    raw_lines = reader.options(recursiveFileLookup=True, lineSep="\n").text(str(path))
    line = F.col("value")
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def assign_line_numbers(scanned_lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file to the output of ``scan_text``.

    Large files are read as parallel input splits. Each split numbers its own lines, and only the
    per-split line counts are shuffled to compute the offset of each split.
    """
    split_key = ["file_name", "split_start"]
    # Materialize because a second scan could split the files differently and produce different positions.
    lines = materialize(
        scanned_lines.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.max("position").alias("last_position"), F.count("*").alias("n_lines"))
        .select(
            *split_key,
            (F.sum("n_lines").over(cumulative_window) - F.col("last_position")).alias(
                "offset"
            ),
        )
    )
    line_no = F.col("position") + F.col("offset")
    return skew_join(lines, materialize(offsets), split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the file at ``path``, or from all files under it."""
    return assign_line_numbers(scan_text(spark.read, path))


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header (header_no, header_text) and its count of non-header lines, ``n_lines``.

    The header is looked up with a join on its line number, because aggregating strings would sort all lines.
    """
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), (F.count("*") - 1).alias("n_lines")
    )
    headers = skew_join(
        lines, materialize(file_stats), ["file_name", "line_no"]
    ).withColumnRenamed("line_no", "header_no")
    return headers.groupBy("file_name", "header_no", "n_lines").agg(
        F.min("line_text").alias("header_text")
    )


def source_label(file_name: Column) -> Column:
    """Build a readable, filesystem-safe directory name that identifies ``file_name``."""
    sanitized_name = F.right(
        F.regexp_replace(file_name, r"[^A-Za-z0-9._-]", "_"), F.lit(80)
    )
    return F.concat(sanitized_name, F.lit("-"), F.sha1(file_name))


def extract_source_label(file_path: Column) -> Column:
    """Extract the ``source_label`` from the path of a file written by ``write_lines``."""
    return F.regexp_extract(file_path, r"/source=([^/]+)/part=[^/]+/[^/]+\z", 1)


def write_lines(
    lines: DataFrame,
    path: str,
    *partition_by: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write ``lines`` as text files under ``path``, partitioned as ``source=<label>/part=<n>/``.

    Large files are split into parts so that no single task writes a whole file, and each part starts with
    the header. Lines round-trip unchanged. The ``partition_by`` columns add outer partition levels.
    """
    partition_cols = [*partition_by, "source", "part"]
    lines_with_part = lines.withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    parts = lines_with_part.groupBy(*partition_by, "file_name", "part").agg(
        F.min("line_no").alias("line_no")
    )
    files = parts.groupBy(*partition_by, "file_name")
    files = files.agg(
        F.min("line_no").alias("line_no"), F.collect_list("part").alias("parts")
    )
    text = F.col("line_text")
    is_header = F.col("parts").isNotNull()
    # Readers strip one leading byte order mark (BOM), so prepend another if the header already starts with one.
    escaped_text = F.concat(
        F.when(is_header & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK).otherwise(
            ""
        ),
        text,
    )
    (
        skew_join(
            lines_with_part,
            materialize(files),
            [*partition_by, "file_name", "line_no"],
            "left",
        )
        .withColumn("line_text", escaped_text)
        .withColumn("part", F.explode(F.coalesce("parts", F.array("part"))))
        .withColumn("source", source_label(F.col("file_name")))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(path, lineSep="\r\n")
    )
