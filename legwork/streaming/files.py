"""Streaming ingestion of leg files from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.plans.loading import (
    LEG_FILE,
    get_accepted_lines,
    parse_lines,
    read_headers,
    get_rejected_lines,
)
from legwork.scratch import materialize
from legwork.sources.line_files import (
    assign_line_numbers,
    scan_text,
    source_label,
    extract_source_label,
    write_lines,
)
from legwork.sources.stored import StoredTable
from legwork.sources.tables import read_table
from legwork.streaming.job import N_DELIVERIES, StreamJob, deliver

_LINE_LOCATION_SCHEMA = "file_name string, line_no bigint"


class LegFileLoader(StreamJob):
    """Appends each new file's valid lines to ``legs``, rejected lines to ``quarantine``, and totals to ``files``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        leg_schema = "passenger_id bigint, flight_id bigint, from_country string, to_country string, flight_date date"
        self.legs = StoredTable(
            spark, f"{self.folder}/legs", f"{_LINE_LOCATION_SCHEMA}, {leg_schema}"
        )
        self.quarantine = StoredTable(
            spark,
            f"{self.folder}/quarantine",
            f"{_LINE_LOCATION_SCHEMA}, reason string, line_text string",
        )
        totals_schema = "file_name string, n_accepted bigint, n_rejected bigint, first_day date, last_day date"
        self.files = StoredTable(spark, f"{self.folder}/files", totals_schema)

    def watch(self, input_dir: str) -> DataFrame:
        """Return the job's source stream: the lines of the files that arrive under ``input_dir``."""
        return scan_text(self.spark.readStream, input_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = assign_line_numbers(batch_df)
        headers_df = read_headers(lines_df, LEG_FILE)
        parsed_df = materialize(parse_lines(lines_df, headers_df, LEG_FILE))
        self.legs.append(get_accepted_lines(parsed_df), batch_id)
        self.quarantine.append(get_rejected_lines(parsed_df), batch_id)
        accepted_date = F.when(F.isnull("reason"), F.col("flight_date"))
        totals_df = parsed_df.groupBy("file_name").agg(
            F.count(accepted_date).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.min(accepted_date).alias("first_day"),
            F.max(accepted_date).alias("last_day"),
        )
        self.files.append(
            headers_df.select("file_name")
            .join(totals_df, "file_name", "left")
            .fillna(0),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.files.read()


def stream_leg_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Replay archived leg files into a watched directory, ingest each exactly once, and return per-file totals."""
    lines_df = read_table(spark, data_dir, "leg_file_lines")
    deliveries_df = lines_df.withColumn(
        "delivery", F.pmod(F.crc32("file_name"), n_deliveries)
    )
    loader = LegFileLoader(spark, output_dir)
    loaded_files_df = deliver(
        loader, lambda path: write_lines(deliveries_df, path, "delivery"), loader.watch
    )
    part_totals_df = loaded_files_df.withColumn(
        "source", extract_source_label(F.col("file_name"))
    ).drop("file_name")
    file_names_df = (
        lines_df.select("file_name")
        .distinct()
        .withColumn("source", source_label(F.col("file_name")))
    )
    return (
        part_totals_df.join(file_names_df, "source")
        .groupBy("file_name")
        .agg(
            F.sum("n_accepted").alias("n_accepted"),
            F.sum("n_rejected").alias("n_rejected"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
