"""Requests for the date-range pair report, computed in one batch and served from a report store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.joins import skew_join
from legwork.plans.legs import (
    ID_COLUMNS,
    PASSENGER_PAIR_COLUMNS,
    filter_dated_legs,
    read_legs,
)
from legwork.plans.reports import (
    DEFAULT_REPORT_SETTINGS,
    RANGE_PAIRS_LAYOUT,
    find_companions_with_dates,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.delimited import ReportShelf
from legwork.sources.tables import read_table


def compute_requested_reports(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the date-range pair report rows for each request, tagged with its ``request_id``.

    A null bound means unbounded, a null threshold means the default, and a reversed range yields no rows.
    Each distinct range is computed once, at the lowest threshold requested for it.
    """
    requests = requests.select(
        "request_id",
        F.coalesce("more_than", F.lit(DEFAULT_REPORT_SETTINGS.range_more_than)).alias(
            "threshold"
        ),
        F.coalesce("date_from", F.expr("DATE '0001-01-01'")).alias("since"),
        F.coalesce("date_to", F.expr("DATE '9999-12-31'")).alias("until"),
    ).filter(F.col("since") <= F.col("until"))
    ranges = requests.groupBy("since", "until").agg(
        F.min("request_id").alias("range_id"),
        F.min("threshold").alias("lowest_threshold"),
    )
    # Use the year as the join key so that ranges and legs are equi-joined, regardless of the number of requests.
    range_years = ranges.withColumn(
        "year", F.explode(F.sequence(F.year("since"), F.year("until")))
    )
    legs_in_range = skew_join(
        filter_dated_legs(legs).withColumn("year", F.year("flight_day")),
        range_years,
        "year",
    ).filter(F.col("flight_day").between(F.col("since"), F.col("until")))
    legs_in_range = materialize(
        legs_in_range.select("range_id", "lowest_threshold", *ID_COLUMNS, "flight_day")
    )
    pairs = find_companions_with_dates(
        legs_in_range, F.col("lowest_threshold"), scope=["range_id"]
    )
    return (
        skew_join(pairs, skew_join(requests, ranges, ["since", "until"]), "range_id")
        .filter(F.col("n_together") > F.col("threshold"))
        .select(
            "request_id",
            *PASSENGER_PAIR_COLUMNS,
            "n_together",
            "first_together",
            "last_together"
        )
    )


def get_or_compute_reports(
    requests: DataFrame, legs: DataFrame, store_dir: str
) -> DataFrame:
    """Ensure the store has a report for every request, and return each request's summary metrics from it.

    Requests with identical parameters share a report, and ``computed_by`` is their lowest request ID.
    ``reused`` is true for the other requests, and for all of them if the report was already stored.
    """
    store = ReportShelf(requests.sparkSession, store_dir, RANGE_PAIRS_LAYOUT)
    threshold = F.coalesce("more_than", F.lit(DEFAULT_REPORT_SETTINGS.range_more_than))
    bounds = [
        F.coalesce(F.col(bound).cast("string"), F.lit("open"))
        for bound in ("date_from", "date_to")
    ]
    requests = requests.withColumn(
        "report", F.concat_ws("_", threshold, *bounds)
    ).withColumn("more_than", threshold)
    param_sets = requests.groupBy("report", "more_than", "date_from", "date_to")
    param_sets = param_sets.agg(
        F.min("request_id").alias("computed_by"), F.count("*").alias("n_requests")
    )
    param_sets = materialize(
        param_sets.join(
            store.names().withColumn("was_stored", F.lit(True)), "report", "left"
        )
    )
    was_stored = F.col("was_stored").isNotNull()

    missing = param_sets.filter(~was_stored).withColumnRenamed(
        "computed_by", "request_id"
    )
    if not missing.isEmpty():
        store.add(
            missing,
            skew_join(compute_requested_reports(missing, legs), missing, "request_id"),
        )
    store.preview(param_sets.filter(was_stored | (F.col("n_requests") > 1)))

    aggregations = [
        F.count("*").alias("n_pairs"),
        F.sum("n_together").alias("total_together"),
    ]
    report_metrics = param_sets.join(
        store.read(param_sets).groupBy("report").agg(*aggregations), "report", "left"
    )
    is_reused = was_stored | (F.col("request_id") != F.col("computed_by"))
    request_metrics = skew_join(
        requests.select("request_id", "report"), report_metrics, "report"
    )
    return request_metrics.select(
        "request_id",
        "computed_by",
        is_reused.alias("reused"),
        "n_pairs",
        "total_together",
    ).fillna(0)


def flown_together_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pair requests, with their different thresholds and overlapping date ranges, in one job."""
    return compute_requested_reports(
        read_table(spark, data_dir, "pair_requests"), read_legs(spark, data_dir)
    )


def stored_report_reuse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the pair requests from a store, computing a report only if none exists with the same parameters."""
    requests = read_table(spark, data_dir, "pair_requests")
    return get_or_compute_reports(
        requests,
        read_legs(spark, data_dir),
        output_dir or new_scratch_path(spark, "reports"),
    )
