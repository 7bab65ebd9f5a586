"""Traffic analytics: counts by date, route and cohort, passenger presence, and reachability between countries."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.functions.dates import (
    DATE_GRAINS,
    DateCriterion,
    explode_date_range,
    month_start,
)
from legwork.operators.counting import count_distinct_by_cell
from legwork.operators.joins import skew_join
from legwork.operators.ranking import last_per_key, top_per_key
from legwork.plans.legs import (
    FIRST_DAY,
    LAST_DAY,
    ROUTE_COLUMNS,
    filter_dated_legs,
    filter_not_null,
    filter_known_routes,
    read_legs,
    with_flight_day,
)
from legwork.plans.reports import DEFAULT_REPORT_SETTINGS, count_by_date
from legwork.scratch import materialize
from legwork.sources.tables import read_table

UNKNOWN_PLACE, ANY_PLACE = "?", "*"
_DISTINCT_COUNTS = {"n_flights": "flight_id", "n_passengers": "passenger_id"}


def count_by_date_bucket(
    legs: DataFrame, grains: Mapping[str, DateCriterion] = DATE_GRAINS
) -> DataFrame:
    """Count legs, distinct flights and distinct passengers per (grain, bucket). ``grains`` maps names to date functions."""
    valid_legs = filter_dated_legs(legs, ["flight_id"])
    buckets = [
        F.struct(
            F.lit(name).alias("grain"),
            bucket_fn(F.col("flight_day")).cast("string").alias("bucket"),
        )
        for name, bucket_fn in grains.items()
    ]
    # Formatting dates is slow, so it is done once per day, not once per leg.
    calendar = materialize(
        valid_legs.select("flight_day")
        .distinct()
        .select("flight_day", F.inline(F.array(*buckets)))
    )
    counts = count_distinct_by_cell(
        valid_legs,
        finest=["flight_day"],
        spread=lambda days: skew_join(days, calendar, "flight_day"),
        cell=["grain", "bucket"],
        counts=_DISTINCT_COUNTS,
    )
    return counts.withColumnRenamed("n_rows", "n_legs")


def compute_route_traffic(legs: DataFrame, countries: DataFrame) -> DataFrame:
    """Count monthly legs, distinct flights and distinct passengers at the 'route', 'area' and 'all' rollup levels."""
    enriched_legs = filter_dated_legs(legs, ["flight_id"]).withColumn(
        "month_start", month_start("flight_day")
    )
    for endpoint in ("from", "to"):
        country_lookup = countries.select(
            "country_code", "country_code", "area_name"
        ).toDF(f"{endpoint}_country", f"{endpoint}_code", f"{endpoint}_area")
        enriched_legs = skew_join(
            enriched_legs, country_lookup, f"{endpoint}_country", "left"
        ).fillna(UNKNOWN_PLACE, country_lookup.columns)

    def build_rollup_key(level: str, from_place: Column, to_place: Column) -> Column:
        return F.struct(
            F.lit(level).alias("detail"),
            from_place.alias("from_place"),
            to_place.alias("to_place"),
        )

    rollup_keys = F.array(
        build_rollup_key("route", F.col("from_code"), F.col("to_code")),
        build_rollup_key("area", F.col("from_area"), F.col("to_area")),
        build_rollup_key("all", F.lit(ANY_PLACE), F.lit(ANY_PLACE)),
    )
    counts = count_distinct_by_cell(
        enriched_legs,
        finest=["month_start", "from_code", "to_code", "from_area", "to_area"],
        spread=lambda routes: routes.select("*", F.inline(rollup_keys)),
        cell=["month_start", "detail", "from_place", "to_place"],
        counts=_DISTINCT_COUNTS,
    )
    return counts.withColumnRenamed("n_rows", "n_legs")


def build_manifests(legs: DataFrame) -> DataFrame:
    """Return one row per flight with its earliest date and its distinct passenger IDs in ascending order.

    The IDs are returned as an array, so a flight's passengers must fit in one row. Duplicate legs
    are pre-aggregated and never collected into the array.
    """
    per_passenger = with_flight_day(filter_not_null(legs, ["flight_id"])).groupBy(
        "flight_id", "passenger_id"
    )
    per_passenger = per_passenger.agg(
        F.min("flight_day").alias("flight_day"), F.count("*").alias("n_legs")
    )
    return per_passenger.groupBy("flight_id").agg(
        F.min("flight_day").alias("flight_day"),
        F.sum("n_legs").alias("n_legs"),
        F.count("passenger_id").alias("n_passengers"),
        F.sort_array(F.collect_list("passenger_id")).alias("passenger_ids"),
    )


def rank_monthly_top_flyers(legs: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` flyers of each month, with their rank in the previous month, if any."""
    counts = filter_dated_legs(legs).groupBy(
        month_start("flight_day").alias("month_start"), "passenger_id"
    )
    counts = counts.agg(F.count("*").alias("n_flights"))
    ranked = top_per_key(
        counts, ["month_start"], [F.desc("n_flights"), "passenger_id"], top
    )
    passenger_window = Window.partitionBy("passenger_id").orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(passenger_window), 1
    ) == F.col("month_start")
    previous_rank = F.when(is_consecutive_month, F.lag("place").over(passenger_window))
    return ranked.select(
        "month_start",
        "place",
        "passenger_id",
        "n_flights",
        previous_rank.alias("previous_place"),
    )


def compute_daily_presence(
    legs: DataFrame, countries: DataFrame, since: date, until: date
) -> DataFrame:
    """For each country and day, count the passengers whose latest leg as of that day ended there.

    A stay is encoded as +1 on its first day and -1 after its last, so the cost is independent of its length.
    """
    valid_legs = filter_dated_legs(legs, until=until).select(
        "passenger_id", "flight_day", "flight_id", *ROUTE_COLUMNS
    )
    # With one row per passenger and day, each window partition is bounded by the number of days.
    last_daily_legs = last_per_key(
        valid_legs, ["passenger_id", "flight_day"], ["flight_id", *ROUTE_COLUMNS]
    )
    next_flight_day = F.lead("flight_day").over(
        Window.partitionBy("passenger_id").orderBy("flight_day")
    )
    deltas = (
        last_daily_legs.withColumn("next_day", next_flight_day)
        .selectExpr(
            "to_country AS country_code",
            "stack(2, flight_day, 1, next_day, -1) AS (day, change)",
        )
        .filter(F.col("day").isNotNull())
        .groupBy("country_code", F.greatest("day", F.lit(since)).alias("calendar_day"))
        .agg(F.sum("change").alias("change"))
    )
    calendar = countries.select(
        "country_code", explode_date_range(since, until).alias("calendar_day")
    )
    n_present = F.sum("change").over(
        Window.partitionBy("country_code").orderBy("calendar_day")
    )
    daily_deltas = calendar.join(deltas, calendar.columns, "left").fillna(0)
    return daily_deltas.select(*calendar.columns, n_present.alias("n_present"))


def compute_rolling_activity(legs: DataFrame, since: date, until: date) -> DataFrame:
    """Return daily leg counts with a 7-day moving average, and daily and rolling 30-day distinct passenger counts.

    A passenger stays active for 30 days from each travel day or until their next one, whichever comes
    first. Those spans never overlap, so the distinct count is a plain sum over (day, length) totals.
    """
    average_days, active_days = 7, 30
    valid_legs = filter_dated_legs(
        legs, since=since - timedelta(days=active_days - 1), until=until
    )
    next_flight_day = F.lead("flight_day").over(
        Window.partitionBy("passenger_id").orderBy("flight_day")
    )
    spans = (
        valid_legs.groupBy("passenger_id", "flight_day")
        .count()
        .withColumn(
            "length",
            F.least(F.datediff(next_flight_day, "flight_day"), F.lit(active_days)),
        )
        .groupBy("flight_day", "length")
        .agg(F.sum("count").alias("legs"), F.count("*").alias("passengers"))
    )
    day_offset = F.col("age")
    totals = (
        spans.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(active_days - 1))))
        .groupBy(F.date_add("flight_day", day_offset).alias("calendar_day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("legs"))).alias("n_legs"),
            (
                F.sum(F.when(day_offset < average_days, F.col("legs"))) / average_days
            ).alias("avg_legs_7d"),
            F.sum(F.when(day_offset == 0, F.col("passengers"))).alias("n_passengers"),
            F.sum(F.when(day_offset < F.col("length"), F.col("passengers"))).alias(
                "n_passengers_30d"
            ),
        )
    )
    calendar = legs.sparkSession.range(1).select(
        explode_date_range(since, until).alias("calendar_day")
    )
    return calendar.join(totals, "calendar_day", "left").fillna(0)


def compute_cohort_retention(legs: DataFrame) -> DataFrame:
    """Count active passengers by cohort (month of first flight) and months elapsed since then."""
    active_months = (
        filter_dated_legs(legs)
        .select("passenger_id", month_start("flight_day").alias("month"))
        .distinct()
    )
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("passenger_id"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = cohorts.groupBy("cohort_month", "month").agg(
        F.count("*").alias("n_active")
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
    )
    retention_rate = (F.col("n_active") / F.col("cohort_size")).alias("active_share")
    return with_cohort_size.select(
        "cohort_month", months_since, "n_active", "cohort_size", retention_rate
    )


def find_earliest_arrivals(
    legs: DataFrame, countries: DataFrame, since: date
) -> DataFrame:
    """Find each country pair's earliest arrival using legs on strictly increasing days, and the fewest legs for it.

    Iteration k extends the routes improved in iteration k - 1, giving the earliest arrival within k legs.
    The timetable has one row per route and month, with a bitmask of days, regardless of the number of legs.
    """
    is_international = F.col("from_country") != F.col("to_country")
    valid_legs = filter_known_routes(
        filter_dated_legs(legs, ["flight_id"], since=since).filter(is_international),
        countries,
    )
    by_month = valid_legs.groupBy(
        *ROUTE_COLUMNS, month_start("flight_day").alias("month")
    )
    timetable = materialize(
        by_month.agg(F.expr("bit_or(shiftleft(1L, day(flight_day) - 1))").alias("days"))
    )
    first_day = F.expr("date_add(month, bit_count((days & -days) - 1))")
    later_days_mask = F.expr(
        "days & shiftleft(-1L, least(greatest(datediff(arrival_day, month) + 1, 0), 31))"
    )
    best_routes = improved_routes = timetable.groupBy(*ROUTE_COLUMNS).agg(
        F.min(first_day).alias("arrival_day"), F.lit(1).alias("n_legs")
    )
    n_legs = 1
    while not improved_routes.isEmpty():
        n_legs += 1
        departures = timetable.withColumnRenamed("from_country", "via")
        connections = skew_join(
            departures, improved_routes.withColumnRenamed("to_country", "via"), "via"
        )
        valid_connections = connections.withColumn("days", later_days_mask).filter(
            (F.col("days") != 0) & is_international
        )
        candidates = best_routes.union(
            valid_connections.select(*ROUTE_COLUMNS, first_day, F.col("n_legs") + 1)
        )
        best_candidates = candidates.groupBy(*ROUTE_COLUMNS).agg(
            F.min(F.struct("arrival_day", "n_legs")).alias("winner")
        )
        best_routes = materialize(best_candidates.select(*ROUTE_COLUMNS, "winner.*"))
        improved_routes = best_routes.filter(F.col("n_legs") == n_legs)
    return best_routes


def flights_by_date_bucket(
    spark: SparkSession, data_dir: str, grain: str | None = None
) -> DataFrame:
    """Count legs, flights and passengers by year, quarter, month, week, day and weekday, or by one named grain."""
    if grain and grain not in DATE_GRAINS:
        raise ValueError(f"grain must be one of {', '.join(DATE_GRAINS)}, not {grain}")
    return count_by_date_bucket(
        read_legs(spark, data_dir),
        {grain: DATE_GRAINS[grain]} if grain else DATE_GRAINS,
    )


def distinct_flights_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights in each month of the year, unlike the monthly report, which counts every leg."""
    return count_by_date(read_legs(spark, data_dir), distinct=True)


def route_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic per route, between areas and in total."""
    return compute_route_traffic(
        read_legs(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def flight_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flight table from the legs: one row per flight with its date and passengers."""
    return build_manifests(read_legs(spark, data_dir))


def monthly_frequent_flyers(
    spark: SparkSession, data_dir: str, top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Rank the most frequent flyers of each month and include their rank in the previous month."""
    return rank_monthly_top_flyers(read_legs(spark, data_dir), top)


def passengers_present_per_day(
    spark: SparkSession, data_dir: str, since: date = FIRST_DAY, until: date = LAST_DAY
) -> DataFrame:
    """Count the passengers in each country at the end of each day, based on their latest leg."""
    return compute_daily_presence(
        read_legs(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        since,
        until,
    )


def rolling_active_passengers(
    spark: SparkSession, data_dir: str, since: date = FIRST_DAY, until: date = LAST_DAY
) -> DataFrame:
    """Report daily traffic with a 7-day moving average and the number of distinct passengers over the last 30 days."""
    return compute_rolling_activity(read_legs(spark, data_dir), since, until)


def flyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers by the month of their first flight and count how many fly in each later month."""
    return compute_cohort_retention(read_legs(spark, data_dir))


def country_earliest_arrival(
    spark: SparkSession, data_dir: str, since: date = date(2017, 1, 1)
) -> DataFrame:
    """Find the earliest date each country can be reached from every other using the recorded flights."""
    return find_earliest_arrivals(
        read_legs(spark, data_dir), read_table(spark, data_dir, "countries"), since
    )
