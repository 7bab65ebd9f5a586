"""Contact tracing for watched passengers. Passengers are in contact if they share a flight id on the same day."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import explode_date_range
from legwork.operators.joins import skew_join
from legwork.plans.legs import ID_COLUMNS, filter_dated_legs, read_legs
from legwork.scratch import materialize
from legwork.sources.tables import read_table

WATCH_DAYS = 14
_DEPARTURE_KEY = ["flight_id", "flight_day"]


def find_direct_contacts(
    legs: DataFrame, watchlist: DataFrame, watch_days: int
) -> DataFrame:
    """Summarize shared flights per case (watched_id, watch_date) and contact, up to ``watch_days`` after that date."""
    dated_legs = filter_dated_legs(legs).select(*ID_COLUMNS, "flight_day")
    # Explode each case into one row per day to turn the range join into an equi-join.
    watch_day = explode_date_range(
        F.col("watch_date"), F.date_add("watch_date", watch_days)
    )
    case_days = materialize(
        _get_distinct_cases(watchlist).withColumn("flight_day", watch_day)
    )
    case_legs = skew_join(
        dated_legs, case_days, ["passenger_id", "flight_day"]
    ).withColumnRenamed("passenger_id", "watched_id")
    case_legs = materialize(case_legs.distinct())
    exposed_legs = skew_join(
        dated_legs,
        case_legs.select(*_DEPARTURE_KEY).distinct(),
        _DEPARTURE_KEY,
        "left_semi",
    ).distinct()
    contacts = skew_join(exposed_legs, case_legs, _DEPARTURE_KEY).filter(
        F.col("passenger_id") != F.col("watched_id")
    )
    return contacts.groupBy(
        "watched_id", "watch_date", F.col("passenger_id").alias("contact_id")
    ).agg(
        F.count_distinct("flight_id").alias("n_together"),
        F.min("flight_day").alias("first_together"),
        F.max("flight_day").alias("last_together"),
    )


def trace_contact_chains(
    legs: DataFrame, watchlist: DataFrame, watch_days: int, max_steps: int
) -> DataFrame:
    """Return each reachable passenger with the earliest day reached and the fewest steps for that day.

    Each contact in a chain must be on a strictly later day, and a chain expires ``watch_days`` after its
    own watch date. The traversal goes from passengers to departures and back, without building passenger
    pairs. When several chains reach a departure, only the one with the latest end date is extended,
    since it reaches everything the others do. For the same reason, a departure visited in an earlier
    step is revisited only with a later end date.
    """

    def to_date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / max(2 * watch_days, 1))

    dated_legs = materialize(filter_dated_legs(legs).select(*ID_COLUMNS, "flight_day"))
    frontier = _get_distinct_cases(watchlist).select(
        "passenger_id",
        F.col("watch_date").alias("reached_on"),
        F.date_add("watch_date", watch_days).alias("ends_on"),
    )
    latest_end = F.max("ends_on").alias("ends_on")
    step_results = [frontier.withColumn("n_steps", F.lit(0))]
    visited_departures = []
    for step_no in range(1, max_steps + 1):
        # Each interval covers one or two date buckets, which allows an equi-join without one row per day.
        intervals = frontier.filter(F.col("reached_on") < F.col("ends_on"))
        intervals = intervals.withColumn(
            "period",
            F.explode(
                F.sequence(to_date_bucket("reached_on"), to_date_bucket("ends_on"))
            ),
        )
        frontier_legs = skew_join(
            dated_legs.withColumn("period", to_date_bucket("flight_day")),
            intervals,
            ["passenger_id", "period"],
        )
        departures = frontier_legs.filter(
            "flight_day > reached_on AND flight_day <= ends_on"
        ).select(*_DEPARTURE_KEY, "ends_on")
        by_departure = reduce(
            DataFrame.union,
            visited_departures,
            departures.withColumn("is_old", F.lit(False)),
        ).groupBy(*_DEPARTURE_KEY)
        departures = by_departure.agg(
            latest_end,
            F.max(F.when(F.col("is_old"), F.col("ends_on"))).alias("old_end"),
        )
        departures = materialize(
            departures.filter(~F.col("ends_on").eqNullSafe(F.col("old_end"))).drop(
                "old_end"
            )
        )
        visited_departures.append(departures.withColumn("is_old", F.lit(True)))
        # This also revisits the source passengers, but later and with no extra time, so the result is unchanged.
        exposed_legs = skew_join(dated_legs, departures, _DEPARTURE_KEY)
        frontier = materialize(
            exposed_legs.groupBy(
                "passenger_id", F.col("flight_day").alias("reached_on")
            ).agg(latest_end)
        )
        step_results.append(frontier.withColumn("n_steps", F.lit(step_no)))
    earliest_contact = F.min(F.struct("reached_on", "n_steps")).alias("first")
    return (
        reduce(DataFrame.union, step_results)
        .groupBy("passenger_id")
        .agg(earliest_contact)
        .select("passenger_id", "first.*")
    )


def _get_distinct_cases(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("passenger_id", "watch_date").dropna().distinct()


def watched_contacts(
    spark: SparkSession, data_dir: str, watch_days: int = WATCH_DAYS
) -> DataFrame:
    """Find everyone who shared a flight with a watched passenger up to ``watch_days`` after the watch date."""
    return find_direct_contacts(
        read_legs(spark, data_dir),
        read_table(spark, data_dir, "watched_passengers"),
        watch_days,
    )


def contact_chains(
    spark: SparkSession, data_dir: str, watch_days: int = WATCH_DAYS, max_steps: int = 3
) -> DataFrame:
    """Trace contacts of contacts forward in time from the watched passengers."""
    watchlist = read_table(spark, data_dir, "watched_passengers")
    return trace_contact_chains(
        read_legs(spark, data_dir), watchlist, watch_days, max_steps
    )
