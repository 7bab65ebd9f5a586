"""Analyze each passenger's legs in travel order: connections, runs, trips, stays, paths and transfers.

Legs are deduplicated on ids, countries and day. Countries are compared by exact match.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.operators.histories import History
from legwork.operators.ranking import top_per_key
from legwork.operators.runs import summarize_runs
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    HOME_COUNTRY,
    ROUTE_COLUMNS,
    TRAVEL_ORDER,
    count_companions,
    filter_dated_legs,
    filter_not_null,
    read_legs,
    starts_or_ends_in,
    build_travel_history,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.stored import store_table
from legwork.sources.tables import read_table


def with_lagged_legs(legs: DataFrame, *lag_cols: str) -> History:
    """Build the travel history with a lagged leg in each of ``lag_cols``: lag 1 first, then lag 2, and so on."""
    return build_travel_history(legs).lags(lag_cols, F.struct(*TRAVEL_ORDER))


def build_itineraries(legs: DataFrame) -> DataFrame:
    """Number each passenger's legs, setting ``is_break`` on those that don't start where the previous leg ended."""
    numbered_legs = with_lagged_legs(legs, "previous").running_count("step_no").rows
    return numbered_legs.select(
        "passenger_id",
        "step_no",
        "flight_id",
        *ROUTE_COLUMNS,
        "flight_day",
        _days_since_previous().alias("days_since_previous"),
        F.coalesce(~_connects_to_previous(), F.lit(False)).alias("is_break"),
    )


def get_longest_run_details(legs: DataFrame, home: str) -> DataFrame:
    """Return the dates, leg count and ordered countries of each passenger's longest run away from ``home``.

    Ties are broken by the earliest run.
    """
    is_home_leg = starts_or_ends_in(home).eqNullSafe(True)

    def summarize_longest_run(numbered_legs: DataFrame) -> DataFrame:
        endpoints = _unpivot_endpoints(numbered_legs.filter(~is_home_leg))
        countries = endpoints.groupBy("passenger_id", "run_no", "country").agg(
            F.min(2 * F.col("step_no") + F.col("end")).alias("first_seen"),
            F.min("flight_day").alias("first_day"),
            F.max("flight_day").alias("last_day"),
            F.sum("end").alias("n_arrivals"),
        )
        first_visits = F.collect_list(
            F.when(F.col("country").isNotNull(), F.struct("first_seen", "country"))
        )
        runs = countries.groupBy("passenger_id", "run_no").agg(
            F.count("country").alias("longest_run"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("n_arrivals").alias("n_legs"),
            F.sort_array(first_visits)["country"].alias("visited"),
        )
        return top_per_key(
            runs, ["passenger_id"], [F.desc("longest_run"), "run_no"], 1
        ).drop("run_no", "place")

    return (
        build_travel_history(legs)
        .running_count("run_no", is_home_leg)
        .running_count("step_no")
        .summarize(summarize_longest_run)
    )


def runs_away_from_own_home(legs: DataFrame) -> DataFrame:
    """Return (passenger_id, home_country, longest_run), using each passenger's first known origin as home."""
    history = build_travel_history(legs).first_known(
        "home_country", F.col("from_country")
    )
    runs = summarize_runs(
        history,
        ROUTE_COLUMNS,
        starts_or_ends_in(F.col("home_country")),
        keep=["home_country"],
    )
    return filter_not_null(runs, ["home_country"]).select(
        "passenger_id", "home_country", "longest_run"
    )


def sessionize_trips(legs: DataFrame, home: str) -> DataFrame:
    """Return one row per trip. A trip starts on leaving ``home`` and ends on returning or when the next starts."""
    leaves_home = F.col("from_country") == home
    returns_home = F.col("to_country") == home

    def summarize_trips(flagged_legs: DataFrame) -> DataFrame:
        endpoints = _unpivot_endpoints(
            flagged_legs.filter(leaves_home | F.col("was_away"))
        )
        return endpoints.groupBy("passenger_id", "trip_no").agg(
            F.min("flight_day").alias("left_on"),
            F.max(F.when(returns_home, F.col("flight_day"))).alias("returned_on"),
            F.sum("end").alias("n_legs"),
            F.count_distinct(F.when(F.col("country") != home, F.col("country"))).alias(
                "n_countries"
            ),
        )

    is_away_after = F.when(returns_home, False).when(leaves_home, True)
    history = (
        build_travel_history(legs)
        .running_count("trip_no", leaves_home)
        .last_before("was_away", is_away_after)
    )
    return history.summarize(summarize_trips)


def summarize_stay_lengths(legs: DataFrame) -> DataFrame:
    """Compute stay counts and exact length statistics per country. A stay runs from arrival to onward departure."""
    connected = with_lagged_legs(legs, "previous").rows.filter(_connects_to_previous())
    stays = connected.withColumns(
        {"country": F.col("from_country"), "days": _days_since_previous()}
    )
    # One pass yields both the stay length histogram and, in the row with null days, the distinct passenger count.
    histogram = (
        stays.groupingSets(
            [["country", "days"], ["country", "passenger_id"]],
            "country",
            "days",
            "passenger_id",
        )
        .count()
        .groupBy("country", "days")
        .agg(
            F.sum(F.when(F.col("days").isNotNull(), F.col("count"))).alias("n_stays"),
            F.count("passenger_id").alias("n_passengers"),
        )
    )
    country_window = Window.partitionBy("country")
    cumulative = histogram.withColumns(
        {
            "n_within": F.sum("n_stays").over(country_window.orderBy("days")),
            "n_all": F.sum("n_stays").over(country_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("n_within") >= percent * F.col("n_all"), F.col("days"))
        )

    return cumulative.groupBy("country").agg(
        F.sum("n_stays").alias("n_stays"),
        F.sum("n_passengers").alias("n_passengers"),
        (F.sum(F.col("days") * F.col("n_stays")) / F.sum("n_stays")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def find_frequent_three_leg_paths(legs: DataFrame, more_than: int) -> DataFrame:
    """Find paths of three connected legs taken by over ``more_than`` distinct passengers."""
    stop_cols = [
        "earlier.from_country",
        "previous.from_country",
        "from_country",
        "to_country",
    ]
    path_cols = [f"country{position}" for position in range(1, len(stop_cols) + 1)]

    def count_paths(lagged_legs: DataFrame) -> DataFrame:
        previous_connects = F.col("earlier.to_country") == F.col(
            "previous.from_country"
        )
        connected = filter_not_null(lagged_legs, stop_cols).filter(
            previous_connects & _connects_to_previous()
        )
        return connected.groupBy(
            "passenger_id",
            *[F.col(stop).alias(name) for stop, name in zip(stop_cols, path_cols)],
        ).count()

    per_passenger = with_lagged_legs(legs, "previous", "earlier").summarize(count_paths)
    paths = per_passenger.groupBy(*path_cols).agg(
        F.count("*").alias("n_passengers"), F.sum("count").alias("n_times")
    )
    return paths.filter(F.col("n_passengers") > more_than)


def count_transfers(legs: DataFrame, max_days: int) -> DataFrame:
    """Count passengers who transferred within ``max_days`` days, per flight pair and country."""
    transfer_keys = {
        "arriving_flight_id": "previous.flight_id",
        "departing_flight_id": "flight_id",
        "country": "from_country",
    }

    def find_shortest_layovers(lagged_legs: DataFrame) -> DataFrame:
        is_different_flight = F.col("previous.flight_id") != F.col("flight_id")
        transfers = lagged_legs.filter(
            _connects_to_previous()
            & is_different_flight
            & (_days_since_previous() <= max_days)
        )
        by_transfer = transfers.groupBy(
            "passenger_id",
            *[F.col(source).alias(name) for name, source in transfer_keys.items()],
        )
        return by_transfer.agg(F.min(_days_since_previous()).alias("days"))

    return (
        with_lagged_legs(legs, "previous")
        .summarize(find_shortest_layovers)
        .groupBy(*transfer_keys)
        .agg(
            F.count("*").alias("n_passengers"),
            F.count_if(F.col("days") == 0).alias("n_same_day"),
        )
    )


def compute_travel_totals(dated_legs: DataFrame, *key_cols: str) -> DataFrame:
    """Compute first_day, last_day and the distinct counts n_flights and n_countries, grouped by ``key_cols``."""
    # Unpivot each leg into a flight row and two country rows, so one groupBy deduplicates both.
    unpivoted = dated_legs.selectExpr(
        *key_cols,
        "flight_day",
        "stack(3, flight_id, NULL, NULL, from_country, NULL, to_country) AS (flight_id, country)",
    )
    date_ranges = unpivoted.groupBy(*key_cols, "flight_id", "country").agg(
        F.min("flight_day").alias("first_day"), F.max("flight_day").alias("last_day")
    )
    return date_ranges.groupBy(*key_cols).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count("flight_id").alias("n_flights"),
        F.count("country").alias("n_countries"),
    )


def journeys(legs: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each passenger's legs at gaps over ``max_gap_days`` and apply ``compute_travel_totals`` per journey."""
    history = build_travel_history(legs).last_before(
        "previous_day", F.col("flight_day")
    )
    sessionized = history.running_count(
        "journey_no", F.datediff("flight_day", "previous_day") > max_gap_days
    )
    return sessionized.summarize(
        lambda df: compute_travel_totals(df, "passenger_id", "journey_no")
    ).drop("journey_no")


def travel_summary(
    legs: DataFrame, passengers: DataFrame, home: str, more_than: int
) -> DataFrame:
    """Summarize flights, dates, countries, longest run and companion count for each passenger id in either table."""
    profile_ids = passengers.select("passenger_id", F.lit(True).alias("has_profile"))
    all_ids = filter_not_null(
        profile_ids.union(legs.select("passenger_id", F.lit(False))), ["passenger_id"]
    )
    summary = all_ids.groupBy("passenger_id").agg(
        F.max("has_profile").alias("has_profile")
    )
    dated_legs = materialize(
        filter_dated_legs(legs).select("passenger_id", *TRAVEL_ORDER)
    )
    history = build_travel_history(dated_legs)
    for stats in [
        history.summarize(lambda df: compute_travel_totals(df, "passenger_id")),
        summarize_runs(history, ROUTE_COLUMNS, starts_or_ends_in(home)),
        count_companions(dated_legs, more_than),
    ]:
        summary = summary.join(stats, "passenger_id", "left")
    columns = [
        "has_profile",
        "n_flights",
        "first_day",
        "last_day",
        "n_countries",
        "longest_run",
        "n_companions",
    ]
    return summary.select("passenger_id", *columns).fillna(0)


def _unpivot_endpoints(legs: DataFrame) -> DataFrame:
    """Unpivot each leg into two ``country`` rows: its origin (``end`` 0) and its destination (``end`` 1)."""
    return legs.select(
        "*", F.posexplode(F.array(*ROUTE_COLUMNS)).alias("end", "country")
    )


def _connects_to_previous() -> Column:
    """Return whether a leg starts where the previous one ended, or null if either country is unknown."""
    return F.col("previous.to_country") == F.col("from_country")


def _days_since_previous() -> Column:
    return F.datediff("flight_day", "previous.flight_day")


def passenger_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each passenger's legs in travel order and flag breaks in the itinerary."""
    return build_itineraries(read_legs(spark, data_dir))


def longest_run_details(
    spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY
) -> DataFrame:
    """Report the dates, leg count and countries of each passenger's longest run away from home."""
    return get_longest_run_details(read_legs(spark, data_dir), home)


def longest_run_own_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each passenger's longest run of countries against their own home country instead of a fixed one."""
    return runs_away_from_own_home(read_legs(spark, data_dir))


def round_trips_from_home(
    spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY
) -> DataFrame:
    """Split itineraries into trips from the home country and report each trip's return date, if any."""
    return sessionize_trips(read_legs(spark, data_dir), home)


def country_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long passengers stay in each country between arrival and onward departure."""
    return summarize_stay_lengths(read_legs(spark, data_dir))


def common_country_paths(
    spark: SparkSession, data_dir: str, more_than: int = 3
) -> DataFrame:
    """Find the three-leg paths through countries that many passengers follow."""
    return find_frequent_three_leg_paths(read_legs(spark, data_dir), more_than)


def flight_transfers(
    spark: SparkSession, data_dir: str, max_days: int = 1
) -> DataFrame:
    """Count passengers who transfer between flights, by default on the same or the next day."""
    return count_transfers(read_legs(spark, data_dir), max_days)


def passenger_travel_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = HOME_COUNTRY,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
) -> DataFrame:
    """Write and return a summary table of each passenger's flights, countries, longest run and companions."""
    summary = travel_summary(
        read_legs(spark, data_dir),
        read_table(spark, data_dir, "passengers"),
        home,
        more_than,
    )
    return store_table(
        summary, f"{output_dir or new_scratch_path(spark, 'summary')}/travel_summary"
    )
