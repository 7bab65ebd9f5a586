"""Analyses of passenger pairs and larger groups that fly together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import PAIR_COLUMNS, find_shared_groups
from legwork.operators.histories import History
from legwork.operators.itemsets import find_frequent_triples, find_maximal_itemsets
from legwork.operators.joins import skew_join
from legwork.operators.ranking import top_per_key
from legwork.operators.runs import summarize_runs
from legwork.operators.similarity import find_identical_sets
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    FIRST_DAY,
    HOME_COUNTRY,
    ID_COLUMNS,
    LAST_DAY,
    PASSENGER_PAIR_COLUMNS,
    ROUTE_COLUMNS,
    TRAVEL_ORDER,
    rename_pair_columns,
    find_companions,
    filter_dated_legs,
    get_flight_days,
    filter_not_null,
    deduplicate_profiles,
    read_legs,
    seats,
    find_shared_flights,
    starts_or_ends_in,
    join_passenger_attributes,
)
from legwork.plans.reports import DEFAULT_REPORT_SETTINGS
from legwork.scratch import materialize
from legwork.sources.tables import read_table


def with_passenger_names(pairs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add both passengers' names to ``pairs``, and flag non-empty last names that match exactly."""
    named_pairs = join_passenger_attributes(
        pairs, deduplicate_profiles(passengers), how="left"
    )
    same_last_name = F.coalesce(
        (F.col("last_name1") == F.col("last_name2")) & (F.col("last_name1") != ""),
        F.lit(False),
    )
    name_columns = ["first_name1", "last_name1", "first_name2", "last_name2"]
    return named_pairs.select(
        *pairs.columns, *name_columns, same_last_name.alias("same_last_name")
    )


def compute_pair_affinities(legs: DataFrame, more_than: int) -> DataFrame:
    """Compute the ``jaccard`` similarity of each companion pair's flight sets and their co-occurrence ``lift``."""
    flight_counts = (
        seats(legs).groupBy("passenger_id").agg(F.count("*").alias("n_flights"))
    )
    total_flights = (
        filter_not_null(legs, ID_COLUMNS).agg(F.count_distinct("flight_id")).scalar()
    )
    n_together, n_flights1, n_flights2 = (
        F.col(name).cast("double")
        for name in ["n_together", "n_flights1", "n_flights2"]
    )
    return join_passenger_attributes(
        find_companions(legs, more_than), flight_counts
    ).select(
        *PASSENGER_PAIR_COLUMNS,
        "n_together",
        "n_flights1",
        "n_flights2",
        (n_together / (n_flights1 + n_flights2 - n_together)).alias("jaccard"),
        (n_together * total_flights / (n_flights1 * n_flights2)).alias("lift"),
    )


def find_busiest_windows(
    legs: DataFrame, more_than: int, window_days: int
) -> DataFrame:
    """Find each pair's busiest ``window_days``-day window with over ``more_than`` shared flights (earliest on ties)."""
    dated_legs = materialize(filter_dated_legs(legs).select(*ID_COLUMNS, "flight_day"))
    shared_flights = skew_join(
        find_shared_flights(dated_legs, more_than),
        get_flight_days(dated_legs),
        "flight_id",
    )
    # Pre-aggregate to one row per pair and day, so the number of days bounds each window partition's size.
    daily_counts = shared_flights.groupBy(*PASSENGER_PAIR_COLUMNS, "flight_day").count()
    forward_window = (
        Window.partitionBy(*PASSENGER_PAIR_COLUMNS)
        .orderBy(F.unix_date("flight_day"))
        .rangeBetween(0, window_days - 1)
    )
    window_counts = daily_counts.select(
        *PASSENGER_PAIR_COLUMNS,
        F.sum("count").over(forward_window).alias("n_together"),
        F.col("flight_day").alias("window_start"),
        F.max("flight_day").over(forward_window).alias("last_together"),
    ).filter(F.col("n_together") > more_than)
    return top_per_key(
        window_counts, PASSENGER_PAIR_COLUMNS, [F.desc("n_together"), "window_start"], 1
    ).drop("place")


def find_longest_streaks(legs: DataFrame, more_than: int) -> DataFrame:
    """Find each pair's longest streak of over ``more_than`` flights that are consecutive for both (earliest on ties).

    The self-join key is a sequence of ``more_than + 1`` flights, so the join only produces pairs that
    belong in the result. Sequences at consecutive steps are then merged into one streak.
    """
    if more_than < 1:
        raise ValueError(
            "a streak needs at least two flights, so more_than must be 1 or more"
        )
    dated_legs = filter_dated_legs(legs)
    passenger_flights = materialize(
        skew_join(
            dated_legs.select(*ID_COLUMNS), get_flight_days(dated_legs), "flight_id"
        )
    )
    lag_columns = [f"flight_{offset}_before" for offset in range(1, more_than + 1)]
    history = History(passenger_flights, ["passenger_id"], ["flight_day", "flight_id"])
    sequences = (
        history.running_count("step")
        .lags(lag_columns, F.col("flight_id"))
        .rows.filter(F.col("step") > more_than)
    )
    join_keys = ["flight_id", *lag_columns]
    sequences = materialize(sequences.select(*join_keys, "passenger_id", "step"))
    shared_sequences = (
        sequences.withColumnRenamed("passenger_id", "passenger1_id")
        .join(
            sequences.select(*join_keys, F.col("passenger_id").alias("passenger2_id")),
            join_keys,
        )
        .filter(F.col("passenger1_id") < F.col("passenger2_id"))
        .select(
            *PASSENGER_PAIR_COLUMNS,
            "step",
            F.col(lag_columns[-1]).alias("opening_flight_id"),
            "flight_id",
        )
    )

    def select_longest_streak(numbered_sequences: DataFrame) -> DataFrame:
        streaks = numbered_sequences.groupBy(
            *PASSENGER_PAIR_COLUMNS,
            (F.col("step") - F.col("stretch_no")).alias("streak_no"),
        ).agg(
            (F.count("*") + more_than).alias("streak_length"),
            F.min_by("opening_flight_id", "step").alias("first_flight_id"),
            F.max_by("flight_id", "step").alias("last_flight_id"),
        )
        longest_streaks = top_per_key(
            streaks, PASSENGER_PAIR_COLUMNS, [F.desc("streak_length"), "streak_no"], 1
        )
        return longest_streaks.drop("streak_no", "place")

    return (
        History(materialize(shared_sequences), PASSENGER_PAIR_COLUMNS, ["step"])
        .running_count("stretch_no")
        .summarize(select_longest_streak)
    )


def find_longest_joint_runs(legs: DataFrame, more_than: int, home: str) -> DataFrame:
    """Find the longest run of countries on shared legs, for pairs with identical legs on over ``more_than`` flights.

    Passengers are paired by (day, flight, route), so a flight id that is reused across many days and routes
    costs no more than the same number of distinct flights.
    """
    dated_legs = filter_dated_legs(legs).select(
        "passenger_id", F.struct(*TRAVEL_ORDER).alias("leg")
    )
    leg_ids = materialize(
        dated_legs.select("leg")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    passenger_legs = materialize(skew_join(dated_legs, leg_ids, "leg").drop("leg"))
    shared_legs = skew_join(
        find_shared_groups(passenger_legs, "passenger_id", "group", more_than),
        leg_ids,
        "group",
    )
    pair_history = History(
        materialize(shared_legs.select(*PAIR_COLUMNS, "leg.*")),
        PAIR_COLUMNS,
        TRAVEL_ORDER,
    )
    # Both aggregations reuse the same shuffle of the shared legs.
    counts = pair_history.summarize(
        lambda df: df.groupBy(*PAIR_COLUMNS).agg(
            F.count_distinct("flight_id").alias("n_together")
        )
    )
    runs = summarize_runs(pair_history, ROUTE_COLUMNS, starts_or_ends_in(home)).join(
        counts.filter(F.col("n_together") > more_than), PAIR_COLUMNS
    )
    return rename_pair_columns(runs.select(*PAIR_COLUMNS, "n_together", "longest_run"))


def compute_companion_churn(
    legs: DataFrame, more_than: int, since: date, second_period_from: date, until: date
) -> DataFrame:
    """Label the companions of two adjacent periods as 'new', 'kept' or 'lost', with shared flight counts for each.

    Passengers are paired by (flight, period), so each shared flight carries its period without a join back to the legs.
    """
    is_second_period = F.col("flight_day") >= second_period_from
    period_legs = materialize(
        filter_dated_legs(legs, since=since, until=until).select(
            *ID_COLUMNS, is_second_period.cast("int").alias("period")
        )
    )
    shifted_id = F.shiftleft("flight_id", 1)
    # Integer keys are paired directly, so pack the period into the low bit. Ids with no spare bit need a surrogate key first.
    if (
        dict(period_legs.dtypes)["flight_id"] == "bigint"
        and period_legs.filter(
            F.shiftright(shifted_id, 1) != period_legs.flight_id
        ).isEmpty()
    ):
        group_key = shifted_id + F.col("period")
        period = F.col("group").bitwiseAND(1)
    else:
        group_key = F.struct("flight_id", "period")
        period = F.col("group.period")
    shared_flights = find_shared_groups(
        period_legs.withColumn("group", group_key), "passenger_id", "group", more_than
    )
    counts = shared_flights.groupBy(*PAIR_COLUMNS).agg(
        F.count_if(period == 0), F.count_if(period == 1)
    )
    counts = counts.toDF(*PASSENGER_PAIR_COLUMNS, "n_first", "n_second")
    was_companion = F.col("n_first") > more_than
    is_companion = F.col("n_second") > more_than
    status = (
        F.when(was_companion & is_companion, "kept")
        .when(is_companion, "new")
        .otherwise("lost")
    )
    return counts.filter(was_companion | is_companion).withColumn("status", status)


def named_companion_pairs(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """List companion pairs with both passengers' names, and flag those who share a last name."""
    return with_passenger_names(
        find_companions(read_legs(spark, data_dir), more_than),
        read_table(spark, data_dir, "passengers"),
    )


def pair_affinity(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Score companion pairs to distinguish real travel partners from frequent flyers who share flights by chance."""
    return compute_pair_affinities(read_legs(spark, data_dir), more_than)


def pairs_in_any_window(
    spark: SparkSession,
    data_dir: str,
    more_than: int = DEFAULT_REPORT_SETTINGS.range_more_than,
    window_days: int = 32,
) -> DataFrame:
    """Find the pairs who flew together often within a sliding window of days, rather than a fixed date range."""
    return find_busiest_windows(read_legs(spark, data_dir), more_than, window_days)


def pair_flight_streaks(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Find the pairs who shared over ``more_than`` consecutive flights, with neither flying separately in between."""
    return find_longest_streaks(read_legs(spark, data_dir), more_than)


def pair_longest_run(
    spark: SparkSession,
    data_dir: str,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Find the most countries that each companion pair visited together without a shared flight to or from ``home``."""
    return find_longest_joint_runs(read_legs(spark, data_dir), more_than, home)


def companion_turnover(
    spark: SparkSession,
    data_dir: str,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
    since: date = FIRST_DAY,
    second_period_from: date = date(2017, 7, 1),
    until: date = LAST_DAY,
) -> DataFrame:
    """Compare companion pairs across two periods and label each as new, kept or lost."""
    return compute_companion_churn(
        read_legs(spark, data_dir), more_than, since, second_period_from, until
    )


def trios_flown_together(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Find the groups of three passengers who share over ``more_than`` flights."""
    triples = find_frequent_triples(
        read_legs(spark, data_dir), "passenger_id", "flight_id", more_than
    )
    id_columns = [
        F.col("members")[index].alias(f"passenger{index + 1}_id") for index in range(3)
    ]
    return triples.select(*id_columns, "n_together")


def maximal_travel_parties(
    spark: SparkSession, data_dir: str, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Find the maximal travel parties, of any size, whose members all share over ``more_than`` flights."""
    parties = find_maximal_itemsets(
        read_legs(spark, data_dir), "passenger_id", "flight_id", more_than
    )
    member_ids = F.array_join(F.col("members").cast("array<string>"), ",")
    return parties.select(
        member_ids.alias("member_ids"),
        F.size("members").alias("n_members"),
        "n_together",
    )


def identical_flight_sets(
    spark: SparkSession, data_dir: str, min_flights: int = 2
) -> DataFrame:
    """Group passengers who took exactly the same set of flights."""
    groups = find_identical_sets(
        read_legs(spark, data_dir), "passenger_id", "flight_id", min_flights
    )
    return groups.toDF("passenger_id", "group_id", "group_size", "n_flights")
