"""Stored reports that are refreshed incrementally after leg updates, without a full recompute.

Each report table records the version of the legs table that it reflects, so a refresh resumes
correctly if it was interrupted between merging the legs and merging the report.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.folders import build_folder_name
from legwork.functions.dates import month_start
from legwork.operators.joins import find_skewed_keys, skew_join
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    HOME_COUNTRY,
    ID_COLUMNS,
    PASSENGER_PAIR_COLUMNS,
    find_companions,
    filter_not_null,
    filter_legs_by_passengers,
    read_legs,
    seats,
    find_shared_flights,
    join_passenger_attributes,
)
from legwork.plans.reports import (
    DEFAULT_REPORT_SETTINGS,
    PAIRS_LAYOUT,
    RUNS_LAYOUT,
    count_by_date,
    count_flights_per_passenger,
    runs_away_from_home,
    rank_top_flyers,
)
from legwork.plans.seat_index import SeatIndex
from legwork.plans.updates import get_or_create_legs_table
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.feeds import FeedTable
from legwork.sources.stored import DELETED_COLUMN, KeyedTable
from legwork.sources.tables import read_table


class IncrementalReport(ABC):
    """A stored table of one metric per key, kept in sync with a ``FeedTable`` of legs. The metric is the last column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        self.key = key
        self.table = KeyedTable(spark, path, schema, key)

    @abstractmethod
    def compute(self, legs: DataFrame) -> DataFrame:
        """Compute the full report for ``legs``."""

    @abstractmethod
    def revise(self, legs: FeedTable, old_version: int, new_version: int) -> DataFrame:
        """Return (key, n_before, n_after) for at least the keys whose metric differs between two versions of the legs."""

    @abstractmethod
    def is_listed(self, metric: Column) -> Column:
        """Return whether a key with this metric value belongs in the report."""

    def start(self, legs: FeedTable) -> None:
        """Initialize the stored report from the current version of the legs."""
        self.table.replace(self.compute(legs.read()), legs.version())

    def refresh(self, legs: FeedTable, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` to the legs and to the report, and return the changes as (key, n_before, n_after).

        The first refresh initializes the report from the current legs before applying the updates.
        """
        if self.table.version() < 0:
            self.start(legs)
        legs.apply(updates)
        before = F.col("n_before")
        after = F.col("n_after")
        affects_report = ~before.eqNullSafe(after) & (
            self.is_listed(before) | self.is_listed(after)
        )
        changes = materialize(
            self.revise(legs, self.table.version(), legs.version()).filter(
                affects_report
            )
        )
        upserts = changes.withColumns(
            {self.table.schema.names[-1]: after, DELETED_COLUMN: ~self.is_listed(after)}
        )
        self.table.merge(upserts, legs.version())
        return changes

    def with_unchanged(self, changes: DataFrame) -> DataFrame:
        """Union the ``changes`` from the last refresh with the unchanged rows, in the same schema."""
        unchanged = self.table.read().join(changes, self.key, "left_anti")
        return changes.union(unchanged.select("*", self.table.schema.names[-1]))

    def _with_stored_figure(self, keys: DataFrame, version: int) -> DataFrame:
        return keys.join(
            self.table.lookup(keys, version).toDF(*self.key, "n_before"),
            self.key,
            "left",
        )


class IncrementalCountReport(IncrementalReport, ABC):
    """A report of leg counts, which can be refreshed by counting only the added and removed legs."""

    def revise(self, legs: FeedTable, old_version: int, new_version: int) -> DataFrame:
        removed, added = (
            self.compute(df).toDF(*self.key, "change")
            for df in legs.difference(old_version, new_version)
        )
        deltas = added.union(removed.withColumn("change", -F.col("change")))
        net_deltas = materialize(
            deltas.groupBy(*self.key).agg(F.sum("change").alias("change"))
        )
        joined = self._with_stored_figure(net_deltas, old_version).fillna(0)
        return joined.select(
            *self.key,
            "n_before",
            (F.col("n_before") + F.col("change")).alias("n_after"),
        )

    def is_listed(self, metric: Column) -> Column:
        return metric > 0


class IncrementalMonthlyReport(IncrementalCountReport):
    """The number of legs in each month of each year."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            f"{folder}/current_months",
            "month_start date, n_flights bigint",
            ["month_start"],
        )

    def compute(self, legs: DataFrame) -> DataFrame:
        return count_by_date(legs, month_start, "month_start")


class IncrementalFlyerReport(IncrementalCountReport):
    """The number of legs per passenger. All are stored, since cancellations can move any passenger into the top N."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            f"{folder}/current_flyers",
            "passenger_id bigint, n_flights bigint",
            ["passenger_id"],
        )

    def compute(self, legs: DataFrame) -> DataFrame:
        return count_flights_per_passenger(filter_not_null(legs, ID_COLUMNS))


class IncrementalRunReport(IncrementalReport):
    """Each passenger's longest run away from ``home``, recomputed only for passengers with a changed leg."""

    def __init__(self, spark: SparkSession, folder: str, home: str = HOME_COUNTRY):
        super().__init__(
            spark,
            f"{folder}/{build_folder_name('current_runs', home=home)}",
            RUNS_LAYOUT.schema,
            ["passenger_id"],
        )
        self.home = home

    def compute(self, legs: DataFrame) -> DataFrame:
        return runs_away_from_home(legs, self.home).select(
            "passenger_id", "longest_run"
        )

    def revise(self, legs: FeedTable, old_version: int, new_version: int) -> DataFrame:
        affected_passengers = materialize(
            legs.changed_keys(old_version, new_version)
            .select("passenger_id")
            .distinct()
        )
        runs = self.compute(
            filter_legs_by_passengers(legs.read(new_version), affected_passengers)
        ).toDF("passenger_id", "n_after")
        return self._with_stored_figure(affected_passengers, old_version).join(
            runs, self.key, "left"
        )

    def is_listed(self, metric: Column) -> Column:
        return metric.isNotNull()


class IncrementalPairReport(IncrementalReport):
    """The passenger pairs whose shared flight count exceeds ``more_than``.

    Only pairs with a changed seat are recounted; see ``SeatIndex``. Very large change sets fall back to
    pairing the union of both versions' legs, which also gives exact before and after counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        more_than: int = COMPANION_FLIGHT_THRESHOLD,
    ):
        path = f"{folder}/{build_folder_name('current_pairs', more_than=more_than)}"
        super().__init__(spark, path, PAIRS_LAYOUT.schema, PASSENGER_PAIR_COLUMNS)
        self.more_than = more_than
        self.seats = SeatIndex(spark, f"{path}_seats")

    def start(self, legs: FeedTable) -> None:
        version = legs.version()
        initial_seats = self.seats.first_moves(legs.read(), version)
        self.seats.catch_up(
            lambda index_version: (
                initial_seats
                if index_version < 0
                else _compute_seat_changes(legs, index_version, version)
            ),
            version,
        )
        super().start(legs)

    def compute(self, legs: DataFrame) -> DataFrame:
        return find_companions(legs, self.more_than)

    def revise(self, legs: FeedTable, old_version: int, new_version: int) -> DataFrame:
        seat_changes = _compute_seat_changes(legs, old_version, new_version)
        pair_changes = self.seats.changed_pairs(
            seat_changes, old_version, self.more_than
        )
        self.seats.catch_up(
            lambda index_version: (
                seat_changes
                if index_version == old_version
                else _compute_seat_changes(legs, index_version, new_version)
            ),
            new_version,
        )
        return (
            self._pair_again(legs.read(old_version), seat_changes)
            if pair_changes is None
            else pair_changes
        )

    def _pair_again(self, old_legs: DataFrame, seat_changes: DataFrame) -> DataFrame:
        all_seats = old_legs.select(*ID_COLUMNS).union(
            seat_changes.filter(F.col("change") > 0).select(*ID_COLUMNS)
        )
        shared_flights = find_shared_flights(materialize(all_seats), self.more_than)
        shared_flights = materialize(
            shared_flights.select(*PASSENGER_PAIR_COLUMNS, "flight_id")
        )

        def build_correction(change: int) -> Column:
            return F.when(
                (F.col("change1") == change) | (F.col("change2") == change), -1
            ).otherwise(0)

        # Count every flight in both versions, then subtract the few where either passenger's seat changed.
        base_counts = shared_flights.select(
            *PASSENGER_PAIR_COLUMNS,
            F.lit(1).alias("n_before"),
            F.lit(1).alias("n_after"),
        )
        corrections = _join_seat_changes(shared_flights, seat_changes).select(
            *PASSENGER_PAIR_COLUMNS, *map(build_correction, (1, -1))
        )
        aggregations = [F.sum(name).alias(name) for name in ("n_before", "n_after")]
        return (
            base_counts.union(corrections)
            .groupBy(*PASSENGER_PAIR_COLUMNS)
            .agg(*aggregations)
        )

    def is_listed(self, metric: Column) -> Column:
        return metric > self.more_than


def _compute_seat_changes(
    legs: FeedTable, old_version: int, new_version: int
) -> DataFrame:
    """Materialize and return the seats added (``change`` 1) or removed (-1) between two versions."""
    removed, added = legs.difference(old_version, new_version)
    deltas = (
        seats(removed)
        .withColumn("change", F.lit(-1))
        .union(seats(added).withColumn("change", F.lit(1)))
    )
    return materialize(
        deltas.groupBy(*ID_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _join_seat_changes(shared_flights: DataFrame, seat_changes: DataFrame) -> DataFrame:
    """Filter materialized (pair, flight_id) rows to those with a seat change, adding ``change1`` and ``change2``.

    Each flight's changes are collected into a map, so one join covers both passengers. Only skewed flights need two.
    """
    skewed_keys = find_skewed_keys(seat_changes, ["flight_id"])
    unskewed_shared, unskewed_changes = (
        skew_join(df, skewed_keys, "flight_id", "left_anti")
        for df in (shared_flights, seat_changes)
    )
    changes_by_passenger = F.map_from_entries(
        F.collect_list(F.struct("passenger_id", "change"))
    ).alias("changes")
    unskewed = skew_join(
        unskewed_shared,
        unskewed_changes.groupBy("flight_id").agg(changes_by_passenger),
        "flight_id",
    )
    unskewed = unskewed.withColumns(
        {
            f"change{side}": F.try_element_at("changes", f"passenger{side}_id")
            for side in "12"
        }
    )
    skewed_shared, skewed_changes = (
        skew_join(df, skewed_keys, "flight_id", "left_semi")
        for df in (shared_flights, seat_changes)
    )
    combined = join_passenger_attributes(
        skewed_shared, skewed_changes, ["flight_id"], "left"
    ).unionByName(unskewed.drop("changes"))
    return combined.filter(F.isnotnull("change1") | F.isnotnull("change2"))


def _refresh_report(report: IncrementalReport, data_dir: str, folder: str) -> DataFrame:
    spark = report.table.spark
    return report.refresh(
        get_or_create_legs_table(read_legs(spark, data_dir), folder),
        read_table(spark, data_dir, "leg_updates"),
    )


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly counts from leg updates, and return each month's count before and after."""
    folder = output_dir or new_scratch_path(spark, "tables")
    report = IncrementalMonthlyReport(spark, folder)
    return report.with_unchanged(_refresh_report(report, data_dir, folder))


def refresh_frequent_flyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = DEFAULT_REPORT_SETTINGS.top,
) -> DataFrame:
    """Refresh the stored flight counts from leg updates, and return the top flyers before and after."""
    folder = output_dir or new_scratch_path(spark, "tables")
    report = IncrementalFlyerReport(spark, folder)
    counts = report.with_unchanged(_refresh_report(report, data_dir, folder))

    def rank_snapshot(snapshot: str) -> DataFrame:
        active_flyers = counts.withColumn("n_flights", F.col(f"n_{snapshot}")).filter(
            F.col("n_flights") > 0
        )
        return rank_top_flyers(active_flyers, top).select(
            *counts.columns, F.col("place").alias(f"place_{snapshot}")
        )

    return rank_snapshot("before").join(rank_snapshot("after"), counts.columns, "full")


def refresh_longest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Refresh the stored run report from leg updates, and return the passengers whose longest run changed."""
    folder = output_dir or new_scratch_path(spark, "tables")
    changes = _refresh_report(
        IncrementalRunReport(spark, folder, home), data_dir, folder
    )
    return changes.toDF("passenger_id", "run_before", "run_after")


def refresh_flown_together(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
) -> DataFrame:
    """Refresh the stored pair report from leg updates, and return the new, dropped and changed pairs."""
    folder = output_dir or new_scratch_path(spark, "tables")
    changes = _refresh_report(
        IncrementalPairReport(spark, folder, more_than), data_dir, folder
    )
    status = F.when(F.col("n_before") <= more_than, "new").when(
        F.col("n_after") <= more_than, "dropped"
    )
    return changes.withColumn("status", status.otherwise("changed"))
