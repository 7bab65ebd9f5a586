"""Analyze passengers who share at least one flight: top co-travellers and contact statistics for top flyers."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.joins import broadcast_if_small
from legwork.operators.partners import compute_partner_stats, find_top_partners
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    ID_COLUMNS,
    filter_not_null,
    read_legs,
    seats,
)
from legwork.plans.reports import (
    DEFAULT_REPORT_SETTINGS,
    count_flights_per_passenger,
    rank_top_flyers,
)
from legwork.scratch import checkpoint, materialize


def find_top_co_travellers(legs: DataFrame, top: int) -> DataFrame:
    """Return each passenger's ``top`` co-travellers by shared flights, breaking ties by the smaller id."""
    return find_top_partners(materialize(seats(legs)), top).toDF(
        "passenger_id", "place", "companion_id", "n_together"
    )


def compute_top_flyer_contact_stats(
    legs: DataFrame, top: int, more_than: int
) -> DataFrame:
    """Count flights, distinct contacts, companions and flights with a companion for the ``top`` flyers."""
    top_flyers = checkpoint(
        rank_top_flyers(
            count_flights_per_passenger(filter_not_null(legs, ID_COLUMNS)), top
        ).withColumnRenamed("n_flights", "n_legs")
    )
    top_flyer_ids = broadcast_if_small(
        top_flyers.select("passenger_id").toDF("member"), top
    )
    stats = compute_partner_stats(materialize(seats(legs)), top_flyer_ids, more_than)
    stats = stats.toDF(
        "passenger_id", "n_flights", "n_people_met", "n_companions", "n_accompanied"
    )
    return top_flyers.select("passenger_id", "place", "n_legs").join(
        stats, "passenger_id"
    )


def closest_companions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Find each passenger's most frequent co-travellers."""
    return find_top_co_travellers(read_legs(spark, data_dir), top)


def frequent_flyer_circles(
    spark: SparkSession,
    data_dir: str,
    top: int = DEFAULT_REPORT_SETTINGS.top,
    more_than: int = COMPANION_FLIGHT_THRESHOLD,
) -> DataFrame:
    """Count distinct contacts, companions and flights with a companion for the most frequent flyers."""
    return compute_top_flyer_contact_stats(read_legs(spark, data_dir), top, more_than)
