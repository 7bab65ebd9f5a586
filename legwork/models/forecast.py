"""Forecast daily departures per country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.functions.dates import explode_date_range
from legwork.plans.legs import filter_dated_legs, read_legs
from legwork.scratch import checkpoint
from legwork.sources.tables import read_table

# Half-life of the exponential decay weights used to estimate a country's level.
HALF_LIFE_DAYS = 240
# Seasonality changes more slowly than the level, so it uses a longer half-life.
SEASON_HALF_LIFE_DAYS = 1460
# Zero-fill up to this many consecutive days without legs. Days beyond that are treated as missing data
# rather than zero traffic, e.g. the centuries between a mistyped year and the other records.
INACTIVITY_DAYS = 28
# Smooth each weekday and month factor with this many days of average traffic to keep it stable on sparse data.
PRIOR_DAYS = 10


def forecast_departures(
    legs: DataFrame, countries: DataFrame, last_known_day: date, n_days: int
) -> DataFrame:
    """Return (country_code, calendar_day, forecast_legs) for the ``n_days`` after ``last_known_day``.

    The forecast is a country's level multiplied by weekday and month factors. A single country's data
    is too noisy to estimate seasonality, so the factors are pooled across all countries. The level is
    a seasonally adjusted, exponentially weighted mean. Old legs are not filtered out, so those with a
    mistyped year are only down-weighted by their age.
    """
    departures = (
        filter_dated_legs(legs, ["flight_id"], until=last_known_day)
        .groupBy("from_country", "flight_day")
        .count()
    )
    departures = departures.toDF("country_code", "calendar_day", "n_legs").join(
        countries, "country_code", "left_semi"
    )
    departures = checkpoint(departures)
    first_forecast_day = last_known_day + timedelta(days=1)
    last_forecast_day = last_known_day + timedelta(days=n_days)
    calendar = checkpoint(
        _build_seasonal_calendar(departures, last_known_day, last_forecast_day)
    )

    exposure = calendar.agg(F.sum(F.col("weight") * F.col("season"))).scalar()
    weighted = departures.join(calendar, "calendar_day").groupBy("country_code")
    weighted = weighted.agg(
        F.sum(F.col("weight") * F.col("n_legs")).alias("weighted_legs")
    )
    forecast = F.coalesce(
        F.try_divide("weighted_legs", exposure) * F.col("season"), F.lit(0.0)
    )
    return (
        countries.join(weighted, "country_code", "left")
        .withColumn(
            "calendar_day", explode_date_range(first_forecast_day, last_forecast_day)
        )
        .join(calendar, "calendar_day", "left")
        .select("country_code", "calendar_day", forecast.alias("forecast_legs"))
    )


def _build_seasonal_calendar(
    departures: DataFrame, last_known_day: date, last_day: date
) -> DataFrame:
    """Return observed and forecast days with their ``season`` factor. Only observed days have a ``weight``."""
    day = F.col("calendar_day")
    totals = departures.groupBy(day).agg(F.sum("n_legs").alias("total"))
    observed = totals.select(
        explode_date_range(
            day, F.least(day + INACTIVITY_DAYS, F.lit(last_known_day))
        ).alias("calendar_day")
    )
    future = departures.sparkSession.range(1).select(
        explode_date_range(last_known_day + timedelta(days=1), last_day)
    )
    age = F.when(day <= last_known_day, F.datediff(F.lit(last_known_day), day))
    days = (
        observed.distinct()
        .union(future)
        .join(totals, "calendar_day", "left")
        .fillna(0, ["total"])
    )
    days = days.withColumn("say", F.pow(0.5, age / SEASON_HALF_LIFE_DAYS))
    weighted_mean = days.agg(
        F.try_divide(F.sum(F.col("say") * F.col("total")), F.sum("say"))
    ).scalar()
    days = days.withColumn("relative", F.try_divide("total", weighted_mean))

    def seasonal_factor(period: Column) -> Column:
        window = Window.partitionBy(period)
        traffic, total_weight = (
            F.sum(value).over(window)
            for value in (F.col("say") * F.col("relative"), "say")
        )
        return F.coalesce(
            (traffic + PRIOR_DAYS) / (total_weight + PRIOR_DAYS), F.lit(1.0)
        )

    seasonality = seasonal_factor(F.weekday(day)) * seasonal_factor(F.month(day))
    return days.select(
        day,
        seasonality.alias("season"),
        F.pow(0.5, age / HALF_LIFE_DAYS).alias("weight"),
    )


def departure_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known_day: date = date(2018, 6, 2),
    n_days: int = 28,
) -> DataFrame:
    """Forecast the daily number of departing legs per country, four weeks ahead by default."""
    countries = read_table(spark, data_dir, "countries")
    return forecast_departures(
        read_legs(spark, data_dir), countries, last_known_day, n_days
    )
