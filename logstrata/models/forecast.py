"""Forecast hourly traffic from its daily and weekly seasonality."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import HOUR, day_of, time_bucket, time_bucket_start
from logstrata.reports.traffic import HOURS_PER_WEEK, hourly_series_filled
from logstrata.sources.scratch import materialize

log = logging.getLogger(__name__)


def backtest_latest_week(requests: DataFrame) -> DataFrame:
    """Forecast the 168 hours up to the end of the latest date from the earlier dates, and log the errors.

    Returns each hour's ``actual`` request count, ``forecast`` and ``baseline`` (the mean of all training hours).
    """
    series = materialize(
        hourly_series_filled(requests).select("hour_start", "requests")
    )
    test_hours = _week_hours(series, ahead=0)
    history = series.join(test_hours, "hour_start", "left_anti")
    baseline = history.agg(F.coalesce(F.avg("requests"), F.lit(0.0))).scalar()
    backtest = materialize(
        forecast_hours(history, test_hours)
        .join(series, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("requests", F.lit(0)).alias("actual"),
            baseline.alias("baseline"),
            "forecast",
        )
    )
    log.info("mean absolute error over the latest week: %s", forecast_errors(backtest))
    return backtest


def forecast_next_week(requests: DataFrame) -> DataFrame:
    """Return the ``forecast`` for the 168 hours after the latest date, using the full history."""
    series = materialize(
        hourly_series_filled(requests).select("hour_start", "requests")
    )
    return forecast_hours(series, _week_hours(series, ahead=1))


def forecast_hours(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Forecast each ``hour_start`` as the typical count for its hour of day, scaled by a day-of-week factor.

    Both use medians, so they are robust to outliers such as sales or outages. An unseen weekday gets a factor of 1.
    """
    time_of_day = F.hour("hour_start").alias("time_of_day")
    weekday = F.weekday(day_of("hour_start")).alias("weekday")
    hourly_medians = history.groupBy(time_of_day).agg(
        F.median("requests").alias("usual")
    )
    daily_totals = history.groupBy(day_of("hour_start"), weekday).agg(
        F.sum("requests").alias("volume")
    )
    weekday_medians = daily_totals.groupBy("weekday").agg(
        F.median("volume").alias("level")
    )
    weekday_factor = F.coalesce(
        F.try_divide("level", daily_totals.agg(F.median("volume")).scalar()), F.lit(1.0)
    )
    keyed_hours = target_hours.select("hour_start", time_of_day, weekday)
    joined = keyed_hours.join(hourly_medians, "time_of_day", "left").join(
        weekday_medians, "weekday", "left"
    )
    return joined.select(
        "hour_start",
        (F.coalesce("usual", F.lit(0.0)) * weekday_factor).alias("forecast"),
    )


def forecast_errors(backtest: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the forecast and of the baseline in a backtest."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    ]
    return backtest.agg(*errors).first().asDict()


def _week_hours(series: DataFrame, ahead: int) -> DataFrame:
    """Generate the hours of the week that ends ``ahead`` weeks after the end of the series."""
    last_hour = F.max(time_bucket(HOUR, "hour_start")) + ahead * HOURS_PER_WEEK
    hours = series.agg(
        F.sequence(last_hour - HOURS_PER_WEEK + 1, last_hour).alias("hours")
    )
    return hours.select(F.explode("hours").alias("hour")).select(
        time_bucket_start(HOUR, "hour").alias("hour_start")
    )
