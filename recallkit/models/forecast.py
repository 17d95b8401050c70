"""Forecast monthly recalls per grade using a linear trend with multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from recallkit.models.splits import TEST_FROM
from recallkit.reports.recalls import fill_missing_months, monthly_counts
from recallkit.storage.scratch import materialize

# Years are weighted by recall count, decayed by this factor per year of age, so early outlier dates have little effect.
_YEARLY_DECAY = 0.9


def forecast_year(product: DataFrame, year: int = TEST_FROM.year) -> DataFrame:
    """Forecast each grade and month of `year` from all earlier months, alongside actual and prior-year counts.

    Seasonality is pooled across grades, because the rarer grades have too few recalls to estimate it separately.
    """
    month = col("month_start")
    trend = col("trend")
    weight = col("weight")
    is_past = F.year(month) < year
    past_count = when(is_past, col("product_rows"))
    # These windows run over only one row per grade and calendar month.
    grade_window, month_window, year_window = (
        Window.partitionBy(key) for key in ("risk_grade", F.month(month), F.year(month))
    )

    def seasonal_factor(level: Column) -> Column:
        observed, expected = (
            F.sum(weight * value).over(month_window) for value in (past_count, level)
        )
        return coalesce(try_divide(observed, expected), lit(1.0))

    return (
        _build_monthly_series(materialize(monthly_counts(product)), year)
        .withColumn("year_mean", avg(past_count).over(year_window))
        .withColumn(
            "weight", col("year_mean") * F.pow(lit(_YEARLY_DECAY), year - F.year(month))
        )
        # Deseasonalize with an initial estimate first, so that a partial year is not biased by its peak months.
        .withColumn("rough", seasonal_factor(col("year_mean")))
        .withColumn(
            "trend",
            _fit_trend(
                try_divide(past_count, "rough"),
                weight * col("rough"),
                month,
                year,
                grade_window,
            ),
        )
        .select(
            "risk_grade",
            month,
            col("product_rows").alias("actual_rows"),
            lag("product_rows", 12)
            .over(grade_window.orderBy(month))
            .alias("year_ago_rows"),
            (trend * seasonal_factor(trend)).alias("forecast_rows"),
        )
        .filter(~is_past)
    )


def _build_monthly_series(counts: DataFrame, year: int) -> DataFrame:
    """Gap-fill monthly counts from the earliest month to the end of `year`, including at least one prior year."""
    first_month = least(F.min("month_start"), lit(date(year - 1, 1, 1)))
    return fill_missing_months(
        counts,
        counts.agg(first_month.alias("first"), lit(date(year, 12, 1)).alias("last")),
    )


def _fit_trend(
    level: Column, weight: Column, month: Column, year: int, window: WindowSpec
) -> Column:
    """Fit a weighted linear trend by year. Regressing on months would mistake a late-year seasonal peak for growth."""

    def weighted_mean(value: Column) -> Column:
        return zeroifnull(
            try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))
        )

    time = F.year(month) - year
    variance = weighted_mean(time * time) - weighted_mean(time) * weighted_mean(time)
    slope = when(
        variance > 1e-9,
        (weighted_mean(time * level) - weighted_mean(time) * weighted_mean(level))
        / variance,
    ).otherwise(0)
    return greatest(
        weighted_mean(level)
        + slope * (time + (F.month(month) - 6.5) / 12 - weighted_mean(time)),
        lit(0.0),
    )
