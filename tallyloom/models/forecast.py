"""Forecast each company's monthly movement per account.

A series has one or two years of noisy monthly data, too little to estimate its own seasonality. Seasonality
is therefore pooled over all companies that use the account, and shrunk toward neighbouring accounts when data
is sparse. Level and growth are estimated per series. All three use medians, which are robust to errors such
as a misplaced decimal point, and are measured on a log scale, where they are additive.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_month_start
from tallyloom.functions.names import is_named_company
from tallyloom.models.evidence import NOISE, shrinkage_estimate_sql, median_bounds_sql
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup
from tallyloom.settings import CONSOLIDATED, PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.scratch import stage

log = logging.getLogger(__name__)

MIN_HISTORY_MONTHS = 12

_SERIES_KEY = ("company_name", "account_number")
# Accounts in the same block of _BLOCK_WIDTH numbers share a seasonal prior worth _BLOCK_WEIGHT months.
_BLOCK_WIDTH = 500
_BLOCK_WEIGHT = 3


@dataclass(frozen=True)
class ForecastErrors:
    """Forecast error metrics over the months that have an actual value."""

    median_relative_error: float | None
    absolute_error: float | None
    baseline_absolute_error: float | None


def forecast_movements(
    ledger: DataFrame,
    first_month: date,
    months: int = 3,
    accounts: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Forecast `months` months starting at `first_month` for each series with at least a year of history.

    Only values before `first_month` are used for fitting. baseline is the latest of them, and actual is the
    value reported for the forecast month, if any.
    """
    start = f"DATE '{first_month.replace(day=1)}'"
    movements = ledger.filter(
        F.expr("metric = 'MTD'") & accounts.holds() & is_named_company(consolidated)
    )
    monthly_values = stage(
        with_columns_no_pushdown(movements, month_start=parse_month_start())
        .groupBy(*_SERIES_KEY, "month_start")
        .agg(F.avg(finite_or_null()).alias("value"))
        .dropna()
    )
    history = monthly_values.filter(f"month_start < {start}").withColumns(
        {
            "age": F.expr(f"int(months_between({start}, month_start))"),
            "size": F.expr("ln(abs(value))"),
        }
    )
    history = _detrend(history)
    seasonality = stage(_estimate_seasonality(history))
    horizon = _estimate_levels(_with_seasonality(history, seasonality)).selectExpr(
        "*", f"explode(sequence(0, {months - 1})) AS step"
    )
    horizon = _with_seasonality(
        horizon.withColumn("month_start", F.expr(f"add_months({start}, step)")),
        seasonality,
    )
    forecasts = stage(
        horizon.join(monthly_values, [*_SERIES_KEY, "month_start"], "left").selectExpr(
            *_SERIES_KEY,
            "month_start",
            "value AS actual",
            "baseline",
            "IF(is_fixed, baseline, coalesce(sign * exp(least(level + growth * step + season, 700)), 0)) AS forecast",
        )
    )
    log.info("forecast from %s: %s", first_month, evaluate_forecasts(forecasts))
    return forecasts


def evaluate_forecasts(forecasts: DataFrame) -> ForecastErrors:
    """Compute the median relative error over non-zero actuals and the total absolute forecast and baseline errors."""
    metrics = forecasts.selectExpr(
        "percentile_approx(try_divide(abs(forecast - actual), abs(actual)), 0.5)",
        "sum(abs(forecast - actual))",
        "sum(abs(baseline - actual))",
    )
    return ForecastErrors(*metrics.first())


def _detrend(history: DataFrame) -> DataFrame:
    """Add each series' monthly `growth` and use it to project every `size` to the first forecast month."""
    series_window = Window.partitionBy(*_SERIES_KEY)
    prior_year_size = F.max("size").over(
        series_window.orderBy("age").rangeBetween(12, 12)
    )
    yoy_growth = F.coalesce(F.median("change").over(series_window), F.lit(0.0))
    n_compared = F.count("change").over(series_window)
    # Shrink growth by its signal-to-noise ratio. Two comparisons are not robust to an outlier, so they give no signal.
    signal = "greatest(n_compared - 2, 0) * yearly * yearly"
    return (
        history.withColumn("change", F.col("size") - prior_year_size)
        .withColumns({"yearly": yoy_growth, "n_compared": n_compared})
        .withColumn(
            "growth", F.expr(f"yearly / 12 * {signal} / ({signal} + {NOISE**2})")
        )
        .withColumn("size", F.expr("size + growth * age"))
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate `season`, the typical deviation from the series median, per account and calendar month."""
    series_median = F.median("size").over(Window.partitionBy(*_SERIES_KEY))
    deviations = history.withColumn("swing", F.col("size") - series_median).filter(
        "swing IS NOT NULL"
    )
    account_stats = deviations.groupBy(
        "account_number", F.month("month_start").alias("month")
    ).agg(
        F.expr(f"{median_bounds_sql('swing')} AS swings"),
        F.expr("count(*) AS n_values"),
    )
    block_window = f"OVER (PARTITION BY account_number DIV {_BLOCK_WIDTH}, month)"
    block_prior = F.expr(
        f"percentile((swings[0] + swings[1]) / 2, 0.5, n_values) {block_window}"
    )
    seasonal_effect = shrinkage_estimate_sql(
        "of_neighbours", "swings", "n_values", _BLOCK_WEIGHT
    )
    stats_with_prior = account_stats.withColumn("of_neighbours", block_prior)
    return stats_with_prior.selectExpr(
        "account_number", "month", f"{seasonal_effect} AS season"
    )


def _with_seasonality(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    monthly = df.withColumn("month", F.month("month_start"))
    return lookup(monthly, seasonality, ["account_number", "month"]).fillna(
        0.0, ["season"]
    )


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Return each series' baseline, sign, monthly growth and seasonally adjusted level in the first forecast month."""
    recency_window = Window.partitionBy(*_SERIES_KEY).orderBy("age")
    recent_filter = f"FILTER (WHERE place <= {MIN_HISTORY_MONTHS})"
    adjacent_values = [
        F.lag("value", offset).over(recency_window) for offset in (-1, 1)
    ]
    return (
        history.withColumns(
            {
                "place": F.row_number().over(recency_window),
                "stands_out": ~F.col("value").isin(*adjacent_values),
            }
        )
        .groupBy(*_SERIES_KEY, "growth")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min_by(value, age) AS baseline"),
            # Rents and fees repeat exactly and are treated as non-seasonal unless they have shown a seasonal peak.
            F.expr(
                "min(value) FILTER (WHERE place <= 3) = max(value) FILTER (WHERE place <= 3) AS repeats"
            ),
            F.expr(
                f"count_if(stands_out AND abs(season) > {NOISE}) {recent_filter} AS n_peaks"
            ),
            F.expr(f"signum(median(value) {recent_filter}) AS sign"),
            F.expr(f"median(size - season) {recent_filter} AS level"),
        )
        .filter(f"n_values >= {MIN_HISTORY_MONTHS}")
        .withColumn("is_fixed", F.expr("repeats AND n_peaks = 0"))
    )
