"""Baseline forecasting and backtesting of monthly trends.

Each series has one value per calendar month, so window partitions and arrays do not grow with claim volume.
"""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import double_literal, named_columns, quoted
from tallyward.operators.relational import window

METRICS = ("total_paid", "total_claims", "pmpm")
METHOD = "3-month rolling average + exponential smoothing"

_SMOOTHING_ALPHA = 0.35
_LEVEL_WEIGHT = 0.55
_BASELINE_WEIGHT = 0.45
_BASELINE_MONTHS = 3
_SLOPE_MONTHS = 6


def _unpivot_metrics(monthly: DataFrame) -> DataFrame:
    return monthly.unpivot("service_month", list(METRICS), "metric", "value")


def _build_forecast_origins(monthly: DataFrame) -> DataFrame:
    """Return one row per metric and month, with the non-null values up to and including that month as ``history``."""
    metric_window = window(["metric"], ["service_month"])
    history_columns = named_columns(
        history=f"collect_list(value) {metric_window}",
        is_latest=f"lead(service_month) {metric_window} IS NULL",
    )
    return (
        _unpivot_metrics(monthly)
        .select("metric", "service_month", *history_columns)
        .filter("size(history) > 0")
    )


def _forecast_from_origins(origins: DataFrame, horizon: int) -> DataFrame:
    """Forecast from a weighted average of the smoothed level and rolling mean, extrapolating the recent slope."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}.")
    baseline_months = f"least(size(history), {_BASELINE_MONTHS})"
    slope_months = f"least(size(history), {_SLOPE_MONTHS})"
    components = named_columns(
        level=f"aggregate(history, history[0], (level, x) -> level + {double_literal(_SMOOTHING_ALPHA)} * (x - level))",
        baseline=f"aggregate(slice(history, -{baseline_months}, {baseline_months}), 0D, (subtotal, x) -> subtotal + x) / {baseline_months}",
        slope=f"(element_at(history, -1) - element_at(history, -{slope_months})) / greatest({slope_months} - 1, 1)",
        lookback_months="bigint(size(history))",
    )
    forecast_expr = f"{double_literal(_LEVEL_WEIGHT)} * level + {double_literal(_BASELINE_WEIGHT)} * baseline + step * slope"
    fitted = origins.select("metric", "service_month", *components)
    forecast_steps = fitted.select(
        "*", *named_columns(step=f"explode(sequence(1, {horizon:d}))")
    )
    return forecast_steps.select(
        "*",
        *named_columns(
            forecast_month="add_months(service_month, step)",
            forecast_value=f"greatest(0D, {forecast_expr})",
        ),
    )


def forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast paid amount, claim volume and PMPM for the ``horizon`` months after the latest service month."""
    forecasts = _forecast_from_origins(
        _build_forecast_origins(monthly).filter("is_latest"), horizon
    )
    return forecasts.select(
        "forecast_month",
        "metric",
        "forecast_value",
        *named_columns(method=quoted(METHOD)),
        "lookback_months",
    )


def pivot_forecast(forecasts: DataFrame) -> DataFrame:
    """Pivot forecasts to one row per month and one column per metric."""
    columns = {
        metric: f"max(forecast_value) FILTER (WHERE metric = {quoted(metric)})"
        for metric in METRICS
    }
    return forecasts.groupBy("forecast_month").agg(*named_columns(**columns))


def backtest(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Run a rolling-origin backtest from every past month and return forecast errors per metric and step."""
    actuals = (
        _unpivot_metrics(monthly)
        .selectExpr("metric", "service_month AS forecast_month", "value AS actual")
        .dropna()
    )
    forecasts_with_actuals = _forecast_from_origins(
        _build_forecast_origins(monthly), horizon
    ).join(actuals, ["metric", "forecast_month"])
    error_aggs = named_columns(
        forecast_count="count(*)",
        mean_error="avg(forecast_value - actual)",
        mean_absolute_error="avg(abs(forecast_value - actual))",
        mean_absolute_pct_error="avg(try_divide(abs(forecast_value - actual), actual))",
    )
    return forecasts_with_actuals.groupBy("metric", "step").agg(*error_aggs)
