"""Forecast next month's cost per contract.

The forecast is a weighted blend of simple predictors, optionally adjusted for the number of working days. A grid search
minimises the absolute error over all earlier months, pooled across contracts because a single contract's history is too
short and volatile to fit its own model. A month's *age* is the number of months it precedes the target month by.
"""

import datetime
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import TOTAL
from rateio.plans.scratch import materialize

_LOOKBACK_MONTHS = 5

# Predictors over `past`, the lagged monthly amounts, latest first. Medians are robust to spikes and missing months.
_PREDICTORS = (
    "past[0]",
    "coalesce(nullif(past[0], 0), past[1])",
    "sort_array(slice(past, 1, 3))[1]",
    "sort_array(past)[2]",
)

# The grid holds every combination of non-negative integer predictor weights that sums to this value.
_WEIGHT_STEPS = 4
_BLEND_WEIGHT_GRID = [
    weights
    for weights in product(range(_WEIGHT_STEPS + 1), repeat=len(_PREDICTORS))
    if sum(weights) == _WEIGHT_STEPS
]


def forecast_spend(monthly_totals: DataFrame, target_month: datetime.date) -> DataFrame:
    """Return each contract's `forecast_amount` for the target month, with its `previous_amount` and `actual_amount`."""
    histories = materialize(
        monthly_totals.withColumn(
            "age",
            F.expr(
                f"CAST(months_between(DATE '{target_month}', benefit_month) AS INT)"
            ),
        )
        .groupBy("contract")
        .agg(
            F.expr("map_from_entries(collect_list((age, total_amount))) AS by_age"),
            F.expr("max(age) AS oldest"),
        )
        .filter("oldest > 0"),
        "histories",
    )
    max_age = histories.agg(F.max("oldest")).first()[0] or 0
    histories = histories.withColumn(
        "working_days", F.expr(f"array{_count_working_days(target_month, max_age)}")
    )

    weights, by_calendar = _fit_blend(histories)
    targets = histories.withColumns(
        {"age": F.lit(0), "weights": F.lit(weights), "by_calendar": F.lit(by_calendar)}
    )
    return _with_predictors(targets).selectExpr(
        "contract",
        "coalesce(by_age[1], 0) AS previous_amount",
        "coalesce(by_age[0], 0) AS actual_amount",
        f"{_blend_sql()} AS forecast_amount",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecasts and of a naive previous-month baseline."""
    return forecasts.selectExpr(
        "count(*) AS n_contracts",
        "CAST(sum(actual_amount) AS DOUBLE) AS actual_amount",
        "sum(abs(forecast_amount - actual_amount)) AS forecast_error",
        "CAST(sum(abs(previous_amount - actual_amount)) AS DOUBLE) AS previous_month_error",
    )


def _fit_blend(histories: DataFrame) -> tuple[list[int], bool]:
    """Return the settings with the lowest backtest error. Prefer the previous-month predictor on ties or no history."""
    backtest_months = (
        histories.selectExpr("*", "explode(sequence(1, oldest)) AS age")
        .filter("age < oldest")
        .selectExpr("*", "explode(array(false, true)) AS by_calendar")
    )
    best = (
        _with_predictors(backtest_months)
        .selectExpr(
            "by_calendar",
            "predictors",
            "CAST(coalesce(by_age[age], 0) AS DOUBLE) AS actual",
            f"explode(array({', '.join(f'array{weights}' for weights in _BLEND_WEIGHT_GRID)})) AS weights",
        )
        .groupBy("weights", "by_calendar")
        .agg(F.expr(f"sum(CAST(abs({_blend_sql()} - actual) AS {TOTAL})) AS error"))
        .orderBy("error", "by_calendar", F.desc("weights"))
        .first()
    )
    return (
        (best.weights, best.by_calendar)
        if best
        else (list(max(_BLEND_WEIGHT_GRID)), False)
    )


def _count_working_days(target_month: datetime.date, max_age: int) -> tuple[int, ...]:
    """Count the weekdays (Monday to Friday) in each month the model uses, indexed by age."""
    months = np.datetime64(target_month, "M") - np.arange(
        max_age + _LOOKBACK_MONTHS + 1
    )
    return tuple(np.busday_count(months, months + 1).tolist())


def _with_predictors(months: DataFrame) -> DataFrame:
    """Add the `predictors` for the month at each row's `age`. A month without records counts as 0."""
    lagged_amounts_sql = ", ".join(
        f"CAST(coalesce(by_age[age + {lag}], 0) AS DOUBLE)"
        f" * IF(by_calendar, working_days[age] / working_days[age + {lag}], 1)"
        for lag in range(1, _LOOKBACK_MONTHS + 1)
    )
    return months.selectExpr(
        "*",
        f"array({lagged_amounts_sql}) AS past",
        f"array({', '.join(_PREDICTORS)}) AS predictors",
    )


def _blend_sql() -> str:
    weighted_sum_sql = " + ".join(
        f"weights[{i}] * predictors[{i}]" for i in range(len(_PREDICTORS))
    )
    return f"greatest(({weighted_sum_sql}) / {_WEIGHT_STEPS}, 0D)"
