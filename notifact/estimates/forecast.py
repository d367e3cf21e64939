"""One-week-ahead notification forecasts from a linear autoregressive model pooled across municipalities."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    lit,
    map_from_entries,
    next_day,
    sequence,
    struct,
)

from notifact.model import DateRange
from notifact.session import materialize
from notifact.surveillance.curves import DAYS_PER_WEEK, weekly_notifications
from notifact.warehouse.star import Star


def backtest(
    star: Star, train_range: DateRange, test_range: DateRange, num_lags: int = 4
) -> DataFrame:
    """Fit on the weeks whose Monday is in `train_range`, and forecast those whose Monday is in `test_range`.

    Missing weeks are zero-filled for every municipality with dated facts. Each forecast uses the actual
    values of the preceding weeks and is neither rounded nor clipped.
    """
    # Each map is bounded by the number of weeks in the calendar.
    series = materialize(
        weekly_notifications(star)
        .groupBy("municipality")
        .agg(
            map_from_entries(collect_list(struct("week_start", "notifications"))).alias(
                "weeks"
            )
        )
    )
    predictors = [lit(1), *(col(f"lag_{lag}") for lag in range(1, num_lags + 1))]
    weights = _fit_least_squares(
        _build_lag_features(series, train_range, num_lags), predictors, col("lag_0")
    )
    forecast = sum(predictor * weight for predictor, weight in zip(predictors, weights))
    return _build_lag_features(series, test_range, num_lags).select(
        "municipality",
        "week_start",
        col("lag_0").alias("notifications"),
        forecast.alias("forecast"),
    )


def _build_lag_features(
    series: DataFrame, date_range: DateRange, num_lags: int
) -> DataFrame:
    """Return one row per municipality and Monday in the range; `lag_n` is the notification count n weeks earlier."""
    first_monday = next_day(date_sub(lit(date_range.first), 1), "Monday")
    mondays = sequence(first_monday, lit(date_range.last), expr("INTERVAL 1 WEEK"))
    lag_columns = {
        f"lag_{lag}": coalesce(
            col("weeks")[date_sub("week_start", lag * DAYS_PER_WEEK)], lit(0)
        )
        for lag in range(num_lags + 1)
    }
    return series.withColumn("week_start", explode(mondays)).withColumns(lag_columns)


def _fit_least_squares(
    df: DataFrame, predictors: list[Column], target: Column
) -> list[float]:
    """Fit weights for integer predictors. Spark aggregates the normal equations exactly; NumPy solves them.

    With collinear predictors or empty input, returns one of the equally optimal solutions.
    """
    terms = [term.cast("decimal(18, 0)") for term in (*predictors, target)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first()
    products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    # Without scaling, counts in the millions alongside the intercept's constant 1 make the matrix ill-conditioned.
    scale = np.sqrt(np.maximum(np.diag(gram), 1))
    solution, *_ = np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale)
    return (solution / scale).tolist()
