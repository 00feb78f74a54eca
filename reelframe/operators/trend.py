"""Least-squares trend lines over aggregated series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trend_coefficients(df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: slope, intercept and number of points of y = a + b*x, each
    point weighted equally.  One point gives a NULL slope."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = [
        F.regr_slope(yd, xd).alias("slope"),
        F.regr_intercept(yd, xd).alias("intercept"),
        F.count(F.lit(1)).alias("n_points"),
        F.avg(yd).alias("mean_y"),
    ]
    return df.groupBy(*group_cols).agg(*agg)


def with_linear_trend(
    df: DataFrame, x: str, y: str, out: str = "regression_trend", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Adds ``out`` = a + b*x fitted per group over the rows of ``df`` (one
    row per point, an already aggregated series).  A group with a single
    point gets its own y.

    The fit is a window aggregate over each group's points, so the series
    is computed once; without groups the window holds the whole series,
    which is one row per distinct x (a handful of years)."""
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    slope = F.regr_slope(yd, xd).over(w)
    intercept = F.regr_intercept(yd, xd).over(w)
    fitted = F.coalesce(intercept + slope * xd, F.avg(yd).over(w))
    return df.withColumn(out, fitted)
