"""Harmonic regression of the daily temperature cycle per site and month."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    covar_pop,
    expr,
    first,
    pmod,
    sqrt,
    var_pop,
)

from hourvane.functions.clock import DAY, WHOLE_DAY_MASK, hour_bit, utc_month
from hourvane.operators.readings import label_months, get_first_site_temps
from hourvane.schemas import SITE_KEY


def fit_daily_cycles(readings: DataFrame) -> DataFrame:
    """Fit temp = level + cos_coef * cos x + sin_coef * sin x, with a period of one UTC day.

    Only site-months that cover all 24 hours of the day are fitted. The least-squares solution is
    computed in closed form from first and second moments. `rmse` is computed directly from the
    residuals, since deriving it from those moments would lose precision when the fit is close.
    """
    group_cols = [*SITE_KEY, "month"]
    angle = pmod("dt", DAY) * (2 * math.pi / DAY)
    site_temps = get_first_site_temps(readings).withColumn("month", utc_month("dt"))
    cos = F.cos(angle)
    sin = F.sin(angle)
    temp = col("temp")
    window = Window.partitionBy(*group_cols)
    moments = {
        "hours": bit_or(hour_bit("dt")),
        "mean_c": avg(cos),
        "mean_s": avg(sin),
        "mean_t": avg(temp),
        "cc": var_pop(cos),
        "ss": var_pop(sin),
        "cs": covar_pop(cos, sin),
        "ct": covar_pop(cos, temp),
        "st": covar_pop(sin, temp),
    }
    fitted = (
        site_temps.withColumns(
            {name: moment.over(window) for name, moment in moments.items()}
        )
        .filter(col("hours") == WHOLE_DAY_MASK)
        .withColumn("cos_coef", expr("(ct * ss - st * cs) / (cc * ss - cs * cs)"))
        .withColumn("sin_coef", expr("(st * cc - ct * cs) / (cc * ss - cs * cs)"))
        .withColumn("level", expr("mean_t - cos_coef * mean_c - sin_coef * mean_s"))
    )
    residual = temp - col("level") - col("cos_coef") * cos - col("sin_coef") * sin
    aggs: dict[str, Column] = {
        name: first(name) for name in ("level", "cos_coef", "sin_coef")
    }
    aggs["rmse"] = sqrt(avg(residual * residual))
    rounded = [F.round(agg, 9).alias(name) for name, agg in aggs.items()]
    return label_months(
        fitted.groupBy(*group_cols).agg(count("*").alias("n_readings"), *rounded)
    )
