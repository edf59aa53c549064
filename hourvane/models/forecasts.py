"""Short-range forecasts of temperature and rain, trained with Spark ML.

Each model has three steps: build examples, train and save, and score with the saved model. An
example's features use only readings that precede it by at least the forecast lead time.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    lit,
    pmod,
    sin,
    struct,
    when,
)

from hourvane.functions.clock import DAY, HOUR
from hourvane.operators.readings import (
    nullify_non_finite,
    get_first_site_readings,
    get_first_site_temps,
)
from hourvane.operators.series import split_into_time_blocks, lag_by_seconds
from hourvane.schemas import SITE_KEY

TEMPERATURE_LEAD = 6 * HOUR
RAIN_LEAD = 3 * HOUR

# A larger change within a day indicates a spike or a value reported in Celsius, not real weather.
_MAX_PLAUSIBLE_CHANGE_KELVIN = 25

# Typical (centre, scale) of each measure, used to standardize the rain model's features.
_RAIN_FEATURE_SCALES = {
    "pressure": (1013, 10),
    "humidity": (70, 20),
    "clouds": (50, 30),
    "wind_speed": (3, 3),
    "rain1h": (0, 2),
}


def temperature_examples(readings: DataFrame) -> DataFrame:
    """Build `features` for every reading that has a `baseline_temp` six hours earlier.

    The features encode local solar time and temperature changes involving the same hours of the
    previous day. Where a change is missing or implausible it is set to zero, and separate solar
    harmonic terms act as a fallback.
    """
    df, window = split_into_time_blocks(
        get_first_site_temps(readings), look_back=DAY + TEMPERATURE_LEAD
    )
    lags = {
        "baseline_temp": TEMPERATURE_LEAD,
        "eve_to": DAY,
        "eve_from": DAY + TEMPERATURE_LEAD,
    }
    lagged = df.withColumns(
        {name: lag_by_seconds("temp", lags[name], window) for name in lags}
    )

    features = [*_solar_harmonics(1), *_solar_harmonics(2)]
    for reference_col in ("eve_from", "baseline_temp"):
        change = col("eve_to") - col(reference_col)
        is_plausible = F.abs(change) < _MAX_PLAUSIBLE_CHANGE_KELVIN
        features.append(when(is_plausible, change).otherwise(0.0))
        features += [
            when(is_plausible, 0.0).otherwise(term) for term in _solar_harmonics(1)
        ]
    targets = lagged.filter(col("is_own") & col("baseline_temp").isNotNull())
    return targets.select(
        *SITE_KEY,
        "dt",
        col("temp").alias("actual_temp"),
        "baseline_temp",
        _as_features(features)
    )


def train_temperature_model(examples: DataFrame, path: str) -> bool:
    """Fit and save a least-squares model of the six-hour temperature change.

    Return False if there are no usable training examples.
    """
    change = col("actual_temp") - col("baseline_temp")
    training = examples.filter(F.abs(change) < _MAX_PLAUSIBLE_CHANGE_KELVIN).withColumn(
        "label", change
    )
    if training.isEmpty():
        return False
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        _with_vectors(training)
    )
    model.save(path)
    return True


def forecast_temperatures(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Add `predicted_temp` using the saved model, or `baseline_temp` if there is no model."""
    if model_path is None:
        return examples.drop("features").withColumn(
            "predicted_temp", col("baseline_temp")
        )
    scored = LinearRegressionModel.load(model_path).transform(_with_vectors(examples))
    predicted = col("baseline_temp") + col("prediction")
    return scored.withColumn("predicted_temp", predicted).drop("features", "prediction")


def rain_examples(readings: DataFrame) -> DataFrame:
    """Build the `rained` label and `features` for every reading with another three hours earlier.

    The features are the conditions three hours earlier and their trend over the three hours before
    that. A missing measure is imputed with its typical value and a zero trend.
    """
    df = get_first_site_readings(readings, list(_RAIN_FEATURE_SCALES)).transform(
        nullify_non_finite
    )
    df, window = split_into_time_blocks(df, look_back=2 * RAIN_LEAD)
    scaled = [
        _scale_and_clip(name, *params).alias(name)
        for name, params in _RAIN_FEATURE_SCALES.items()
    ]
    rained = coalesce(col("rain1h") > 0, lit(False))
    lagged = (
        df.withColumn("now", struct(*scaled, rained.cast("double").alias("wet")))
        .withColumn("last", lag_by_seconds("now", RAIN_LEAD, window))
        .withColumn("older", lag_by_seconds("now", 2 * RAIN_LEAD, window))
    )
    features = []
    for name in (*_RAIN_FEATURE_SCALES, "wet"):
        lag1 = col("last")[name]
        lag2 = col("older")[name]
        features += [coalesce(lag1, lit(0.0)), coalesce(lag1 - lag2, lit(0.0))]
    targets = lagged.filter(col("is_own") & col("last").isNotNull())
    return targets.select(
        *SITE_KEY, "dt", rained.alias("rained"), _as_features(features)
    )


def train_rain_model(examples: DataFrame, path: str) -> bool:
    """Fit and save a logistic regression. Return False unless both label classes are present."""
    if examples.filter("rained").isEmpty() or examples.filter(~col("rained")).isEmpty():
        return False
    training = examples.withColumn("label", col("rained").cast("double"))
    # Leave maxIter effectively unlimited so that the fit runs to convergence.
    model = LogisticRegression(regParam=1e-4, maxIter=2**31 - 1).fit(
        _with_vectors(training)
    )
    model.save(path)
    return True


def rain_probabilities(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Add the `probability` of rain using the saved model, or 0.5 if there is no model."""
    passthrough_cols = examples.drop("features").columns
    if model_path is None:
        return examples.select(*passthrough_cols, lit(0.5).alias("probability"))
    scored = LogisticRegressionModel.load(model_path).transform(_with_vectors(examples))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def _solar_harmonics(harmonic: int) -> list[Column]:
    solar_phase = pmod("dt", DAY) / DAY + pmod("lon", 360) / 360
    return [trig_fn(solar_phase * (2 * math.pi * harmonic)) for trig_fn in (cos, sin)]


def _scale_and_clip(col_name: str, centre: float, scale: float) -> Column:
    """Standardize a column and clip it to [-5, 5] so that a single outlier cannot dominate."""
    value = (col(col_name).cast("double") - centre) / scale
    return when(value > 5, 5.0).when(value < -5, -5.0).otherwise(value)


def _as_features(values: Sequence[Column]) -> Column:
    return array(*[value.cast("float") for value in values]).alias("features")


def _with_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))
