"""Plans that fit models to the archived readings."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourvane.models import climates, daily_cycle, forecasts, offsets
from hourvane.plans.outputs import open_warehouse
from hourvane.sources.scratch import materialize
from hourvane.sources.tables import read_readings, read_table

TEST_FROM = datetime(2024, 1, 1, tzinfo=UTC)


def _split_by_time(
    examples: DataFrame, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples, "examples")
    is_training = col("dt") < int(test_from.timestamp())
    return materialized.filter(is_training), materialized.filter(~is_training)


def _new_model_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a unique versioned path so that training does not overwrite earlier models."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    return f"{open_warehouse(spark, out_dir).root}/models/{name}/{version}"


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a six-hour-ahead temperature model and score the time-based holdout set."""
    examples = forecasts.temperature_examples(read_readings(spark, data_dir))
    training, test = _split_by_time(examples, test_from)
    model_path = _new_model_path(spark, out_dir, "temperature")
    is_trained = forecasts.train_temperature_model(training, model_path)
    return forecasts.forecast_temperatures(test, model_path if is_trained else None)


def predict_rain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a three-hour-ahead rain probability model and score the time-based holdout set."""
    examples = forecasts.rain_examples(read_readings(spark, data_dir))
    training, test = _split_by_time(examples, test_from)
    model_path = _new_model_path(spark, out_dir, "rain")
    is_trained = forecasts.train_rain_model(training, model_path)
    return forecasts.rain_probabilities(test, model_path if is_trained else None)


def fit_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an intercept and a 24-hour sinusoid to the temperatures of each site and month."""
    return daily_cycle.fit_daily_cycles(read_readings(spark, data_dir))


def cluster_site_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites into five climate classes by temperature level and variability."""
    return climates.cluster_climates(read_readings(spark, data_dir))


def site_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's temperature offset relative to its zone."""
    return offsets.site_offsets(read_readings(spark, data_dir))


def homogenize_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct level shifts caused by site changes in each zone's landed series."""
    landed = read_table(spark, data_dir, "landed_hours")
    return offsets.homogenize(landed, site_offsets(spark, data_dir))
