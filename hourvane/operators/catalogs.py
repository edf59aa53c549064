"""Parse location catalogs and build the API requests for each run.

A catalog is a JSON object of the form {city: {label: {"Latitude": 1.5, "Longitude": 2.5}}}.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, least, lit, sequence

from hourvane.functions.clock import DAY, epoch_seconds
from hourvane.functions.geo import is_valid_coordinate
from hourvane.functions.numbers import format_plain_decimal
from hourvane.functions.strict_json import parse_json
from hourvane.schemas import CATALOG, SITE_KEY

# Days of history available from the weather API, including today.
MAX_LOOKBACK_DAYS = 5


def _parse_catalog() -> Column:
    return parse_json("body", CATALOG)


def extract_locations(catalogs: DataFrame) -> DataFrame:
    """Return one row per catalog, city and label whose value is an object.

    `lat` and `lon` are null if missing or non-numeric; `in_range` indicates whether they are valid
    coordinates. Names are preserved exactly.
    """
    cities = catalogs.select(
        "catalog_id", explode(_parse_catalog()).alias("city", "labels")
    )
    labels = cities.select("catalog_id", "city", explode("labels").alias("label", "at"))
    return (
        labels.filter(col("at").isNotNull())
        .withColumns({"lat": col("at.Latitude"), "lon": col("at.Longitude")})
        .withColumn("in_range", coalesce(is_valid_coordinate(), lit(False)))
        .drop("at")
    )


def extract_positions(catalogs: DataFrame) -> DataFrame:
    """Return the catalog, city and coordinates of every label with two numeric coordinates."""
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    return (
        extract_locations(catalogs)
        .filter(has_coordinates)
        .select("catalog_id", "city", *SITE_KEY)
    )


def find_invalid_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return the catalogs that are not a JSON object, with `reason` set to 'malformed'."""
    malformed = catalogs.filter(_parse_catalog().isNull())
    return malformed.withColumn("reason", lit("malformed"))


def build_request_grid(
    runs: DataFrame, catalogs: DataFrame, endpoint: str
) -> DataFrame:
    """Build one request per run, distinct catalog position and lookback day.

    Offset 0 is the day of the run, and every request keeps the run's time of day. A null or
    excessive lookback falls back to the API limit. The `url` never contains the API key; the
    transport adds it when sending the request.
    """
    positions = extract_positions(catalogs).drop("city").distinct()
    lookback_days = least("lookback_days", lit(MAX_LOOKBACK_DAYS))
    return (
        runs.filter(lookback_days >= 1)
        .join(positions, "catalog_id")
        .withColumn("day_offset", explode(sequence(lit(0), lookback_days - 1)))
        .withColumn("dt", epoch_seconds("started_at") - col("day_offset") * DAY)
        .withColumn("url", request_url(endpoint))
        .select("run_id", *SITE_KEY, "day_offset", "dt", "url")
    )


def request_url(endpoint: str) -> Column:
    """Build the request URL from a row's `lat`, `lon` and `dt`."""
    url_parts = (
        lit(f"{endpoint}?lat="),
        format_plain_decimal("lat"),
        lit("&lon="),
        format_plain_decimal("lon"),
    )
    return concat(*url_parts, lit("&dt="), col("dt").cast("string"))
