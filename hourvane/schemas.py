"""Schemas for the input tables and the weather API's JSON responses."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()
ANY_JSON = VariantType()


def struct_of(fields: dict[str, DataType]) -> StructType:
    """Build a StructType of nullable fields from a name-to-type mapping."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SITE_KEY = ("lat", "lon")
ZONE = "timezoneloc"
LANDING_KEY = ("locationtime", ZONE)

# Location catalog: city -> label -> coordinates.
CATALOG = MapType(
    TEXT, MapType(TEXT, struct_of({"Latitude": DOUBLE, "Longitude": DOUBLE}))
)

# Top-level response fields that describe the location.
RESPONSE_HEADER = {
    "lat": DOUBLE,
    "lon": DOUBLE,
    "timezone": ANY_JSON,
    "timezone_offset": LONG,
}

# A raw element of a response's `hourly` array. The `weather` fields are cast only after flattening,
# because until then a null field must be distinguishable from a missing one.
HOURLY_ELEMENT = {
    "dt": LONG,
    "temp": DOUBLE,
    "pressure": LONG,
    "humidity": LONG,
    "clouds": LONG,
    "wind_speed": DOUBLE,
    "wind_deg": LONG,
    "weather": ArrayType(
        struct_of(dict.fromkeys(["id", "main", "description", "icon"], ANY_JSON))
    ),
    "rain": struct_of({"1h": DOUBLE}),
}

# A flattened hourly element, excluding its timestamp.
MEASURES = {
    "temp": DOUBLE,
    "pressure": LONG,
    "humidity": LONG,
    "clouds": LONG,
    "wind_speed": DOUBLE,
    "wind_deg": LONG,
    "weather_id": LONG,
    "weather_main": TEXT,
    "weather_description": TEXT,
    "weather_icon": TEXT,
    "rain1h": DOUBLE,
}

OBSERVATION = {ZONE: TEXT, "lat": DOUBLE, "lon": DOUBLE, "dt": LONG, **MEASURES}
LANDING_ROW = {"locationtime": TEXT, ZONE: TEXT, "month": TEXT, **OBSERVATION}

RESPONSE = {
    "response_id": LONG,
    "run_id": LONG,
    "req_lat": DOUBLE,
    "req_lon": DOUBLE,
    "req_dt": LONG,
    "received_at": UTC_TIME,
    "latency_ms": INT,
    "http_status": INT,
    "body": TEXT,
}

TABLE_SCHEMAS = {
    "location_catalogs": {"catalog_id": LONG, "body": TEXT},
    "ingest_runs": {
        "run_id": LONG,
        "job_id": TEXT,
        "catalog_id": LONG,
        "lookback_days": INT,
        "started_at": UTC_TIME,
    },
    "api_responses": RESPONSE,
    "hourly_readings": {
        "reading_id": LONG,
        "load_id": LONG,
        "job_id": TEXT,
        "arrived_at": UTC_TIME,
        **OBSERVATION,
    },
    "landed_hours": LANDING_ROW,
    "item_puts": {"put_id": LONG, "issued_at": UTC_TIME, **LANDING_ROW},
    "field_updates": {
        "update_id": LONG,
        "issued_at": UTC_TIME,
        "locationtime": TEXT,
        ZONE: TEXT,
        "field_name": TEXT,
        "new_value": DOUBLE,
    },
    "key_lookups": {"lookup_id": LONG, "locationtime": TEXT, ZONE: TEXT},
    "store_objects": {
        "object_key": TEXT,
        "bucket_name": TEXT,
        "size_bytes": LONG,
        "modified_at": UTC_TIME,
    },
    "path_requests": {"request_id": LONG, "url": TEXT},
}
