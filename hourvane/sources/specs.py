"""Parsing and validation of the two JSON specs that define the landing table's key."""

import json
from pathlib import Path

from pyspark.sql.types import BinaryType, DataType, NumericType, StringType

# The attribute type codes: string, number and binary.
_ATTRIBUTE_TYPES = {"S": StringType, "N": NumericType, "B": BinaryType}


def read_key(
    attributes_file: Path, key_file: Path, columns: dict[str, DataType]
) -> list[str]:
    """Return the key column names: the single HASH attribute, then any RANGE attributes.

    Raises ValueError unless every attribute matches a column of the declared type and every key
    column is a declared attribute.
    """
    attribute_types = _read_spec(attributes_file, "AttributeType")
    for name, type_code in attribute_types.items():
        if not isinstance(columns.get(name), _ATTRIBUTE_TYPES.get(type_code, ())):
            raise ValueError(
                f"the attribute {name!r} is not a column of type {type_code!r}"
            )

    key_types = _read_spec(key_file, "KeyType")
    for name, key_type in key_types.items():
        if name not in attribute_types:
            raise ValueError(f"the key {name!r} is not a declared attribute")
        if key_type not in ("HASH", "RANGE"):
            raise ValueError(
                f"the key {name!r} must be HASH or RANGE, not {key_type!r}"
            )
    if list(key_types.values()).count("HASH") != 1:
        raise ValueError("the key needs exactly one HASH attribute")
    return sorted(key_types, key=lambda name: key_types[name] != "HASH")


def _read_spec(file: Path, value_field: str) -> dict[str, str]:
    entries = json.loads(file.read_text(encoding="utf-8"))
    return {entry["AttributeName"]: entry[value_field] for entry in entries}
