"""Serialize rows to JSON and parse JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, sha1, to_json, when

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_record(record: Column) -> Column:
    """Serialize a struct as a JSON object, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` using the DDL field list ``fields_ddl``. Return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array whose
    second element holds the text's checksum: the parser only reaches that element after a single well-formed object.
    """
    checksum = sha1(text)
    wrapped = concat(lit("["), text, lit(',{"checksum":"'), checksum, lit('"}]'))
    items = from_json(
        wrapped, f"array<struct<{fields_ddl}, checksum string>>", _STANDARD_JSON
    )
    return when(get(items, 1)["checksum"] == checksum, get(items, 0))
