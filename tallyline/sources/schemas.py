"""Declared schemas of the raw tables.

Raw text columns are declared as strings so their text is preserved exactly
(``'007'``, ``'6.20%'`` and trailing spaces survive); publication times are
timestamps without time zone.  Readers never infer a schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S = StringType()
TS = TimestampNTZType()

NAME_COUNTS = _schema(
    ("year", S), ("gender", S), ("ethnicity", S), ("first_name", S),
    ("births", S), ("rank", S), ("area", S), ("published_at", TS),
)

INCIDENT_COUNTS = _schema(
    ("area", S), ("year", S), ("agency", S), ("agency_type", S), ("quarter", S),
    ("population", S), ("total", S), ("anti_black", S), ("anti_white", S),
    ("anti_hispanic", S), ("anti_asian", S), ("reported_at", TS),
)

CATALOG_ENTRIES = _schema(
    ("segment_code", S), ("segment", S), ("family_code", S), ("family", S),
    ("class_code", S), ("class_name", S), ("commodity_code", S), ("commodity", S),
    ("listed_at", TS),
)

YEARLY_SERIES = _schema(
    ("year", S), ("value", S), ("target", S), ("series", S), ("area", S),
)

INDICATORS = _schema(
    ("period", S), ("population", S), ("income", S), ("unemployment_rate", S),
    ("workforce_share", S), ("enrollment", S), ("tax", S), ("debt", S), ("area", S),
)

SOURCE_LINES = _schema(("path", S), ("line_number", IntegerType()), ("line", S))

LANDED_LINES = _schema(("path", S), ("line_number", LongType()), ("line", S))

AREAS = _schema(
    ("area", S), ("area_name", S), ("region", S), ("kind", S), ("population", LongType()),
)

TABLES: dict[str, StructType] = {
    "name_counts": NAME_COUNTS,
    "incident_counts": INCIDENT_COUNTS,
    "catalog_entries": CATALOG_ENTRIES,
    "yearly_series": YEARLY_SERIES,
    "indicators": INDICATORS,
    "source_lines": SOURCE_LINES,
    "landed_lines": LANDED_LINES,
    "areas": AREAS,
}

# Field order of the delimited files the tables were landed from.
SERIES_FILE_FIELDS = ("year", "value", "target")
INDICATOR_FILE_FIELDS = (
    "period", "population", "income", "unemployment_rate",
    "workforce_share", "enrollment", "tax", "debt",
)

# Columns of landed name, product and incident files, by the word their file names begin with.
EXTRACT_FIELDS = {
    "names": ("year", "gender", "ethnicity", "first_name"),
    "products": ("segment_code", "segment", "family_code", "family", "class_code", "class_name"),
    "incidents": ("area", "year", "agency", "agency_type", "quarter", "population", "total", "anti_black", "anti_white"),
}

# Count columns of incident reports; the four bias columns come after total.
INCIDENT_COUNT_COLUMNS = ("total", "anti_black", "anti_white", "anti_hispanic", "anti_asian")
BIAS_COLUMNS = ("anti_black", "anti_white", "anti_hispanic", "anti_asian")

# Natural key of a published name count.
NAME_KEY = ("area", "year", "gender", "ethnicity", "first_name")


def subset(schema: StructType, columns: list[str] | tuple[str, ...] | None) -> StructType:
    """The declared schema restricted to ``columns`` (all when None), in that order."""
    if columns is None:
        return schema
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[c] for c in columns])
