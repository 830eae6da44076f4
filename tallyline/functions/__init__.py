"""Column expressions shared by the jobs."""

from tallyline.functions.parsing import (
    empty_as_null,
    is_ascii_digits,
    is_year4,
    parse_births,
    parse_grouped_bigint,
    parse_int,
    parse_int32,
    parse_int_or_default,
    parse_money,
    parse_percent,
    parse_rate,
    parse_small_int,
    parse_year,
    int_to_text,
    trimmed,
)
from tallyline.functions.labels import (
    is_calendar_period,
    classify_by_content,
    contains_any,
    label_value,
    render_fields,
    token_at,
)
from tallyline.functions.folding import fold_label, fold_name, fold_name_loose, fold_value

__all__ = [
    "classify_by_content",
    "contains_any",
    "empty_as_null",
    "fold_label",
    "fold_name",
    "fold_name_loose",
    "fold_value",
    "int_to_text",
    "is_calendar_period",
    "is_ascii_digits",
    "is_year4",
    "label_value",
    "parse_births",
    "parse_grouped_bigint",
    "parse_int",
    "parse_int32",
    "parse_int_or_default",
    "parse_money",
    "parse_percent",
    "parse_rate",
    "parse_small_int",
    "parse_year",
    "render_fields",
    "token_at",
    "trimmed",
]
