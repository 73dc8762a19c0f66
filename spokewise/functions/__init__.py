"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from spokewise.functions.dates import (
    day_month_year_text, iso_weekday, utc_date, utc_hour, utc_timestamp_lit,
)
from spokewise.functions.numbers import (
    convert_currency, parse_decimal, parse_decimal_comma, round_half_away, round_significant,
    unit_rate,
)
from spokewise.functions.text import (
    csv_fields, empty_to_null, field_at, integer_text_value, is_integer_text, split_fields,
)

__all__ = [
    "convert_currency", "csv_fields", "day_month_year_text", "empty_to_null", "field_at",
    "integer_text_value", "is_integer_text", "iso_weekday", "parse_decimal",
    "parse_decimal_comma", "round_half_away", "round_significant", "split_fields", "unit_rate",
    "utc_date", "utc_hour", "utc_timestamp_lit",
]
