"""Text splitting and validation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the bike price files: comma, semicolon and pipe, mixed even
# within one line. A slash is not a separator.
PRICE_DELIMITERS = "[,;|]"

# Integer text: an optional sign, then one or more ASCII digits, nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# One CSV field after a comma: either a double-quoted field, in which a doubled
# quote stands for one quote, or a run of non-comma characters. The possessive
# quantifiers keep long fields from using up the matcher's stack.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_fields(text: Column, pattern: str, max_fields: int) -> Column:
    """Split ``text`` at every match of ``pattern`` into at most ``max_fields`` parts.

    The last part keeps the rest of the text, later separators included.
    """
    return F.split(text, pattern, max_fields)


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def field_at(parts: Column, index: int) -> Column:
    """Zero-based field of a split array; a missing or empty field is null."""
    return empty_to_null(F.get(parts, index))


def is_integer_text(text: Column) -> Column:
    """True when the text is integer text; null for null text."""
    return text.rlike(INTEGER_TEXT)


def integer_text_value(text: Column) -> Column:
    """The bigint value of integer text ('0123' is 123); null otherwise or on overflow."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def _unquote(raw: Column) -> Column:
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    quoted = (F.length(raw) > 1) & raw.startswith('"') & raw.endswith('"')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)


def csv_fields(line: Column) -> Column:
    """Split one CSV record into an array of unquoted field texts.

    Commas inside double quotes do not separate fields, and ``""`` inside quotes
    is a literal quote. Empty fields become null.
    """
    # With a comma in front, the first field is matched like the others, also when it is empty.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(raw, lambda f: empty_to_null(_unquote(f)))
