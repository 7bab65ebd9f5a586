"""Strict RFC 4180 field parsing for individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and applies one schema to all files. Ingestion
needs strict quoting and per-file schemas, so lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching in linear time and constant stack space regardless of line length.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_text(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is empty."""
    return F.when(text != "", text)
