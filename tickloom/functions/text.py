"""Parse CSV lines whose column layout is known only from each file's header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in source CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def split_csv(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed.

    A double-quoted field may contain commas and doubled quotes. Backslashes are not escape characters.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_csv` field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def missing_to_null(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_header(header: Column) -> Column:
    """Parse a header line into column names, falling back to a plain comma split if the quoting is malformed."""
    return F.coalesce(F.transform(split_csv(header), unquote), F.split(header, ","))


def column_index(column_names: Column, name: str) -> Column:
    """Return the first zero-based index of ``name``, or -1 if it is absent (``F.get`` returns null for -1)."""
    return (F.array_position(column_names, name) - 1).cast("int")
