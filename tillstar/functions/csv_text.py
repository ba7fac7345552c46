"""Parse a column of CSV text into records, fields and typed values.

``from_csv`` expects a single record with a fixed column order and cannot distinguish missing from empty fields.
Landed files contain many records and vary in column order, so they are split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# A quote opens a quoted value only at the start of a field, so a stray quote cannot consume later records.
# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_PLAIN_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'

# Required format for each type. Spark's casts alone would trim, round and accept partial values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "integer": r"[+-]?\d+",
    "long": r"[+-]?\d+",
    "decimal": r"[+-]?\d+(\.\d\d?)?",
    "double": r"[+-]?\d+(\.\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
    "boolean": r"(?i:true|false)",
}


def split_records(content: Column) -> Column:
    """Split file content into records, dropping line terminators, empty lines and any leading byte order mark."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or null if there is none."""
    return F.regexp_substr(content, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the record starting at ``line`` has an unclosed quote and continues on the next line."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_CLOSED_FIELD},)*+"(?:[^"]++|"")*+\z'
    )


def is_plain_line(line: Column) -> Column:
    """Check whether a line is empty or a complete, non-blank record with no stray quote or carriage return."""
    is_simple_record = line.contains(",") & ~line.contains('"') & ~line.contains("\r")
    return is_simple_record | line.rlike(
        rf"\A(?:|(?![\x00- ]*+\z){_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+)\r?\z"
    )


def parse_header(content: Column) -> Column:
    """Return the lowercased fields of a file's first record, or null if there is none."""
    return split_fields(F.lower(first_record(content)))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type.typeName()]}\z"),
        text.try_cast(data_type),
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
