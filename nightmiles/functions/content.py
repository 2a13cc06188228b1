"""Byte-exact handling of file contents.

Contents may not be valid UTF-8. Latin-1 maps bytes to characters one-to-one, so string functions
can work on any content without changing, merging or miscounting bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def decode_without_nul(content: Column | str) -> Column:
    """Decode file content as Latin-1, removing the NUL bytes left by power failures."""
    return F.replace(F.decode(content, _SINGLE_BYTE_ENCODING), F.lit("\x00"))


def encode_to_bytes(text: Column | str) -> Column:
    """Encode text from `decode_without_nul` back to bytes."""
    return F.encode(text, _SINGLE_BYTE_ENCODING)


def strip_nul(content: Column | str) -> Column:
    """Remove NUL bytes from file content, leaving all other bytes unchanged."""
    return encode_to_bytes(decode_without_nul(content))


def byte_count(content: Column | str) -> Column:
    """Return the content length in bytes."""
    return F.octet_length(content).cast("bigint")


def nul_count(content: Column | str) -> Column:
    """Count the NUL bytes in file content."""
    return byte_count(content) - F.length(decode_without_nul(content))


def lines_of(content: Column | str) -> Column:
    """Return a file's non-empty lines, splitting on CR or LF after removing NUL bytes."""
    return F.regexp_extract_all(decode_without_nul(content), F.lit(r"[^\r\n]+"), 0)


def unquote(field: Column) -> Column:
    """Strip one pair of surrounding double quotes from a CSV field, if present."""
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(
        field
    )


def split_fields(line: Column) -> tuple[Column, Column]:
    """Split a line into its unquoted timestamp and count fields.

    The timestamp is null unless the line contains exactly one comma.
    """
    timestamp, count = (unquote(F.substring_index(line, ",", side)) for side in (1, -1))
    return F.when(line.rlike(r"\A[^,]*+,[^,]*+\z"), timestamp), count
