"""Column expressions for decoding and splitting raw text.

Every function here takes and returns a ``Column`` and is built only from
``pyspark.sql.functions``, so it runs inside whole-stage codegen on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and space) at either end of a string.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def decode_utf8(col: Column) -> Column:
    """Decode bytes as UTF-8, turning each invalid sequence into U+FFFD.

    NULL stays NULL.  The replacement follows the Unicode "maximal subpart"
    rule, the same as a lenient UTF-8 decoder.
    """
    return F.make_valid_utf8(col.cast("string"))


def decode_line(col: Column) -> Column:
    """Decode a message value into a text line; a NULL value reads as ''."""
    return F.coalesce(decode_utf8(col), F.lit(""))


def trim_controls(col: Column) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def words(col: Column) -> Column:
    """Split a line into words on single spaces.

    An empty line gives one empty word, a line of only spaces gives none.
    Otherwise trailing spaces are dropped and the rest is split at every
    U+0020, so leading or doubled spaces give empty words.  Tabs, case,
    punctuation and Unicode form are kept.
    """
    stripped = F.rtrim(col)
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def fields(col: Column, sep: str) -> Column:
    """Split a line on the one-character separator ``sep`` after removing trailing ones.

    Dropping trailing separators first means an empty last field counts as
    missing, while empty inner fields are kept.
    """
    pattern = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    return F.split(F.rtrim(col, F.lit(sep)), pattern)


def strict_int(col: Column) -> Column:
    """Read an optional sign plus ASCII digits as INT; anything else is NULL.

    Surrounding spaces, decimals and values outside the INT range give NULL.
    """
    digits = F.regexp_extract(col, r"^([+-]?[0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))
