"""String column expressions with the splitting rules of line-oriented messages.

Message bodies and log lines are split the way ``String.split`` does on the
JVM: trailing empty fields are dropped, while leading and inner empty fields
stay.  An empty input gives one empty field and an input made only of
separators gives none.  Spark's ``split`` keeps trailing empty fields, so the
trailing separators are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits only; ``\z`` so a final newline is not accepted.
_INTEGER_PATTERN = r"^-?[0-9]+\z"


def split_dropping_trailing(value: Column, sep: str) -> Column:
    """Split ``value`` on the single character ``sep``, dropping trailing empty fields.

    ``''`` gives ``['']``; a value of only separators gives ``[]``; null gives null.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    stripped = F.rtrim(value, F.lit(sep))
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def space_tokens(value: Column) -> Column:
    """Words of a text line: split on the ASCII space only.

    An empty line gives one empty token, a line of only spaces gives none;
    otherwise trailing spaces are dropped and every single space separates, so
    leading and doubled spaces give empty tokens.  Tabs, punctuation, case and
    Unicode form stay inside tokens.
    """
    return split_dropping_trailing(value, " ")


def strict_long(text: Column) -> Column:
    """Parse an optional minus sign and decimal digits as BIGINT, else null.

    ASCII spaces and carriage returns around the number are ignored.  A plus
    sign, a decimal point, other whitespace or a value outside BIGINT gives null.
    """
    trimmed = F.trim(text, F.lit(" \r"))
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("bigint"))


def utf8_length(value: Column) -> Column:
    """Length of a string in UTF-8 bytes (null stays null)."""
    return F.octet_length(value).cast("bigint")
