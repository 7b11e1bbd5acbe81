"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import if_else

# Unicode whitespace and the separators U+001C to U+001F. Spark's ``trim`` removes only spaces by default.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ASCII_WHITESPACE = "".join(filter(str.isascii, WHITESPACE))


def strip_text(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    # ``btrim`` scans its trim characters linearly, so use the shorter list for ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.btrim(text, if_else(is_ascii, F.lit(_ASCII_WHITESPACE), F.lit(WHITESPACE)))


def normalize_key(name: Column) -> Column:
    """Strip and lower-case a name for use as a join key, preserving accents and inner spaces."""
    return F.lower(strip_text(name))


def normalize_label(label: Column) -> Column:
    """Strip and upper-case a grade label for lookup."""
    return F.upper(strip_text(label))


def fold_wording(text: Column) -> Column:
    """Lower-case text and collapse whitespace runs to one space, so that case and spacing variants compare equal."""
    return F.regexp_replace(F.lower(text), f"[{WHITESPACE}]+", " ")
