"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle in place of the full text. Null is treated as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))
