"""Column expressions for message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, the same set as Python's string.punctuation:
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~  (Java's \p{Punct} is exactly this set.)
ASCII_PUNCTUATION_PATTERN = r"\p{Punct}"

# The white-space characters that separate tokens: space, tab, line feed, vertical tab,
# form feed and carriage return (Java's \s without the Unicode flag).
TOKEN_SEPARATOR_PATTERN = r"[ \t\n\x0B\f\r]"

# The feature count of the spam filter.
DEFAULT_NUM_FEATURES = 13000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(text: str | Column) -> Column:
    """Deletes ASCII punctuation, inserting nothing; null text becomes the empty string."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), ASCII_PUNCTUATION_PATTERN, "")


def is_blank(text: str | Column) -> Column:
    """Non-empty text made only of token separators."""
    return _col(text).rlike(f"^{TOKEN_SEPARATOR_PATTERN}+$")
