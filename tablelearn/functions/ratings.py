"""Column expressions for rating events and the movie catalogue.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year is four digits in parentheses that end the title exactly (\z, not $, so that a
# trailing line break or blank also means "no year").
TITLE_YEAR_PATTERN = r"\((\d{4})\)\z"

GENRE_SEPARATOR_PATTERN = r"\|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for star values 0.5 to 5.0 in halves; false for null, NaN and anything else."""
    r = _col(rating)
    # Never null: a null rating makes the first conjunct false.  A plain conjunction lets
    # Spark push the null and range tests into the Parquet scan (row-group skipping).
    return r.isNotNull() & ~F.isnan(r) & r.between(0.5, 5.0) & (F.floor(r * 2) == r * 2)


def invalid_rating_reason(
    rating: str | Column = "rating",
    keys: tuple[str, ...] = ("user_id", "movie_id", "rated_epoch"),
) -> Column:
    """Why a rating row is rejected: missing_key, null_rating, nan_rating, bad_rating, else null."""
    r = _col(rating)
    missing_key = F.lit(False)
    for k in keys:
        missing_key = missing_key | F.col(k).isNull()
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(r.isNull(), F.lit("null_rating"))
        .when(F.isnan(r), F.lit("nan_rating"))
        .when(~is_valid_rating(r), F.lit("bad_rating"))
    )


def epoch_to_timestamp(epoch: str | Column = "rated_epoch") -> Column:
    """Seconds since 1970-01-01 UTC as a timestamp (an instant, whatever the session zone)."""
    return F.timestamp_seconds(_col(epoch))


def utc_day(epoch: str | Column = "rated_epoch") -> Column:
    """UTC calendar day of an epoch in seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(86400)).cast("int"))


def utc_month(epoch: str | Column = "rated_epoch") -> Column:
    """First day of the UTC calendar month of an epoch in seconds."""
    return F.trunc(utc_day(epoch), "month")


def title_year(title: str | Column = "title") -> Column:
    """The four digits of a ``(YYYY)`` that ends the title exactly, else null."""
    digits = F.regexp_extract(_col(title), TITLE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def genre_pieces(genres: str | Column = "genres") -> Column:
    """All pieces of a genre string split at literal ``|``, empty pieces included."""
    return F.split(_col(genres), GENRE_SEPARATOR_PATTERN, -1)


def genre_set(genres: str | Column = "genres") -> Column:
    """Distinct non-empty pieces of a genre string, in first-seen order."""
    return F.array_distinct(F.filter(genre_pieces(genres), lambda g: g != F.lit("")))


def substrings(text: str | Column, lengths: str | Column) -> Column:
    """Every distinct substring that has one of the given lengths (counted in characters)."""
    t = _col(text)
    fitting = F.filter(_col(lengths), lambda n: n <= F.length(t))
    starts = lambda n: F.sequence(F.lit(1), F.length(t) - n + 1)
    return F.array_distinct(
        F.flatten(F.transform(fitting, lambda n: F.transform(starts(n), lambda i: F.substring(t, i, n))))
    )
