"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN turned into SQL NULL."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def parse_day(c: str | Column) -> Column:
    """Parse a ``YYYY-MM-DD`` text into a date (raises on bad input in ANSI mode).

    A plain cast is about twice as fast as a pattern-based parse; ingest
    checks the exact ``YYYY-MM-DD`` form with ``valid_day`` before writing.
    """
    return col_(c).cast("date")


def valid_day(c: str | Column) -> Column:
    """True when the text is a real calendar day written as ``YYYY-MM-DD``."""
    text = col_(c)
    return (
        text.isNotNull()
        & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    )


def days_between(later: dt.date | str | Column, earlier: dt.date | str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an INT; negative if reversed."""

    def as_col(v):
        if isinstance(v, (dt.date, str)) and not isinstance(v, Column):
            return F.lit(dt.date.fromisoformat(str(v)))
        return v

    return F.date_diff(as_col(later), as_col(earlier))


def md5_prefix32(seed: int | str, key: str | Column) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned number.

    Depends only on the key text, so a split built on it is the same on every
    run and partitioning; DuckDB computes the same value with ``md5``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def seeded_digest(seed: int, key: str | Column) -> Column:
    """Lower-case hex ``md5('<seed>:<key>')``, a uniform pseudo-random sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_(key)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num / den)
