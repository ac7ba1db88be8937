"""Cleaning and scoring of contact fields.

All are ``Column -> Column`` built-ins, so they stay inside whole-stage
code generation. Spark's ``upper`` applies full Unicode case mapping (``ß``
becomes ``SS``, ligatures expand) and ``trim`` removes only U+0020 spaces,
which is exactly the cleaning the customer ETL needs: tabs, newlines and
no-break spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder a missing name is replaced by; a cleaned name equal to it is
# treated as unknown by the completeness score.
UNKNOWN_NAME = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str, default: str = UNKNOWN_NAME) -> Column:
    """Upper-case and trim U+0020 spaces; NULL becomes ``default``."""
    return F.coalesce(F.trim(F.upper(_col(c).cast("string"))), F.lit(default))


def clean_email(c: Column | str) -> Column:
    """Trim U+0020 spaces; case and NULL are kept; nothing is validated."""
    return F.trim(_col(c).cast("string"))


def digits_only(c: Column | str) -> Column:
    """Remove every character but ASCII 0-9; NULL stays NULL, no digits gives ''."""
    return F.regexp_replace(_col(c).cast("string"), "[^0-9]", "")


def is_known(c: Column | str, unknown: str = UNKNOWN_NAME) -> Column:
    """True when a cleaned name is not the unknown placeholder."""
    return _col(c) != F.lit(unknown)


def quality_score(*predicates: Column) -> Column:
    """Share of predicates that hold, NULL counting as false.

    With the customer predicates (name known, email present) this gives 1.0,
    0.5 or 0.0. Callers extend the score by passing more predicates.
    """
    if not predicates:
        raise ValueError("quality_score needs at least one predicate")
    hits = [F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in predicates]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return (total / F.lit(float(len(predicates)))).cast("double")


def customer_score(name: Column | str = "customer_name", email: Column | str = "email") -> Column:
    """Completeness score of a cleaned customer row: known name, present email."""
    return quality_score(is_known(name), _col(email).isNotNull())


def raw_customer_score(name: Column | str = "customer_name", email: Column | str = "email") -> Column:
    """The completeness score computed directly from raw (uncleaned) values."""
    return customer_score(normalize_name(name), clean_email(email))
