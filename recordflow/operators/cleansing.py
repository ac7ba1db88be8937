"""Cleaning and completeness scoring of customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.functions.cleaning import (clean_email, customer_score, digits_only,
                                           normalize_name)


def clean_contacts(df: DataFrame, name: str = "customer_name", email: str = "email",
                   phone: str = "phone") -> DataFrame:
    """Clean name, email and phone in place; other columns are unchanged."""
    return df.withColumns({
        name: normalize_name(name),
        email: clean_email(email),
        phone: digits_only(phone),
    })


def score_contacts(df: DataFrame, name: str = "customer_name", email: str = "email",
                   score: str = "data_quality_score") -> DataFrame:
    """Append the completeness score, read from the *cleaned* values.

    Cleaning and scoring are separate projections on purpose: the score must
    see ``' unknown '`` as the placeholder and ``''`` as a present email.
    """
    return df.withColumn(score, customer_score(name, email))


def clean_and_score(df: DataFrame) -> DataFrame:
    """Clean the contact fields, then score them; idempotent on its own output."""
    return score_contacts(clean_contacts(df))
