"""Masked projections of the personal-data tables for analysts.

Tax ids and fingerprints become lowercase hex SHA-256 digests of their UTF-8
text, so equal values stay joinable across tables without being readable.
Birth dates are coarsened to 1 January of their year and emails keep only
their first character and the part after the first ``@``.  Every mask gives
NULL for NULL or ``''``; all other columns pass through in place.

An unsalted digest of a nine-digit tax id can be reversed by enumeration.
``secret`` prepends a secret to every hashed value: digests then stay
joinable across tables hashed with the same secret but cannot be enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import blank_to_null, mask_email, sha256_hex, year_start


def _hash(c: str, secret: str | None) -> Column:
    if secret is None:
        return sha256_hex(c)
    return F.sha2(F.concat(F.lit(secret), blank_to_null(c)), 256)


def masked_customers(customers: DataFrame, secret: str | None = None) -> DataFrame:
    return customers.select(
        "customer_id", "signup_at", "region", "risk_band", "credit_limit_usd", "status",
        _hash("tax_id", secret).alias("tax_id_hashed"),
        year_start("dob").alias("dob_masked"),
        mask_email("email").alias("email_masked"),
        "is_confirmed_fraud")


def masked_merchants(merchants: DataFrame, secret: str | None = None) -> DataFrame:
    return merchants.select(
        "merchant_id", "name", "category", "region", "mdr_bps", "onboarded_at",
        _hash("owner_tax_id", secret).alias("owner_tax_id_hashed"),
        year_start("owner_dob").alias("owner_dob_masked"),
        mask_email("owner_email").alias("owner_email_masked"),
        _hash("business_card_fingerprint", secret).alias("business_card_fingerprint_hashed"))


def masked_payment_instruments(instruments: DataFrame, secret: str | None = None) -> DataFrame:
    return instruments.select(
        "instrument_id", "customer_id", "instrument_type",
        _hash("card_fingerprint", secret).alias("card_fingerprint_hashed"),
        _hash("bank_account_fingerprint", secret).alias("bank_account_fingerprint_hashed"),
        "added_at")


MASKED_VIEWS = {
    "masked_customers": ("customers", masked_customers),
    "masked_merchants": ("merchants", masked_merchants),
    "masked_payment_instruments": ("payment_instruments", masked_payment_instruments),
}

# Raw personal columns per source table, which no masked output may contain.
PERSONAL_COLUMNS = {
    "customers": ("tax_id", "dob", "email"),
    "merchants": ("owner_tax_id", "owner_dob", "owner_email", "business_card_fingerprint"),
    "payment_instruments": ("card_fingerprint", "bank_account_fingerprint"),
}
