"""Reference SQL (DuckDB dialect) for the masked views."""

from __future__ import annotations


def _hash(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE sha256({c}) END"


def _year(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN date_trunc('year', try_cast({c} AS DATE))::DATE END")


def _email(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE substr({c}, 1, 1) || '***@' || "
            f"CASE WHEN instr({c}, '@') > 0 THEN substr({c}, instr({c}, '@') + 1) ELSE '' END END")


MASKED_CUSTOMERS_SQL = f"""
SELECT customer_id, signup_at, region, risk_band, credit_limit_usd, status,
       {_hash('tax_id')} AS tax_id_hashed, {_year('dob')} AS dob_masked, {_email('email')} AS email_masked,
       is_confirmed_fraud
FROM customers
"""

MASKED_MERCHANTS_SQL = f"""
SELECT merchant_id, name, category, region, mdr_bps, onboarded_at,
       {_hash('owner_tax_id')} AS owner_tax_id_hashed, {_year('owner_dob')} AS owner_dob_masked,
       {_email('owner_email')} AS owner_email_masked,
       {_hash('business_card_fingerprint')} AS business_card_fingerprint_hashed
FROM merchants
"""

MASKED_PAYMENT_INSTRUMENTS_SQL = f"""
SELECT instrument_id, customer_id, instrument_type, {_hash('card_fingerprint')} AS card_fingerprint_hashed,
       {_hash('bank_account_fingerprint')} AS bank_account_fingerprint_hashed, added_at
FROM payment_instruments
"""

PRIVACY_VIEWS_JOB_SQL = """
SELECT 'masked_customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'masked_merchants', count(*) FROM merchants
UNION ALL SELECT 'masked_payment_instruments', count(*) FROM payment_instruments
"""
