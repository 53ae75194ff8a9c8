"""Declared schemas of the raw tables as they arrive from the loaders.

The five party and ledger tables arrive as loaded text: dates are ISO
``yyyy-MM-dd`` strings, money is double and a blank cell is ``''``.  The
change feed carries full row images of the personal-data tables as structs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("mdr_bps", T.IntegerType()),
    T.StructField("onboarded_at", T.StringType()),
    T.StructField("owner_tax_id", T.StringType()),
    T.StructField("owner_dob", T.StringType()),
    T.StructField("owner_email", T.StringType()),
    T.StructField("business_card_fingerprint", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_at", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("risk_band", T.StringType()),
    T.StructField("credit_limit_usd", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("is_confirmed_fraud", T.IntegerType()),
])

PAYMENT_INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("instrument_type", T.StringType()),
    T.StructField("card_fingerprint", T.StringType()),
    T.StructField("bank_account_fingerprint", T.StringType()),
    T.StructField("added_at", T.StringType()),
])

PLANS = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("num_installments", T.IntegerType()),
    T.StructField("order_amount_usd", T.DoubleType()),
    T.StructField("total_repayable_usd", T.DoubleType()),
    T.StructField("apr_bps", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("status", T.StringType()),
])

INSTALLMENTS = T.StructType([
    T.StructField("installment_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("amount_due_usd", T.DoubleType()),
    T.StructField("paid_date", T.StringType()),
    T.StructField("paid_amount_usd", T.DoubleType()),
    T.StructField("late_fee_usd", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

PII_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("actor", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("customer_row", CUSTOMERS),
    T.StructField("merchant_row", MERCHANTS),
    T.StructField("instrument_row", PAYMENT_INSTRUMENTS),
])

ACCESS_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("ticket_ref", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("summary", T.StringType()),
])

CLEARED_PARTIES = T.StructType([
    T.StructField("clearance_id", T.LongType()),
    T.StructField("node_type", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("cleared_on", T.DateType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("reason", T.StringType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "customers": CUSTOMERS,
    "payment_instruments": PAYMENT_INSTRUMENTS,
    "plans": PLANS,
    "installments": INSTALLMENTS,
    "pii_changes": PII_CHANGES,
    "access_tickets": ACCESS_TICKETS,
    "cleared_parties": CLEARED_PARTIES,
}

# The five tables a load run reads, in load order (parents before children).
LEDGER_AND_PARTY_TABLES = ("merchants", "customers", "payment_instruments", "plans", "installments")

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Text columns holding ISO dates, per table.
DATE_COLUMNS = {
    "merchants": ("onboarded_at", "owner_dob"),
    "customers": ("signup_at", "dob"),
    "payment_instruments": ("added_at",),
    "plans": ("created_at",),
    "installments": ("due_date", "paid_date"),
}

# Columns allowed to be empty; every other column of the five tables is required.
OPTIONAL_COLUMNS = {
    "payment_instruments": ("card_fingerprint", "bank_account_fingerprint"),
    "installments": ("paid_date", "paid_amount_usd"),
}

# Foreign keys: (child table, column, parent table, parent key).
REFERENCES = (
    ("payment_instruments", "customer_id", "customers", "customer_id"),
    ("plans", "customer_id", "customers", "customer_id"),
    ("plans", "merchant_id", "merchants", "merchant_id"),
    ("installments", "plan_id", "plans", "plan_id"),
)

# The personal-data tables whose writes are audited, with the change-feed
# column that holds each one's row image.
AUDITED_TABLES = ("customers", "merchants", "payment_instruments")
ROW_IMAGE_COLUMN = {
    "customers": "customer_row",
    "merchants": "merchant_row",
    "payment_instruments": "instrument_row",
}
