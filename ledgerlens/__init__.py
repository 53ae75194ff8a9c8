"""Installment-credit (pay-later) risk analytics on Spark.

Repayment analytics over the installment ledger, an identity graph of
customers and merchants with collusion scoring, and masking and auditing of
personal data, as DataFrame operators and batch or streaming jobs.
"""
