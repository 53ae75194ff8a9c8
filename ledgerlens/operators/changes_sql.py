"""Reference SQL (DuckDB dialect) for snapshots under the change feed and the table checks."""

from __future__ import annotations

from ledgerlens.sources.schemas import RAW_SCHEMAS


def apply_changes_sql(table: str, key: str, image: str, usable: str = "true") -> str:
    """Next snapshot of ``table``: the highest change_id per key wins, among ``usable`` changes."""
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    image_cols = ", ".join(f"record_id AS {c}" if c == key else f"{image}.{c} AS {c}" for c in cols)
    return f"""
WITH ch AS (SELECT DISTINCT ON (change_id) change_id, record_id, operation, {image}
            FROM pii_changes WHERE target_table = '{table}' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
            AND ({usable})),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY change_id DESC) AS rn FROM ch)
      WHERE rn = 1)
SELECT {", ".join(cols)} FROM {table} WHERE {key} NOT IN (SELECT record_id FROM w)
UNION ALL
SELECT {image_cols} FROM w WHERE operation IN ('INSERT', 'UPDATE')
"""


APPLY_CHANGES_SQL = apply_changes_sql("customers", "customer_id", "customer_row",
                                      "operation = 'DELETE' OR customer_row.customer_id = record_id")
APPLY_MERCHANT_CHANGES_SQL = apply_changes_sql("merchants", "merchant_id", "merchant_row")
APPLY_INSTRUMENT_CHANGES_SQL = apply_changes_sql("payment_instruments", "instrument_id", "instrument_row")

_CUSTOMER_COLUMNS = [f.name for f in RAW_SCHEMAS["customers"].fields if f.name != "customer_id"]

SNAPSHOT_CHANGES_SQL = f"""
WITH after AS ({APPLY_CHANGES_SQL})
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'INSERT' WHEN a.customer_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS operation
FROM customers b FULL OUTER JOIN after a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR {" OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _CUSTOMER_COLUMNS)}
"""

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END"

NORMALIZE_INSTALLMENTS_SQL = f"""
SELECT installment_id, plan_id, installment_no, {_DATE.format(c='due_date')} AS due_date, amount_due_usd,
       {_DATE.format(c='paid_date')} AS paid_date, paid_amount_usd, late_fee_usd, nullif(status, '') AS status
FROM installments
"""

TABLE_COUNTS_SQL = """
SELECT 'merchants' AS table_name, count(*) AS row_count FROM merchants
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'payment_instruments', count(*) FROM payment_instruments
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'installments', count(*) FROM installments
"""


def _constraint_sql() -> str:
    from ledgerlens.sources.schemas import LEDGER_AND_PARTY_TABLES, OPTIONAL_COLUMNS, PRIMARY_KEYS, REFERENCES
    parts = []
    for t in LEDGER_AND_PARTY_TABLES:
        key = PRIMARY_KEYS[t]
        parts.append(f"SELECT '{t}' AS table_name, 'duplicate_key' AS rule, '{key}' AS column_name, "
                     f"coalesce(sum(n), 0) AS violation_count FROM (SELECT count(*) AS n FROM {t} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
        for f in RAW_SCHEMAS[t].fields:
            if f.name in OPTIONAL_COLUMNS.get(t, ()):
                continue
            blank = f" OR {f.name} = ''" if f.dataType.simpleString() == "string" else ""
            parts.append(f"SELECT '{t}', 'missing', '{f.name}', count(*) FROM {t} "
                         f"WHERE {f.name} IS NULL{blank}")
    for child, col, parent, pkey in REFERENCES:
        parts.append(f"SELECT '{child}', 'orphan', '{col}', count(*) FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")
    union = "\nUNION ALL ".join(parts)
    return f"SELECT table_name, rule, column_name, violation_count::BIGINT AS violation_count " \
           f"FROM ({union}) WHERE violation_count > 0"


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def _load_sql() -> str:
    from ledgerlens.sources.schemas import DATE_COLUMNS, LEDGER_AND_PARTY_TABLES
    parts = []
    for t in LEDGER_AND_PARTY_TABLES:
        cols = []
        for f in RAW_SCHEMAS[t].fields:
            if f.name in DATE_COLUMNS.get(t, ()):
                cols.append(_DATE.format(c=f.name))
            elif f.dataType.simpleString() == "string":
                cols.append(f"nullif({f.name}, '')")
            else:
                cols.append(f.name)
        parts.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
                     f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t})) AS rows_written")
    return "\nUNION ALL ".join(parts)


LOAD_RAW_TABLES_SQL = _load_sql()


_USABLE_CTE = """
usable AS (
  SELECT DISTINCT ON (change_id) * FROM pii_changes
  WHERE target_table = 'customers'
    AND (operation = 'DELETE' OR (operation IN ('INSERT', 'UPDATE') AND customer_row.customer_id = record_id))
)"""

_ALTERED = ", ".join(f"CASE WHEN before.{c} IS DISTINCT FROM record.{c} THEN '{c}' END"
                     for c in ["customer_id", *_CUSTOMER_COLUMNS])

CUSTOMER_CHANGE_HISTORY_SQL = f"""
WITH {_USABLE_CTE},
records AS (
  SELECT customer_id, -1 AS change_id, NULL AS changed_at, NULL AS actor, 'GIVEN' AS operation, customers AS record
  FROM customers
  UNION ALL
  SELECT record_id, change_id, changed_at, coalesce(actor, 'sqlite_session_user'), operation,
         CASE WHEN operation <> 'DELETE' THEN customer_row END FROM usable
),
placed AS (SELECT *, lag(record) OVER w AS before, count(*) FILTER (WHERE change_id >= 0) OVER w AS version
           FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY change_id))
SELECT change_id, customer_id, version, changed_at, actor, operation,
       CASE WHEN before IS NOT NULL AND record IS NOT NULL THEN concat_ws(',', {_ALTERED}) END AS changed_columns
FROM placed WHERE change_id >= 0
"""

ERASED_CUSTOMERS_SQL = f"""
WITH {_USABLE_CTE},
erased AS (SELECT record_id AS customer_id FROM usable GROUP BY 1 HAVING arg_max(operation, change_id) = 'DELETE'),
feed AS (SELECT DISTINCT ON (change_id) * FROM pii_changes WHERE customer_row IS NOT NULL OR instrument_row IS NOT NULL)
SELECT customer_id,
       (SELECT count(*) FROM payment_instruments i WHERE i.customer_id = e.customer_id) AS instruments_removed,
       (SELECT count(*) FROM feed f WHERE f.customer_row.customer_id = e.customer_id
          OR f.instrument_row.customer_id = e.customer_id
          OR (f.target_table = 'customers' AND f.record_id = e.customer_id)) AS images_removed
FROM erased e
"""
