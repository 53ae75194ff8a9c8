"""Reference SQL (DuckDB dialect) for the audit log and its detectors."""

from __future__ import annotations

AUDIT_CTE = """
audit AS (
  SELECT DISTINCT change_id AS id, changed_at AS action_timestamp, target_table, operation,
         coalesce(actor, 'sqlite_session_user') AS actor
  FROM pii_changes
  WHERE target_table IN ('customers', 'merchants', 'payment_instruments')
    AND operation IN ('INSERT', 'UPDATE', 'DELETE')
)"""

AUDIT_LOG_SQL = f"""
WITH {AUDIT_CTE}
SELECT id, action_timestamp, target_table, operation, actor FROM audit
"""

OFF_HOURS_WRITES_SQL = f"""
WITH {AUDIT_CTE}
SELECT id, action_timestamp, target_table, operation, actor FROM audit
WHERE hour(timezone('UTC', action_timestamp)) >= 22 OR hour(timezone('UTC', action_timestamp)) < 6
"""

_BURSTS = f"""
WITH {AUDIT_CTE},
counted AS (
  SELECT *, count(*) OVER (PARTITION BY actor ORDER BY epoch_us(action_timestamp)
                           RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS writes_in_window
  FROM audit
)"""

WRITE_BURSTS_SQL = f"""
{_BURSTS}
SELECT id, actor, action_timestamp, writes_in_window FROM counted WHERE writes_in_window > 50
"""

_UNTICKETED = """
SELECT a.* FROM audit a
WHERE NOT EXISTS (
  SELECT 1 FROM access_tickets t
  WHERE t.status = 'approved' AND t.actor = a.actor AND t.target_table = a.target_table
    AND t.actor <> 'sqlite_session_user'
    AND t.valid_from <= a.action_timestamp AND a.action_timestamp < t.valid_to
)"""

UNTICKETED_WRITES_SQL = f"""
WITH {AUDIT_CTE}
SELECT id, action_timestamp, target_table, operation, actor FROM ({_UNTICKETED})
"""

SECURITY_ALERTS_SQL = f"""
{_BURSTS}
SELECT id, 'off_hours' AS alert_type, actor, action_timestamp, target_table FROM audit
WHERE hour(timezone('UTC', action_timestamp)) >= 22 OR hour(timezone('UTC', action_timestamp)) < 6
UNION ALL
SELECT id, 'burst', actor, action_timestamp, target_table FROM counted WHERE writes_in_window > 50
UNION ALL
SELECT id, 'unticketed', actor, action_timestamp, target_table FROM ({_UNTICKETED})
"""

WRITE_BURSTS_STREAM_SQL = f"""
WITH {AUDIT_CTE},
starts AS (
  SELECT a.actor, s.window_start
  FROM audit a,
       LATERAL (SELECT to_timestamp((floor(epoch_us(a.action_timestamp) / 10000000)::BIGINT - k) * 10)
                AS window_start FROM range(0, 6) r(k)) s
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, actor, count(*) AS writes
FROM starts GROUP BY 1, 2, 3 HAVING count(*) > 50
"""

CHANGE_FEED_QUARANTINE_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM pii_changes
            WHERE target_table IN ('customers', 'merchants', 'payment_instruments')),
f AS (
  SELECT change_id, target_table, operation, record_id,
         CASE target_table WHEN 'customers' THEN customer_row IS NOT NULL
                           WHEN 'merchants' THEN merchant_row IS NOT NULL
                           ELSE instrument_row IS NOT NULL END AS has_image,
         CASE target_table WHEN 'customers' THEN customer_row.customer_id
                           WHEN 'merchants' THEN merchant_row.merchant_id
                           ELSE instrument_row.instrument_id END AS image_key
  FROM ch
)
SELECT change_id, target_table, 'bad_operation' AS reason FROM f
WHERE operation IS NULL OR operation NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION ALL
SELECT change_id, target_table, 'missing_image' FROM f WHERE operation IN ('INSERT', 'UPDATE') AND NOT has_image
UNION ALL
SELECT change_id, target_table, 'key_mismatch' FROM f WHERE has_image AND image_key IS DISTINCT FROM record_id
"""

TICKET_USAGE_SQL = """
SELECT ticket_id, any_value(ticket_ref) AS ticket_ref, any_value(t.actor) AS actor,
       any_value(t.target_table) AS target_table, count(change_id) AS writes, count(DISTINCT record_id) AS records,
       min(changed_at) AS first_write_at, max(changed_at) AS last_write_at
FROM access_tickets t LEFT JOIN (
  SELECT DISTINCT change_id, actor, target_table, record_id, changed_at FROM pii_changes
  WHERE target_table IN ('customers', 'merchants', 'payment_instruments')
    AND operation IN ('INSERT', 'UPDATE', 'DELETE')) c
  ON c.actor = t.actor AND c.target_table = t.target_table AND changed_at >= valid_from AND changed_at < valid_to
WHERE status = 'approved'
GROUP BY ticket_id
"""
