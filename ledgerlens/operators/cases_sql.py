"""Reference SQL (DuckDB dialect) for the case queries."""

from __future__ import annotations

from ledgerlens.operators.collusion_sql import CASE_FILE_CTE
from ledgerlens.operators.identity_sql import GRAPH_CTE, components_sql
from ledgerlens.operators.privacy_sql import MASKED_CUSTOMERS_SQL, MASKED_MERCHANTS_SQL
from ledgerlens.operators.repayment_sql import DEFAULT_TIMING_SQL, half_up

MERCHANT_EXPOSURE_SQL = f"""
{CASE_FILE_CTE},
owed AS (
  SELECT p.merchant_id, strftime(l.due_date, '%Y-%m') AS due_month,
         CASE WHEN p.total_repayable_usd = 0 THEN l.amount_due_usd
              ELSE l.amount_due_usd * p.order_amount_usd / p.total_repayable_usd END AS principal,
         coalesce(cc.component_id = mc.merchant_component, false) AS own
  FROM ledger l JOIN plans p USING (plan_id) LEFT JOIN cc USING (customer_id) LEFT JOIN mc USING (merchant_id)
  WHERE l.status = 'scheduled'
)
SELECT merchant_id, due_month, count(*) AS outstanding_installments, sum(principal) AS outstanding_principal,
       sum(CASE WHEN own THEN principal ELSE 0 END) AS cluster_principal
FROM owed GROUP BY 1, 2
"""

CASE_FILE_BACKTEST_SQL = f"""
{CASE_FILE_CTE},
per AS (
  SELECT r.severity_score, count(DISTINCT r.component_id) AS clusters, count(c.customer_id) AS customers,
         count(*) FILTER (WHERE c.is_confirmed_fraud = 1) AS confirmed
  FROM ranked r LEFT JOIN cc USING (component_id) LEFT JOIN customers c USING (customer_id) GROUP BY 1
),
flagged AS (
  SELECT t.severity_score, sum(p.clusters)::BIGINT AS flagged_clusters, sum(p.customers)::BIGINT AS flagged_customers,
         sum(p.confirmed)::BIGINT AS confirmed_customers
  FROM per t JOIN per p ON p.severity_score >= t.severity_score GROUP BY 1
),
everyone AS (SELECT count(*) AS n FROM customers WHERE is_confirmed_fraud = 1)
SELECT f.*, {half_up('confirmed_customers', 'flagged_customers')} AS precision,
       {half_up('confirmed_customers', 'n')} AS recall
FROM flagged f, everyone
"""

COORDINATED_BUST_OUTS_SQL = f"""
{CASE_FILE_CTE},
busts AS (
  SELECT cc.component_id, t.customer_id, t.first_default_due AS day
  FROM ({DEFAULT_TIMING_SQL}) t JOIN cc USING (customer_id)
  WHERE t.timing = 'bust_out' AND cc.component_id IN (SELECT component_id FROM sizes)
),
starts AS (
  SELECT a.component_id, a.day, count(*) AS together
  FROM (SELECT DISTINCT component_id, day FROM busts) a
  JOIN busts b ON a.component_id = b.component_id AND b.day BETWEEN a.day AND a.day + 29
  GROUP BY 1, 2
),
peaks AS (SELECT component_id, max(together) AS peak_customers FROM starts GROUP BY 1)
SELECT component_id, (SELECT count(*) FROM busts b WHERE b.component_id = p.component_id) AS bust_out_customers,
       peak_customers,
       (SELECT min(s.day) FROM starts s WHERE s.component_id = p.component_id AND s.together = p.peak_customers)
         AS peak_start
FROM peaks p
"""

CASE_MEMBERS_SQL = f"""
{CASE_FILE_CTE},
people AS (
  SELECT 'c_' || customer_id AS node_uid, tax_id_hashed, dob_masked, email_masked FROM ({MASKED_CUSTOMERS_SQL})
  UNION ALL
  SELECT 'm_' || merchant_id, owner_tax_id_hashed, owner_dob_masked, owner_email_masked FROM ({MASKED_MERCHANTS_SQL})
),
linked AS (
  SELECT node_uid, string_agg(DISTINCT id_type, ',' ORDER BY id_type) AS linked_by
  FROM ids WHERE (id_type, id_value) IN
    (SELECT (id_type, id_value) FROM ids GROUP BY id_type, id_value HAVING count(*) >= 2)
  GROUP BY 1
)
SELECT r.component_id, r.rank, r.severity_score, r.cluster_size, r.concentration_metric, r.seasoned_delinquency_rate,
       comp.node_uid, comp.node_type, linked.linked_by, people.tax_id_hashed, people.dob_masked, people.email_masked
FROM ranked r JOIN comp USING (component_id) LEFT JOIN linked USING (node_uid) LEFT JOIN people USING (node_uid)
"""

FRAUD_PROXIMITY_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
near(hop, node_uid, nearest) AS (
  SELECT 0, 'c_' || customer_id, {{'links': 0, 'uid': 'c_' || customer_id}} FROM customers WHERE is_confirmed_fraud = 1
  UNION ALL
  SELECT n.hop + 1, k.dst, min({{'links': n.nearest.links + k.step, 'uid': n.nearest.uid}})
  FROM near n JOIN (SELECT src, dst, 1 AS step FROM links UNION ALL SELECT node_uid, node_uid, 0 FROM nodes) k
    ON k.src = n.node_uid
  WHERE n.hop < 10 GROUP BY 1, 2
)
SELECT n.node_uid, n.node_type, n.node_id, r.nearest.links AS links, r.nearest.uid AS nearest_fraud_uid
FROM near r JOIN nodes n USING (node_uid) WHERE r.hop = 10 AND r.nearest.links > 0
"""

SELF_DEALING_ORDERS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}
SELECT p.plan_id, p.customer_id, p.merchant_id, c.component_id, p.order_amount_usd, p.created_at
FROM plans p JOIN comp c ON c.node_uid = 'c_' || p.customer_id
JOIN comp m ON m.node_uid = 'm_' || p.merchant_id AND m.component_id = c.component_id
"""
