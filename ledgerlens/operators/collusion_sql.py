"""Reference SQL (DuckDB dialect) for the collusion-scoring queries.

Clusters come from the ten-round label propagation of
:mod:`ledgerlens.operators.identity_sql`; the ledger from
:mod:`ledgerlens.operators.repayment_sql`.  The merchant examined by default
is the one with the highest seasoned rate, ties to the smallest id.
"""

from __future__ import annotations

from ledgerlens.operators.identity_sql import GRAPH_CTE, components_sql
from ledgerlens.operators.repayment_sql import LEDGER_CTE, MERCHANT_DELINQUENCY_SQL, half_up

RISKIEST_MERCHANT_SQL = f"""
SELECT merchant_id FROM ({MERCHANT_DELINQUENCY_SQL}) ORDER BY seasoned_rate DESC, merchant_id LIMIT 1
"""

# Clusters, ledger counts per plan and the cluster split by node type.
CASE_FILE_CTE = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}, {LEDGER_CTE},
pc AS (
  SELECT plan_id, count(*) AS n, count(*) FILTER (WHERE matured) AS m,
         count(*) FILTER (WHERE matured AND dflt) AS md
  FROM ledger GROUP BY plan_id
),
sizes AS (SELECT component_id, count(*) AS cluster_size FROM comp GROUP BY 1 HAVING count(*) >= 2),
cc AS (SELECT node_id AS customer_id, component_id FROM comp WHERE node_type = 'customer'),
mc AS (SELECT node_id AS merchant_id, component_id AS merchant_component FROM comp WHERE node_type = 'merchant'),
cust_dl AS (
  SELECT p.customer_id, coalesce(sum(pc.m), 0) AS m, coalesce(sum(pc.md), 0) AS md
  FROM plans p LEFT JOIN pc USING (plan_id) GROUP BY 1
),
member_plans AS (
  SELECT p.plan_id, p.customer_id, p.merchant_id, p.order_amount_usd, cc.component_id,
         coalesce(mc.merchant_component = cc.component_id, false) AS internal
  FROM plans p JOIN cc USING (customer_id) LEFT JOIN mc USING (merchant_id)
  WHERE cc.component_id IN (SELECT component_id FROM sizes)
),
conc AS (
  SELECT component_id, count(*) AS b1, count(*) FILTER (WHERE internal) AS a1,
         sum(CASE WHEN internal THEN order_amount_usd ELSE 0 END) AS internal_amount,
         sum(order_amount_usd) AS total_amount
  FROM member_plans GROUP BY 1
),
dl AS (
  SELECT cc.component_id, sum(pc.n) AS n, sum(pc.m) AS b2, sum(pc.md) AS a2
  FROM pc JOIN plans p USING (plan_id) JOIN cc USING (customer_id)
  WHERE cc.component_id IN (SELECT component_id FROM sizes)
  GROUP BY 1
),
case_x AS (
  SELECT s.component_id, s.cluster_size,
         CASE WHEN coalesce(c.b1, 0) > 0 THEN c.a1 ELSE 0 END AS a1,
         CASE WHEN coalesce(c.b1, 0) > 0 THEN c.b1 ELSE 1 END AS b1,
         CASE WHEN coalesce(d.b2, 0) > 0 THEN d.a2 ELSE 0 END AS a2,
         CASE WHEN coalesce(d.b2, 0) > 0 THEN d.b2 ELSE 1 END AS b2
  FROM sizes s LEFT JOIN conc c USING (component_id) LEFT JOIN dl d USING (component_id)
),
case_file AS (
  SELECT *, cluster_size * 1000 + ((a1::HUGEINT * b2 * 100 + a2::HUGEINT * b1 * 100) * 200 + b1::HUGEINT * b2)
            // (2 * b1::HUGEINT * b2) AS cents
  FROM case_x
),
ranked AS (
  SELECT component_id, cluster_size::BIGINT AS cluster_size,
         {half_up('a1', 'b1')} AS concentration_metric, {half_up('a2', 'b2')} AS seasoned_delinquency_rate,
         cents::DOUBLE / 100 AS severity_score, (rank() OVER (ORDER BY cents DESC))::INT AS rank,
         a1::DOUBLE / b1 AS conc, a2::DOUBLE / b2 AS delinq
  FROM case_file
)"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH t AS ({RISKIEST_MERCHANT_SQL})
SELECT customer_id, count(*) AS total_plans,
       count(*) FILTER (WHERE merchant_id = (SELECT merchant_id FROM t)) AS plans_at_merchant,
       {half_up("count(*) FILTER (WHERE merchant_id = (SELECT merchant_id FROM t))", "count(*)")}
         AS order_concentration
FROM plans GROUP BY customer_id
"""

CUSTOMER_DELINQUENCY_SQL = f"""
WITH {LEDGER_CTE},
pc AS (SELECT plan_id, count(*) FILTER (WHERE matured) AS m, count(*) FILTER (WHERE matured AND dflt) AS md
       FROM ledger GROUP BY plan_id),
c AS (SELECT p.customer_id, coalesce(sum(pc.m), 0) AS m, coalesce(sum(pc.md), 0) AS md
      FROM plans p LEFT JOIN pc USING (plan_id) GROUP BY 1)
SELECT customer_id, m::BIGINT AS matured_installments, md::BIGINT AS matured_defaults,
       {half_up('md', 'm')} AS seasoned_default_rate
FROM c
"""

MERCHANT_COLLUSION_SQL = f"""
{CASE_FILE_CTE},
t AS ({RISKIEST_MERCHANT_SQL}),
mem AS (SELECT customer_id, component_id FROM cc
        WHERE component_id IN (SELECT merchant_component FROM mc WHERE merchant_id = (SELECT merchant_id FROM t))),
cn AS (SELECT customer_id, count(*) AS total_plans,
              count(*) FILTER (WHERE merchant_id = (SELECT merchant_id FROM t)) AS plans_at
       FROM plans WHERE customer_id IN (SELECT customer_id FROM mem) GROUP BY 1)
SELECT cn.customer_id, mem.component_id, cn.total_plans::BIGINT AS total_plans,
       cn.plans_at::BIGINT AS plans_at_merchant, {half_up('cn.plans_at', 'cn.total_plans')} AS order_concentration,
       coalesce(d.m, 0)::BIGINT AS matured_installments, coalesce(d.md, 0)::BIGINT AS matured_defaults,
       coalesce({half_up('d.md', 'd.m')}, 0.0) AS seasoned_default_rate
FROM cn JOIN mem USING (customer_id) LEFT JOIN cust_dl d USING (customer_id)
WHERE cn.plans_at >= 0.5 * cn.total_plans
"""

ALL_MERCHANT_COLLUSION_SQL = f"""
{CASE_FILE_CTE},
tot AS (SELECT customer_id, count(*) AS total_plans FROM plans GROUP BY 1),
pm AS (SELECT customer_id, merchant_id, count(*) AS plans_at FROM plans GROUP BY 1, 2),
pairs AS (
  SELECT mc.merchant_id, cc.customer_id, cc.component_id, tot.total_plans, coalesce(pm.plans_at, 0) AS plans_at
  FROM mc JOIN cc ON cc.component_id = mc.merchant_component
  JOIN tot USING (customer_id)
  LEFT JOIN pm ON pm.customer_id = cc.customer_id AND pm.merchant_id = mc.merchant_id
)
SELECT x.merchant_id, x.customer_id, x.component_id, x.total_plans::BIGINT AS total_plans,
       x.plans_at::BIGINT AS plans_at_merchant, {half_up('x.plans_at', 'x.total_plans')} AS order_concentration,
       coalesce(d.m, 0)::BIGINT AS matured_installments, coalesce(d.md, 0)::BIGINT AS matured_defaults,
       coalesce({half_up('d.md', 'd.m')}, 0.0) AS seasoned_default_rate
FROM pairs x LEFT JOIN cust_dl d USING (customer_id)
WHERE x.plans_at >= 0.5 * x.total_plans
"""

CLUSTER_CONCENTRATION_SQL = f"""
{CASE_FILE_CTE}
SELECT component_id, {half_up('a1', 'b1')} AS intra_cluster_order_concentration FROM conc
"""

CLUSTER_SPEND_CONCENTRATION_SQL = f"""
{CASE_FILE_CTE}
SELECT component_id, internal_amount::DOUBLE AS internal_amount, total_amount::DOUBLE AS total_amount,
       internal_amount::DOUBLE / total_amount AS spend_concentration
FROM conc WHERE total_amount > 0
"""

CLUSTER_DELINQUENCY_SQL = f"""
{CASE_FILE_CTE}
SELECT component_id, {half_up('a2', 'b2')} AS seasoned_default_rate FROM dl
"""

CLUSTER_CASE_FILE_SQL = f"""
{CASE_FILE_CTE}
SELECT component_id, cluster_size, concentration_metric, seasoned_delinquency_rate, severity_score, rank
FROM ranked
"""

CLUSTER_LOSS_EXPOSURE_SQL = f"""
{CASE_FILE_CTE},
credit AS (
  SELECT cc.component_id, count(*) AS num_customers, coalesce(sum(c.credit_limit_usd), 0) AS total_credit_limit
  FROM cc LEFT JOIN customers c USING (customer_id)
  WHERE cc.component_id IN (SELECT component_id FROM sizes) GROUP BY 1
),
unpaid AS (
  SELECT cc.component_id, sum(l.amount_due_usd - coalesce(l.paid_amount_usd, 0)) AS unpaid, count(*) AS n
  FROM ledger l JOIN plans p USING (plan_id) JOIN cc USING (customer_id)
  WHERE l.matured AND l.dflt AND cc.component_id IN (SELECT component_id FROM sizes)
  GROUP BY 1
)
SELECT s.component_id, coalesce(c.num_customers, 0)::BIGINT AS num_customers,
       coalesce(c.total_credit_limit, 0)::DOUBLE AS total_credit_limit,
       coalesce(u.unpaid, 0)::DOUBLE AS unpaid_default_amount, coalesce(u.n, 0)::BIGINT AS defaulted_installments
FROM sizes s LEFT JOIN credit c USING (component_id) LEFT JOIN unpaid u USING (component_id)
"""

TRIAGE_QUEUE_SQL = f"""
{CASE_FILE_CTE},
cleared AS (
  SELECT DISTINCT comp.component_id FROM cleared_parties cp JOIN comp
    ON comp.node_type = cp.node_type AND comp.node_id = cp.node_id
)
SELECT component_id, cluster_size, concentration_metric, seasoned_delinquency_rate, severity_score, rank
FROM ranked
WHERE cluster_size >= 3 AND conc >= 0.5 AND delinq >= 0.5
  AND component_id NOT IN (SELECT component_id FROM cleared)
ORDER BY rank, component_id LIMIT 20
"""

CLUSTER_DEFAULT_TIMING_SQL = f"""
{CASE_FILE_CTE},
r AS (
  SELECT p.customer_id, l.due_date, l.installment_id, l.dflt,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY l.due_date, l.installment_id) AS pos
  FROM ledger l JOIN plans p USING (plan_id) WHERE l.matured
),
f AS (SELECT customer_id, min(pos) FILTER (WHERE dflt) - 1 AS clean FROM r GROUP BY 1),
timed AS (
  SELECT o.customer_id,
         CASE WHEN f.clean IS NULL THEN 'none' WHEN f.clean = 0 THEN 'early'
              WHEN f.clean >= 3 THEN 'bust_out' ELSE 'other' END AS timing
  FROM (SELECT DISTINCT customer_id FROM plans) o LEFT JOIN f USING (customer_id)
),
per AS (
  SELECT cc.component_id, count(*) AS n, count(*) FILTER (WHERE timing = 'early') AS early,
         count(*) FILTER (WHERE timing = 'bust_out') AS bust_out,
         count(*) FILTER (WHERE timing = 'other') AS other, count(*) FILTER (WHERE timing = 'none') AS none
  FROM timed JOIN cc USING (customer_id) GROUP BY 1
)
SELECT s.component_id, coalesce(per.n, 0)::BIGINT AS customers_with_plans, coalesce(early, 0)::BIGINT AS early,
       coalesce(bust_out, 0)::BIGINT AS bust_out, coalesce(other, 0)::BIGINT AS other,
       coalesce(none, 0)::BIGINT AS none
FROM sizes s LEFT JOIN per USING (component_id)
"""
