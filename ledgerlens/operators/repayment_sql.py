"""Reference SQL (DuckDB dialect) for the repayment queries.

Each constant states, independently of the Spark code, what one repayment
query returns over the raw tables registered as views under their own names.
The tests run them with DuckDB and compare results row by row.
"""

from __future__ import annotations

# Typed, de-duplicated installments.  Dates must be strict yyyy-MM-dd text.
LEDGER_CTE = r"""
inst AS (
  SELECT DISTINCT installment_id, plan_id, installment_no,
         CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(due_date AS DATE) END AS due_date,
         amount_due_usd,
         CASE WHEN regexp_full_match(paid_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(paid_date AS DATE) END AS paid_date,
         paid_amount_usd, late_fee_usd, status,
         coalesce(status IN ('late', 'missed', 'written_off'), false) AS dflt
  FROM installments
),
ledger AS (
  SELECT *, coalesce(due_date <= DATE '2026-07-01', false) AS matured FROM inst
),
typed_plans AS (
  SELECT plan_id, customer_id, merchant_id, order_amount_usd,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(created_at AS DATE) END AS created
  FROM plans
)"""


def half_up(num: str, den: str, places: int = 4) -> str:
    """SQL for num/den rounded half up from the exact fraction; NULL when den is 0."""
    s = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN (((({num})::HUGEINT * {2 * s} + ({den})) // (2 * ({den})))"
            f"::DOUBLE / {s}) END)")


VINTAGE_CURVE_SQL = f"""
WITH {LEDGER_CTE},
m AS (
  SELECT strftime(p.created, '%Y-%m') AS cohort_month,
         (12 * (year(l.due_date) - year(p.created)) + month(l.due_date) - month(p.created))::INT AS months_on_book,
         count(*) AS due, count(*) FILTER (WHERE l.dflt) AS defaults
  FROM ledger l JOIN typed_plans p USING (plan_id)
  WHERE l.matured AND p.created IS NOT NULL
  GROUP BY 1, 2
),
c AS (
  SELECT cohort_month, months_on_book,
         sum(due) OVER w AS cd, sum(defaults) OVER w AS cdef
  FROM m
  WINDOW w AS (PARTITION BY cohort_month ORDER BY months_on_book
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT cohort_month, months_on_book, cd::BIGINT AS installments_due,
       {half_up('cdef', 'cd')} AS cumulative_default_rate
FROM c
"""

ALL_MERCHANT_VINTAGE_CURVES_SQL = f"""
WITH {LEDGER_CTE},
m AS (
  SELECT p.merchant_id, strftime(p.created, '%Y-%m') AS cohort_month,
         (12 * (year(l.due_date) - year(p.created)) + month(l.due_date) - month(p.created))::INT AS months_on_book,
         count(*) AS due, count(*) FILTER (WHERE l.dflt) AS defaults
  FROM ledger l JOIN typed_plans p USING (plan_id)
  WHERE l.matured AND p.created IS NOT NULL
  GROUP BY 1, 2, 3
),
c AS (
  SELECT merchant_id, cohort_month, months_on_book,
         sum(due) OVER w AS cd, sum(defaults) OVER w AS cdef
  FROM m
  WINDOW w AS (PARTITION BY merchant_id, cohort_month ORDER BY months_on_book
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT merchant_id, cohort_month, months_on_book, cd::BIGINT AS installments_due,
       {half_up('cdef', 'cd')} AS cumulative_default_rate
FROM c
"""

MISSED_STREAKS_SQL = f"""
WITH {LEDGER_CTE},
d AS (SELECT DISTINCT plan_id, installment_no FROM ledger WHERE dflt AND installment_no IS NOT NULL),
g AS (SELECT plan_id, installment_no,
             installment_no - row_number() OVER (PARTITION BY plan_id ORDER BY installment_no) AS island
      FROM d)
SELECT plan_id, count(*)::BIGINT AS streak_length, min(installment_no)::INT AS start_no,
       max(installment_no)::INT AS end_no
FROM g GROUP BY plan_id, island
"""

LONGEST_MISSED_STREAK_SQL = f"""
WITH {LEDGER_CTE},
d AS (SELECT DISTINCT plan_id, installment_no FROM ledger WHERE dflt AND installment_no IS NOT NULL),
g AS (SELECT plan_id, installment_no,
             installment_no - row_number() OVER (PARTITION BY plan_id ORDER BY installment_no) AS island
      FROM d),
s AS (SELECT plan_id, count(*) AS len, min(installment_no) AS s, max(installment_no) AS e
      FROM g GROUP BY plan_id, island),
b AS (SELECT plan_id, arg_min(struct_pack(len := len, s := s, e := e), (-len, s)) AS best
      FROM s GROUP BY plan_id)
SELECT p.plan_id, coalesce(b.best.len, 0)::BIGINT AS longest_missed_streak,
       b.best.s::INT AS streak_start_installment_no, b.best.e::INT AS streak_end_installment_no
FROM plans p LEFT JOIN b USING (plan_id)
"""

DAILY_COLLECTIONS_SQL = f"""
WITH {LEDGER_CTE}
SELECT p.merchant_id, l.paid_date, sum(coalesce(l.paid_amount_usd, 0))::DOUBLE AS collected_that_day
FROM ledger l JOIN plans p USING (plan_id)
WHERE l.paid_date IS NOT NULL
GROUP BY 1, 2
"""

ROLLING_COLLECTIONS_SQL = f"""
WITH {LEDGER_CTE},
d AS (
  SELECT p.merchant_id, l.paid_date, sum(coalesce(l.paid_amount_usd, 0))::DOUBLE AS collected_that_day
  FROM ledger l JOIN plans p USING (plan_id)
  WHERE l.paid_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.merchant_id, a.paid_date, a.collected_that_day,
       sum(b.collected_that_day)::DOUBLE AS rolling_30d_collected
FROM d a JOIN d b ON a.merchant_id = b.merchant_id
 AND b.paid_date BETWEEN a.paid_date - INTERVAL 29 DAY AND a.paid_date
GROUP BY 1, 2, 3
"""

_MERCHANT_COUNTS = f"""
WITH {LEDGER_CTE},
c AS (
  SELECT p.merchant_id, count(*) AS n, count(*) FILTER (WHERE l.dflt) AS d,
         count(*) FILTER (WHERE l.matured) AS m,
         count(*) FILTER (WHERE l.matured AND l.dflt) AS md
  FROM ledger l JOIN plans p USING (plan_id)
  GROUP BY 1
),
mc AS (
  SELECT mm.merchant_id, mm.name, coalesce(c.n, 0) AS n, coalesce(c.d, 0) AS d,
         coalesce(c.m, 0) AS m, coalesce(c.md, 0) AS md
  FROM merchants mm LEFT JOIN c USING (merchant_id)
)"""

MERCHANT_DELINQUENCY_SQL = f"""
{_MERCHANT_COUNTS}
SELECT merchant_id, name, coalesce({half_up('d', 'n')}, 0.0) AS naive_rate,
       coalesce({half_up('d', 'm')}, 0.0) AS seasoned_rate
FROM mc
"""

MERCHANT_DELINQUENCY_RANKING_SQL = f"""
{_MERCHANT_COUNTS},
r AS (
  SELECT *, rank() OVER (ORDER BY CASE WHEN n > 0 THEN d::DOUBLE / n ELSE 0.0 END DESC) AS naive_rank,
         rank() OVER (ORDER BY CASE WHEN m > 0 THEN d::DOUBLE / m ELSE 0.0 END DESC) AS seasoned_rank
  FROM mc
)
SELECT merchant_id, name, coalesce({half_up('d', 'n')}, 0.0) AS naive_rate, naive_rank::INT AS naive_rank,
       coalesce({half_up('d', 'm')}, 0.0) AS seasoned_rate, seasoned_rank::INT AS seasoned_rank,
       (naive_rank - seasoned_rank)::INT AS rank_delta
FROM r
"""

MATERIAL_RANK_CHANGES_SQL = f"""
SELECT * FROM ({MERCHANT_DELINQUENCY_RANKING_SQL}) WHERE abs(rank_delta) >= 5
"""

MATURED_MERCHANT_DELINQUENCY_SQL = f"""
{_MERCHANT_COUNTS}
SELECT merchant_id, m::BIGINT AS matured_installments, md::BIGINT AS matured_defaults,
       coalesce({half_up('md', 'm')}, 0.0) AS seasoned_rate,
       (rank() OVER (ORDER BY CASE WHEN m > 0 THEN md::DOUBLE / m ELSE 0.0 END DESC))::INT AS seasoned_rank
FROM mc
"""

PLAN_MATURITY_SQL = f"""
WITH {LEDGER_CTE}
SELECT plan_id, count(*) FILTER (WHERE matured)::BIGINT AS matured_count,
       count(*) FILTER (WHERE matured AND dflt)::BIGINT AS defaulted_count
FROM ledger GROUP BY plan_id
"""

COHORT_DELINQUENCY_SQL = f"""
WITH {LEDGER_CTE},
pc AS (
  SELECT plan_id, count(*) FILTER (WHERE matured) AS m, count(*) FILTER (WHERE matured AND dflt) AS md
  FROM ledger GROUP BY plan_id
),
c AS (
  SELECT date_trunc('month', p.created)::DATE AS cohort_month, count(*) AS total_plans,
         sum(pc.m) AS tm, sum(pc.md) AS tmd
  FROM pc JOIN typed_plans p USING (plan_id)
  WHERE p.created IS NOT NULL
  GROUP BY 1
)
SELECT cohort_month, total_plans::BIGINT AS total_plans, tm::BIGINT AS total_matured_installments,
       tmd::BIGINT AS total_matured_defaulted, {half_up('tmd', 'tm')} AS seasoned_delinquency_rate
FROM c
"""

DEFAULT_TIMING_SQL = f"""
WITH {LEDGER_CTE},
r AS (
  SELECT p.customer_id, l.installment_id, l.due_date, l.dflt,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY l.due_date, l.installment_id) AS pos
  FROM ledger l JOIN plans p USING (plan_id)
  WHERE l.matured
),
f AS (
  SELECT customer_id, count(*) AS n, min(pos) FILTER (WHERE dflt) AS first_pos
  FROM r GROUP BY customer_id
),
c AS (
  SELECT f.customer_id, f.n, f.first_pos - 1 AS clean, r.due_date AS first_due
  FROM f LEFT JOIN r ON r.customer_id = f.customer_id AND r.pos = f.first_pos
)
SELECT o.customer_id, coalesce(c.n, 0)::BIGINT AS matured_installments,
       c.clean::BIGINT AS clean_before_first_default, c.first_due AS first_default_due,
       CASE WHEN c.clean IS NULL THEN 'none' WHEN c.clean = 0 THEN 'early'
            WHEN c.clean >= 3 THEN 'bust_out' ELSE 'other' END AS timing
FROM (SELECT DISTINCT customer_id FROM plans) o LEFT JOIN c USING (customer_id)
"""

# The merchant examined by default: highest seasoned rate, ties to the smallest id.
RISKIEST_MERCHANT_SQL = f"""
SELECT merchant_id FROM ({MERCHANT_DELINQUENCY_SQL}) ORDER BY seasoned_rate DESC, merchant_id LIMIT 1
"""

MERCHANT_VINTAGE_CURVE_SQL = f"""
WITH {LEDGER_CTE},
m AS (
  SELECT strftime(p.created, '%Y-%m') AS cohort_month,
         (12 * (year(l.due_date) - year(p.created)) + month(l.due_date) - month(p.created))::INT AS months_on_book,
         count(*) AS due, count(*) FILTER (WHERE l.dflt) AS defaults
  FROM ledger l JOIN typed_plans p USING (plan_id)
  WHERE l.matured AND p.created IS NOT NULL AND p.merchant_id = ({RISKIEST_MERCHANT_SQL})
  GROUP BY 1, 2
),
c AS (
  SELECT cohort_month, months_on_book, sum(due) OVER w AS cd, sum(defaults) OVER w AS cdef
  FROM m
  WINDOW w AS (PARTITION BY cohort_month ORDER BY months_on_book
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT cohort_month, months_on_book, cd::BIGINT AS installments_due,
       {half_up('cdef', 'cd')} AS cumulative_default_rate
FROM c
"""

REPAYMENT_REPORT_SQL = f"""
SELECT 'vintage_curve' AS result_name, count(*) AS row_count FROM ({VINTAGE_CURVE_SQL})
UNION ALL SELECT 'longest_missed_streak', count(*) FROM ({LONGEST_MISSED_STREAK_SQL})
UNION ALL SELECT 'rolling_collections', count(*) FROM ({ROLLING_COLLECTIONS_SQL})
UNION ALL SELECT 'merchant_delinquency_ranking', count(*) FROM ({MERCHANT_DELINQUENCY_RANKING_SQL})
"""

WRITE_LAYOUT_SQL = """
SELECT 'plans' AS table_name, count(*) AS row_count FROM plans
UNION ALL SELECT 'installments', count(*) FROM installments
"""

ROLL_RATES_SQL = f"""
WITH {LEDGER_CTE},
per_no AS (
  SELECT plan_id, installment_no, max(dflt::INT) AS d, min(due_date) AS due_date
  FROM ledger WHERE matured GROUP BY 1, 2
),
pairs AS (
  SELECT b.plan_id, b.due_date, a.d AS prev_d, b.d
  FROM per_no a JOIN per_no b ON a.plan_id = b.plan_id AND b.installment_no = a.installment_no + 1
),
c AS (
  SELECT p.merchant_id, strftime(x.due_date, '%Y-%m') AS month,
         count(*) FILTER (WHERE prev_d = 0) AS cp, count(*) FILTER (WHERE prev_d = 0 AND d = 1) AS r,
         count(*) FILTER (WHERE prev_d = 1) AS dp, count(*) FILTER (WHERE prev_d = 1 AND d = 0) AS cu
  FROM pairs x JOIN plans p USING (plan_id) GROUP BY 1, 2
)
SELECT merchant_id, month, cp AS current_pairs, r AS rolled_to_default, {half_up('r', 'cp')} AS roll_rate,
       dp AS defaulted_pairs, cu AS cured, {half_up('cu', 'dp')} AS cure_rate
FROM c
"""

OVERDUE_AGING_SQL = """
SELECT merchant_id,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            ELSE 'over 90' END AS bucket,
       count(*) AS overdue_installments, count(DISTINCT customer_id) AS customers,
       sum(amount_due_usd) AS overdue_amount
FROM (SELECT DISTINCT installment_id, plan_id, amount_due_usd,
             date_diff('day', try_cast(due_date AS DATE), DATE '2026-07-01') AS days
      FROM installments
      WHERE coalesce(paid_date, '') = '' AND status <> 'paid') i JOIN plans USING (plan_id)
WHERE days >= 0
GROUP BY 1, 2
"""

MERCHANT_PROFITABILITY_SQL = """
WITH lost AS (
  SELECT plan_id, sum(amount_due_usd - coalesce(paid_amount_usd, 0)) AS lost
  FROM (SELECT DISTINCT installment_id, plan_id, amount_due_usd, paid_amount_usd FROM installments
        WHERE status IN ('late', 'missed', 'written_off') AND try_cast(due_date AS DATE) <= DATE '2026-07-01')
  GROUP BY 1),
sums AS (
  SELECT m.merchant_id, any_value(m.name) AS name, coalesce(sum(order_amount_usd), 0) AS order_amount,
         coalesce(sum(order_amount_usd), 0) * any_value(mdr_bps) / 10000 AS discount_fees,
         round(coalesce(sum(lost), 0), 2) AS unpaid_default_amount
  FROM merchants m LEFT JOIN plans p USING (merchant_id) LEFT JOIN lost USING (plan_id)
  GROUP BY 1)
SELECT *, unpaid_default_amount / nullif(discount_fees, 0) AS loss_to_fee_ratio FROM sums
"""

LOSS_FORECAST_SQL = f"""
WITH {LEDGER_CTE},
due AS (
  SELECT strftime(p.created, '%Y-%m') AS cohort_month,
         (12 * (year(l.due_date) - year(p.created)) + month(l.due_date) - month(p.created))::INT AS months_on_book, l.*
  FROM ledger l JOIN typed_plans p USING (plan_id) WHERE l.due_date IS NOT NULL AND p.created IS NOT NULL
),
weighted AS (
  SELECT *, CASE WHEN dflt THEN 1.0 WHEN matured OR status = 'paid' THEN 0.0
                 ELSE coalesce((SELECT avg(dflt::INT) FROM due m WHERE m.matured AND m.months_on_book = due.months_on_book),
                               (SELECT avg(dflt::INT) FROM due m WHERE m.matured), 0.0) END AS weight
  FROM due
),
per_month AS (
  SELECT cohort_month, months_on_book, count(*) AS n, sum(weight) AS weight,
         count(*) FILTER (WHERE NOT matured) AS unmatured_installments,
         coalesce(sum(amount_due_usd * weight) FILTER (WHERE NOT matured), 0.0) AS expected_loss
  FROM weighted GROUP BY 1, 2
)
SELECT cohort_month, months_on_book, (sum(n) OVER w)::BIGINT AS installments_due,
       sum(weight) OVER w / sum(n) OVER w AS expected_default_rate, unmatured_installments, expected_loss
FROM per_month WINDOW w AS (PARTITION BY cohort_month ORDER BY months_on_book)
"""

PLAN_ISSUES_SQL = f"""
WITH {LEDGER_CTE},
checked AS (
  SELECT l.*, row_number() OVER (PARTITION BY p.plan_id, l.installment_no) AS turn,
         p.num_installments, t.created
  FROM ledger l JOIN plans p USING (plan_id) JOIN typed_plans t USING (plan_id)
),
issues AS (
  SELECT p.plan_id, 'missing_number' AS issue, n.no AS item
  FROM plans p, LATERAL (SELECT unnest(generate_series(1, p.num_installments)) AS no) n
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.plan_id = p.plan_id AND l.installment_no = n.no)
  UNION ALL
  SELECT plan_id, 'extra_installment', installment_id FROM checked
  WHERE coalesce(installment_no NOT BETWEEN 1 AND num_installments, true) OR turn > 1
  UNION ALL
  SELECT p.plan_id, 'wrong_total', 1 FROM plans p
  LEFT JOIN (SELECT plan_id, sum(amount_due_usd) AS amount FROM ledger GROUP BY 1) USING (plan_id)
  WHERE abs(coalesce(amount, 0) - p.total_repayable_usd) > 0.005
  UNION ALL
  SELECT plan_id, 'wrong_first_due', installment_id FROM checked
  WHERE installment_no = 1 AND due_date IS DISTINCT FROM created + 30 OR (installment_no = 1 AND created IS NULL)
  UNION ALL
  SELECT plan_id, 'undated_payment', installment_id FROM checked WHERE status = 'paid' AND paid_date IS NULL
  UNION ALL
  SELECT plan_id, 'stale_schedule', installment_id FROM checked WHERE status = 'scheduled' AND matured
  UNION ALL
  SELECT plan_id, 'unfounded_fee', installment_id FROM checked WHERE late_fee_usd > 0 AND NOT dflt
)
SELECT plan_id, issue, count(*) AS affected FROM issues GROUP BY 1, 2
"""
