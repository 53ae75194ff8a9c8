"""Reference SQL (DuckDB dialect) for the identity-graph queries.

The statements work on node pairs and recursive CTEs, which is fine for test
data and states the results independently of the Spark algorithm.
"""

from __future__ import annotations

# Nodes and their non-blank identifiers; instruments of unknown customers are ignored.
GRAPH_CTE = r"""
nodes AS (
  SELECT 'customer' AS node_type, customer_id AS node_id, 'c_' || customer_id AS node_uid FROM customers
  UNION ALL
  SELECT 'merchant', merchant_id, 'm_' || merchant_id FROM merchants
),
raw_ids AS (
  SELECT 'c_' || customer_id AS node_uid, 'email' AS id_type, email AS id_value FROM customers
  UNION ALL SELECT 'c_' || customer_id, 'tax_id', tax_id FROM customers
  UNION ALL SELECT 'm_' || merchant_id, 'email', owner_email FROM merchants
  UNION ALL SELECT 'm_' || merchant_id, 'tax_id', owner_tax_id FROM merchants
  UNION ALL SELECT 'm_' || merchant_id, 'card', business_card_fingerprint FROM merchants
  UNION ALL SELECT 'c_' || customer_id, 'card', card_fingerprint FROM payment_instruments
    WHERE instrument_type = 'card' AND customer_id IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'c_' || customer_id, 'bank', bank_account_fingerprint FROM payment_instruments
    WHERE instrument_type = 'bank' AND customer_id IN (SELECT customer_id FROM customers)
),
ids AS (
  SELECT DISTINCT node_uid, id_type, id_value FROM raw_ids WHERE id_value IS NOT NULL AND id_value <> ''
),
links AS (
  SELECT DISTINCT a.node_uid AS src, b.node_uid AS dst
  FROM ids a JOIN ids b ON a.id_type = b.id_type AND a.id_value = b.id_value AND a.node_uid <> b.node_uid
)"""


def components_sql(rounds: int, links: str = "links") -> str:
    """Label propagation for ``rounds`` rounds over the relation ``links``."""
    return f"""
lp(it, node_uid, label) AS (
  SELECT 0, node_uid, node_uid FROM nodes
  UNION ALL
  SELECT l.it + 1, x.dst, min(l.label)
  FROM lp l JOIN (SELECT src, dst FROM {links} UNION ALL SELECT node_uid, node_uid FROM nodes) x
    ON x.src = l.node_uid
  WHERE l.it < {rounds}
  GROUP BY l.it + 1, x.dst
),
comp AS (
  SELECT n.node_type, n.node_id, n.node_uid, lp.label AS component_id
  FROM nodes n JOIN lp ON lp.node_uid = n.node_uid AND lp.it = {rounds}
)"""


IDENTITY_NODES_SQL = f"""
WITH {GRAPH_CTE}
SELECT node_type, node_id, node_uid FROM nodes
"""

NODE_IDENTIFIERS_SQL = f"""
WITH {GRAPH_CTE}
SELECT n.node_type, n.node_id, n.node_uid, i.id_type, sha256(i.id_value) AS id_value_hash
FROM ids i JOIN nodes n USING (node_uid)
"""

IDENTITY_EDGES_SQL = f"""
WITH {GRAPH_CTE}
SELECT a.node_type AS source_type, a.node_id AS source_id, a.node_uid AS source_uid,
       b.node_type AS target_type, b.node_id AS target_id, b.node_uid AS target_uid
FROM links k JOIN nodes a ON a.node_uid = k.src JOIN nodes b ON b.node_uid = k.dst
"""

LINK_EVIDENCE_SQL = f"""
WITH {GRAPH_CTE}
SELECT a.node_uid AS node_uid_a, b.node_uid AS node_uid_b,
       string_agg(DISTINCT a.id_type, ',' ORDER BY a.id_type) AS matched_types,
       count(DISTINCT a.id_type)::INT AS type_count
FROM ids a JOIN ids b ON a.id_type = b.id_type AND a.id_value = b.id_value AND a.node_uid < b.node_uid
GROUP BY 1, 2
"""

LINK_CLASSES_SQL = f"""
WITH {GRAPH_CTE}
SELECT a.node_uid, n.node_type, n.node_id, a.id_type, sha256(a.id_value) AS id_value_hash, count(*) AS linked_nodes
FROM ids a JOIN ids b ON a.id_type = b.id_type AND a.id_value = b.id_value AND a.node_uid <> b.node_uid
JOIN nodes n ON n.node_uid = a.node_uid
GROUP BY ALL
"""

HUB_IDENTIFIERS_SQL = f"""
WITH {GRAPH_CTE}
SELECT i.id_type, sha256(i.id_value) AS id_value_hash, count(*) AS node_count,
       count(*) FILTER (WHERE n.node_type = 'customer') AS num_customers,
       count(*) FILTER (WHERE n.node_type = 'merchant') AS num_merchants
FROM ids i JOIN nodes n USING (node_uid)
GROUP BY 1, 2 HAVING count(*) >= 25
"""

IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}
SELECT node_type, node_id, component_id FROM comp
"""

TRUE_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(200)}
SELECT node_type, node_id, component_id FROM comp
"""

COMPONENTS_WITHOUT_HUBS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
small_ids AS (
  SELECT * FROM ids WHERE (id_type, id_value) IN
    (SELECT (id_type, id_value) FROM ids GROUP BY id_type, id_value HAVING count(*) <= 25)
),
small_links AS (
  SELECT DISTINCT a.node_uid AS src, b.node_uid AS dst
  FROM small_ids a JOIN small_ids b
    ON a.id_type = b.id_type AND a.id_value = b.id_value AND a.node_uid <> b.node_uid
),
{components_sql(10, "small_links")}
SELECT node_type, node_id, component_id FROM comp
"""

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}
SELECT component_id, count(*) AS cluster_size,
       count(*) FILTER (WHERE node_type = 'merchant') AS num_merchants,
       count(*) FILTER (WHERE node_type = 'customer') AS num_customers
FROM comp GROUP BY 1 HAVING count(*) >= 2
"""


def reachable_nodes_sql(roots_sql: str, max_hops: int = 10) -> str:
    """Shortest link counts from each root in ``roots_sql`` (a query of ``root_uid``)."""
    return f"""
WITH RECURSIVE {GRAPH_CTE},
roots AS (SELECT DISTINCT root_uid FROM ({roots_sql}) WHERE root_uid IN (SELECT node_uid FROM nodes)),
walk(root_uid, node_uid, depth) AS (
  SELECT root_uid, root_uid, 0 FROM roots
  UNION
  SELECT w.root_uid, k.dst, w.depth + 1 FROM walk w JOIN links k ON k.src = w.node_uid
  WHERE w.depth < {max_hops}
)
SELECT root_uid, node_uid, min(depth)::INT AS depth FROM walk GROUP BY 1, 2
"""


REACHABLE_FROM_MERCHANTS_SQL = reachable_nodes_sql("SELECT 'm_' || merchant_id AS root_uid FROM merchants")


def member_selection_sql(selection_sql: str) -> str:
    """Members of the components listed by ``selection_sql`` (a query of ``component_id``)."""
    return f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}
SELECT node_uid, node_type, node_id, component_id,
       CASE node_type WHEN 'customer' THEN 'Customer ' ELSE 'Merchant ' END || node_id AS label
FROM comp WHERE component_id IN ({selection_sql})
"""


def edge_selection_sql(selection_sql: str) -> str:
    """Links among members of the components listed by ``selection_sql``."""
    return f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)},
members AS (SELECT node_uid FROM comp WHERE component_id IN ({selection_sql}))
SELECT src AS source_uid, dst AS target_uid FROM links
WHERE src IN (SELECT node_uid FROM members) AND dst IN (SELECT node_uid FROM members)
"""


LARGEST_COMPONENT_SQL = """
SELECT component_id FROM comp GROUP BY component_id ORDER BY count(*) DESC, component_id LIMIT 1
"""

CLUSTER_REVIEW_PACK_SQL = member_selection_sql(LARGEST_COMPONENT_SQL)


def _riskiest_component_sql() -> str:
    from ledgerlens.operators.repayment_sql import RISKIEST_MERCHANT_SQL
    return (f"SELECT component_id FROM comp WHERE node_type = 'merchant' "
            f"AND node_id = ({RISKIEST_MERCHANT_SQL})")


COMPONENT_MEMBERS_SQL = member_selection_sql(_riskiest_component_sql())
COMPONENT_EDGES_SQL = edge_selection_sql(_riskiest_component_sql())

NIGHTLY_COMPONENT_REFRESH_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {components_sql(10)}
SELECT node_type, node_id, node_uid, component_id FROM comp
"""
