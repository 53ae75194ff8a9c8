"""Collusion scoring over identity clusters and the repayment ledger.

``components`` is the output of :func:`ledgerlens.operators.identity.identity_components`
(``node_type, node_id, node_uid, component_id``).  Concentration measures how
much of a cluster's borrowing is placed at merchants inside the same cluster;
delinquency is the seasoned default rate of its customers' matured
installments.  Together with size they give the severity score that ranks the
case file an analyst works through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF, ratio_half_up
from ledgerlens.functions.lineage import cut_lineage
from ledgerlens.functions.ranking import distributed_rank
from ledgerlens.operators.identity import component_sizes
from ledgerlens.operators.ledger import ledger, plan_counts
from ledgerlens.operators.repayment import default_timing, merchant_delinquency

SEVERITY_WEIGHTS = {"size": 10, "concentration": 100, "delinquency": 100}


def customer_components(components: DataFrame) -> DataFrame:
    return (components.where(F.col("node_type") == "customer")
            .select(F.col("node_id").alias("customer_id"), "component_id"))


def merchant_components(components: DataFrame) -> DataFrame:
    return (components.where(F.col("node_type") == "merchant")
            .select(F.col("node_id").alias("merchant_id"), "component_id"))


def multi_node_components(components: DataFrame) -> DataFrame:
    return component_sizes(components, min_size=2)


def customer_concentration(plans: DataFrame, merchant_id: int) -> DataFrame:
    """Share of each customer's plans placed at ``merchant_id``, by plan count."""
    return (plans.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_plans"),
                 F.count_if(F.col("merchant_id") == F.lit(merchant_id)).alias("plans_at_merchant"))
            .withColumn("order_concentration", ratio_half_up("plans_at_merchant", "total_plans")))


def customer_delinquency_counts(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer with plans: matured installments and matured defaults (0 when none)."""
    per_plan = plan_counts(installments, as_of)
    return (plans.select("plan_id", "customer_id")
            .join(per_plan, "plan_id", "left")
            .groupBy("customer_id")
            .agg(F.coalesce(F.sum("matured"), F.lit(0)).cast("bigint").alias("matured_installments"),
                 F.coalesce(F.sum("matured_defaulted"), F.lit(0)).cast("bigint").alias("matured_defaults")))


def customer_delinquency(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Seasoned default rate of each customer over all their plans; NULL when nothing matured."""
    return (customer_delinquency_counts(plans, installments, as_of)
            .withColumn("seasoned_default_rate", ratio_half_up("matured_defaults", "matured_installments")))


_EVIDENCE = ["customer_id", "component_id", "total_plans", "plans_at_merchant", "order_concentration",
             "matured_installments", "matured_defaults", "seasoned_default_rate"]


def _with_delinquency(candidates: DataFrame, plans: DataFrame, installments: DataFrame, as_of: str) -> DataFrame:
    """``candidates`` with the matured installments and defaults of their customers' plans.

    The candidates are few and used twice, so they are stored first.
    """
    candidates = cut_lineage(candidates)
    owners = (plans.select("plan_id", "customer_id")
              .join(candidates.select("customer_id").distinct(), "customer_id", "left_semi"))
    counts = (ledger(installments.join(owners, "plan_id"), as_of, where=F.col("is_matured"), matured_only=True)
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("matured_installments"), F.count_if("is_defaulted").alias("matured_defaults")))
    return (candidates.join(counts, "customer_id", "left")
            .fillna(0, subset=["matured_installments", "matured_defaults"])
            .withColumn("seasoned_default_rate",
                        ratio_half_up("matured_defaults", "matured_installments", when_undefined=F.lit(0.0))))


def merchant_collusion(components: DataFrame, plans: DataFrame, installments: DataFrame, merchant_id: int,
                       min_concentration: float = 0.5, as_of: str = AS_OF) -> DataFrame:
    """Customers in the merchant's cluster who place at least ``min_concentration`` of their plans there.

    Concentration is by plan count and the threshold tests the unrounded
    share.  The delinquency evidence covers the customer's plans at every
    merchant (0 when none matured).  Plans are semi-joined to the cluster's
    members before any aggregation.
    """
    target = components.where((F.col("node_type") == "merchant") & (F.col("node_id") == F.lit(merchant_id)))
    members = (customer_components(components)
               .join(target.select("component_id"), "component_id", "left_semi"))
    member_plans = plans.join(members.select("customer_id"), "customer_id", "left_semi")
    conc = (member_plans.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_plans"),
                 F.count_if(F.col("merchant_id") == F.lit(merchant_id)).alias("plans_at_merchant"))
            .where(F.col("plans_at_merchant") >= F.col("total_plans") * F.lit(float(min_concentration)))
            .join(members, "customer_id")
            .withColumn("order_concentration", ratio_half_up("plans_at_merchant", "total_plans")))
    return _with_delinquency(conc, plans, installments, as_of).select(*_EVIDENCE)


def all_merchant_collusion(components: DataFrame, plans: DataFrame, installments: DataFrame,
                           min_concentration: float = 0.5, as_of: str = AS_OF) -> DataFrame:
    """:func:`merchant_collusion` for every merchant at once.

    Starts from the (customer, merchant) plan counts that exist rather than
    from merchant-customer pairs of each cluster: with a positive threshold a
    customer can qualify at only a few merchants, so the candidates are a
    filter over real plan counts, then a same-cluster check.
    """
    if min_concentration <= 0:
        raise ValueError("min_concentration must be positive")
    per_pair = plans.groupBy("customer_id", "merchant_id").agg(F.count(F.lit(1)).alias("plans_at_merchant"))
    total = F.sum("plans_at_merchant").over(Window.partitionBy("customer_id"))
    candidates = (per_pair.withColumn("total_plans", total)
                  .where(F.col("plans_at_merchant") >= F.col("total_plans") * F.lit(float(min_concentration)))
                  .join(customer_components(components), "customer_id")
                  .join(merchant_components(components), ["component_id", "merchant_id"], "left_semi")
                  .withColumn("order_concentration", ratio_half_up("plans_at_merchant", "total_plans")))
    return _with_delinquency(candidates, plans, installments, as_of).select("merchant_id", *_EVIDENCE)


def _plans_by_merchant(components: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans and order value per multi-node cluster and merchant, flagged when the merchant is in the cluster.

    Plans are summed up before merchants are looked up, so a merchant with a
    large share of all plans is one row per cluster in that join.
    """
    multi = multi_node_components(components).select("component_id")
    cust = customer_components(components).join(multi, "component_id", "left_semi")
    return (plans.select("customer_id", "merchant_id", "order_amount_usd").join(cust, "customer_id")
            .groupBy("component_id", "merchant_id")
            .agg(F.count(F.lit(1)).alias("plans"), F.sum("order_amount_usd").alias("amount"))
            .join(merchant_components(components).withColumn("own", F.lit(True)), ["component_id", "merchant_id"], "left")
            .withColumn("internal", F.coalesce("own", F.lit(False))))


def _concentration_counts(components: DataFrame, plans: DataFrame) -> DataFrame:
    return (_plans_by_merchant(components, plans).groupBy("component_id")
            .agg(F.sum("plans").alias("cluster_plans"),
                 F.sum(F.when(F.col("internal"), F.col("plans")).otherwise(0)).alias("internal_plans")))


def cluster_concentration(components: DataFrame, plans: DataFrame) -> DataFrame:
    """Pooled share of a cluster's plans placed at merchants in the same cluster."""
    return (_concentration_counts(components, plans)
            .select("component_id",
                    ratio_half_up("internal_plans", "cluster_plans").alias("intra_cluster_order_concentration")))


def cluster_spend_concentration(components: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of a cluster's order value spent at merchants in the same cluster (unrounded)."""
    amounts = (_plans_by_merchant(components, plans).groupBy("component_id")
               .agg(F.sum(F.when(F.col("internal"), F.col("amount")).otherwise(F.lit(0.0))).alias("internal_amount"),
                    F.sum("amount").alias("total_amount")))
    return (amounts.where(F.col("total_amount") > 0)
            .withColumn("spend_concentration", F.col("internal_amount") / F.col("total_amount")))


def _delinquency_counts(components: DataFrame, plans: DataFrame, installments: DataFrame,
                        as_of: str) -> DataFrame:
    multi = multi_node_components(components).select("component_id")
    cust = customer_components(components).join(multi, "component_id", "left_semi")
    return (plan_counts(installments, as_of)
            .join(plans.select("plan_id", "customer_id"), "plan_id")
            .join(cust, "customer_id")
            .groupBy("component_id")
            .agg(F.sum("installments").alias("installments"),
                 F.sum("matured").alias("matured"),
                 F.sum("matured_defaulted").alias("matured_defaulted")))


def cluster_delinquency(components: DataFrame, plans: DataFrame, installments: DataFrame,
                        as_of: str = AS_OF) -> DataFrame:
    """Seasoned default rate pooled over a cluster's customers; NULL when nothing matured."""
    return (_delinquency_counts(components, plans, installments, as_of)
            .select("component_id", ratio_half_up("matured_defaulted", "matured").alias("seasoned_default_rate")))


def case_metrics(components: DataFrame, plans: DataFrame, installments: DataFrame,
                 as_of: str = AS_OF) -> DataFrame:
    """Size, exact concentration and delinquency counts and the severity score per multi-node cluster.

    The score ``10 x size + 100 x concentration + 100 x delinquency`` is
    rounded half up to cents in exact integer arithmetic: with the two rates
    ``a1/b1`` and ``a2/b2`` (0/1 when undefined), ``N = a1*b2 + a2*b1`` and
    ``D = b1*b2``, the score in cents is ``1000*size + (20000*N + D) div 2D``.
    """
    w = SEVERITY_WEIGHTS
    sizes = multi_node_components(components).select("component_id", "cluster_size")
    metrics = (sizes
               .join(_concentration_counts(components, plans), "component_id", "left")
               .join(_delinquency_counts(components, plans, installments, as_of)
                     .select("component_id", "matured", "matured_defaulted"), "component_id", "left")
               .select("component_id", "cluster_size",
                       F.when(F.col("cluster_plans") > 0, F.col("internal_plans")).otherwise(0).alias("a1"),
                       F.when(F.col("cluster_plans") > 0, F.col("cluster_plans")).otherwise(1).alias("b1"),
                       F.when(F.col("matured") > 0, F.col("matured_defaulted")).otherwise(0).alias("a2"),
                       F.when(F.col("matured") > 0, F.col("matured")).otherwise(1).alias("b2")))
    cents = F.expr(
        f"CAST(cluster_size AS DECIMAL(38,0)) * {w['size'] * 100} + "
        f"((CAST(a1 AS DECIMAL(38,0)) * b2 * {w['concentration']} + CAST(a2 AS DECIMAL(38,0)) * b1 "
        f"* {w['delinquency']}) * 200 + CAST(b1 AS DECIMAL(38,0)) * b2) div (2 * CAST(b1 AS DECIMAL(38,0)) * b2)")
    return (metrics
            .withColumn("score_cents", cents.cast("bigint"))
            .withColumn("concentration", F.col("a1") / F.col("b1"))
            .withColumn("delinquency", F.col("a2") / F.col("b2")))


CASE_FILE_COLUMNS = ["component_id", "cluster_size", "concentration_metric", "seasoned_delinquency_rate",
                     "severity_score", "rank"]


def _case_file_rows(metrics: DataFrame) -> DataFrame:
    # Ranking and the final rows both read the metrics; stored, the ledger is summed up once.
    return distributed_rank(cut_lineage(metrics), "score_cents").select(
        "component_id", "cluster_size",
        ratio_half_up("a1", "b1").alias("concentration_metric"),
        ratio_half_up("a2", "b2").alias("seasoned_delinquency_rate"),
        (F.col("score_cents") / F.lit(100.0)).alias("severity_score"),
        "rank", "concentration", "delinquency")


def cluster_case_file(components: DataFrame, plans: DataFrame, installments: DataFrame,
                      as_of: str = AS_OF) -> DataFrame:
    """Multi-node clusters (merchant-only ones included) ranked by severity score.

    Displayed rates have 4 places; the rank is on the rounded score, descending
    with gaps.  The number of clusters grows with the data, so the rank is
    computed over range partitions of the scores rather than in one task.
    """
    return _case_file_rows(case_metrics(components, plans, installments, as_of)).select(*CASE_FILE_COLUMNS)


def cluster_loss_exposure(components: DataFrame, customers: DataFrame, plans: DataFrame,
                          installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Credit extended to, and unpaid matured defaults of, each multi-node cluster's customers."""
    sizes = multi_node_components(components).select("component_id")
    cust = customer_components(components).join(sizes, "component_id", "left_semi")
    credit = (cust.join(customers.select("customer_id", "credit_limit_usd"), "customer_id", "left")
              .groupBy("component_id")
              .agg(F.count(F.lit(1)).alias("num_customers"),
                   F.coalesce(F.sum("credit_limit_usd"), F.lit(0.0)).alias("total_credit_limit")))
    unpaid = (ledger(installments, as_of, where=F.col("is_matured") & F.col("is_defaulted"), matured_only=True)
              .groupBy("plan_id")
              .agg(F.sum(F.col("amount_due_usd") - F.coalesce("paid_amount_usd", F.lit(0.0))).alias("unpaid"),
                   F.count(F.lit(1)).alias("n"))
              .join(plans.select("plan_id", "customer_id"), "plan_id")
              .join(cust, "customer_id")
              .groupBy("component_id")
              .agg(F.sum("unpaid").alias("unpaid_default_amount"), F.sum("n").alias("defaulted_installments")))
    return (sizes.join(credit, "component_id", "left").join(unpaid, "component_id", "left")
            .select("component_id",
                    F.coalesce("num_customers", F.lit(0)).cast("bigint").alias("num_customers"),
                    F.coalesce("total_credit_limit", F.lit(0.0)).alias("total_credit_limit"),
                    F.coalesce("unpaid_default_amount", F.lit(0.0)).alias("unpaid_default_amount"),
                    F.coalesce("defaulted_installments", F.lit(0)).cast("bigint").alias("defaulted_installments")))


def cleared_components(components: DataFrame, cleared: DataFrame) -> DataFrame:
    """Components holding a node an analyst has cleared."""
    nodes = cleared.where(F.col("node_type").isin("customer", "merchant")).select("node_type", "node_id")
    return components.join(nodes, ["node_type", "node_id"], "left_semi").select("component_id").distinct()


def triage_queue(components: DataFrame, plans: DataFrame, installments: DataFrame, cleared: DataFrame,
                 min_size: int = 3, min_concentration: float = 0.5, min_delinquency: float = 0.5,
                 top_n: int = 20, as_of: str = AS_OF) -> DataFrame:
    """The first ``top_n`` cases that pass size, concentration and delinquency together.

    Thresholds test the unrounded rates.  A cluster with any cleared node is
    dropped; rank keeps its case-file value.  The limit is the report's
    purpose: an analyst's work queue.
    """
    rows = _case_file_rows(case_metrics(components, plans, installments, as_of))
    passing = rows.where((F.col("cluster_size") >= F.lit(min_size))
                         & (F.col("concentration") >= F.lit(float(min_concentration)))
                         & (F.col("delinquency") >= F.lit(float(min_delinquency))))
    return (passing.join(cleared_components(components, cleared), "component_id", "left_anti")
            .orderBy("rank", "component_id").limit(top_n)
            .select(*CASE_FILE_COLUMNS))


def cluster_default_timing(components: DataFrame, plans: DataFrame, installments: DataFrame,
                           min_clean: int = 3, as_of: str = AS_OF) -> DataFrame:
    """Per multi-node cluster, member customers by default timing (early, bust-out, other, none)."""
    sizes = multi_node_components(components).select("component_id")
    timed = (default_timing(plans, installments, min_clean, as_of)
             .join(customer_components(components), "customer_id")
             .groupBy("component_id")
             .agg(F.count(F.lit(1)).alias("customers_with_plans"),
                  *[F.count_if(F.col("timing") == t).alias(t) for t in ("early", "bust_out", "other", "none")]))
    cols = ["customers_with_plans", "early", "bust_out", "other", "none"]
    return (sizes.join(timed, "component_id", "left")
            .select("component_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def riskiest_merchant(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                      as_of: str = AS_OF) -> int | None:
    """The merchant with the highest seasoned rate of :func:`merchant_delinquency`.

    Ties go to the smallest merchant id.  Returns a single id (or None for an
    empty merchant table); jobs use it as the default merchant to examine.
    """
    top = (merchant_delinquency(merchants, plans, installments, as_of)
           .orderBy(F.desc("seasoned_rate"), "merchant_id").select("merchant_id").first())
    return None if top is None else int(top.merchant_id)
