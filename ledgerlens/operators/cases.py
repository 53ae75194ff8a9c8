"""What investigators ask about cases once clusters are scored.

``components`` is the output of :func:`ledgerlens.operators.identity.identity_components`,
``case_file`` that of :func:`ledgerlens.operators.collusion.cluster_case_file`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import BucketStore
from ledgerlens.functions.columns import AS_OF, node_uid, ratio_half_up
from ledgerlens.functions.lineage import cut_lineage
from ledgerlens.functions.ranking import totals_by_score
from ledgerlens.operators.collusion import customer_components, merchant_components, multi_node_components
from ledgerlens.operators.identity import (MAX_HOPS, SALT_CHUNK, attach_dealt, identifier_degrees, offers_over_links,
                                           store_memberships)
from ledgerlens.operators.ledger import ledger
from ledgerlens.operators.privacy import masked_customers, masked_merchants
from ledgerlens.operators.repayment import default_timing


def merchant_exposure(components: DataFrame, plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Principal of scheduled installments per merchant and due month, and the part its own cluster owes.

    An installment's principal is its amount less the plan's share of interest.
    Amounts are summed per plan, then per cluster, before merchants are looked
    up, so a merchant with very many plans is a few rows in that join.
    """
    due = (ledger(installments, where=F.col("status") == "scheduled")
           .groupBy("plan_id", F.date_format("due_date", "yyyy-MM").alias("due_month"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_due_usd").alias("amount")))
    share = (F.when(F.col("total_repayable_usd") == 0, F.lit(1.0))
             .otherwise(F.col("order_amount_usd") / F.col("total_repayable_usd")))
    owed = (due.join(plans.select("plan_id", "customer_id", "merchant_id", share.alias("share")), "plan_id")
            .join(customer_components(components), "customer_id", "left")
            .groupBy("merchant_id", "component_id", "due_month")
            .agg(F.sum("n").alias("n"), F.sum(F.col("amount") * F.col("share")).alias("principal")))
    own = merchant_components(components).withColumn("own", F.lit(True))
    return (owed.join(own, ["merchant_id", "component_id"], "left")
            .groupBy("merchant_id", "due_month")
            .agg(F.sum("n").alias("outstanding_installments"),
                 F.sum("principal").alias("outstanding_principal"),
                 F.sum(F.when(F.col("own"), F.col("principal")).otherwise(0.0)).alias("cluster_principal")))


def case_file_backtest(case_file: DataFrame, components: DataFrame, customers: DataFrame) -> DataFrame:
    """Precision and recall against confirmed fraud if all cases from a score upwards were flagged.

    One row per distinct score.  Recall counts every confirmed customer,
    clustered or not.
    """
    confirmed = F.count_if(F.col("is_confirmed_fraud") == 1)
    members = (customer_components(components)
               .join(customers.select("customer_id", "is_confirmed_fraud"), "customer_id")
               .groupBy("component_id").agg(F.count(F.lit(1)).alias("customers"), confirmed.alias("confirmed")))
    scored = case_file.select("component_id", "severity_score").join(members, "component_id", "left")
    totals = totals_by_score(scored, "severity_score", {
        "clusters": F.lit(1), "customers": F.col("customers"), "confirmed": F.col("confirmed")})
    everyone = customers.agg(confirmed).first()[0]
    return (totals.select("severity_score",
                          (F.col("clusters") + F.col("clusters_above")).alias("flagged_clusters"),
                          (F.col("customers") + F.col("customers_above")).alias("flagged_customers"),
                          (F.col("confirmed") + F.col("confirmed_above")).alias("confirmed_customers"),
                          F.lit(everyone).cast("bigint").alias("everyone"))
            .withColumn("precision", ratio_half_up("confirmed_customers", "flagged_customers"))
            .withColumn("recall", ratio_half_up("confirmed_customers", "everyone"))
            .drop("everyone"))


def coordinated_bust_outs(components: DataFrame, plans: DataFrame, installments: DataFrame, window_days: int = 30,
                          min_clean: int = 3, as_of: str = AS_OF) -> DataFrame:
    """Per cluster, the most customers who bust out within ``window_days`` days, and when that began.

    A customer busts out when their first default follows at least
    ``min_clean`` clean installments.  Customers are counted per day first, so
    a cluster's window holds days, however many members it has.
    """
    busts = (default_timing(plans, installments, min_clean, as_of).where(F.col("timing") == "bust_out")
             .join(customer_components(components), "customer_id")
             .groupBy("component_id", F.col("first_default_due").alias("day")).agg(F.count(F.lit(1)).alias("n"))
             .join(multi_node_components(components).select("component_id"), "component_id", "left_semi"))
    ahead = Window.partitionBy("component_id").orderBy(F.unix_date("day")).rangeBetween(0, window_days - 1)
    return (busts.withColumn("together", F.sum("n").over(ahead))
            .groupBy("component_id")
            .agg(F.sum("n").alias("bust_out_customers"),
                 F.max(F.struct("together", (-F.unix_date("day")).alias("day"))).alias("peak"))
            .select("component_id", "bust_out_customers", F.col("peak.together").alias("peak_customers"),
                    F.date_from_unix_date(-F.col("peak.day")).alias("peak_start")))


def shared_identifiers(identifiers: DataFrame, components: DataFrame) -> DataFrame:
    """Hashed identifier values that at least two members of a cluster hold, with their number."""
    return (identifiers.select("node_uid", "id_type", "id_value_hash")
            .join(components.select("node_uid", "component_id"), "node_uid")
            .groupBy("component_id", "id_type", "id_value_hash").agg(F.count(F.lit(1)).alias("member_count"))
            .where(F.col("member_count") >= 2))


def case_members(case_file: DataFrame, components: DataFrame, identifiers: DataFrame, customers: DataFrame,
                 merchants: DataFrame) -> DataFrame:
    """Every member of every case with the score, the identifier types that link it and masked personal data."""
    linking = identifier_degrees(identifiers).where(F.col("node_count") >= 2).select("id_type", "id_value_hash")
    links = (attach_dealt(identifiers, linking, "id_type", "id_value_hash").groupBy("node_uid")
             .agg(F.array_join(F.array_sort(F.collect_set("id_type")), ",").alias("linked_by")))
    people = (masked_customers(customers)
              .select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"),
                      "tax_id_hashed", "dob_masked", "email_masked")
              .unionAll(masked_merchants(merchants)
                        .select(F.lit("merchant"), "merchant_id", "owner_tax_id_hashed", "owner_dob_masked",
                                "owner_email_masked")))
    return (components.join(case_file, "component_id")
            .join(links, "node_uid", "left")
            .join(people, ["node_type", "node_id"], "left")
            .select("component_id", "rank", "severity_score", "cluster_size", "concentration_metric",
                    "seasoned_delinquency_rate", "node_uid", "node_type", "linked_by", "tax_id_hashed", "dob_masked",
                    "email_masked"))


def compare_case_files(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cases that are new, gone, higher, lower or the same between two case files, by component id."""
    def side(case_file: DataFrame, name: str) -> DataFrame:
        return case_file.select("component_id", F.col("rank").alias(f"{name}_rank"),
                                F.col("severity_score").alias(f"{name}_score"))

    change = (F.when(F.col("old_score").isNull(), "new").when(F.col("new_score").isNull(), "gone")
              .when(F.col("new_score") > F.col("old_score"), "higher")
              .when(F.col("new_score") < F.col("old_score"), "lower").otherwise("same"))
    return (side(old, "old").join(side(new, "new"), "component_id", "full")
            .select("component_id", change.alias("change"), "old_rank", "old_score", "new_rank", "new_score"))


def fraud_proximity(nodes: DataFrame, identifiers: DataFrame, customers: DataFrame, max_hops: int = MAX_HOPS,
                    chunk: int = SALT_CHUNK) -> DataFrame:
    """Unconfirmed accounts within ``max_hops`` links of confirmed fraud, with the nearest confirmed customer.

    One search starts from all confirmed customers at once.  What a hop finds
    can only have been reached by the two hops before it, so a node is compared
    with those and never with everything found so far.
    """
    confirmed = (customers.where(F.col("is_confirmed_fraud") == 1)
                 .select(node_uid(F.lit("customer"), "customer_id").alias("node_uid")).distinct())
    hops = [cut_lineage(confirmed.select("node_uid", F.col("node_uid").alias("label"), F.lit(0).alias("links")))]
    with BucketStore(nodes.sparkSession) as store:
        members = store_memberships(store, identifiers, None, chunk)
        for links in range(1, max_hops + 1):
            offers = offers_over_links(members, hops[-1]).groupBy("node_uid").agg(F.min("offer").alias("label"))
            recent = reduce(DataFrame.unionByName, hops[-2:]).select("node_uid")
            fresh = cut_lineage(offers.join(recent, "node_uid", "left_anti").withColumn("links", F.lit(links)))
            if fresh.isEmpty():
                break
            hops.append(fresh)
    found = reduce(DataFrame.unionByName, hops).where(F.col("links") > 0)
    return (nodes.join(found, "node_uid")
            .select("node_uid", "node_type", "node_id", "links", F.col("label").alias("nearest_fraud_uid")))
