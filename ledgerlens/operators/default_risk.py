"""How likely a plan is to default, learned from plans that have run their course.

A score uses only what was known when the plan began: its terms, the customer's
risk band, the merchant's category, and whether the customer and the merchant's
customers had paid earlier installments by their due dates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF, blank_to_null
from ledgerlens.operators.ledger import ledger, plan_counts, typed_plans

CATEGORIES = ("product_type", "risk_band", "category")
NUMBERS = ("interest", "customer_missed", "customer_experience", "merchant_missed")
# One customer in so many is held out from training.
HELD_OUT_OF = 5
# Installments an account's share of missed ones is smoothed with, at a rate typical of the ledger.
PRIOR_INSTALLMENTS, PRIOR_MISSED = {"customer": 4, "merchant": 50}, 0.1


def plan_outcomes(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each ``plan_id`` with ``outcome``: 1 if an installment defaulted, 0 if none did, null while some aren't due."""
    finished = F.col("installments") == F.col("matured")
    counts = (plan_counts(installments, as_of)
              .select("plan_id", F.when(finished, (F.col("defaulted") > 0).cast("int")).alias("outcome")))
    return plans.select("plan_id").join(counts, "plan_id", "left")


def _record_before(began: DataFrame, due: DataFrame, who: str, accounts: DataFrame, trait: str) -> DataFrame:
    """Installments due, and those not paid by then, before each day on which a plan of ``who`` began.

    Rows are summed up per day first, so the busiest account is as many rows as
    there are days.  Its ``trait`` comes along, which spares plans a join by
    account alone.
    """
    key, none = f"{who}_id", F.lit(0).cast("long")
    days = (due.groupBy(key, F.col("due_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("due"), F.count_if("missed").alias("missed"))
            .unionByName(began.select(key, F.col("began").alias("day"), none.alias("due"), none.alias("missed")).distinct())
            .groupBy(key, "day").agg(F.sum("due").alias("due"), F.sum("missed").alias("missed")))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.select(key, F.col("day").alias("began"), F.sum("due").over(earlier).alias(f"{who}_due"),
                        F.sum("missed").over(earlier).alias(f"{who}_late"))
            .join(accounts.select(key, trait), key, "left"))


def plan_features(plans: DataFrame, installments: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """What was known of each plan when it began.

    A plan's own installments say nothing about it: those due before it began,
    which only faulty rows are, are left out.  Of a plan without a valid start
    only its terms are known.
    """
    began = typed_plans(plans).select("plan_id", "customer_id", "merchant_id", "product_type", "apr_bps",
                                      F.col("created_at").alias("began"))
    due = (ledger(installments).where(F.col("due_date").isNotNull())
           .select("plan_id", "due_date", (~F.coalesce(F.col("paid_date") <= F.col("due_date"), F.lit(False))).alias("missed"))
           .join(began.select("plan_id", "customer_id", "merchant_id", "began"), "plan_id")
           .where(F.col("due_date") >= F.col("began")))
    rows = began
    for who, accounts, trait in (("customer", customers, "risk_band"), ("merchant", merchants, "category")):
        weight = PRIOR_INSTALLMENTS[who]
        rows = (rows.join(_record_before(began, due, who, accounts, trait), [f"{who}_id", "began"], "left")
                .fillna(0, [f"{who}_due", f"{who}_late"])
                .withColumn(f"{who}_missed", (F.col(f"{who}_late") + weight * PRIOR_MISSED) / (F.col(f"{who}_due") + weight)))
    return rows.select("plan_id", "customer_id", *[F.coalesce(blank_to_null(c), F.lit("unknown")).alias(c) for c in CATEGORIES],
                       F.coalesce(F.col("apr_bps") / 10_000, F.lit(0.0)).alias("interest"), "customer_missed",
                       F.log1p("customer_due").alias("customer_experience"), "merchant_missed",
                       (F.pmod(F.xxhash64("customer_id"), F.lit(HELD_OUT_OF)) == 0).alias("held_out"))


def train(features: DataFrame, outcomes: DataFrame) -> PipelineModel:
    """A logistic regression on all finished plans of customers who aren't held out."""
    known = features.where(~F.col("held_out")).join(outcomes.where(F.col("outcome").isNotNull()), "plan_id")
    coded = [f"{c}_code" for c in CATEGORIES]
    flags = [f"{c}_flags" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=flags),
        VectorAssembler(inputCols=[*flags, *NUMBERS], outputCol="features"),
        LogisticRegression(labelCol="outcome", regParam=0.001, maxIter=50),
    ]).fit(known)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``plan_id, customer_id, held_out, default_probability`` of every plan."""
    return model.transform(features).select("plan_id", "customer_id", "held_out",
                                            vector_to_array("probability")[1].alias("default_probability"))
