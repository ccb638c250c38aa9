"""Early warning on running loans: what was known each month, and which loans then fall behind.

Shape at scale: repeated months and payments are merged before the one shuffle by
loan, so a loan's window holds at most one row per month.  The number of tasks
grows with the rows.  The warnings store the history once, as each fit reads it
many times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators import models
from riskfold.operators.encode import assemble, fit_standardizer
from riskfold.plans.repayment import ARREARS_DAYS, monthly_delays, tasks_for
from riskfold.sources.sinks import checkpoint_dir
from riskfold.sources.tables import read_table

#: Months that a warning looks ahead, and days in a month of the payment dates.
AHEAD, MONTH_DAYS = 6, 30
KNOWN = ["dpd", "months_seen", "late_months", "worst_dpd", "late_payments"]
#: The month of the application, and a date whose outcomes are known by then.
SCORING_MONTHS = (-AHEAD, 0)


def arrears_history(monthly: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan and month in good standing: its record so far, and whether arrears follow within six months."""
    tasks = tasks_for(monthly, payments)
    # Equal payments have equal whole numbers; a loan alone can hold too many of them for one task.
    whole = [f.name for f in payments.schema.fields if isinstance(f.dataType, T.IntegralType)]
    late = payments.where("DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT").repartition(tasks, *whole).distinct().select(
        "SK_ID_PREV", F.ceil(F.col("DAYS_ENTRY_PAYMENT") / MONTH_DAYS).cast("long").alias("MONTHS_BALANCE"),
        F.lit(None).cast("long").alias("dpd"), F.lit(1).alias("late"))
    reported = monthly.select("SK_ID_PREV", "MONTHS_BALANCE", F.col("SK_DPD").alias("dpd"), F.lit(0).alias("late"))
    months = reported.unionByName(late).repartition(tasks, "SK_ID_PREV", "MONTHS_BALANCE").groupBy(
        "SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("dpd").alias("dpd"), F.sum("late").alias("late")).repartition(tasks, "SK_ID_PREV")
    loan = Window.partitionBy("SK_ID_PREV").orderBy("MONTHS_BALANCE")
    so_far, ahead = loan.rangeBetween(Window.unboundedPreceding, 0), loan.rangeBetween(1, AHEAD)
    behind = F.coalesce((F.max("dpd").over(ahead) >= ARREARS_DAYS).cast("int"), F.lit(0))
    return months.select(
        "SK_ID_PREV", "MONTHS_BALANCE", "dpd", F.count("dpd").over(so_far).alias("months_seen"),
        F.count(F.when(F.col("dpd") > 0, 1)).over(so_far).alias("late_months"), F.max("dpd").over(so_far).alias("worst_dpd"),
        F.sum("late").over(so_far).alias("late_payments"),
        F.when(F.col("MONTHS_BALANCE") <= -AHEAD, behind).alias("falls_behind"),
    ).where(F.col("dpd") < ARREARS_DAYS)


def arrears_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrears_history(monthly_delays(spark, tables_dir, "SK_ID_PREV"), read_table(spark, tables_dir, "installments_payments"))


def warn(history: DataFrame, month: int) -> DataFrame:
    """Each loan's chance of falling behind after ``month``, by a model of outcomes that were known by then.

    Without such outcomes, or with only one kind, every loan gets their mean (0 if there are none).
    """
    seen = history.where(F.col("MONTHS_BALANCE") <= month - AHEAD)
    now = history.where(F.col("MONTHS_BALANCE") == month)
    share = seen.agg(F.avg("falls_behind")).first()[0] or 0.0
    if share in (0.0, 1.0):
        scored = now.select("SK_ID_PREV", F.lit(float(share)).alias("TARGET"))
    else:
        # Counts and days are skewed; their logarithms suit a linear model.
        logs = lambda df: df.select("SK_ID_PREV", "falls_behind", *[F.log1p(c).alias(c) for c in KNOWN])
        scaler = fit_standardizer(logs(seen), KNOWN)
        features = [(c, scaler.expression(c)) for c in KNOWN]
        model = models.fit_logistic(assemble(logs(seen), features, ["falls_behind"]), "falls_behind")
        scored = models.score(model, assemble(logs(now), features, ["SK_ID_PREV"]), "SK_ID_PREV")
    return scored.select("SK_ID_PREV", F.lit(month).alias("as_of_month"), F.col("TARGET").alias("probability"))


def early_warning_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings at the application's month, and six months before it as proof that they come true."""
    folder = f"{checkpoint_dir(spark)}/arrears-{uuid.uuid4().hex}"
    arrears_training_table(spark, tables_dir).write.parquet(folder)
    history = spark.read.parquet(folder)
    past, present = (warn(history, month) for month in SCORING_MONTHS)
    return past.unionByName(present)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.

ARREARS_TRAINING_TABLE_SQL = f"""
WITH m AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE, max(SK_DPD) AS dpd
  FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
        UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance) GROUP BY ALL),
p AS (
  SELECT DISTINCT * FROM installments_payments
  WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT AND NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT)),
past AS (
  SELECT a.SK_ID_PREV, a.MONTHS_BALANCE, count(*) AS months_seen, count(*) FILTER (WHERE b.dpd > 0) AS late_months,
         max(b.dpd) AS worst_dpd
  FROM m a JOIN m b ON a.SK_ID_PREV = b.SK_ID_PREV AND b.MONTHS_BALANCE <= a.MONTHS_BALANCE GROUP BY ALL),
paid AS (
  SELECT m.SK_ID_PREV, m.MONTHS_BALANCE, count(*) AS late_payments
  FROM m JOIN p ON m.SK_ID_PREV = p.SK_ID_PREV AND p.DAYS_ENTRY_PAYMENT <= {MONTH_DAYS} * m.MONTHS_BALANCE GROUP BY ALL)
SELECT SK_ID_PREV, MONTHS_BALANCE, dpd, months_seen, late_months, worst_dpd, coalesce(late_payments, 0) AS late_payments,
       CASE WHEN MONTHS_BALANCE <= -{AHEAD} THEN EXISTS (
         SELECT 1 FROM m n WHERE n.SK_ID_PREV = m.SK_ID_PREV AND n.dpd >= {ARREARS_DAYS}
          AND n.MONTHS_BALANCE BETWEEN m.MONTHS_BALANCE + 1 AND m.MONTHS_BALANCE + {AHEAD})::INT END AS falls_behind
FROM m JOIN past USING (SK_ID_PREV, MONTHS_BALANCE) LEFT JOIN paid USING (SK_ID_PREV, MONTHS_BALANCE)
WHERE dpd < {ARREARS_DAYS}
"""
