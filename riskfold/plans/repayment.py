"""Repayment jobs: what each instalment still owes, how soon loans fall behind, and recent against earlier behaviour.

Shape at scale: payments are grouped by instalment, never by loan, so a loan
holding a tenth of all payments spreads over all tasks.  Monthly histories are
reduced to one row per loan, or to one per applicant, before any join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import safe_ratio
from riskfold.sources.tables import read_table

INSTALMENT_KEY = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
# A loan is in arrears from this many days past due.
ARREARS_DAYS = 30
# The last year before the application, in reported months and in days.
RECENT_MONTHS, RECENT_DAYS = -12, -365
# Rows that one task sorts and adds up at a time.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks for a shuffle of these stored tables: more for more rows, so that none needs more memory."""
    usual = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, math.ceil(sum(t.count() for t in tables) / ROWS_PER_TASK))


def reconcile(payments: DataFrame) -> DataFrame:
    """Per scheduled instalment: payments, amount paid, shortfall, and the day on which it was settled.

    Repeated rows count once.  An instalment is settled on the first day by
    whose end the payments reach the amount due, both rounded to cents.
    """
    # One shuffle: all rows of an instalment meet once, and later steps need no other partitioning.
    rows = payments.repartition(tasks_for(payments), *INSTALMENT_KEY[:3]).distinct()
    is_payment = F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("AMT_PAYMENT").isNotNull()
    daily = rows.groupBy(*INSTALMENT_KEY, F.when(is_payment, F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.count_if(is_payment).alias("payments"), F.sum(F.when(is_payment, F.col("AMT_PAYMENT"))).alias("paid"))
    so_far = Window.partitionBy(*INSTALMENT_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.round(F.sum("paid").over(so_far), 2) >= F.round("AMT_INSTALMENT", 2)
    per_instalment = daily.withColumn("settled", F.when(reached, F.col("day"))).groupBy(*INSTALMENT_KEY).agg(
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("amount_paid"),
        F.min("settled").alias("settled_day"),
    )
    return per_instalment.select(
        *INSTALMENT_KEY, "payments", "amount_paid",
        F.round(F.col("AMT_INSTALMENT") - F.col("amount_paid"), 2).alias("shortfall"),
        "settled_day", (F.col("settled_day") - F.col("DAYS_INSTALMENT")).alias("days_late"),
    )


def reconcile_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(read_table(spark, tables_dir, "installments_payments"))


def arrears_curve(months: DataFrame, loans: DataFrame) -> DataFrame:
    """Per contract type and month on book, the share of loans never in arrears so far.

    ``months`` has one row per loan and reported month, ``loans`` the contract
    type of each loan.  A loan leaves at its first month in arrears or else at
    its last one, and is at risk until then even in months without a row.
    """
    per_loan = months.groupBy("SK_ID_PREV").agg(
        F.min("MONTHS_BALANCE").alias("start"), F.max("MONTHS_BALANCE").alias("end"),
        F.min(F.when(F.col("SK_DPD") >= ARREARS_DAYS, F.col("MONTHS_BALANCE"))).alias("arrears"),
    )
    types = loans.select("SK_ID_PREV", "NAME_CONTRACT_TYPE").distinct()
    leaving = per_loan.join(types, "SK_ID_PREV").groupBy(
        "NAME_CONTRACT_TYPE", (F.coalesce("arrears", "end") - F.col("start")).alias("month")
    ).agg(F.count(F.lit(1)).alias("leaving"), F.count("arrears").alias("first_arrears"))
    # From here on there is one row per contract type and month.
    grid = leaving.groupBy("NAME_CONTRACT_TYPE").agg(F.max("month").alias("last")).select(
        "NAME_CONTRACT_TYPE", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("month"))
    curve = grid.join(leaving, ["NAME_CONTRACT_TYPE", "month"], "left").fillna(0, ["leaving", "first_arrears"])
    by_month = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("month")
    still_there = F.sum("leaving").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = curve.withColumn("at_risk", still_there).withColumn("hazard", safe_ratio(F.col("first_arrears"), F.col("at_risk")))
    up_to_now = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select("NAME_CONTRACT_TYPE", "month", "at_risk", "first_arrears", "hazard",
                        F.product(1 - F.col("hazard")).over(up_to_now).alias("never_late"))


def monthly_delays(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """The monthly rows of point-of-sale, cash and card loans together."""
    columns = ["MONTHS_BALANCE", "SK_DPD", *more]
    return read_table(spark, tables_dir, "pos_cash_balance").select(*columns).unionByName(
        read_table(spark, tables_dir, "credit_card_balance").select(*columns))


def first_arrears_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrears_curve(monthly_delays(spark, tables_dir, "SK_ID_PREV"),
                         read_table(spark, tables_dir, "previous_application"))


def recent_and_earlier(name: str, value: Column, recent: Column) -> list[Column]:
    """Mean of ``value`` over recent rows and over all others; null without values."""
    return [F.avg(F.when(recent, value)).alias(f"{name}_recent"), F.avg(F.when(~recent, value)).alias(f"{name}_earlier")]


def recent_repayment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late monthly reports, late payments and card use per applicant, in the last year and before it."""
    new_month = F.coalesce(F.col("MONTHS_BALANCE") >= RECENT_MONTHS, F.lit(False)).alias("recent")
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    delays = monthly_delays(spark, tables_dir, "SK_ID_CURR").select(
        "SK_ID_CURR", new_month, F.coalesce(F.col("SK_DPD") > 0, F.lit(False)).cast("double").alias("dpd_share"))
    payments = read_table(spark, tables_dir, "installments_payments").select(
        "SK_ID_CURR", F.coalesce(F.col("DAYS_INSTALMENT") >= RECENT_DAYS, F.lit(False)).alias("recent"),
        (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).cast("double").alias("late_share"))
    cards = read_table(spark, tables_dir, "credit_card_balance").select(
        "SK_ID_CURR", new_month, F.when(limit > 0, F.col("AMT_BALANCE") / limit).alias("card_use"))
    history = delays.unionByName(payments, True).unionByName(cards, True)
    measures = [c for name in ("dpd_share", "late_share", "card_use")
                for c in recent_and_earlier(name, F.col(name), F.col("recent"))]
    applicants = read_table(spark, tables_dir, "application_train").select("SK_ID_CURR").union(
        read_table(spark, tables_dir, "application_test").select("SK_ID_CURR")).distinct()
    return applicants.join(history.groupBy("SK_ID_CURR").agg(*measures), "SK_ID_CURR", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.

RECONCILE_INSTALMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT * REPLACE (nullif(DAYS_ENTRY_PAYMENT, 'nan'::DOUBLE) AS DAYS_ENTRY_PAYMENT,
                             nullif(AMT_PAYMENT, 'nan'::DOUBLE) AS AMT_PAYMENT)
  FROM installments_payments),
i AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL) AS payments,
         coalesce(sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS amount_paid
  FROM r GROUP BY ALL),
d AS (
  SELECT a.SK_ID_PREV, a.NUM_INSTALMENT_VERSION, a.NUM_INSTALMENT_NUMBER, a.DAYS_INSTALMENT, a.AMT_INSTALMENT,
         a.DAYS_ENTRY_PAYMENT AS day, sum(b.AMT_PAYMENT) AS paid
  FROM (SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
               DAYS_ENTRY_PAYMENT FROM r WHERE AMT_PAYMENT IS NOT NULL) a
  JOIN r b ON a.SK_ID_PREV = b.SK_ID_PREV AND a.NUM_INSTALMENT_VERSION = b.NUM_INSTALMENT_VERSION
   AND a.NUM_INSTALMENT_NUMBER = b.NUM_INSTALMENT_NUMBER AND a.DAYS_INSTALMENT = b.DAYS_INSTALMENT
   AND a.AMT_INSTALMENT = b.AMT_INSTALMENT AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT
  GROUP BY ALL),
s AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT, min(day) AS settled_day
  FROM d WHERE round(paid, 2) >= round(AMT_INSTALMENT, 2) GROUP BY ALL)
SELECT i.*, round(AMT_INSTALMENT - amount_paid, 2) AS shortfall, settled_day, settled_day - DAYS_INSTALMENT AS days_late
FROM i LEFT JOIN s USING (SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT)
"""

FIRST_ARREARS_CURVE_SQL = f"""
WITH m AS (
  SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
  UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
l AS (
  SELECT SK_ID_PREV, min(MONTHS_BALANCE) FILTER (WHERE SK_DPD >= {ARREARS_DAYS}) AS arrears,
         coalesce(arrears, max(MONTHS_BALANCE)) - min(MONTHS_BALANCE) AS leaves
  FROM m GROUP BY SK_ID_PREV),
t AS (SELECT DISTINCT SK_ID_PREV, NAME_CONTRACT_TYPE FROM previous_application),
lt AS (SELECT * FROM l JOIN t USING (SK_ID_PREV)),
g AS (
  SELECT NAME_CONTRACT_TYPE, unnest(range(0, max(leaves) + 1)) AS month FROM lt GROUP BY NAME_CONTRACT_TYPE),
c AS (
  SELECT g.NAME_CONTRACT_TYPE, g.month, count(*) AS at_risk,
         count(*) FILTER (WHERE arrears IS NOT NULL AND leaves = month) AS first_arrears
  FROM g JOIN lt ON g.NAME_CONTRACT_TYPE = lt.NAME_CONTRACT_TYPE AND leaves >= month GROUP BY ALL)
SELECT *, first_arrears / at_risk AS hazard,
       product(1 - first_arrears / at_risk) OVER (PARTITION BY NAME_CONTRACT_TYPE ORDER BY month) AS never_late
FROM c
"""

RECENT_REPAYMENT_FEATURES_SQL = f"""
WITH a AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
m AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE >= {RECENT_MONTHS} AS recent, (SK_DPD > 0)::INT AS late FROM pos_cash_balance
  UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE >= {RECENT_MONTHS}, (SK_DPD > 0)::INT FROM credit_card_balance),
d AS (
  SELECT SK_ID_CURR, avg(late) FILTER (WHERE recent) AS dpd_share_recent,
         avg(late) FILTER (WHERE NOT recent) AS dpd_share_earlier FROM m GROUP BY 1),
p AS (
  SELECT SK_ID_CURR, avg((DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)::INT) FILTER (WHERE DAYS_INSTALMENT >= {RECENT_DAYS}) AS late_share_recent,
         avg((DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)::INT) FILTER (WHERE DAYS_INSTALMENT < {RECENT_DAYS}) AS late_share_earlier
  FROM installments_payments WHERE NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT) GROUP BY 1),
c AS (
  SELECT SK_ID_CURR, avg(AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL) FILTER (WHERE MONTHS_BALANCE >= {RECENT_MONTHS}) AS card_use_recent,
         avg(AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL) FILTER (WHERE MONTHS_BALANCE < {RECENT_MONTHS}) AS card_use_earlier
  FROM credit_card_balance
  WHERE AMT_CREDIT_LIMIT_ACTUAL > 0 AND NOT isnan(AMT_CREDIT_LIMIT_ACTUAL) AND NOT isnan(AMT_BALANCE) GROUP BY 1)
SELECT * FROM a LEFT JOIN d USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN c USING (SK_ID_CURR)
"""
