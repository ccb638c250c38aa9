"""Outside-credit jobs: status severities, per-credit delays and the eight bureau features.

For each applicant: how late their credits at other lenders have been, and
how much they owe.  Monthly statuses become a delay severity, are summarised
per credit (worst, mean, late share), joined to the credits and rolled up to
the applicant together with the credits' dates and amounts.

Shape at scale: bureau_balance is aggregated per credit before any join
(partial aggregation absorbs long histories), joined once to bureau on the
credit key, and aggregated once more on the applicant key.  The five fill
means are one aggregate whose results enter the plan as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import col, safe_ratio, status_severity
from riskfold.operators.joins import attach_label
from riskfold.operators.stats import column_means
from riskfold.sources.sinks import save_table
from riskfold.sources.tables import read_table

# Bureau columns filled with their whole-table mean before the roll-up.
BUREAU_FILL_COLUMNS = [
    "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
]

FEATURE_COLUMNS = [
    "max_delay", "avg_delay", "unpaid_ratio", "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE",
    "DAYS_CREDIT_UPDATE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
]


def severity_counts(balance: DataFrame) -> DataFrame:
    """``(STATUS, severity, rows)`` per distinct status, a missing status included."""
    return balance.groupBy("STATUS").agg(F.count(F.lit(1)).alias("rows")).select(
        "STATUS", status_severity(F.col("STATUS")).alias("severity"), "rows"
    )


def credit_status(balance: DataFrame) -> DataFrame:
    """Per credit: months reported, late months, worst and mean severity, late share two ways."""
    sev = status_severity(F.col("STATUS"))
    per_credit = balance.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(sev > 0).alias("late_months"),
        F.max(sev).cast("int").alias("max_delay"),
        F.avg(sev.cast("double")).alias("avg_delay"),
        F.count(F.col("STATUS")).alias("known_months"),
    )
    return per_credit.select(
        "SK_ID_BUREAU", "months", "late_months", "max_delay", "avg_delay",
        safe_ratio(F.col("late_months"), F.col("months")).alias("unpaid_ratio"),
        F.when(F.col("known_months") > 0, safe_ratio(F.col("late_months"), F.col("known_months")))
        .alias("late_share_known"),
    )


def delinquency_by_month(balance: DataFrame) -> DataFrame:
    """Per reported month: status rows, late rows (severity above 0) and their share."""
    sev = status_severity(F.col("STATUS"))
    per_month = balance.groupBy("MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sev > 0).alias("late_rows"),
        F.countDistinct("SK_ID_BUREAU").alias("credits"),
    )
    return per_month.select("MONTHS_BALANCE", "credits", "rows", "late_rows",
                            (F.col("late_rows") / F.col("rows")).alias("late_share"))


def credit_delays(balance: DataFrame) -> DataFrame:
    """Per credit: ``max_delay``, ``avg_delay`` and ``unpaid_ratio`` over all its monthly rows."""
    sev = status_severity(F.col("STATUS"))
    return balance.groupBy("SK_ID_BUREAU").agg(
        F.max(sev).cast("double").alias("max_delay"),
        F.avg(sev.cast("double")).alias("avg_delay"),
        F.avg((sev > 0).cast("double")).alias("unpaid_ratio"),
    )


def fill_bureau(bureau: DataFrame, means: dict[str, float | None]) -> DataFrame:
    return bureau.select(
        "SK_ID_BUREAU", "SK_ID_CURR",
        *[F.coalesce(col(c).cast("double"), F.lit(means[c]).cast("double")).alias(c) for c in BUREAU_FILL_COLUMNS],
    )


def build_bureau_features(bureau: DataFrame, balance: DataFrame,
                          means: dict[str, float | None] | None = None) -> DataFrame:
    """Eight features per applicant from credits and their monthly statuses.

    ``means`` are the fill values of the five credit columns; by default they
    are learned from ``bureau`` itself.
    """
    means = column_means(bureau, BUREAU_FILL_COLUMNS) if means is None else means
    credits = fill_bureau(bureau, means)
    per_credit = credits.join(credit_delays(balance), on="SK_ID_BUREAU", how="left")
    zero = F.lit(0.0)
    return per_credit.groupBy("SK_ID_CURR").agg(
        F.max(F.coalesce("max_delay", zero)).alias("max_delay"),
        F.avg(F.coalesce("avg_delay", zero)).alias("avg_delay"),
        F.avg(F.coalesce("unpaid_ratio", zero)).alias("unpaid_ratio"),
        F.min("DAYS_CREDIT").alias("DAYS_CREDIT"),
        F.max("DAYS_CREDIT_ENDDATE").alias("DAYS_CREDIT_ENDDATE"),
        F.max("DAYS_CREDIT_UPDATE").alias("DAYS_CREDIT_UPDATE"),
        F.sum("AMT_CREDIT_SUM").alias("AMT_CREDIT_SUM"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("AMT_CREDIT_SUM_DEBT"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def status_severity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity_counts(read_table(spark, tables_dir, "bureau_balance"))


def credit_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_status(read_table(spark, tables_dir, "bureau_balance"))


def monthly_delinquency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delinquency evolves toward the application month, across all reported credits."""
    return delinquency_by_month(read_table(spark, tables_dir, "bureau_balance"))


def bureau_features(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None) -> DataFrame:
    """The bureau features table, written under the result-table root and read back.

    With ``learners``, the fill means come from the credits of these applicants only.
    """
    bureau = read_table(spark, tables_dir, "bureau")
    balance = read_table(spark, tables_dir, "bureau_balance")
    if learners is None:
        return save_table(spark, build_bureau_features(bureau, balance), "bureau_features")
    means = column_means(bureau.join(learners, "SK_ID_CURR", "left_semi"), BUREAU_FILL_COLUMNS)
    return save_table(spark, build_bureau_features(bureau, balance, means), "bureau_features_of_part")


def attach_label_bureau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled credits: each bureau row of a labelled applicant with that applicant's label."""
    bureau = read_table(spark, tables_dir, "bureau").select("SK_ID_BUREAU", "SK_ID_CURR")
    train = read_table(spark, tables_dir, "application_train")
    return attach_label(bureau, train, "SK_ID_CURR", "TARGET").select("SK_ID_BUREAU", "SK_ID_CURR", "TARGET")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.

SEVERITY_SQL = "CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) ELSE 0 END"

STATUS_SEVERITY_SQL = f"""
SELECT STATUS, {SEVERITY_SQL} AS severity, count(*) AS rows
FROM bureau_balance GROUP BY STATUS
"""

CREDIT_STATUS_SQL = f"""
WITH s AS (SELECT SK_ID_BUREAU, STATUS, {SEVERITY_SQL} AS sev FROM bureau_balance)
SELECT SK_ID_BUREAU, count(*) AS months, count(*) FILTER (WHERE sev > 0) AS late_months,
       max(sev) AS max_delay, avg(sev) AS avg_delay,
       (count(*) FILTER (WHERE sev > 0))::DOUBLE / count(*) AS unpaid_ratio,
       CASE WHEN count(STATUS) > 0
            THEN (count(*) FILTER (WHERE sev > 0))::DOUBLE / count(STATUS) END AS late_share_known
FROM s GROUP BY SK_ID_BUREAU
"""

BUREAU_FEATURES_SQL = f"""
WITH clean AS (
  SELECT SK_ID_BUREAU, SK_ID_CURR,
         CASE WHEN isnan(DAYS_CREDIT::DOUBLE) THEN NULL ELSE DAYS_CREDIT::DOUBLE END AS DAYS_CREDIT,
         CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
         CASE WHEN isnan(DAYS_CREDIT_UPDATE::DOUBLE) THEN NULL ELSE DAYS_CREDIT_UPDATE::DOUBLE END AS DAYS_CREDIT_UPDATE,
         CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT
  FROM bureau),
m AS (
  SELECT avg(DAYS_CREDIT) AS dc, avg(DAYS_CREDIT_ENDDATE) AS de, avg(DAYS_CREDIT_UPDATE) AS du,
         avg(AMT_CREDIT_SUM) AS cs, avg(AMT_CREDIT_SUM_DEBT) AS cd FROM clean),
filled AS (
  SELECT SK_ID_BUREAU, SK_ID_CURR, coalesce(DAYS_CREDIT, dc) AS DAYS_CREDIT,
         coalesce(DAYS_CREDIT_ENDDATE, de) AS DAYS_CREDIT_ENDDATE,
         coalesce(DAYS_CREDIT_UPDATE, du) AS DAYS_CREDIT_UPDATE,
         coalesce(AMT_CREDIT_SUM, cs) AS AMT_CREDIT_SUM, coalesce(AMT_CREDIT_SUM_DEBT, cd) AS AMT_CREDIT_SUM_DEBT
  FROM clean, m),
sev AS (SELECT SK_ID_BUREAU, {SEVERITY_SQL} AS s FROM bureau_balance),
per_credit AS (
  SELECT SK_ID_BUREAU, max(s)::DOUBLE AS max_delay, avg(s) AS avg_delay,
         avg(CASE WHEN s > 0 THEN 1.0 ELSE 0.0 END) AS unpaid_ratio
  FROM sev GROUP BY SK_ID_BUREAU)
SELECT f.SK_ID_CURR,
       max(coalesce(p.max_delay, 0))::DOUBLE AS max_delay,
       avg(coalesce(p.avg_delay, 0))::DOUBLE AS avg_delay,
       avg(coalesce(p.unpaid_ratio, 0))::DOUBLE AS unpaid_ratio,
       min(f.DAYS_CREDIT) AS DAYS_CREDIT, max(f.DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE,
       max(f.DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE, sum(f.AMT_CREDIT_SUM) AS AMT_CREDIT_SUM,
       sum(f.AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT
FROM filled f LEFT JOIN per_credit p USING (SK_ID_BUREAU)
GROUP BY f.SK_ID_CURR
"""

MONTHLY_DELINQUENCY_TREND_SQL = f"""
SELECT MONTHS_BALANCE, count(DISTINCT SK_ID_BUREAU) AS credits, count(*) AS rows,
       count(*) FILTER (WHERE {SEVERITY_SQL} > 0) AS late_rows,
       (count(*) FILTER (WHERE {SEVERITY_SQL} > 0))::DOUBLE / count(*) AS late_share
FROM bureau_balance GROUP BY MONTHS_BALANCE
"""

ATTACH_LABEL_BUREAU_SQL = """
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, t.TARGET
FROM bureau b JOIN application_train t ON b.SK_ID_CURR = t.SK_ID_CURR
WHERE t.TARGET IS NOT NULL
"""
