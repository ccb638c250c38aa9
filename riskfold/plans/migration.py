"""How credits at other lenders move between monthly payment statuses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import status_severity
from riskfold.plans.bureau import SEVERITY_SQL
from riskfold.sources.tables import read_table

MONTHS_AHEAD = 12


def status_moves(balance: DataFrame) -> DataFrame:
    """Moves between the statuses of neighbouring months: ``(from_status, to_status, moves)``.

    A month's status is its most severe one, among equals the last in code-point
    order.  Each row counts for its own month and as the successor of the month
    before, so one aggregate finds all moves and a credit's history is never
    gathered in one place.
    """
    status = F.struct(status_severity(F.col("STATUS")).alias("severity"), "STATUS")
    known = balance.where("SK_ID_BUREAU IS NOT NULL AND MONTHS_BALANCE IS NOT NULL AND STATUS IS NOT NULL")
    places = known.select("SK_ID_BUREAU", F.explode(F.array(
        F.struct(F.col("MONTHS_BALANCE").alias("month"), status.alias("here"), F.when(F.lit(False), status).alias("next")),
        F.struct((F.col("MONTHS_BALANCE") - 1).alias("month"), F.when(F.lit(False), status).alias("here"), status.alias("next")),
    )).alias("p"))
    months = places.groupBy("SK_ID_BUREAU", "p.month").agg(F.max("p.here").alias("here"), F.max("p.next").alias("next"))
    return months.where("here IS NOT NULL AND next IS NOT NULL").groupBy(
        F.col("here.STATUS").alias("from_status"), F.col("next.STATUS").alias("to_status")).agg(F.count(F.lit(1)).alias("moves"))


def status_migration(spark: SparkSession, tables_dir: str, months: int = MONTHS_AHEAD) -> DataFrame:
    """Moves between each two statuses, their share, and the chance of standing there ``months`` moves later.

    One row per pair of statuses is collected.  A status that no credit leaves keeps its credits.
    """
    found = {(r[0], r[1]): r[2] for r in status_moves(read_table(spark, tables_dir, "bureau_balance")).collect()}
    statuses = sorted({s for pair in found for s in pair})
    moves = np.array([[found.get((a, b), 0) for b in statuses] for a in statuses], float).reshape(len(statuses), -1)
    leaving = moves.sum(1, keepdims=True)
    share = np.where(leaving > 0, moves / np.maximum(leaving, 1), np.eye(len(statuses)))
    later = np.linalg.matrix_power(share, months)
    rows = [(a, b, int(moves[i, j]), float(share[i, j]), float(later[i, j]))
            for i, a in enumerate(statuses) for j, b in enumerate(statuses)]
    return spark.createDataFrame(rows, "from_status string, to_status string, moves long, share double, year_share double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the job above.

STATUS_MIGRATION_SQL = f"""
WITH RECURSIVE m AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE, last(STATUS ORDER BY {SEVERITY_SQL}, STATUS) AS s FROM bureau_balance GROUP BY ALL),
c AS (
  SELECT a.s AS f, b.s AS t, count(*) AS n
  FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL),
l AS (SELECT f AS s FROM c UNION SELECT t FROM c),
p AS (
  SELECT a.s AS f, b.s AS t, coalesce(n, 0) AS n,
         coalesce(coalesce(n, 0) / (SELECT sum(n) FROM c WHERE c.f = a.s), (a.s = b.s)::INT)::DOUBLE AS share
  FROM l a CROSS JOIN l b LEFT JOIN c ON c.f = a.s AND c.t = b.s),
y AS (
  SELECT 1 AS step, f, t, share AS later FROM p
  UNION ALL
  SELECT any_value(y.step) + 1, y.f, p.t, sum(y.later * p.share) FROM y JOIN p ON y.t = p.f
  WHERE y.step < {MONTHS_AHEAD} GROUP BY y.f, p.t)
SELECT p.f AS from_status, p.t AS to_status, p.n AS moves, p.share, y.later AS year_share
FROM p JOIN y ON p.f = y.f AND p.t = y.t AND y.step = {MONTHS_AHEAD}
"""
