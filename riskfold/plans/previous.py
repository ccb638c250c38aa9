"""Earlier-loan jobs: per-loan history statistics and their roll-up to applicants.

Three monthly or payment histories are cleaned (whole-table medians and
modes), summarised per loan with preset statistics, joined to the cleaned
earlier applications (shared names become ``_x`` for point of sale and ``_y``
for cards), gap-filled by rules on the column names, and rolled up to one row
per applicant.  Means of loan means are unweighted, medians are medians of
loan medians, distinct counts are summed: the two levels are never
collapsed into one.

Shape at scale: each history is aggregated on the loan key before any join,
so the hot loan that holds a tenth of the payments is reduced map-side; the
joined loan table (one row per loan) is written once and read back, so the
several passes of the rule fits never recompute the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.aggregate import aggregate_named, aggregate_spec
from riskfold.operators.impute import fit_cleaning, fit_rule_fills, rule_for
from riskfold.operators.joins import join_suffixed
from riskfold.operators.stats import missing_counts
from riskfold.plans.cleaning import NOT_FILLED, _clean, _cleaned_sql, _mode_sql, cleaned_history
from riskfold.presets import (
    CARD_LOAN_SPEC,
    INSTALMENT_LOAN_SPEC,
    LOAN_FILL_RULES,
    POS_LOAN_SPEC,
    PREVIOUS_ROLLUP_SPEC,
    TABLE_SCHEMAS,
    WEEKDAYS,
)
from riskfold.sources.sinks import save_table
from riskfold.sources.tables import read_table

# Indicator columns the applicant roll-up needs from the earlier applications.
CLIENT_TYPES = ("Repeater", "Refreshed")


def loan_stats(history: DataFrame, spec) -> DataFrame:
    return aggregate_spec(history, "SK_ID_PREV", spec)


def pos_loan_stats(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None) -> DataFrame:
    return loan_stats(cleaned_history(spark, tables_dir, "pos_cash_balance", learners), POS_LOAN_SPEC)


def card_loan_stats(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None) -> DataFrame:
    return loan_stats(cleaned_history(spark, tables_dir, "credit_card_balance", learners), CARD_LOAN_SPEC)


def instalment_loan_stats(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None) -> DataFrame:
    return loan_stats(cleaned_history(spark, tables_dir, "installments_payments", learners), INSTALMENT_LOAN_SPEC)


def lateness(payments: DataFrame) -> DataFrame:
    """Per loan: payments, late payments, late share, worst delay and amount paid (raw rows)."""
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    both = due.isNotNull() & paid.isNotNull()
    per_loan = payments.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(both & (paid > due)).alias("late_payments"),
        F.max(F.when(both, paid - due)).cast("double").alias("max_days_late"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("amount_paid"),
    )
    return per_loan.select(
        "SK_ID_PREV", "payments", "late_payments",
        (F.col("late_payments") / F.col("payments")).alias("late_share"), "max_days_late", "amount_paid",
    )


def instalment_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness(read_table(spark, tables_dir, "installments_payments"))


def with_rollup_indicators(previous: DataFrame) -> DataFrame:
    """Add the weekday and client-type count indicators the applicant roll-up sums."""
    ind = [
        F.coalesce((F.col("WEEKDAY_APPR_PROCESS_START") == F.lit(d)).cast("int"), F.lit(0))
        .alias(f"WEEKDAY_APPR_PROCESS_START_{d}") for d in WEEKDAYS
    ] + [
        F.coalesce((F.col("NAME_CLIENT_TYPE") == F.lit(t)).cast("int"), F.lit(0)).alias(f"NAME_CLIENT_TYPE_{t}")
        for t in CLIENT_TYPES
    ]
    return previous.select("*", *ind)


def cleaned_previous(previous: DataFrame, drop_sparse: bool = True, learners: DataFrame | None = None) -> DataFrame:
    """Earlier applications with numeric gaps at exact medians and text gaps at modes.

    With ``drop_sparse`` columns above the 0.3 missing share are dropped first;
    without it they stay, unfilled.  With ``learners``, only these applicants'
    rows decide drops and fills.
    """
    known = previous if learners is None else previous.join(learners, "SK_ID_CURR", "left_semi")
    cleaning = fit_cleaning(known, "median", exclude=NOT_FILLED, only_gaps=learners is None)
    return cleaning.apply(previous) if drop_sparse else cleaning.fills.apply(previous)


def build_loan_table(previous_clean: DataFrame, pos: DataFrame, card: DataFrame, inst: DataFrame) -> DataFrame:
    """Earlier applications left-joined with the three per-loan statistic tables."""
    joined = join_suffixed(previous_clean, pos, "SK_ID_PREV")
    joined = join_suffixed(joined, card, "SK_ID_PREV")
    return join_suffixed(joined, inst, "SK_ID_PREV")


def loan_table(spark: SparkSession, tables_dir: str, indicators: bool = True,
               learners: DataFrame | None = None) -> DataFrame:
    """The joined per-loan table, written once under the result-table root and read back."""
    previous = cleaned_previous(read_table(spark, tables_dir, "previous_application"), learners=learners)
    if indicators:
        previous = with_rollup_indicators(previous)
    table = build_loan_table(
        previous,
        pos_loan_stats(spark, tables_dir, learners),
        card_loan_stats(spark, tables_dir, learners),
        instalment_loan_stats(spark, tables_dir, learners),
    )
    return save_table(spark, table, "loan_table")


def fill_rules_frame(spark: SparkSession, loans: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, float | None]]]:
    """Rule, fill and gap count per loan-table column with gaps."""
    rows, missing = missing_counts(loans)
    gaps = [c for c in loans.columns if missing[c] > 0]
    fills = fit_rule_fills(loans, LOAN_FILL_RULES, gaps, present={c: rows - missing[c] for c in gaps})
    rows = [(c, fills[c][0], None if fills[c][1] is None else float(fills[c][1]), missing[c]) for c in gaps]
    frame = spark.createDataFrame(rows, "column_name string, rule int, fill_value double, missing bigint")
    return frame, fills


def loan_fill_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame, _ = fill_rules_frame(spark, loan_table(spark, tables_dir, indicators=False))
    return frame


def rollup_previous(loans: DataFrame, fills: dict[str, tuple[int, float | None]]) -> DataFrame:
    """Rule-filled loan table, card columns dropped, then the 49 applicant features."""
    values = {c: v for c, (_, v) in fills.items() if v is not None}
    filled = loans.select(
        *[(F.coalesce(col(c), F.lit(values[c]).cast(loans.schema[c].dataType)) if c in values else col(c)).alias(c)
          for c in loans.columns]
    )
    return aggregate_named(filled, "SK_ID_CURR", [(name, name, stat) for name, stat in PREVIOUS_ROLLUP_SPEC])


def previous_rollup(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None) -> DataFrame:
    """Forty-nine earlier-loan features per applicant, written as a result table.

    With ``learners``, every fill comes from the histories of these applicants only.
    """
    loans = loan_table(spark, tables_dir, learners=learners)
    if learners is None:
        _, fills = fill_rules_frame(spark, loans)
        return save_table(spark, rollup_previous(loans, fills), "previous_rollup")
    fills = fit_rule_fills(loans.join(learners, "SK_ID_CURR", "left_semi"), LOAN_FILL_RULES)
    return save_table(spark, rollup_previous(loans, fills), "previous_rollup_of_part")


def previous_application_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seventeen per-applicant features taken straight from cleaned earlier applications."""
    previous = with_rollup_indicators(
        cleaned_previous(read_table(spark, tables_dir, "previous_application"), drop_sparse=False)
    )
    first = [("DAYS_DECISION", "min"), ("HOUR_APPR_PROCESS_START", "min"), ("AMT_ANNUITY", "mean"),
             ("AMT_CREDIT", "mean"), ("AMT_APPLICATION", "mean"), ("AMT_GOODS_PRICE", "mean"),
             ("CNT_PAYMENT", "mean"), ("SELLERPLACE_AREA", "median")]
    outputs = [(n, n, s) for n, s in first] + [
        (f"WEEKDAY_APPR_PROCESS_START_{d}", f"WEEKDAY_APPR_PROCESS_START_{d}", "sum") for d in WEEKDAYS
    ] + [(f"NAME_CLIENT_TYPE_{t}", f"NAME_CLIENT_TYPE_{t}", "sum") for t in CLIENT_TYPES]
    out = aggregate_named(previous, "SK_ID_CURR", outputs)
    return out.select(
        "SK_ID_CURR", *[F.col(c) for c, _, _ in outputs[:8]],
        *[F.col(c).cast("long").alias(c) for c, _, _ in outputs[8:]],
    )


def _attach_applicant(spark: SparkSession, tables_dir: str, per_loan: DataFrame) -> DataFrame:
    owners = read_table(spark, tables_dir, "previous_application").select("SK_ID_PREV", "SK_ID_CURR")
    return per_loan.join(owners, on="SK_ID_PREV", how="inner")


def instalment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment statistics rolled up from loan to applicant, two levels kept apart."""
    loans = _attach_applicant(spark, tables_dir, instalment_loan_stats(spark, tables_dir))
    second = {"nunique": "sum", "max": "max", "min": "min", "mean": "mean", "sum": "sum"}
    outputs = [(f"{c}_{s}", f"{c}_{s}", second[s]) for c, stats in INSTALMENT_LOAN_SPEC for s in stats]
    rolled = aggregate_named(loans.withColumn("loans", F.lit(1)), "SK_ID_CURR", [("loans", "loans", "sum"), *outputs])
    return rolled.select(
        "SK_ID_CURR", F.col("loans").cast("long").alias("loans"),
        *[(F.col(n).cast("long") if n.startswith("NUM_") else F.col(n)).alias(n) for n, _, _ in outputs],
    )


def pos_dpd_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days past due rolled up from point-of-sale loans to applicants."""
    loans = _attach_applicant(spark, tables_dir, pos_loan_stats(spark, tables_dir))
    return loans.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("SK_DPD_mean").alias("SK_DPD_mean"),
        F.max("SK_DPD_max").alias("SK_DPD_max"),
        F.avg("SK_DPD_DEF_mean").alias("SK_DPD_DEF_mean"),
        F.max("SK_DPD_DEF_max").alias("SK_DPD_DEF_max"),
        F.median("CNT_INSTALMENT_median").alias("CNT_INSTALMENT_median"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.

_SQL_STAT = {"min": "min", "max": "max", "mean": "avg", "median": "median", "sum": "sum", "nunique": "count"}


def _stats_sql(table: str, spec) -> str:
    outs = []
    for c, stats in spec:
        for s in stats:
            if s == "nunique":
                outs.append(f'count(DISTINCT "{c}") AS "{c}_{s}"')
            elif s == "sum":
                outs.append(f'coalesce(sum("{c}"), 0) AS "{c}_{s}"')
            else:
                outs.append(f'{_SQL_STAT[s]}("{c}") AS "{c}_{s}"')
    return f"SELECT SK_ID_PREV, {', '.join(outs)} FROM ({_cleaned_sql(table)}) GROUP BY SK_ID_PREV"


POS_LOAN_STATS_SQL = _stats_sql("pos_cash_balance", POS_LOAN_SPEC)
CARD_LOAN_STATS_SQL = _stats_sql("credit_card_balance", CARD_LOAN_SPEC)
INSTALMENT_LOAN_STATS_SQL = _stats_sql("installments_payments", INSTALMENT_LOAN_SPEC)

INSTALMENT_LATENESS_SQL = """
WITH p AS (SELECT SK_ID_PREV,
                  CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due,
                  CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS paid,
                  CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS amount
           FROM installments_payments)
SELECT SK_ID_PREV, count(*) AS payments,
       count(*) FILTER (WHERE paid > due) AS late_payments,
       (count(*) FILTER (WHERE paid > due))::DOUBLE / count(*) AS late_share,
       max(paid - due) AS max_days_late, coalesce(sum(amount), 0) AS amount_paid
FROM p GROUP BY SK_ID_PREV
"""

POS_DPD_ROLLUP_SQL = f"""
WITH s AS ({POS_LOAN_STATS_SQL})
SELECT p.SK_ID_CURR, count(*) AS loans, avg(SK_DPD_mean) AS SK_DPD_mean, max(SK_DPD_max) AS SK_DPD_max,
       avg(SK_DPD_DEF_mean) AS SK_DPD_DEF_mean, max(SK_DPD_DEF_max) AS SK_DPD_DEF_max,
       median(CNT_INSTALMENT_median) AS CNT_INSTALMENT_median
FROM s JOIN previous_application p USING (SK_ID_PREV) GROUP BY p.SK_ID_CURR
"""

INSTALMENT_ROLLUP_SQL = f"""
WITH s AS ({INSTALMENT_LOAN_STATS_SQL})
SELECT p.SK_ID_CURR, count(*) AS loans,
       sum(NUM_INSTALMENT_VERSION_nunique)::BIGINT AS NUM_INSTALMENT_VERSION_nunique,
       max(NUM_INSTALMENT_NUMBER_max) AS NUM_INSTALMENT_NUMBER_max,
       avg(DAYS_INSTALMENT_mean) AS DAYS_INSTALMENT_mean, min(DAYS_INSTALMENT_min) AS DAYS_INSTALMENT_min,
       max(DAYS_INSTALMENT_max) AS DAYS_INSTALMENT_max,
       avg(DAYS_ENTRY_PAYMENT_mean) AS DAYS_ENTRY_PAYMENT_mean, min(DAYS_ENTRY_PAYMENT_min) AS DAYS_ENTRY_PAYMENT_min,
       max(DAYS_ENTRY_PAYMENT_max) AS DAYS_ENTRY_PAYMENT_max,
       sum(AMT_INSTALMENT_sum) AS AMT_INSTALMENT_sum, avg(AMT_INSTALMENT_mean) AS AMT_INSTALMENT_mean,
       sum(AMT_PAYMENT_sum) AS AMT_PAYMENT_sum, avg(AMT_PAYMENT_mean) AS AMT_PAYMENT_mean
FROM s JOIN previous_application p USING (SK_ID_PREV) GROUP BY p.SK_ID_CURR
"""


def _previous_filled_sql(columns: list[str]) -> str:
    """Earlier applications with the named columns gap-filled by median (numbers) or mode (text)."""
    types = {f.name: f.dataType for f in TABLE_SCHEMAS["previous_application"].fields}
    out = ["SK_ID_PREV", "SK_ID_CURR"]
    for c in columns:
        v = _clean(c, types[c])
        if types[c].typeName() == "string":
            out.append(f'coalesce("{c}", {_mode_sql("previous_application", c)}) AS "{c}"')
        elif types[c].typeName() == "long":
            out.append(f'"{c}"')
        else:
            out.append(f'coalesce(({v})::DOUBLE, (SELECT median(({v})::DOUBLE) FROM previous_application)) AS "{c}"')
    return f"SELECT {', '.join(out)} FROM previous_application"


_ROLLUP_INPUTS = ["DAYS_DECISION", "HOUR_APPR_PROCESS_START", "AMT_ANNUITY", "AMT_CREDIT", "AMT_APPLICATION",
                  "AMT_GOODS_PRICE", "CNT_PAYMENT", "SELLERPLACE_AREA", "WEEKDAY_APPR_PROCESS_START",
                  "NAME_CLIENT_TYPE"]


def _previous_application_rollup_sql() -> str:
    days = ", ".join(
        f"count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START = '{d}') AS WEEKDAY_APPR_PROCESS_START_{d}" for d in WEEKDAYS
    )
    clients = ", ".join(f"count(*) FILTER (WHERE NAME_CLIENT_TYPE = '{t}') AS NAME_CLIENT_TYPE_{t}" for t in CLIENT_TYPES)
    return f"""
WITH p AS ({_previous_filled_sql(_ROLLUP_INPUTS)})
SELECT SK_ID_CURR, min(DAYS_DECISION)::BIGINT AS DAYS_DECISION,
       min(HOUR_APPR_PROCESS_START)::BIGINT AS HOUR_APPR_PROCESS_START,
       avg(AMT_ANNUITY) AS AMT_ANNUITY, avg(AMT_CREDIT) AS AMT_CREDIT, avg(AMT_APPLICATION) AS AMT_APPLICATION,
       avg(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, avg(CNT_PAYMENT) AS CNT_PAYMENT,
       median(SELLERPLACE_AREA) AS SELLERPLACE_AREA, {days}, {clients}
FROM p GROUP BY SK_ID_CURR
"""


PREVIOUS_APPLICATION_ROLLUP_SQL = _previous_application_rollup_sql()


def _stat_names(spec, suffix_shared: str) -> list[tuple[str, str]]:
    """(output name, statistic) of a per-loan spec as named in the joined loan table."""
    shared = {"MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"}
    return [(f"{c}_{s}{suffix_shared if c in shared else ''}", s) for c, stats in spec for s in stats]


_LOAN_STAT_COLUMNS = [n for n, _ in _stat_names(POS_LOAN_SPEC, "_x") + _stat_names(CARD_LOAN_SPEC, "_y")
                      + _stat_names(INSTALMENT_LOAN_SPEC, "")]


def _loan_table_sql() -> str:
    pos = ", ".join(f'"{c}_{s}" AS "{n}"' for (c, stats) in POS_LOAN_SPEC for s in stats
                    for n in [f"{c}_{s}" + ("_x" if c in ("MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF") else "")])
    card = ", ".join(f'"{c}_{s}" AS "{n}"' for (c, stats) in CARD_LOAN_SPEC for s in stats
                     for n in [f"{c}_{s}" + ("_y" if c in ("MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF") else "")])
    return f"""
SELECT p.*, x.* EXCLUDE (SK_ID_PREV), y.* EXCLUDE (SK_ID_PREV), i.* EXCLUDE (SK_ID_PREV)
FROM ({_previous_filled_sql(_ROLLUP_INPUTS)}) p
LEFT JOIN (SELECT SK_ID_PREV, {pos} FROM ({POS_LOAN_STATS_SQL})) x USING (SK_ID_PREV)
LEFT JOIN (SELECT SK_ID_PREV, {card} FROM ({CARD_LOAN_STATS_SQL})) y USING (SK_ID_PREV)
LEFT JOIN ({INSTALMENT_LOAN_STATS_SQL}) i USING (SK_ID_PREV)
"""


def _rule_fill_sql(c: str) -> str:
    _, kind = rule_for(c, LOAN_FILL_RULES)
    return {"zero": "0", "median": f'median("{c}")', "max": f'max("{c}")', "min": f'min("{c}")'}.get(kind, "NULL")


def _loan_fill_rules_sql() -> str:
    parts = []
    for c in _LOAN_STAT_COLUMNS:
        rule, _ = rule_for(c, LOAN_FILL_RULES)
        parts.append(
            f"SELECT '{c}' AS column_name, {rule}::INTEGER AS rule, ({_rule_fill_sql(c)})::DOUBLE AS fill_value, "
            f'count(*) FILTER (WHERE "{c}" IS NULL) AS missing FROM loans'
        )
    return f"WITH loans AS ({_loan_table_sql()}) SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE missing > 0"


LOAN_FILL_RULES_SQL = _loan_fill_rules_sql()


def _previous_rollup_sql() -> str:
    def filled(c: str) -> str:
        fill = _rule_fill_sql(c)
        if fill == "NULL":
            return f'"{c}"'
        if fill == "0":
            return f'coalesce("{c}", 0) AS "{c}"'
        return f'coalesce("{c}", (SELECT {fill} FROM loans)) AS "{c}"'

    fills = ", ".join(filled(c) for c in _LOAN_STAT_COLUMNS)
    days = [f"WEEKDAY_APPR_PROCESS_START_{d}" for d in ("THURSDAY", "MONDAY", "FRIDAY", "TUESDAY", "WEDNESDAY",
                                                        "SATURDAY", "SUNDAY")]
    outs = []
    for name, stat in PREVIOUS_ROLLUP_SPEC:
        if name in days:
            d = name.rsplit("_", 1)[1]
            outs.append(f"count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START = '{d}') AS {name}")
        elif name.startswith("NAME_CLIENT_TYPE_"):
            t = name.rsplit("_", 1)[1]
            outs.append(f"count(*) FILTER (WHERE NAME_CLIENT_TYPE = '{t}') AS {name}")
        elif stat == "sum" and name.startswith("NUM_"):
            outs.append(f'sum("{name}")::BIGINT AS "{name}"')
        else:
            outs.append(f'{_SQL_STAT[stat]}("{name}") AS "{name}"')
    return f"""
WITH loans AS ({_loan_table_sql()}),
filled AS (SELECT SK_ID_CURR, {', '.join(f'"{c}"' for c in _ROLLUP_INPUTS)}, {fills} FROM loans)
SELECT SK_ID_CURR, {', '.join(outs)} FROM filled GROUP BY SK_ID_CURR
"""


PREVIOUS_ROLLUP_SQL = _previous_rollup_sql()
