"""Profiling and key-audit jobs over the credit tables.

These answer "what does each table hold" before any cleaning: types and
non-missing counts, missing shares (the input to every drop-sparse-column
decision), class balance, text cardinalities, previews, key coverage between
linked tables, per-applicant history counts, orphan loans and validation of
the histories on arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import col, string_columns
from riskfold.operators import profile
from riskfold.presets import (
    CREDIT_TABLES,
    KNOWN_STATUSES,
    MAX_NULL_RATIO,
    MAX_ONE_HOT_LEVELS,
    OLDEST_MONTH,
    TABLE_SCHEMAS,
)
from riskfold.sources.sinks import save_table
from riskfold.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_summary(read_table(spark, tables_dir, "application_train", keep_nan=True))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([profile.missing_values(read_table(spark, tables_dir, t, keep_nan=True), t) for t in CREDIT_TABLES])


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(read_table(spark, tables_dir, "application_train", keep_nan=True))


def total_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([profile.total_missing(read_table(spark, tables_dir, t, keep_nan=True), t) for t in CREDIT_TABLES])


def sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each cleaning drops: missing share strictly above 0.3."""
    return missing_values(spark, tables_dir).where(F.col("missing_share") > MAX_NULL_RATIO).select(
        "table_name", "column_name", "missing_share"
    )


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_distribution(read_table(spark, tables_dir, "application_train"), "TARGET")


def cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for t in ("application_train", "bureau", "previous_application"):
        df = read_table(spark, tables_dir, t)
        frames.append(profile.cardinalities(df, t, string_columns(df), MAX_ONE_HOT_LEVELS))
    return _union(frames)


def preview_bureau(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profile.preview(read_table(spark, tables_dir, "bureau", keep_nan=True), "SK_ID_BUREAU", n)


# Child-to-parent links audited by key_coverage: (child table, key, parent table, parent key).
KEY_LINKS = [
    ("bureau", "SK_ID_CURR", "applications", "SK_ID_CURR"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR", "applications", "SK_ID_CURR"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
]


def _keys(spark: SparkSession, tables_dir: str, table: str, key: str) -> DataFrame:
    if table == "applications":
        return read_table(spark, tables_dir, "application_train").select(key).unionByName(
            read_table(spark, tables_dir, "application_test").select(key)
        )
    return read_table(spark, tables_dir, table).select(key)


def key_coverage(spark: SparkSession, tables_dir: str, examples: int = 10) -> DataFrame:
    """For each link, distinct child keys without a parent and parent keys without a child."""
    keys, names = [], []
    for link, (child, ckey, parent, pkey) in enumerate(KEY_LINKS):
        for side, table, key, direction in ((1, child, ckey, "child_only"), (2, parent, pkey, "parent_only")):
            keys.append(_keys(spark, tables_dir, table, key).select(
                F.lit(link).alias("link"), F.lit(side).alias("side"), col(key).cast("long").alias("k")))
            names.append((link, side, child, parent, direction))
    named = spark.createDataFrame(names, "link int, side int, child_table string, parent_table string, direction string")
    return named.join(profile.key_gaps(_union(keys), examples), ["link", "side"], "left").select(
        "child_table", "parent_table", "direction", F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"),
        F.coalesce("examples", F.array().cast("array<bigint>")).alias("examples"))


def approx_distinct_applicants(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch count of distinct applicants per table (HyperLogLog++, ~1% relative error)."""
    tables = [t for t in CREDIT_TABLES if "SK_ID_CURR" in TABLE_SCHEMAS[t].fieldNames()]
    return _union([
        read_table(spark, tables_dir, t).agg(
            F.approx_count_distinct("SK_ID_CURR", rsd).cast("long").alias("distinct_applicants")
        ).select(F.lit(t).alias("table_name"), "distinct_applicants")
        for t in tables
    ])


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias(name))


def applicant_history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per train or test applicant: credits, earlier applications and instalment rows (0 when none)."""
    train = read_table(spark, tables_dir, "application_train").select("SK_ID_CURR", F.lit(True).alias("in_train"))
    test = read_table(spark, tables_dir, "application_test").select("SK_ID_CURR", F.lit(False).alias("in_train"))
    applicants = train.unionByName(test).groupBy("SK_ID_CURR").agg(F.bool_or("in_train").alias("in_train"))
    counts = [
        _count_by(read_table(spark, tables_dir, "bureau"), "SK_ID_CURR", "credits"),
        _count_by(read_table(spark, tables_dir, "previous_application"), "SK_ID_CURR", "previous_loans"),
        _count_by(read_table(spark, tables_dir, "installments_payments"), "SK_ID_CURR", "instalment_rows"),
    ]
    out = applicants
    for c in counts:
        out = out.join(c, on="SK_ID_CURR", how="left")
    return out.select(
        "SK_ID_CURR", "in_train",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("credits", "previous_loans", "instalment_rows")],
    )


def complete_case_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled applicants with at least one credit and one earlier application."""
    train = read_table(spark, tables_dir, "application_train").select("SK_ID_CURR", "TARGET")
    credits = _count_by(read_table(spark, tables_dir, "bureau"), "SK_ID_CURR", "credits")
    loans = _count_by(read_table(spark, tables_dir, "previous_application"), "SK_ID_CURR", "previous_loans")
    return train.join(credits, "SK_ID_CURR").join(loans, "SK_ID_CURR").select(
        "SK_ID_CURR", "TARGET", F.col("credits").cast("long"), F.col("previous_loans").cast("long")
    )


def orphan_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans found in a history but not among earlier applications, with rows per history."""
    names = {"pos_cash_balance": "pos_rows", "credit_card_balance": "card_rows",
             "installments_payments": "instalment_rows"}
    parts = []
    for table, name in names.items():
        counted = _count_by(read_table(spark, tables_dir, table), "SK_ID_PREV", "n")
        parts.append(counted.select(
            "SK_ID_PREV", *[(F.col("n") if n == name else F.lit(0).cast("long")).alias(n) for n in names.values()]
        ))
    per_loan = _union(parts).groupBy("SK_ID_PREV").agg(*[F.sum(n).cast("long").alias(n) for n in names.values()])
    known = read_table(spark, tables_dir, "previous_application").select("SK_ID_PREV")
    return per_loan.join(known, on="SK_ID_PREV", how="left_anti")


#: Parts over which the rows of one key are spread.
KEY_PARTS = 16

# History tables checked on arrival: (table, key, parent table, parent key, has months, has status).
VALIDATED_HISTORIES = [
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU", True, True),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV", True, False),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV", True, False),
    ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV", False, False),
]


def _orphan_rows(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is missing or not among ``parent_keys``.

    Distinct keys are compared first, and a key's rows are spread over several
    parts when they meet the result, so a key with very many rows is no hot spot.
    """
    parents = parent_keys.toDF("orphan")
    orphans = df.select(col(key).alias("orphan")).distinct().join(parents, "orphan", "left_anti").select(
        "orphan", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("orphan_part"))
    part = F.pmod(F.hash(*[col(c) for c in df.columns]), F.lit(KEY_PARTS))
    return df.join(orphans, col(key).eqNullSafe(F.col("orphan")) & (part == F.col("orphan_part")), "left_semi")


def history_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of failing rows per history table and check; failing rows go to quarantine tables.

    Checks: orphan_parent, repeated_row (copies beyond the first),
    month_out_of_range and unknown_status where they apply.  Validation only
    reports: the tables themselves pass on unchanged.  Each quarantine table
    (``quarantine/<table>``) holds the failing rows with ``check_name`` and
    ``copies`` (1, or the number of extra copies of a repeated row); the
    report is then counted from the quarantine, so every check runs once.
    """
    frames = []
    for table, key, parent, pkey, has_months, has_status in VALIDATED_HISTORIES:
        df = read_table(spark, tables_dir, table, keep_nan=True)
        parent_keys = read_table(spark, tables_dir, parent).select(col(pkey))
        one = F.lit(1).cast("long").alias("copies")
        checks = [("orphan_parent", _orphan_rows(df, key, parent_keys).select("*", one))]
        checks.append(("repeated_row", profile.repeated_rows(df)))
        if has_months:
            m = F.col("MONTHS_BALANCE")
            checks.append(("month_out_of_range", df.where(m.isNull() | (m > 0) | (m < OLDEST_MONTH)).select("*", one)))
        if has_status:
            s = F.col("STATUS")
            checks.append(("unknown_status", df.where(s.isNull() | ~s.isin(list(KNOWN_STATUSES))).select("*", one)))
        failed = _union([f.withColumn("check_name", F.lit(name)) for name, f in checks])
        failing = save_table(spark, failed, f"quarantine/{table}").groupBy("check_name").agg(F.sum("copies").alias("n"))
        names = spark.createDataFrame([(name,) for name, _ in checks], "check_name string")
        rows = df.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
        frames.append(
            names.join(failing, "check_name", "left").select(
                F.lit(table).alias("table_name"), "check_name",
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows"),
                F.lit(rows).cast("long").alias("rows"),
            )
        )
    return _union(frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.


def _missing_expr(name: str, dtype) -> str:
    if dtype.typeName() in ("double", "float"):
        return f'count(*) FILTER (WHERE "{name}" IS NULL OR isnan("{name}"))'
    return f'count(*) FILTER (WHERE "{name}" IS NULL)'


def _missing_values_sql() -> str:
    parts = []
    for t in CREDIT_TABLES:
        for f in TABLE_SCHEMAS[t].fields:
            m = _missing_expr(f.name, f.dataType)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {m} AS missing, count(*) AS rows, "
                f"({m})::DOUBLE / count(*) AS missing_share FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _total_missing_sql() -> str:
    parts = []
    for t in CREDIT_TABLES:
        fields = TABLE_SCHEMAS[t].fields
        total = " + ".join(_missing_expr(f.name, f.dataType) for f in fields)
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS rows, {len(fields)}::INTEGER AS columns, "
            f"count(*) * {len(fields)} AS cells, {total} AS missing_cells FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


def _column_summary_sql() -> str:
    parts = []
    for i, f in enumerate(TABLE_SCHEMAS["application_train"].fields):
        m = _missing_expr(f.name, f.dataType)
        parts.append(
            f"SELECT '{f.name}' AS column_name, {i + 1}::INTEGER AS position, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) - {m} AS non_missing, count(*) AS rows FROM application_train"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUES_SQL = _missing_values_sql()
TOTAL_MISSING_SQL = _total_missing_sql()
COLUMN_SUMMARY_SQL = _column_summary_sql()

SPARSE_COLUMNS_SQL = f"""
SELECT table_name, column_name, missing_share FROM ({MISSING_VALUES_SQL}) WHERE missing_share > {MAX_NULL_RATIO}
"""

MISSING_REPORT_SQL = f"""
WITH m AS ({MISSING_VALUES_SQL})
SELECT column_name, missing, missing_share AS share,
       (row_number() OVER (ORDER BY missing DESC, column_name ASC))::INTEGER AS rank
FROM m WHERE table_name = 'application_train' AND missing > 0
"""

CLASS_DISTRIBUTION_SQL = """
SELECT TARGET, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def _cardinalities_sql() -> str:
    parts = []
    for t in ("application_train", "bureau", "previous_application"):
        for f in TABLE_SCHEMAS[t].fields:
            if f.dataType.typeName() == "string":
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(DISTINCT \"{f.name}\") AS levels, "
                    f"CASE WHEN count(DISTINCT \"{f.name}\") <= {MAX_ONE_HOT_LEVELS} THEN 'one_hot' ELSE 'label' END AS encoding "
                    f"FROM {t}"
                )
    return "\nUNION ALL\n".join(parts)


CARDINALITIES_SQL = _cardinalities_sql()

PREVIEW_BUREAU_SQL = "SELECT * FROM bureau ORDER BY SK_ID_BUREAU LIMIT 5"


def _key_coverage_sql() -> str:
    def keys(table: str, key: str) -> str:
        if table == "applications":
            return f"(SELECT {key} AS k FROM application_train UNION SELECT {key} AS k FROM application_test)"
        return f"(SELECT DISTINCT {key} AS k FROM {table} WHERE {key} IS NOT NULL)"

    parts = []
    for child, ckey, parent, pkey in KEY_LINKS:
        for direction, a, b in (("child_only", keys(child, ckey), keys(parent, pkey)),
                                ("parent_only", keys(parent, pkey), keys(child, ckey))):
            gap = f"(SELECT k FROM {a} WHERE k IS NOT NULL EXCEPT SELECT k FROM {b})"
            parts.append(
                f"SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{direction}' AS direction, "
                f"(SELECT count(*) FROM {gap}) AS unmatched, "
                f"coalesce((SELECT list(k ORDER BY k) FROM (SELECT k FROM {gap} ORDER BY k LIMIT 10)), []::BIGINT[]) AS examples"
            )
    return "\nUNION ALL\n".join(parts)


KEY_COVERAGE_SQL = _key_coverage_sql()

APPLICANT_HISTORY_COUNTS_SQL = """
WITH a AS (SELECT SK_ID_CURR, bool_or(in_train) AS in_train FROM (
      SELECT SK_ID_CURR, true AS in_train FROM application_train
      UNION ALL SELECT SK_ID_CURR, false FROM application_test) GROUP BY SK_ID_CURR),
 b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
 p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1),
 i AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY 1)
SELECT a.SK_ID_CURR, a.in_train, coalesce(b.n, 0) AS credits, coalesce(p.n, 0) AS previous_loans,
       coalesce(i.n, 0) AS instalment_rows
FROM a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
"""

COMPLETE_CASE_APPLICANTS_SQL = """
WITH b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
     p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1)
SELECT t.SK_ID_CURR, t.TARGET, b.n AS credits, p.n AS previous_loans
FROM application_train t JOIN b USING (SK_ID_CURR) JOIN p USING (SK_ID_CURR)
"""

ORPHAN_LOANS_SQL = """
WITH ids AS (SELECT SK_ID_PREV FROM pos_cash_balance UNION SELECT SK_ID_PREV FROM credit_card_balance
             UNION SELECT SK_ID_PREV FROM installments_payments)
SELECT ids.SK_ID_PREV,
       (SELECT count(*) FROM pos_cash_balance x WHERE x.SK_ID_PREV = ids.SK_ID_PREV) AS pos_rows,
       (SELECT count(*) FROM credit_card_balance x WHERE x.SK_ID_PREV = ids.SK_ID_PREV) AS card_rows,
       (SELECT count(*) FROM installments_payments x WHERE x.SK_ID_PREV = ids.SK_ID_PREV) AS instalment_rows
FROM ids WHERE ids.SK_ID_PREV IS NOT NULL
  AND ids.SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)
"""


def _validation_sql() -> str:
    parts = []
    statuses = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)
    for table, key, parent, pkey, has_months, has_status in VALIDATED_HISTORIES:
        cols = ", ".join(f'"{f.name}"' for f in TABLE_SCHEMAS[table].fields)
        rows = f"(SELECT count(*) FROM {table})"
        parts.append(
            f"SELECT '{table}' AS table_name, 'orphan_parent' AS check_name, "
            f"(SELECT count(*) FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS failing_rows, "
            f"{rows} AS rows"
        )
        parts.append(
            f"SELECT '{table}', 'repeated_row', {rows} - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})), {rows}"
        )
        if has_months:
            parts.append(
                f"SELECT '{table}', 'month_out_of_range', (SELECT count(*) FROM {table} WHERE MONTHS_BALANCE IS NULL "
                f"OR MONTHS_BALANCE > 0 OR MONTHS_BALANCE < {OLDEST_MONTH}), {rows}"
            )
        if has_status:
            parts.append(
                f"SELECT '{table}', 'unknown_status', (SELECT count(*) FROM {table} WHERE STATUS IS NULL "
                f"OR STATUS NOT IN ({statuses})), {rows}"
            )
    return "\nUNION ALL\n".join(parts)


HISTORY_VALIDATION_SQL = _validation_sql()
