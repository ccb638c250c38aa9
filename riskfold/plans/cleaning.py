"""Cleaning jobs: learned fill values and cleaned tables.

Cleaning drops columns whose missing share is above 0.3, then fills the rest:
applicant and bureau tables with means (numbers) and modes (text); earlier
applications and the three loan histories with exact medians and modes.
Every row is kept.  Fill values for the table to score always come from the
training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col, is_numeric, is_string
from riskfold.operators.impute import Cleaning, fit_cleaning
from riskfold.operators.stats import missing_counts
from riskfold.presets import HISTORY_TABLES, MAX_NULL_RATIO, TABLE_SCHEMAS
from riskfold.sources.sinks import input_signature, stored_for_inputs
from riskfold.sources.tables import read_table

FILL_SCHEMA = "table_name string, column_name string, fill_number double, fill_text string"

# Columns never dropped or filled by cleaning: keys and the label.
NOT_FILLED = ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "TARGET")


def fill_table(spark: SparkSession, df: DataFrame, table_name: str, numeric_rule: str,
               exclude: tuple[str, ...]) -> DataFrame:
    """One row per kept column (share at most 0.3) with its numeric or text fill."""
    cleaning = fit_cleaning(df, numeric_rule, exclude=exclude, only_gaps=False)
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c in df.columns:
        if c in exclude or c in cleaning.dropped:
            continue
        v = cleaning.fills.values.get(c)
        if is_numeric(types[c]):
            rows.append((table_name, c, None if v is None else float(v), None))
        elif is_string(types[c]):
            rows.append((table_name, c, None, v))
    return spark.createDataFrame(rows, FILL_SCHEMA)


def mean_mode_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and modes learned from the applicant and bureau tables."""
    frames = [
        fill_table(spark, read_table(spark, tables_dir, t), t, "mean", NOT_FILLED)
        for t in ("application_train", "bureau")
    ]
    return frames[0].unionByName(frames[1])


def median_mode_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians and modes learned from earlier applications and the three histories."""
    frames = [
        fill_table(spark, read_table(spark, tables_dir, t), t, "median", NOT_FILLED)
        for t in ("previous_application",) + HISTORY_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_history(df: DataFrame) -> tuple[DataFrame, Cleaning]:
    """Drop sparse columns and fill gaps by exact median (numbers) or mode (text)."""
    cleaning = fit_cleaning(df, "median", exclude=NOT_FILLED)
    return cleaning.apply(df), cleaning


def cleaned_history(spark: SparkSession, tables_dir: str, table: str, learners: DataFrame | None = None) -> DataFrame:
    """The cleaned history, not stored; with ``learners``, only these applicants' rows decide drops and fills."""
    history = read_table(spark, tables_dir, table)
    if learners is None:
        return clean_history(history)[0]
    return fit_cleaning(history.join(learners, "SK_ID_CURR", "left_semi"), "median", exclude=NOT_FILLED,
                        only_gaps=False).apply(history)


def cleaned_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The cleaned history, stored as ``<table>_cleaned``; reused while its input is unchanged."""
    signature = input_signature(spark, tables_dir, (table,))
    return stored_for_inputs(spark, f"{table}_cleaned", signature,
                             lambda: {"table": cleaned_history(spark, tables_dir, table)})["table"]


def clean_pos_cash_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_table(spark, tables_dir, "pos_cash_balance")


def clean_credit_card_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_table(spark, tables_dir, "credit_card_balance")


def clean_installments_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_table(spark, tables_dir, "installments_payments")


def fit_application_cleaning(train: DataFrame) -> Cleaning:
    """Sparse columns and mean/mode fills learned on the training applicants, for every kept column."""
    return fit_cleaning(train, "mean", exclude=("SK_ID_CURR", "TARGET"), only_gaps=False)


def apply_train_cleaning(test: DataFrame, train_columns: list[str], cleaning: Cleaning,
                         train_types: dict[str, T.DataType], passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Give ``test`` the kept training columns in train order and fill its gaps with train values.

    A kept column absent from ``test`` is added as 0; integer columns with gaps
    in ``test`` become double, as their fractional fill needs.  ``passthrough``
    columns (such as the label) follow unchanged.
    """
    kept = [c for c in train_columns if c not in cleaning.dropped and c != "TARGET"]
    present = [c for c in kept if c in test.columns]
    _, test_missing = missing_counts(test, present)
    out = []
    for c in kept:
        if c not in test.columns:
            out.append(F.lit(0).cast(train_types[c]).alias(c))
            continue
        v = cleaning.fills.values.get(c)
        dtype = test.schema[c].dataType
        if c in ("SK_ID_CURR",) or v is None:
            out.append(col(c))
        elif is_numeric(dtype):
            target = T.DoubleType() if (test_missing.get(c, 0) > 0 or isinstance(dtype, (T.DoubleType, T.FloatType))) else dtype
            out.append(F.coalesce(col(c).cast(target), F.lit(v).cast(target)).alias(c))
        else:
            out.append(F.coalesce(col(c), F.lit(v)).alias(c))
    return test.select(*out, *[col(c) for c in passthrough if c in test.columns])


def fill_test_with_train_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    cleaning = fit_application_cleaning(train)
    types = {f.name: f.dataType for f in train.schema.fields}
    return apply_train_cleaning(test, train.columns, cleaning, types)


def approx_history_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch medians of the histories' numeric columns (rank error at most 1/accuracy of the count).

    One aggregate per table computes every column's missing share and sketch
    together; columns above the 0.3 share are filtered out afterwards.
    """
    frames = []
    for t in HISTORY_TABLES:
        df = read_table(spark, tables_dir, t)
        cols = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in ("SK_ID_PREV", "SK_ID_CURR")]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.percentile_approx(col(c).cast("double"), 0.5, accuracy).alias(f"q{i}") for i, c in enumerate(cols)],
        )
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"),
                            F.col(f"q{i}").alias("median")) for i, c in enumerate(cols)]
        long = agg.select("rows", F.explode(F.array(*structs)).alias("s"))
        frames.append(
            long.where(F.col("s.missing") <= F.lit(MAX_NULL_RATIO) * F.col("rows")).select(
                F.lit(t).alias("table_name"), F.col("s.column_name").alias("column_name"),
                F.col("s.median").cast("double").alias("median"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Quantiles reported for payment delay.
DELAY_QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99]


def approx_payment_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch deciles and 99th percentile of payment day minus due day over all payments."""
    df = read_table(spark, tables_dir, "installments_payments")
    delay = (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).cast("double")
    agg = df.where(F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("DAYS_INSTALMENT").isNotNull()).agg(
        F.percentile_approx(delay, DELAY_QUANTILES, accuracy).alias("q")
    )
    return agg.select(F.posexplode("q").alias("i", "delay")).select(
        F.element_at(F.array(*[F.lit(q) for q in DELAY_QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("delay").cast("double").alias("delay"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.


def _clean(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f'CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END'
    return f'"{name}"'


def _mode_sql(table: str, name: str) -> str:
    return (f'(SELECT "{name}" FROM {table} WHERE "{name}" IS NOT NULL GROUP BY "{name}" '
            f'ORDER BY count(*) DESC, "{name}" ASC LIMIT 1)')


def _fill_values_sql(tables: tuple[str, ...], numeric: str) -> str:
    parts = []
    for t in tables:
        for f in TABLE_SCHEMAS[t].fields:
            if f.name in NOT_FILLED:
                continue
            v = _clean(f.name, f.dataType)
            share = f"(count(*) FILTER (WHERE ({v}) IS NULL))::DOUBLE / count(*)"
            if is_numeric(f.dataType):
                stat = f"{numeric}(({v})::DOUBLE)"
                parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {stat} AS fill_number, "
                             f"NULL::VARCHAR AS fill_text, {share} AS share FROM {t}")
            else:
                parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, NULL::DOUBLE AS fill_number, "
                             f"{_mode_sql(t, f.name)} AS fill_text, {share} AS share FROM {t}")
    return (f"SELECT table_name, column_name, fill_number, fill_text FROM ({' UNION ALL '.join(parts)}) "
            f"WHERE share <= {MAX_NULL_RATIO}")


MEAN_MODE_FILL_VALUES_SQL = _fill_values_sql(("application_train", "bureau"), "avg")
MEDIAN_MODE_FILL_VALUES_SQL = _fill_values_sql(("previous_application",) + HISTORY_TABLES, "median")


def _cleaned_sql(table: str) -> str:
    """The table with each gap filled by its column's median or mode (no column is sparse here)."""
    out = []
    for f in TABLE_SCHEMAS[table].fields:
        v = _clean(f.name, f.dataType)
        if f.name in NOT_FILLED or isinstance(f.dataType, T.LongType):
            out.append(f'"{f.name}"')
        elif is_numeric(f.dataType):
            out.append(f'coalesce(({v})::DOUBLE, (SELECT median(({v})::DOUBLE) FROM {table})) AS "{f.name}"')
        else:
            out.append(f'coalesce("{f.name}", {_mode_sql(table, f.name)}) AS "{f.name}"')
    return f"SELECT {', '.join(out)} FROM {table}"


CLEAN_POS_CASH_BALANCE_SQL = _cleaned_sql("pos_cash_balance")
CLEAN_CREDIT_CARD_BALANCE_SQL = _cleaned_sql("credit_card_balance")
CLEAN_INSTALLMENTS_PAYMENTS_SQL = _cleaned_sql("installments_payments")

# Columns of the filled table to score: the training columns kept by sparse-column dropping.
TEST_FILLED_COLUMNS = [
    "SK_ID_CURR", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN",
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "REGION_POPULATION_RELATIVE",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "CNT_FAM_MEMBERS",
    "REGION_RATING_CLIENT", "WEEKDAY_APPR_PROCESS_START", "HOUR_APPR_PROCESS_START", "ORGANIZATION_TYPE",
    "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR", "FLAG_DOCUMENT_3",
]


def _fill_test_sql() -> str:
    types = {f.name: f.dataType for f in TABLE_SCHEMAS["application_test"].fields}
    out = []
    for c in TEST_FILLED_COLUMNS:
        dtype = types[c]
        v = _clean(c, dtype)
        if c == "SK_ID_CURR" or isinstance(dtype, T.LongType):
            out.append(f'"{c}"')
        elif is_numeric(dtype):
            out.append(f'coalesce({v}, (SELECT avg({_clean(c, dtype)}) FROM application_train)) AS "{c}"')
        else:
            out.append(f'coalesce("{c}", {_mode_sql("application_train", c)}) AS "{c}"')
    return f"SELECT {', '.join(out)} FROM application_test"


FILL_TEST_WITH_TRAIN_STATS_SQL = _fill_test_sql()
