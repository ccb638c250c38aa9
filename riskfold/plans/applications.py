"""Applicant-table jobs: encodings, standardisation, single-column signal and feature selection.

Everything that learns from data (sparse columns, fills, levels, scales,
importances) is fitted on the training applicants and applied unchanged to
the applicants to score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col, is_numeric, is_string, safe_ratio
from riskfold.operators import sampling, selection
from riskfold.operators.encode import (
    Standardizer,
    assemble,
    fit_levels,
    fit_standardizer,
    one_hot_features,
    unique_names,
)
from riskfold.operators.evaluate import roc_auc
from riskfold.operators.forest import fit_forest
from riskfold.operators.impute import Cleaning
from riskfold.operators.ranking import level_codes, prefix_sums, with_row_index
from riskfold.plans.cleaning import apply_train_cleaning, fit_application_cleaning
from riskfold.presets import CUMULATIVE_IMPORTANCE, FOREST_SELECTION, HOLDOUT_FRACTION, MAX_NULL_RATIO, SEED, TABLE_SCHEMAS
from riskfold.sources.sinks import save_table
from riskfold.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"


@dataclass
class ApplicationEncoding:
    """Cleaning, drop-first levels and feature list learned on training applicants."""

    cleaning: Cleaning
    columns: list[str]
    types: dict[str, T.DataType]
    levels: dict[str, list[str]]

    @property
    def numeric(self) -> list[str]:
        return [c for c in self.columns if c not in (KEY, LABEL) and c not in self.cleaning.dropped
                and is_numeric(self.types[c])]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Kept training columns with training fills; the label rides along when present."""
        return apply_train_cleaning(df, self.columns, self.cleaning, self.types, passthrough=(LABEL,))

    def features(self) -> list[tuple[str, Column]]:
        """Numeric columns in table order, then the kept indicators of each text column."""
        numeric = [(c, col(c).cast("double")) for c in self.numeric]
        return numeric + one_hot_features(self.levels, drop_first=True)

    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features()]


def fit_application_encoding(train: DataFrame) -> ApplicationEncoding:
    cleaning = fit_application_cleaning(train)
    types = {f.name: f.dataType for f in train.schema.fields}
    text = [c for c in train.columns if c not in cleaning.dropped and c not in (KEY, LABEL) and is_string(types[c])]
    filled = cleaning.fills.apply(train.select(*[col(c) for c in text]))
    levels = fit_levels(filled, text)
    return ApplicationEncoding(cleaning=cleaning, columns=train.columns, types=types, levels=levels)


def encoded_rows(encoding: ApplicationEncoding, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the features vector, fills and levels from training."""
    return assemble(encoding.prepare(df), encoding.features(), keep)


# ---------------------------------------------------------------------------
# Jobs


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every level of the kept text columns, its position and whether its indicator is kept."""
    train = read_table(spark, tables_dir, "application_train")
    cleaning = fit_application_cleaning(train)
    text = [f.name for f in train.schema.fields if is_string(f.dataType) and f.name not in cleaning.dropped]
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).alias("level")) for c in text
    ])).alias("s")).select("s.*").where(F.col("level").isNotNull())
    coded = level_codes(long, "level", ["column_name"])
    return coded.select(
        "column_name", "level", F.col("code").cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("indicator"),
        (F.col("code") > 0).alias("kept"),
    )


def label_encode_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train")
    counts = train.where(F.col("ORGANIZATION_TYPE").isNotNull()).groupBy(F.col("ORGANIZATION_TYPE").alias("level")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per level: ranking the distinct levels in one ordered window is enough.
    return counts.select("level", (F.row_number().over(Window.orderBy("level")) - 1).cast("long").alias("code"),
                         "rows")


def standardizer_columns(train: DataFrame, cleaning: Cleaning) -> list[str]:
    return [f.name for f in train.schema.fields if is_numeric(f.dataType) and f.name not in (KEY, LABEL)
            and f.name not in cleaning.dropped]


def fit_train_standardizer(train: DataFrame) -> tuple[Standardizer, list[str]]:
    cleaning = fit_application_cleaning(train)
    cols = standardizer_columns(train, cleaning)
    return fit_standardizer(train, cols), cols


def standardize_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train")
    std, cols = fit_train_standardizer(train)
    rows = [(c, std.means[c], std.stds[c], std.scale(c)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double")


def row_index_test_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = read_table(spark, tables_dir, "application_test").select(KEY)
    return with_row_index(test, KEY)


def feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each numeric applicant column used alone as a score."""
    train = read_table(spark, tables_dir, "application_train")
    cols = [f.name for f in train.schema.fields if is_numeric(f.dataType) and f.name not in (KEY, LABEL)]
    long = train.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("value")) for c in cols
    ])).alias("s")).select("s.column_name", "s.value", LABEL)
    columns = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return columns.join(roc_auc(long, "value", LABEL, ["column_name"]), "column_name", "left").fillna(
        0, ["rows_used", "positives"])


def drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Population stability index per column between the training rows and the rows to score.

    Numbers are grouped by the deciles of the training values, text by its
    levels; missing values are a group of their own.  A share below 0.0001
    counts as that.  A column absent from ``test`` counts as missing there.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        fields = []
        for c in columns:
            number, present = is_numeric(train.schema[c].dataType), c in df.columns
            fields.append(F.struct(
                F.lit(c).alias("column_name"),
                (col(c) if number and present else F.lit(None)).cast("double").alias("number"),
                (col(c) if present and not number else F.lit(None)).cast("string").alias("text")))
        return df.select(F.explode(F.array(*fields)).alias("v")).select("v.*", F.lit(side).alias("side"))

    # One row per distinct value; frequent values are counted before they are shuffled.
    counted = values(train, 0).unionByName(values(test, 1)).groupBy("column_name", "number", "text").agg(
        F.count_if(F.col("side") == 0).alias("train"), F.count_if(F.col("side") == 1).alias("test"))
    per_column = counted.where("number IS NOT NULL").groupBy("column_name").agg(F.sum("train").alias("present"))
    numbers = prefix_sums(counted.where("number IS NOT NULL"), "number", ["train"], ["column_name"]).join(
        per_column, "column_name")
    # The decile cuts below a value are those whose rank is within the training values before it.
    cuts_below = F.when(F.col("present") > 0, F.least(F.lit(9), F.floor(10 * F.col("train_before") / F.col("present"))))
    grouped = numbers.select("column_name", F.coalesce(cuts_below, F.lit(0)).cast("string").alias("part"), "train", "test")
    levels = counted.where("number IS NULL").select(
        "column_name", F.col("text").alias("part"), "train", "test")
    parts = grouped.unionByName(levels).groupBy("column_name", "part").agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    totals = parts.groupBy("column_name").agg(F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"))
    p, q = (F.greatest(F.coalesce(safe_ratio(F.col(side), F.col(f"{side}_rows")), F.lit(0.0)), F.lit(0.0001))
            for side in ("train", "test"))
    return parts.join(totals, "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("groups"), F.sum((q - p) * F.log(q / p)).alias("psi"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    return drift(train, test, [c for c in train.columns if c not in (KEY, LABEL)])


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.balanced_weights(read_table(spark, tables_dir, "application_train"), LABEL)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "application_train").select(KEY, LABEL)
    return sampling.holdout_split(train, KEY, HOLDOUT_FRACTION, SEED)


def ranked_application_features(train: DataFrame, encoding: ApplicationEncoding | None = None) -> DataFrame:
    """Forest importances of the cleaned, drop-first encoded training columns."""
    encoding = fit_application_encoding(train) if encoding is None else encoding
    data = encoded_rows(encoding, train, [KEY, LABEL]).where(F.col(LABEL).isNotNull())
    model = fit_forest(data, LABEL, KEY, FOREST_SELECTION["trees"], FOREST_SELECTION["max_depth"], SEED)
    return selection.rank_importances(data.sparkSession, encoding.feature_names(), model.importances.tolist())


def forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_application_features(read_table(spark, tables_dir, "application_train"))


def select_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.select_cumulative(forest_importances(spark, tables_dir), CUMULATIVE_IMPORTANCE)


@dataclass
class SelectedApplicationFeatures:
    encoding: ApplicationEncoding
    names: list[str]

    def expressions(self) -> list[tuple[str, Column]]:
        chosen = dict(self.encoding.features())
        return [(n, chosen[n]) for n in self.names]

    def frame(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus one named column per selected feature (names made unique)."""
        filled = self.encoding.prepare(df)
        exprs = self.expressions()
        names = unique_names(list(keep) + [n for n, _ in exprs])[len(keep):]
        return filled.select(*[col(k) for k in keep], *[e.alias(n) for n, (_, e) in zip(names, exprs)])


def fit_selected_application_features(train: DataFrame, threshold: float = CUMULATIVE_IMPORTANCE
                                      ) -> SelectedApplicationFeatures:
    encoding = fit_application_encoding(train)
    ranked = ranked_application_features(train, encoding)
    kept = selection.select_cumulative(ranked, threshold).orderBy("rank").collect()
    return SelectedApplicationFeatures(encoding, [r["feature"] for r in kept])


def application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected application features for training and scoring applicants alike.

    Writes ``application_train_selected`` and ``application_test_selected``
    and returns both, tagged by ``part``.
    """
    train = read_table(spark, tables_dir, "application_train")
    test = read_table(spark, tables_dir, "application_test")
    chosen = fit_selected_application_features(train)
    train_out = save_table(spark, chosen.frame(train, [KEY, LABEL]), "application_train_selected")
    test_out = save_table(spark, chosen.frame(test, [KEY]), "application_test_selected")
    return train_out.withColumn("part", F.lit("train")).unionByName(
        test_out.withColumn("part", F.lit("test")), allowMissingColumns=True
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.

_TRAIN = TABLE_SCHEMAS["application_train"]


def _v(f) -> str:
    if f.dataType.typeName() in ("double", "float"):
        return f'CASE WHEN isnan("{f.name}") THEN NULL ELSE "{f.name}" END'
    return f'"{f.name}"'


def _share(f) -> str:
    return f"(count(*) FILTER (WHERE ({_v(f)}) IS NULL))::DOUBLE / count(*)"


def _one_hot_levels_sql() -> str:
    parts = [
        f"SELECT '{f.name}' AS column_name, \"{f.name}\" AS level FROM application_train "
        f"WHERE \"{f.name}\" IS NOT NULL AND (SELECT {_share(f)} FROM application_train) <= {MAX_NULL_RATIO}"
        for f in _TRAIN.fields if f.dataType.typeName() == "string"
    ]
    return f"""
WITH l AS (SELECT DISTINCT column_name, level FROM ({' UNION ALL '.join(parts)}))
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS position,
       column_name || '_' || level AS indicator,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1) > 0 AS kept
FROM l
"""


ONE_HOT_LEVELS_SQL = _one_hot_levels_sql()

LABEL_ENCODE_ORGANIZATION_SQL = """
SELECT level, row_number() OVER (ORDER BY level) - 1 AS code, rows
FROM (SELECT ORGANIZATION_TYPE AS level, count(*) AS rows FROM application_train
      WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
"""


def _standardize_sql() -> str:
    parts = []
    for f in _TRAIN.fields:
        if f.name in (KEY, LABEL) or f.dataType.typeName() == "string":
            continue
        v = f"({_v(f)})::DOUBLE"
        parts.append(
            f"SELECT '{f.name}' AS column_name, avg({v}) AS mean, "
            f"stddev_pop(coalesce({v}, (SELECT avg({v}) FROM application_train))) AS std, {_share(f)} AS share "
            f"FROM application_train"
        )
    return (f"SELECT column_name, mean, std, CASE WHEN std > 0 THEN std ELSE 1.0 END AS scale "
            f"FROM ({' UNION ALL '.join(parts)}) WHERE share <= {MAX_NULL_RATIO}")


STANDARDIZE_STATS_SQL = _standardize_sql()

ROW_INDEX_TEST_APPLICANTS_SQL = """
SELECT row_number() OVER (ORDER BY SK_ID_CURR) - 1 AS row_index, SK_ID_CURR FROM application_test
"""


def _feature_auc_sql() -> str:
    parts = []
    for f in _TRAIN.fields:
        if f.name in (KEY, LABEL) or f.dataType.typeName() == "string":
            continue
        parts.append(f"""
SELECT '{f.name}' AS column_name, sum(pos + neg)::BIGINT AS rows_used, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(nb, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT v, pos, neg, sum(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb
      FROM (SELECT ({_v(f)})::DOUBLE AS v, count(*) FILTER (WHERE TARGET = 1)::DOUBLE AS pos,
                   count(*) FILTER (WHERE TARGET <> 1)::DOUBLE AS neg
            FROM application_train WHERE ({_v(f)}) IS NOT NULL AND TARGET IS NOT NULL GROUP BY 1))""")
    return " UNION ALL ".join(parts)


FEATURE_AUC_SQL = _feature_auc_sql()

BALANCED_WEIGHTS_SQL = """
SELECT TARGET, count(*) AS rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


# ---------------------------------------------------------------------------
# Saving and loading the fitted application feature state


# Column types a saved state can name, by their short names.
SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType(),
                "string": T.StringType(), "boolean": T.BooleanType(), "smallint": T.ShortType(),
                "tinyint": T.ByteType()}


def selected_features_to_json(chosen: SelectedApplicationFeatures) -> str:
    """The fitted state as JSON: cleaning, fills, levels, column types and chosen features."""
    import json

    enc = chosen.encoding
    return json.dumps({
        "columns": enc.columns,
        "types": {c: t.simpleString() for c, t in enc.types.items()},
        "levels": enc.levels,
        "rows": enc.cleaning.rows,
        "missing": enc.cleaning.missing,
        "dropped": enc.cleaning.dropped,
        "fills": enc.cleaning.fills.values,
        "to_double": sorted(enc.cleaning.fills.to_double),
        "numeric_rule": enc.cleaning.numeric_rule,
        "names": chosen.names,
    })


def selected_features_from_json(text: str) -> SelectedApplicationFeatures:
    import json

    from riskfold.operators.impute import Fills

    d = json.loads(text)
    cleaning = Cleaning(rows=d["rows"], missing=d["missing"], dropped=d["dropped"],
                        fills=Fills(values=d["fills"], to_double=set(d["to_double"])),
                        numeric_rule=d["numeric_rule"])
    types = {c: SIMPLE_TYPES[t] for c, t in d["types"].items()}
    encoding = ApplicationEncoding(cleaning=cleaning, columns=d["columns"], types=types, levels=d["levels"])
    return SelectedApplicationFeatures(encoding, d["names"])
