"""Hand-computed boundary cases of the operators, on small made-up frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskfold.functions.columns import columns_by_name, status_severity
from riskfold.operators.aggregate import aggregate_spec
from riskfold.operators.encode import fit_codes, label_code, one_hot, replace_by_codes
from riskfold.operators.impute import apply_fills, drop_sparse_columns, fit_cleaning
from riskfold.operators.joins import join_many, left_join_fill
from riskfold.sources.sinks import write_predictions
from riskfold.sources.tables import read_columns


def test_exactly_thirty_percent_missing_stays(spark):
    rows = [(i, None if i < 3 else 1.0, None if i < 4 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, at_limit double, above double")
    assert drop_sparse_columns(df).columns == ["k", "at_limit"]


def test_integer_column_with_gaps_becomes_double_when_filled(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 2), (4, 3), (5, 4)], "k long, n long")
    cleaning = fit_cleaning(df, "median", exclude=("k",))
    out = cleaning.apply(df)
    assert dict(out.dtypes)["n"] == "double"
    assert sorted(r["n"] for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_text_fill_keeps_values_exactly(spark):
    # Made-up levels with padding and quotes.
    df = spark.createDataFrame([(" a ",), (None,), ("it's",)], "s string")
    out = apply_fills(df, {"s": "it's"}).collect()
    assert [r["s"] for r in out] == [" a ", "it's", "it's"]


def test_status_severity_only_digits_one_to_five(spark):
    values = ["1", "5", "0", "C", "X", " 1", "c", "6", None]
    df = spark.createDataFrame([(v,) for v in values], "STATUS string")
    got = [r[0] for r in df.select(status_severity(F.col("STATUS"))).collect()]
    assert got == [1, 5, 0, 0, 0, 0, 0, 0, 0]


def test_clashing_names_are_suffixed_on_both_sides(spark):
    base = spark.createDataFrame([(1, 10)], "k long, v long")
    a = spark.createDataFrame([(1, 20)], "k long, v long")
    b = spark.createDataFrame([(1, 30)], "k long, w long")
    assert join_many(base, [a, b], "k").columns == ["k", "v_x", "v_y", "w"]


def test_no_history_reads_zero(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    child = spark.createDataFrame([(1, 5.0, "x")], "k long, amount double, note string")
    out = {r["k"]: (r["amount"], r["note"]) for r in left_join_fill(parent, child, "k").collect()}
    assert out == {1: (5.0, "x"), 2: (0.0, None)}


def test_one_hot_drop_first_and_unseen_levels(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    out = one_hot(df, {"c": ["a", "b"]}, drop_first=True).collect()
    assert [r["c_b"] for r in out] == [0, 1, 0, 0]


def test_label_codes_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("q",), (None,)], "c string")
    got = [r[0] for r in df.select(label_code("c", ["a", "b"])).collect()]
    assert got == [1, 0, -1, -1]


def test_codes_of_a_million_levels(spark):
    # Made-up levels; half of all rows hold the same one.
    df = spark.range(2_000_000).select("id", F.when(F.col("id") % 2 == 0, "x").otherwise(
        F.format_string("v%07d", (F.col("id") / 2).cast("long"))).alias("c"))
    codes = fit_codes(df, ["c"])
    got = replace_by_codes(df, codes, ["c"])
    wrong = got.where(F.col("c") != F.when(F.col("id") % 2 == 0, 1_000_000).otherwise((F.col("id") / 2).cast("long")))
    assert got.count() == 2_000_000 and wrong.count() == 0


def test_joined_codes_and_unseen(spark):
    codes = fit_codes(spark.createDataFrame([("b", "y"), ("a", None)], "c string, d string"), ["c", "d"])
    df = spark.createDataFrame([(1, "b", "y"), (2, "a", "b"), (3, None, None)], "id long, c string, d string")
    assert sorted(map(tuple, replace_by_codes(df, codes, ["c", "d"]).collect())) == [(1, 1, 0), (2, 0, -1), (3, -1, -1)]


def test_spec_without_columns_gives_empty_key_table(spark):
    df = spark.createDataFrame([(1, 2.0)], "SK_ID_PREV long, other double")
    out = aggregate_spec(df, "SK_ID_PREV", [("MONTHS_BALANCE", ["min"])])
    assert out.columns == ["SK_ID_PREV"] and out.count() == 0


def test_sum_of_nothing_is_zero(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "SK_ID_PREV long, AMT_PAYMENT double")
    row = aggregate_spec(df, "SK_ID_PREV", [("AMT_PAYMENT", ["sum", "mean"])]).first()
    assert row["AMT_PAYMENT_sum"] == 0.0 and row["AMT_PAYMENT_mean"] is None


def test_columns_by_name_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "AMT_a long, amt_b long, DAYS_c long")
    assert columns_by_name(df, ["AMT_", "DAYS_"]) == ["AMT_a", "DAYS_c"]


def test_read_columns_prunes_the_scan(spark, small_dir):
    import contextlib
    import io

    df = read_columns(spark, small_dir, "bureau", ["SK_ID_CURR", "AMT_CREDIT_SUM"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "ReadSchema: struct<SK_ID_CURR:bigint,AMT_CREDIT_SUM:double>" in out.getvalue()


def test_prediction_files_round_trip(spark, tmp_path):
    scored = spark.createDataFrame([(1, 0.25), (2, 0.75)], "SK_ID_CURR long, p double")
    path = str(tmp_path / "pred")
    write_predictions(scored, path, score_col="p")
    back = {r["SK_ID_CURR"]: r["TARGET"] for r in spark.read.parquet(path).collect()}
    assert back == {1: 0.25, 2: 0.75}


@pytest.mark.parametrize("fraction", [0.2])
def test_holdout_uses_key_and_seed_only(spark, fraction):
    from riskfold.operators.sampling import holdout_split
    a = holdout_split(spark.range(0, 1000).withColumnRenamed("id", "k"), "k", fraction, 42)
    b = holdout_split(spark.range(0, 1000).withColumnRenamed("id", "k").repartition(7), "k", fraction, 42)
    c = holdout_split(spark.range(0, 1000).withColumnRenamed("id", "k"), "k", fraction, 7)
    pa = {r["k"]: r["part"] for r in a.collect()}
    assert pa == {r["k"]: r["part"] for r in b.collect()}
    assert pa != {r["k"]: r["part"] for r in c.collect()}
