"""CSV files keep every character and digit, and jobs run on what was imported from them."""

from __future__ import annotations

import pytest
from oracle import assert_matches

from riskfold.plans.bureau import bureau_features
from riskfold.sources.sinks import new_version, write_csv
from riskfold.sources.tables import describe_tables, import_csv_folder, read_csv, read_table

TEXTS = [' padded ', 'a "quoted" word', '"', 'comma, and\nline break', 'a\r\nb', 'tab\t', "é, ß", "None", "null", "back\\slash", "'", "007", "#x", None]


def test_text_survives_writing_and_reading(spark, tmp_path):
    rows = [(i, t, i / 7) for i, t in enumerate(TEXTS)]
    write_csv(spark.createDataFrame(rows, "i long, t string, x double").repartition(2), f"{tmp_path}/t.csv")
    back = read_csv(spark, f"{tmp_path}/t.csv", missing=("", "NA"))
    assert dict(back.dtypes) == {"i": "bigint", "t": "string", "x": "double"}
    assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("values,kind", [
    (["1", "-2", "NA"], "bigint"), (["123456789012345678901234567890", "0"], "decimal(38,0)"), (["1", "2.5", "1E-3", ".5", "3."], "double"),
    (["007", "12"], "string"), (["1", "1d"], "string"), (["1", "."], "string"), (["NA", ""], "double")])
def test_types_keep_every_digit(spark, tmp_path, values, kind):
    (tmp_path / "t.csv").write_text("a,b\n" + "".join(f"{v},x\n" for v in values))
    back = read_csv(spark, f"{tmp_path}/t.csv")
    assert dict(back.dtypes)["a"] == kind
    if kind in ("bigint", "decimal(38,0)", "string"):
        assert [str(r["a"]) for r in back.collect() if r["a"] is not None] == [v for v in values if v != "NA"]


def test_jobs_run_on_imported_tables(spark, tiny_dir):
    names = ("bureau", "bureau_balance")
    folder = new_version(spark, "files_to_import")
    for name in names:
        write_csv(read_table(spark, tiny_dir, name), f"{folder}/{name}.csv")
    imported = import_csv_folder(spark, folder, names)
    assert_matches(bureau_features(spark, imported).toPandas(), bureau_features(spark, tiny_dir).toPandas(), ["SK_ID_CURR"])
    found = {(r["table_name"], r["column_name"]): r for r in describe_tables(spark, imported, names).collect()}
    status = found["bureau_balance", "STATUS"]
    assert (status["position"], status["kind"], status["total"]) == (3, "text", status["rows"])
