"""Sources and sinks: CSV round trips, text tables and catalog tables."""

from __future__ import annotations

from tablewise.sources import files


def test_csv_round_trip_keeps_rows_and_nulls(spark, tmp_path):
    # Made-up rows: a blank-led value, a NULL and a repeat.
    rows = [("1", " a", "x"), ("2", None, "y"), ("2", None, "y")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    path = str(tmp_path / "export")
    files.export_csv(df, path)
    back = files.read_headerless_csv(spark, path, ["k", "v", "w"])
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == sorted([("1", " a", "x"), ("2", None, "y"), ("2", None, "y")], key=repr)


def test_csv_lines_skip_empty_lines(spark):
    lines = spark.createDataFrame([(1, "a,b"), (2, ""), (3, "c,d")], "id long, line string")
    out = files.parse_csv_lines(lines, ["x", "y"]).orderBy("id").collect()
    assert [(r.id, r.x, r.y) for r in out] == [(1, "a", "b"), (3, "c", "d")]


def test_text_table_view(spark, tmp_path):
    path = tmp_path / "t.txt"
    path.write_text("one\ntwo\ntwo\n")
    files.read_text_table(spark, str(path), view="text_side")
    assert spark.sql("SELECT count(*) AS n FROM text_side WHERE `values` = 'two'").first().n == 2


def test_table_lifecycle(spark):
    name = "lifecycle_values"
    files.create_table(spark, name, "id BIGINT, value INT")
    files.append_rows(spark.createDataFrame([(1, 2), (None, 3)], "id bigint, value int"), name)
    assert spark.table(name).count() == 2
    files.truncate_table(spark, name)
    assert spark.table(name).count() == 0
    files.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
