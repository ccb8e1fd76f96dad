"""Census line parsing, cleaning and validation, and scorer-line parsing,
on made-up lines that include the dirt the real files carry."""

from __future__ import annotations


from tablewise.plans.scored import parse_codes
from tablewise.sources import census

GOOD = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K"


def lines(spark, texts):
    return spark.createDataFrame(
        [(i, "census.test", t) for i, t in enumerate(texts)], "line_id bigint, file string, line string"
    )


def test_clean_strips_and_reads(spark):
    dirty = GOOD.replace(", 77516", ",  77516").replace("<=50K", ">50K.")
    row = census.clean_lines(lines(spark, [dirty])).first()
    assert row["fnlwgt"] == 77516.0 and row["workclass"] == "State-gov" and row["label"] == ">50K"


def test_unreadable_numbers_are_null_and_reported(spark):
    texts = [GOOD.replace("39,", "4O,", 1), GOOD.replace(", 40,", ", NA,"), GOOD.replace(", 40,", ", ,")]
    clean = census.clean_lines(lines(spark, texts)).orderBy("line_id").collect()
    assert clean[0]["age"] is None and clean[1]["hours-per-week"] is None and clean[2]["hours-per-week"] is None
    reasons = [r.reason for r in census.bad_lines(lines(spark, texts)).orderBy("line_id").collect()]
    assert reasons == ["bad_number", "bad_number", "bad_number"]


def test_reasons_in_order(spark):
    texts = ["", "  \t", "1, 2, 3", GOOD.replace("<=50K", "<=50k"), GOOD.replace("Male", "?"), GOOD + ",extra"]
    got = {r.line_id: r.reason for r in census.bad_lines(lines(spark, texts)).collect()}
    assert got == {0: "empty", 1: "empty", 2: "field_count", 3: "bad_label", 5: "field_count"}


def test_parse_keeps_pieces_as_written(spark):
    short = "38, Private, 195962"
    rows = census.parse_lines(lines(spark, ["", short, GOOD])).orderBy("line_id").collect()
    assert len(rows) == 2
    assert rows[0]["_c1"] == " Private" and rows[0]["_c3"] is None and rows[0]["_c14"] is None
    assert rows[1]["_c14"] == " <=50K"


def test_scorer_codes(spark):
    # Made-up scorer output lines covering every accepted and rejected form.
    texts = ["1", "1.0", "1.0 ", " 0", "10", "100", "nan", "", "1.5", "-1", "1.00", "1.0.0"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    got = [r.code for r in parse_codes(df).orderBy("line_id").collect()]
    assert got == [1, 1, 1, 0, 10, 100, None, None, None, -1, None, None]
