"""Values that file formats, number texts and JSON lines commonly get wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsframe.functions.text import word_tokens
from newsframe.plans import clients, trend
from newsframe.sources.files import read_csv_multiline, write_csv

# Made up for the test: client lines with a valid or a broken payload.
LINES = {
    '1-{"device_id":7} x': False,
    '2-{"device_id":7},{"device_id":8}': False,
    "3-{'device_id':7}": False,
    '4-{"device_type":"q"': False,
    "5-[1]": False,
    "6-": False,
    '7- {"device_id":"x","device_type":"q","reads":[{"article_id":1,"secs":3.5},{"article_id":"y","secs":4}]} ': True,
}


def test_a_client_line_is_valid_if_it_holds_one_object(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    rows = {r.line: r for r in clients.keyed_lines(df).collect()}
    assert {line: r.valid for line, r in rows.items()} == LINES
    mistyped = rows[list(LINES)[-1]].j
    assert (mistyped.device_id, mistyped.device_type) == (None, "q")
    assert [r.article_id for r in mistyped.reads] == [1, None]


def test_csv_keeps_texts_that_look_like_null_markers(spark, tmp_path):
    values = ["\\N", None, "", "\\", "a\\b", "\\\\N", "x"]
    write_csv(spark.createDataFrame(list(enumerate(values)), "i int, s string"), str(tmp_path / "t"))
    back = read_csv_multiline(spark, str(tmp_path / "t"), "i int, s string", exact=True).orderBy("i").collect()
    assert [r.s for r in back] == values


def test_fractions_are_written_without_exponent(spark):
    df = spark.createDataFrame([(12345678.5,), (0.0005,), (0.00001,), (-0.25,)], "x double")
    assert [r[0] for r in df.select(trend.number_text(F.col("x"))).collect()] == ["12345678.5", "0.0005", "0.00001", "-0.25"]


def test_a_mark_without_a_letter_is_no_word(spark):
    df = spark.createDataFrame([("áb ́ 12",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["áb", "12"]
