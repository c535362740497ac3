"""Array and map expressions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from newsframe.functions.collections import (
    chunk_array,
    columns_to_map,
    entries_to_map,
    map_keys_and_nth,
    merge_maps,
    pairs_to_map,
)


def test_entries_to_map_last_duplicate_wins(spark):
    df = spark.createDataFrame(
        [([("b", 1), ("a", 2), ("b", 3)],), ([],), (None,)], "e array<struct<key:string,value:bigint>>"
    )
    got = [r.m for r in df.select(entries_to_map("e").alias("m")).collect()]
    assert got[0] == {"a": 2, "b": 3} and got[1] == {} and got[2] is None


def test_pairs_to_map_and_merge(spark):
    df = spark.createDataFrame([([["x", "1"], ["y", "2"], ["x", "3"]], {"x": "9", "z": "0"})], "p array<array<string>>, m map<string,string>")
    r = df.select(pairs_to_map("p").alias("pm"), merge_maps("m", pairs_to_map("p")).alias("mm")).first()
    assert r.pm == {"x": "3", "y": "2"}
    assert r.mm == {"z": "0", "x": "3", "y": "2"}


def test_map_keys_and_nth_past_the_end(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},)], "m map<string,int>")
    keys, nth = map_keys_and_nth(F.col("m"), 1)
    past = map_keys_and_nth(F.col("m"), 5)[1]
    r = df.select(keys.alias("k"), nth.alias("v"), past.alias("p"), F.try_element_at("m", F.lit("zz")).alias("absent")).first()
    assert sorted(r.k) == ["a", "b"] and r.v in (1, 2) and r.p is None and r.absent is None


def test_chunks_and_columns_to_map(spark):
    df = spark.createDataFrame([([1, 2, 3], "t", None), ([], "u", 5)], "a array<int>, s string, n int")
    rows = df.select(chunk_array("a", 2).alias("c"), columns_to_map(["s", "n"]).alias("m")).collect()
    assert rows[0].c == [[1, 2], [3]] and rows[1].c == []
    assert rows[0].m == {"s": "t", "n": None} and rows[1].m == {"s": "u", "n": "5"}
