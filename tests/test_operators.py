"""Generic operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from battlelake.operators.keys import with_bucketed_dense_rank, with_dense_rank, with_hash_key
from battlelake.operators.pairing import positional_join, with_row_index, zip_shortest
from battlelake.operators.reshape import array_to_columns, drop_columns, explode_array, flatten_structs, select_columns
from battlelake.operators.sequence import hour_bucket, ordered_scan
from battlelake.sinks.csv import read_csv, write_csv


def test_flatten_order_and_dotted_names(spark):
    schema = "`a.x` struct<x: int>, b int, c struct<y: int, d: struct<z: int>>, arr array<struct<q: int>>"
    df = spark.createDataFrame([((1,), 2, (3, (4,)), [(5,)]), (None, None, None, None)], schema)
    flat = flatten_structs(df)
    assert flat.columns == ["b", "arr", "c_y", "c_d_z", "a.x_x"]
    rows = flat.collect()
    assert tuple(rows[0]) == (2, [T.Row(q=5)], 3, 4, 1)
    assert tuple(rows[1]) == (None, None, None, None, None)


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b: int>, a_b int")
    with pytest.raises(ValueError):
        flatten_structs(df)


def test_select_fails_on_missing_and_drop_ignores_it(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int")
    assert select_columns(df, ["y", "x"]).columns == ["y", "x"]
    with pytest.raises(Exception):
        select_columns(df, ["x", "nope"]).columns
    assert drop_columns(df, ["nope", "x"]).columns == ["y"]


def test_explode_removes_null_and_empty_arrays_but_keeps_null_elements(spark):
    df = spark.createDataFrame([(1, [10, None]), (2, []), (3, None)], "k int, v array<int>")
    rows = sorted((tuple(r) for r in explode_array(df, "v").collect()), key=repr)
    assert rows == sorted([(1, 10), (1, None)], key=repr)
    with_pos = explode_array(df, "v", position="i").orderBy("i").collect()
    assert [(r["k"], r["i"], r["v"]) for r in with_pos] == [(1, 0, 10), (1, 1, None)]


def test_array_to_columns_short_and_null_arrays(spark):
    df = spark.createDataFrame([([5, 6, 7],), ([5],), ([],), (None,)], "t array<bigint>")
    out = [(r["t_1"], r["t_2"]) for r in array_to_columns(df, "t").collect()]
    assert out == [(5, 6), (5, None), (None, None), (None, None)]


def test_hash_key_is_md5_of_concatenation_and_null_stays_null(spark):
    import hashlib

    df = spark.createDataFrame([("file:/a.json", "20250310T101010.000Z"), (None, "x"), ("f", None)], "raw_file_name string, battleTime string")
    got = [r["hash_id"] for r in with_hash_key(df).collect()]
    assert got[0] == hashlib.md5(b"file:/a.json20250310T101010.000Z").hexdigest()
    assert got[1] is None and got[2] is None


def test_dense_rank_ties_share_and_nulls_rank_first(spark):
    df = spark.createDataFrame([("f", "b"), ("f", "a"), ("f", "b"), ("f", None), ("g", "z")], "file string, t string")
    got = sorted((r["file"], r["t"] or "", r["r"]) for r in with_dense_rank(df, "r", ["file"], ["t"]).collect())
    assert got == [("f", "", 1), ("f", "a", 2), ("f", "b", 3), ("f", "b", 3), ("g", "z", 1)]


def test_positional_pairing_drops_the_surplus(spark):
    left = spark.createDataFrame([("b1", "x", 1), ("b1", "y", 2), ("b1", "z", 3), ("b2", "p", 1)], "k string, v string, o int")
    right = spark.createDataFrame([("b1", "X", 1), ("b1", "Y", 2), ("b3", "Q", 1)], "k string, w string, o int")
    li = with_row_index(left, "pos", ["k"], ["o"]).drop("o")
    ri = with_row_index(right, "pos", ["k"], ["o"]).drop("o")
    got = sorted((r["k"], r["pos"], r["v"], r["w"]) for r in positional_join(li, ri, ["k"]).collect())
    assert got == [("b1", 0, "x", "X"), ("b1", 1, "y", "Y")]
    zipped = spark.createDataFrame([([1, 2, 3], [9, 8]), ([1], None), ([], [1])], "a array<int>, b array<int>")
    pairs = [r["z"] for r in zipped.select(zip_shortest(F.col("a"), F.col("b")).alias("z")).collect()]
    assert [[(p["l"], p["r"]) for p in z] if z is not None else None for z in pairs] == [[(1, 9), (2, 8)], None, []]


def test_csv_round_trip_keeps_spaces_empty_strings_and_nulls(spark, scratch):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()), T.StructField("d", T.DoubleType())])
    rows = [("  padded  ", 1, 0.5), ("", None, None), (None, 3, -1.25), ('quote " and, comma\nnewline', 4, 1e-9)]
    df = spark.createDataFrame(rows, schema)
    back = read_csv(spark, write_csv(df, f"{scratch}/out"), schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_ordered_scan_equals_plain_windows_with_a_hot_key(spark):
    # Made-up sequence: one key holds most rows across many hours, others a few.
    rnd = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(1500):
        key = "hot" if i % 10 else f"k{i % 7}"
        rows.append((key, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 48)), i, rnd.choice([None, -1, 0, 2])))
    df = spark.createDataFrame(rows, "key string, t timestamp, tie int, v int")
    order = [F.col("t"), F.col("tie")]
    got = ordered_scan(df, "key", hour_bucket(F.col("t")), order, sums={"run": F.col("v")},
                       previous={"prev_v": F.col("v")}, index="seq")
    w = Window.partitionBy("key").orderBy("t", "tie")
    expected = df.select("key", "tie",
                         F.row_number().over(w).alias("seq"),
                         F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                         F.lag("v").over(w).alias("prev_v"),
                         (F.row_number().over(w) > 1).alias("prev_exists"))
    cols = ["key", "tie", "seq", "run", "prev_v", "prev_exists"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_bucketed_dense_rank_equals_plain_dense_rank_with_a_hot_file(spark):
    # Made-up records: one file holds most of them, with repeated and null times and short texts.
    rnd = random.Random(5)
    times = [None, "2025", "20250301T0", "20250301T0"] + [f"20250301T{h:02d}{m:02d}00.000Z" for h in range(6) for m in range(0, 60, 7)]
    rows = [("hot" if i % 5 else f"f{i % 3}", rnd.choice(times)) for i in range(2000)] + [(None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "raw_file_name string, battleTime string")
    plain = with_dense_rank(df, "r", ["raw_file_name"], ["battleTime"])
    bucketed = with_bucketed_dense_rank(df, "r", "raw_file_name", "battleTime", lambda t: F.substring(t, 1, 11))
    assert bucketed.columns == plain.columns
    assert sorted(map(tuple, bucketed.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_csv_files_are_compressed_and_bounded(spark, scratch):
    df = spark.range(10, numPartitions=1).selectExpr("id", "repeat('https://cards.example/', 40) AS url")
    write_csv(df, f"{scratch}/out", maxRecordsPerFile=4)
    files = [name for name in os.listdir(f"{scratch}/out") if name.startswith("part-")]
    assert len(files) == 3 and all(name.endswith(".csv.gz") for name in files)
    assert read_csv(spark, f"{scratch}/out", df.schema).exceptAll(df).isEmpty()
