"""Strict parsing, quarantine and staging on lines made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from battlelake.plans import merge
from battlelake.sinks.csv import read_csv, write_csv
from battlelake.sources import tables

BATTLE = '{"battleTime": "20250310T100000.000Z", "type": "ladder", "team": [{"tag": "#A", "cards": [{"id": 1}]}], "opponent": [{"tag": "#B", "cards": [{"id": 2}]}]}'


def lines(spark, day_lines):
    return spark.createDataFrame([
        (f"s3a://lake/extracted_at={day}/f{k}.json", k, line, dt.datetime.fromisoformat(f"{day}T12:00:00+00:00"))
        for day, texts in day_lines.items() for k, line in enumerate(texts)], "source_file string, line_no bigint, line string, file_time timestamp")


def test_texts_like_the_null_token_survive_csv(spark, scratch):
    values = ["\\N", "\\\\N", "N", None, "", " \\N", "\\"]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    write_csv(df, f"{scratch}/csv")
    assert [r.v for r in read_csv(spark, f"{scratch}/csv", df.schema).orderBy("k").collect()] == values


def test_a_day_merged_late_loses_nothing(spark, odd, scratch):
    battles = tables.battles(spark, odd)
    days = sorted(r[0] for r in battles.select("extracted_at").where("extracted_at is not null").distinct().collect())[:5]
    battles = battles.where(F.col("extracted_at").isin(days))
    merge.merge_days(battles.where(F.col("extracted_at") != days[2]), scratch)
    late = merge.merge_days(battles, scratch)
    whole = merge.latest_per_key(merge.keyed_rows(battles)).select(merge.KEYED_COLUMNS)
    assert late.exceptAll(whole).isEmpty() and whole.exceptAll(late).isEmpty()
    merge.merge_day(merge.keyed_rows(battles.where(F.col("extracted_at") == days[0])), f"{scratch}/battles")
    assert merge.merge_days(battles, scratch).exceptAll(whole).isEmpty()
