"""Merged batches and the review dedup across repeats, stops, new checkpoints and failed reads, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulstat.operators.merge import current_rows, merge_batches, pending_batches
from haulstat.streaming.jobs import review_stream_dedup

SCHEMA = "id long, day int, name string"
DAYS = [(i, day, f"{i} on {day}") for day in range(4) for i in range(day, day + 5)]


def stream_of(spark, folder: str, batches: list[list[tuple]], schema: str):
    """A stream that delivers each of ``batches`` as a micro-batch."""
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={number}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def current(spark, path: str, rows) -> set[tuple]:
    return {tuple(row) for row in current_rows(spark, path, rows.schema, "id", "day").collect()}


def newest(rows: list[tuple]) -> set[tuple]:
    return set({i: (i, day, name) for i, day, name in sorted(rows, key=lambda row: row[1])}.values())


def test_batches_in_any_order_and_again_give_the_newest_rows(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.createDataFrame(DAYS, SCHEMA)
    for day in (2, 0, 3, 1, 0, 2):
        merge_batches(rows.where(F.col("day") == day), path, F.col("day"))
    assert current(spark, path, rows) == newest(DAYS)
    assert spark.read.parquet(path).count() == len(DAYS)  # a repeated batch replaced its own rows


def test_a_stopped_run_goes_on_with_the_batches_it_had_not_stored(spark, tmp_path):
    undated = (90, None, "a row without a day")
    path, rows = str(tmp_path / "table"), spark.createDataFrame([*DAYS, undated], SCHEMA)
    assert pending_batches(rows, path, F.col("day")).count() == len(DAYS) + 1
    merge_batches(rows.where("day < 2 or day is null"), path, F.col("day"))
    left = pending_batches(rows, path, F.col("day"))
    assert {row.day for row in left.collect()} == {2, 3}
    merge_batches(left, path, F.col("day"))
    assert pending_batches(rows, path, F.col("day")).count() == 0
    assert {row for row in current(spark, path, rows) if row[1] is not None} == newest(DAYS)


def test_a_failed_read_is_not_an_empty_table(spark, tmp_path):
    path, rows = tmp_path / "table", spark.createDataFrame(DAYS, SCHEMA)
    merge_batches(rows, str(path), F.col("day"))
    broken = path / "merge_batch=9"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"deliberately not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        pending_batches(rows, str(path), F.col("day")).count()
    with pytest.raises(Exception, match="(?i)parquet"):
        current(spark, str(path), rows)


def test_dedup_with_a_new_checkpoint_emits_no_id_twice(spark, tmp_path):
    schema = "review_id string, scraped_at timestamp, review_text string"
    at = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    batches = [[("a", at[1], "2"), ("a", at[0], "1"), ("b", at[1], "1")], [("b", at[2], "2"), ("c", at[2], "1")]]
    out = str(tmp_path / "out")
    review_stream_dedup(stream_of(spark, str(tmp_path / "a"), batches, schema), out, str(tmp_path / "check-a"))
    more = [[("a", at[3], "3"), ("d", at[4], "1")]]
    found = review_stream_dedup(stream_of(spark, str(tmp_path / "b"), more, schema), out, str(tmp_path / "check-b"))
    assert sorted((row.review_id, row.review_text) for row in found.collect()) == [(i, "1") for i in "abcd"]
