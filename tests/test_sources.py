"""Stored tables, strict event times and saved results, on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from liftmart.plans import mart_jobs, model_jobs
from liftmart.sources import UnreadableTimeError, read_report, read_saved, write_report, write_table
from liftmart.sources.tables import read_table
from liftmart.sources.versions import current_version, new_version, versions


def _export(spark, root, out, damage=None):
    """The tables of ``root`` as headered CSV; ``damage`` maps a table to the column and text of one row."""
    for name in (*mart_jobs.MART_INPUTS, "products", "leads", "deals"):
        table = read_table(spark, root, name)
        if name in (damage or {}):
            column, text = damage[name]
            one = table.limit(1).select(*(F.lit(text).alias(c) if c == column else F.col(c) for c in table.columns))
            table = table.select(*(F.col(c).cast("string") for c in table.columns)).union(one)
        table.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{out}/{name}.csv")
    return str(out)


def test_mart_from_csv_equals_that_from_parquet(spark, sf0001, tmp_path):
    # the empty texts of the made-up CSV files come back as nulls, which no mart column shows
    found = mart_jobs.feature_mart(spark, _export(spark, sf0001, tmp_path))
    expected = mart_jobs.feature_mart(spark, sf0001)
    sums = [F.count("*"), *(F.sum(c).cast("decimal(20,4)") for c in ("order_count", "num_touches", "days_since_last_touch", "converted_30d"))]
    assert found.columns == expected.columns and found.agg(*sums).first() == expected.agg(*sums).first()


@pytest.mark.parametrize("table, column", [("touchpoints", "touch_timestamp"), ("web_sessions", "session_start")])
def test_an_unreadable_event_time_stops_the_mart(spark, sf0001, tmp_path, table, column):
    # an impossible date, made up for the test
    root = _export(spark, sf0001, tmp_path / "raw", {table: (column, "2023-02-30 10:00:00")})
    if table == "touchpoints":
        with pytest.raises(UnreadableTimeError, match=rf"{table}\.{column} .*: 2023-02-30"):
            mart_jobs.build_feature_mart(spark, root, str(tmp_path / "mart"))
        assert current_version(spark, str(tmp_path / "mart")) is None
    with pytest.raises(UnreadableTimeError, match=rf"{table}\.{column}"):
        write_table(read_table(spark, root, table), str(tmp_path / "copy"))


def test_a_stopped_write_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_saved(spark, path)
    first = spark.range(5).withColumn("part", F.col("id") % 2)
    assert write_table(first, path, partition_by=["part"]).count() == 5
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing, path)
    assert read_saved(spark, path).count() == 5 and len(versions(spark, path)) == 1
    # a lost driver cannot tidy up: what it left is no version yet
    with new_version(spark, path) as folder:
        spark.range(1).write.parquet(folder)
        assert read_saved(spark, path).count() == 5
    assert read_saved(spark, path).count() == 1
    # a table can be replaced by something made from itself
    assert write_table(read_saved(spark, path).union(spark.range(2)), path).count() == 3


def test_csv_has_a_header_and_keeps_values(spark, tmp_path):
    path = str(tmp_path / "csv")
    rows = [("a, b", 1.5, None), ('say "x"', -2.0, "é")]
    write_table(spark.createDataFrame(rows, "name string, amount double, note string"), path, fmt="csv", sort_within=["name"])
    found = {tuple(row) for row in read_saved(spark, path, "csv").collect()}
    assert found == {("a, b", "1.5", None), ('say "x"', "-2.0", "é")}


def test_reports_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "report")
    for value in (1.0, None):
        write_report(spark.createDataFrame([(value,)], "p double"), path)
        assert read_report(spark, path) == [{"p": value}]


def test_training_and_scoring_fail_without_their_inputs(spark, sf0001, tmp_path):
    root = str(tmp_path / "raw")
    os.makedirs(root)
    for name in mart_jobs.MART_INPUTS:
        os.symlink(f"{sf0001}/{name}.parquet", f"{root}/{name}.parquet")
    with pytest.raises(FileNotFoundError, match="no saved feature mart"):
        model_jobs.train_conversion_model(spark, root)
    with pytest.raises(FileNotFoundError, match="no saved feature mart"):
        model_jobs.score_customers(spark, root)
    mart = mart_jobs.feature_mart(spark, root)
    write_table(mart, model_jobs.mart_folder(spark, root))
    with pytest.raises(FileNotFoundError, match="no saved model"):
        model_jobs.score_customers(spark, root)
    with pytest.raises(FileNotFoundError, match="no saved model"):
        model_jobs.score_retention(spark, root)


def test_changed_raw_files_have_another_mart(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "raw"))
    before = model_jobs.mart_folder(spark, str(tmp_path / "raw"))
    assert before == model_jobs.mart_folder(spark, str(tmp_path / "raw"))
    write_table(spark.range(2), str(tmp_path / "raw"))
    assert before != model_jobs.mart_folder(spark, str(tmp_path / "raw"))
