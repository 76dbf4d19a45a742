"""Cleaning, touch quality, sketches, source checks and streams on small built inputs."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from liftmart.functions.timeparse import parse_timestamp_text
from liftmart.operators import cleaning, sketches
from liftmart.sources.tables import MissingTablesError, check_raw_sources
from liftmart.streaming import rollups
from tests.conftest import data_root

T = dt.datetime
TOUCH = (
    "customer_id string, session_id string, touch_timestamp timestamp_ntz, channel string, campaign_id string, "
    "campaign_type string, impression_flag int, click_flag int, cost double, device_type string, "
    "geo_region string, received_at timestamp_ntz"
)


def test_date_texts(spark):
    texts = ["2023-01-05 10:11:12", " 2023-01-05T10:11:12 ", "2023-01-05", "2023-02-30 00:00:00",
             "0000-00-00 00:00:00", "31/12/2023 10:00", "n/a", "", None, "2023-01-05 10:11:12.250"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp_text("t")).collect()]
    assert got == [T(2023, 1, 5, 10, 11, 12), T(2023, 1, 5, 10, 11, 12), T(2023, 1, 5), None, None, None,
                   None, None, None, T(2023, 1, 5, 10, 11, 12, 250000)]


def _touch(customer, session, channel="Email", campaign="cmp-0001", cost=1.0):
    at = T(2023, 1, 1, 10)
    return (customer, session, at, channel, campaign, "t", 1, 0, cost, "mobile", "SP", at)


def test_touch_quarantine_reasons(spark):
    touches = spark.createDataFrame(
        [
            _touch("a", "s1"), _touch("a", "s1"),          # a copy, otherwise fine
            _touch("ghost", "s2"),                         # unknown customer
            _touch("a", "s3", channel=None, cost=None),    # missing channel and cost
            _touch("a", "s4", campaign=None),              # no campaign
            _touch("a", "s5", campaign="cmp-9999"),        # campaign not in the catalogue
            _touch("a", "s6"),                             # clean
        ],
        TOUCH,
    )
    shoppers = spark.createDataFrame([("a",)], "customer_id string")
    campaigns = spark.createDataFrame([("cmp-0001",)], "campaign_id string")
    report = {r["session_id"]: (r["copies"], list(r["reasons"]))
              for r in cleaning.touch_quarantine(touches, shoppers, campaigns).collect()}
    assert report == {
        "s1": (2, ["duplicate"]),
        "s2": (1, ["unknown_customer"]),
        "s3": (1, ["null_channel", "null_cost"]),
        "s4": (1, ["null_campaign"]),
        "s5": (1, ["unknown_campaign"]),
    }
    clean, quarantined = cleaning.split_touches(touches, shoppers, campaigns)
    assert sorted(r["session_id"] for r in clean.collect()) == ["s1", "s6"]
    assert sorted(r["session_id"] for r in quarantined.collect()) == ["s2", "s3", "s4", "s5"]


def test_reconciliation_all_pairs_must_agree(spark):
    at, later = T(2023, 1, 1), T(2023, 1, 2)
    touches = spark.createDataFrame(
        [("s1", "a", at), ("s2", "a", at), ("s2", "b", at), ("s3", "a", at), ("s4", "a", at)],
        "session_id string, customer_id string, touch_timestamp timestamp_ntz",
    )
    sessions = spark.createDataFrame(
        [("s1", "a", at), ("s2", "a", at), ("s3", "a", later), ("s5", "a", at), ("s1", "a", at)],
        "session_id string, customer_id string, session_start timestamp_ntz",
    )
    rows = {r[0]: tuple(r[1:]) for r in cleaning.session_touch_reconciliation(touches, sessions).collect()}
    assert rows == {
        "s1": (True, True, True, True),
        "s2": (True, True, False, True),
        "s3": (True, True, True, False),
        "s4": (True, False, None, None),
        "s5": (False, True, None, None),
    }


def test_missing_tables_named_together(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("a",)], "customer_id string").write.parquet(f"{root}/shoppers.parquet")
    with pytest.raises(MissingTablesError) as error:
        check_raw_sources(spark, root, ["shoppers", "purchases", "deals"])
    assert error.value.missing == ["purchases", "deals"]
    rows = check_raw_sources(spark, root, ["shoppers"]).collect()
    assert [tuple(r) for r in rows] == [("shoppers", True, 1)]


def test_damaged_and_absent_tables_are_named_together(spark, tmp_path):
    # made up for the test: a file that is not Parquet
    (tmp_path / "purchases.parquet").write_text("damaged on purpose")
    (tmp_path / "leads.csv").write_text("mql_id,origin\nl1,paid\n")
    with pytest.raises(MissingTablesError) as error:
        check_raw_sources(spark, str(tmp_path), ["purchases", "leads", "deals"])
    assert error.value.missing == ["purchases", "deals"]


def _exact_rank_ok(values, answer, q, tolerance=0.01):
    ordered = np.sort(np.asarray(values))
    n = len(ordered)
    target = int(np.ceil(q * n))  # rank of the smallest value with share q at or below it
    low = np.searchsorted(ordered, answer, side="left") + 1
    high = np.searchsorted(ordered, answer, side="right")
    return answer in ordered and low - tolerance * n - 1 <= target <= high + tolerance * n + 1


def test_session_quantiles_within_rank_tolerance(spark):
    root = f"{data_root()}/odd"
    sessions = spark.read.parquet(f"{root}/web_sessions.parquet")
    result = {r["landing_channel"]: r for r in sketches.approx_session_quantiles(sessions).collect()}
    con = duckdb.connect()
    distinct = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{root}/web_sessions.parquet')").df()
    for channel, group in distinct.groupby("landing_channel"):
        row = result[channel]
        assert row["sessions"] == group["session_id"].nunique()
        durations = group["session_duration_seconds"].dropna().to_numpy()
        pages = group["pages_viewed"].dropna().to_numpy()
        assert _exact_rank_ok(durations, row["duration_p50"], 0.5)
        assert _exact_rank_ok(durations, row["duration_p90"], 0.9)
        assert _exact_rank_ok(pages, row["pages_p50"], 0.5)
        assert _exact_rank_ok(pages, row["pages_p90"], 0.9)


def test_reach_sketch_exact_when_small(spark):
    root = f"{data_root()}/odd"
    touches = spark.read.parquet(f"{root}/touchpoints.parquet")
    approx = sketches.approx_channel_reach(touches)
    exact = touches.dropDuplicates().groupBy(F.to_date("touch_timestamp").alias("day"), "channel").agg(
        F.count_distinct("customer_id").alias("exact"))
    ours = {(r["day"], r["channel"]): r["approx_customers"] for r in approx.collect()}
    theirs = {(r["day"], r["channel"]): r["exact"] for r in exact.collect()}
    assert ours == theirs


def test_touch_rollup_stream_survives_restart(spark, tmp_path):
    base = str(tmp_path)
    at = T(2023, 1, 1)
    schema = "customer_id string, session_id string, touch_timestamp timestamp_ntz, channel string, click_flag int, cost double"
    first = [("a", "s1", at, "Email", 1, 1.0), ("a", "s2", at, "Direct", 0, None), ("b", "s3", at, None, 1, 2.0)]
    # s1 is re-delivered in the second landing; s4 is a touch from weeks before that arrives late
    second = [("a", "s1", at, "Email", 1, 1.0), ("a", "s4", T(2022, 12, 1), "Email", 1, 3.0)]
    spark.createDataFrame(first, schema).write.parquet(f"{base}/landing/1")
    source_schema = spark.createDataFrame(first, schema).schema

    def run():
        stream = rollups.read_arrivals(spark, f"{base}/landing", source_schema, max_files=1)
        rollups.start_rollup(rollups.touch_rollup_updates(stream), f"{base}/table", f"{base}/ck").awaitTermination()

    run()
    spark.createDataFrame(second, schema).write.parquet(f"{base}/landing/2")
    run()
    run()  # nothing new: a restart with no input changes nothing
    rows = {r["customer_id"]: r for r in rollups.current_rows(spark, f"{base}/table", ["customer_id"]).collect()}
    assert rows["a"]["num_touches"] == 3 and rows["a"]["num_clicks"] == 2
    assert rows["a"]["total_marketing_cost"] == 4.0 and rows["a"]["unique_channels"] == 2
    assert rows["a"]["first_touch"] == T(2022, 12, 1)
    assert rows["b"]["num_touches"] == 0 and rows["b"]["unique_channels"] == 0
    assert os.path.isdir(f"{base}/ck")


def test_weekly_reach_counts_a_customer_once(spark):
    root = f"{data_root()}/odd"
    touches = spark.read.parquet(f"{root}/touchpoints.parquet")
    ours = {(r["week"], r["channel"]): r["approx_customers"] for r in sketches.weekly_channel_reach(touches).collect()}
    exact = touches.groupBy(F.to_date(F.date_trunc("week", "touch_timestamp")).alias("week"), "channel").agg(
        F.count_distinct("customer_id").alias("n"))
    assert ours == {(r["week"], r["channel"]): r["n"] for r in exact.collect()}


def test_feature_medians_within_rank_tolerance(spark):
    root = f"{data_root()}/odd"
    touches = spark.read.parquet(f"{root}/touchpoints.parquet")
    sessions = spark.read.parquet(f"{root}/web_sessions.parquet")
    result = {r["measure"]: r for r in sketches.approx_feature_medians(touches, sessions).collect()}
    con = duckdb.connect()
    for measure, table in (("cost", "touchpoints"), ("pages_viewed", "web_sessions"),
                           ("session_duration_seconds", "web_sessions")):
        values = con.execute(
            f"SELECT {measure} FROM (SELECT DISTINCT * FROM read_parquet('{root}/{table}.parquet')) "
            f"WHERE {measure} IS NOT NULL").df()[measure].to_numpy()
        assert result[measure]["non_null"] == len(values)
        assert _exact_rank_ok(values, result[measure]["approx_median"], 0.5)
