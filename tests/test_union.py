"""Stacking tables by column name."""

from __future__ import annotations

import logging

from encore.operators.warehouse import union_by_name
from encore.plans import reports


def test_columns_match_by_name_and_repeats_stay(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a")], "user_id long, track_id string")
    reordered = spark.createDataFrame([("b", 2), ("a", 1)], "track_id string, user_id long")
    extra = spark.createDataFrame([("web", "c")], "device string, track_id string")
    stacked = union_by_name(first, reordered, extra)
    assert stacked.columns == ["user_id", "track_id", "device"]
    want = [(1, "a", None)] * 3 + [(2, "b", None), (None, "c", "web")]
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(want, key=str)


def test_unparsed_times_are_counted_while_parsing(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "encore"):
        reports.parse_listen_time_report(spark, odd_dir)
    count = reports.unparsed_times(spark, odd_dir).first()[0]
    assert count > 0 and f"fail to parse: {count}" in caplog.text
