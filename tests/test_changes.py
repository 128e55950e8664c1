"""The delivery's change feed, and trusted tables loaded step by step."""

import glob
import os
from collections import Counter

from oracle import assert_same_rows
from stratalink.plans import changes
from stratalink.streaming import trusted


def test_feed_equals_difference_of_full_deliveries(spark, sf01, odd):
    for folder in (sf01, odd):
        assert assert_same_rows(changes.delivery_change_feed_job(spark, folder), folder, changes.DELIVERY_CHANGE_FEED_SQL) > 0


def test_changes_apply_to_repeated_rows_and_nulls(spark):
    before = [("a", None)] * 3 + [("b", 1.0), (None, None), ("c", 2.0)]
    after = [("a", None), ("b", 1.0), ("b", 1.0), (None, None), (None, 0.5)]
    old, new = (spark.createDataFrame(rows, "k string, v double") for rows in (before, after))
    feed = changes.counted_difference(new, old)
    assert {tuple(r) for r in feed.collect()} == {("delete", "a", None, 2), ("insert", "b", 1.0, 1), ("delete", "c", 2.0, 1), ("insert", None, 0.5, 1)}
    assert Counter(tuple(r) for r in changes.apply_changes(old, feed).collect()) == Counter(after)
    assert changes.counted_difference(old, old).isEmpty()


def test_trusted_tables_stacked(spark, odd):
    assert assert_same_rows(trusted.incremental_trusted_load_job(spark, odd), odd, trusted.INCREMENTAL_TRUSTED_LOAD_SQL) > 0
