"""Merges: two deliveries equal one, and a rerun changes nothing."""

from stratalink.functions.periods import file_quarter, file_year
from stratalink.plans import complaints
from stratalink.sinks.lake import Lake


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_latest_figures_merge(spark, odd):
    rows = spark.read.parquet(odd + "/complaint_reports.parquet")
    order = file_year("data_file") * 4 + file_quarter("data_file")
    first = rows.filter(order < 2022 * 4)
    second = rows.filter(~(order < 2022 * 4) | order.isNull())
    lake = Lake.scratch(spark, "latest")
    complaints.merge_latest_figures(spark, lake, first)
    after_two = complaints.merge_latest_figures(spark, lake, second)
    one_shot = complaints.latest_figures(rows)
    assert _same(after_two, one_shot)
    again = complaints.merge_latest_figures(spark, lake, second)
    assert _same(again, one_shot)
