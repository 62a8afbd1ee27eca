"""Merging day by day, out of order and with a day rerun, gives the one-shot snapshot merge."""

import tempfile

from pyspark.sql import functions as F

from offerlake.plans import feeds
from offerlake.sources.tables import read_table


def test_day_merges_in_any_order_equal_the_full_merge(spark, sf001):
    raw = read_table(spark, sf001, "raw_files")
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/merged"
    order = days[1::2] + days[0::2][::-1]
    for day in order + [order[0]]:
        feeds.merge_day_into(raw.where(F.col("snapshot_date") == day), table)
    got = sorted(tuple(r) for r in feeds.read_merged(spark, table).collect())
    want = sorted(tuple(r) for r in feeds.merge_offer_snapshots(spark, sf001).collect())
    assert got == want
