"""Streaming jobs: exactly-once ingest across restarts, late files, and daily totals."""

import os
import tempfile

from pyspark.sql import functions as F
from starhouse.streaming.daily import run_daily_sales


def _land(spark, feed, landing, landed_values):
    """Write the lines of the given landing times as one new file each, in the given order."""
    for i, ts in enumerate(landed_values):
        part = feed.where(F.col("landed_at") == F.lit(ts))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"batch-{i:03d}-{ts:%Y%m%d%H%M%S}"))


def _split(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "crm_sales_feed.parquet"))
    times = sorted(r[0] for r in feed.select("landed_at").distinct().collect())
    return feed, times


def test_a_delivery_that_spans_two_batches_counts_whole(spark):
    """Made-up order whose lines land in two files of one delivery."""
    import datetime as dt

    from starhouse.sources.schemas import CRM_SALES_FEED

    landing = tempfile.mkdtemp(prefix="starhouse-landing-")
    at = dt.datetime(2025, 1, 2)
    for number, line in ((2, "SO1,P1,1,20250101,20250102,20250103,10,1,10"), (3, "SO1,P2,1,20250101,20250102,20250103,7,1,7")):
        rows = spark.createDataFrame([("f.csv", at, number, line)], CRM_SALES_FEED)
        rows.coalesce(1).write.parquet(os.path.join(landing, f"part-{number}"))
    totals = run_daily_sales(spark, os.path.join(landing, "*"), tempfile.mkdtemp(prefix="starhouse-daily-"), max_files_per_trigger=1)
    assert [tuple(row) for row in totals.collect()] == [(dt.date(2025, 1, 1), 17, 2, 1)]
