"""Quality suites: summary per check, history appended, failing rows kept for inspection."""

import os
import tempfile

from starhouse.plans.model import Warehouse
from starhouse.plans.quality import gold_checks, run_check_suite, silver_checks


def test_silver_suite_records_history_and_failing_rows(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="starhouse-quality-")
    summary = {r.check_name: (r.failures, r.passed) for r in
               run_check_suite(spark, silver_checks(w), "silver", root, w.load_ts).collect()}
    assert len(summary) == 11
    assert summary["customer_id_not_unique"] == (0, True)  # clean customers are unique by construction
    assert summary["product_cost_invalid"] == (0, True)
    assert all(passed == (failures == 0) for failures, passed in summary.values())
    history = spark.read.parquet(f"{root}/check_history")
    assert history.count() == 11 and {r.suite for r in history.select("suite").collect()} == {"silver"}
    failing = [name for name, (_, passed) in summary.items() if not passed]
    for name in failing:
        kept = spark.read.parquet(f"{root}/failures/suite=silver/check={name}")
        assert kept.count() > 0
    # a second run appends to the history
    run_check_suite(spark, silver_checks(w), "silver", root, w.load_ts).collect()
    assert spark.read.parquet(f"{root}/check_history").count() == 22


def test_gold_suite_passes_on_keys_and_reports_orphans(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    summary = {r.check_name: (r.failures, r.passed) for r in
               run_check_suite(spark, gold_checks(w), "gold", None, w.load_ts).collect()}
    assert summary["customer_key_unique"] == (0, True) and summary["product_key_unique"] == (0, True)
    assert summary["fact_referential_integrity"][0] == w.fact_sales.where(
        "customer_key IS NULL OR product_key IS NULL").count()
