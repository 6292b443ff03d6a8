"""Approximate reports stay within their stated error of the exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from feedlens.plans import audits, quality
from feedlens.sources.deliveries import current_batches


def test_lag_percentiles_are_input_values_near_the_exact_rank(spark, sf001):
    lags = defaultdict(list)
    for r in quality.calculate_metrics(spark, sf001).collect():
        if r.freshness_lag_minutes != 99999.0:
            lags[r.source_id].append(r.freshness_lag_minutes)
    got = {r.source_id: r for r in audits.freshness_lag_percentiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for source, values in lags.items():
        values.sort()
        row = got[source]
        assert row.batches == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for p, value in ((0.5, row.p50_lag), (0.95, row.p95_lag)):
            exact_rank = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (source, p, value)
            assert min(abs(r - exact_rank) for r in ranks) <= slack


def test_approximate_duplicate_rate_is_close_to_exact(spark, sf001):
    exact = {(r.source_id, r.batch_date): r.duplicate_rate for r in quality.duplicate_rate(spark, sf001).collect()}
    sizes = {(r.source_id, r.batch_date): r.total_records for r in quality.total_records(spark, sf001).collect()}
    approx = {(r.source_id, r.batch_date): r.duplicate_rate for r in audits.approx_duplicate_rate(spark, sf001).collect()}
    assert set(approx) == set(exact)
    records = spark.read.parquet(f"{sf001}/batch_records.parquet")
    distinct_by_batch = {
        r.batch_id: r.d for r in records.groupBy("batch_id").agg(F.count_distinct("external_record_id").alias("d")).collect()
    }
    current = {
        (r.source_id, r.batch_date): r.batch_id
        for r in current_batches(spark.read.parquet(f"{sf001}/batch_manifests.parquet")).collect()
    }
    for key, value in approx.items():
        n, distinct = sizes[key], distinct_by_batch.get(current[key], 0)
        # Allowed: 5% of the distinct count over n, plus the 4-place rounding of the exact rate.
        allowed = (0.05 * distinct / n if n else 0.0) + 0.00005
        assert abs(value - exact[key]) <= allowed, (key, value, exact[key], allowed)
