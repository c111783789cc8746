"""Approximate summaries against exact answers computed from the same rows."""

from pyspark.sql import functions as F

from martforge.functions.dates import month_start
from martforge.operators.events import valid_interactions
from martforge.plans import interactions as jobs


def test_distinct_contacts_within_tolerance(spark, sf001):
    approx = jobs.approx_distinct_contacts(spark, sf001)
    valid = valid_interactions(jobs.read_interactions(spark, sf001))
    exact = valid.groupBy("user_id", month_start("started_at").alias("month")).agg(
        F.count_distinct("object_id").alias("exact")
    )
    joined = exact.join(approx, ["user_id", "month"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_contacts").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("approx_contacts") - F.col("exact")) > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
    assert bad.count() == 0


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    approx = jobs.approx_duration_quantiles(spark, sf001).collect()
    valid = valid_interactions(
        jobs.read_interactions(spark, sf001).where(F.col("duration_sec").isNotNull()),
        columns=("duration_sec",), channels=("meeting", "call"),
    ).select("channel", month_start("started_at").alias("month"), "duration_sec")
    groups = {}
    for r in valid.collect():
        groups.setdefault((r["channel"], r["month"]), []).append(r["duration_sec"])
    assert {(r["channel"], r["month"]) for r in approx} == set(groups)
    for r in approx:
        values = sorted(groups[(r["channel"], r["month"])])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r, got)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)
