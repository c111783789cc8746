import pytest

from martforge.plans import reviews as jobs

CHECKED = [
    "response_date_quarantine",
    "review_usable_ranked",
    "review_recent_flags",
    "review_final_flags",
    "course_review_branches",
    "catalog_gaps",
    "course_rating_conform",
    "review_mart_course_skew",
]


def test_final_flags_read_reviews_twice(spark, sf001):
    plan = jobs.review_final_flags(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
