"""Feature drift and distinctive search terms, against their SQL and on rows made up for these tests."""

import datetime as dt
import random

import pytest

from martforge.plans import search_terms


def test_words_count_once_per_candidate_whatever_their_case(spark):
    texts = spark.createDataFrame([("a", "Python python, SQL"), ("b", "PYTHON sql"), ("c", "Cobol SQL 42"), ("d", None), ("e", "unseen")], "resume_id string, text string")
    found = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "a"), (3, "d")], "vacancy_code bigint, resume_id string")
    rows = [tuple(r) for r in search_terms.distinctive_words(found, texts, 2).orderBy("vacancy_code", "position").collect()]
    assert rows == [(1, "python", 1, 2, 1.0, 0.5), (1, "sql", 2, 2, 1.0, 0.75), (2, "42", 1, 1, 0.5, 0.25), (2, "cobol", 2, 1, 0.5, 0.25)]
    assert search_terms.distinctive_words(found.limit(0), texts, 2).count() == 0
