"""The review selection rules on designed courses (made-up reviews built by the test)."""

import datetime as dt

from pyspark.sql import functions as F

from martforge.operators import selection
from martforge.plans.reviews import recent_from, selected_reviews, usable_ranked
from martforge.sources.schemas import RESPONSES

AS_OF = dt.date(2026, 12, 1)
LONG = "Очень полезный курс, много практики и разборов задач!"  # 53 characters
SHORT = "Хорошо, спасибо"  # 15 characters

# (course, recent long, old long, recent short, old short, rows kept)
COURSES = [
    (1, 9, 0, 0, 0, 0),
    (2, 4, 5, 20, 0, 0),
    (3, 10, 30, 2, 5, 12),
    (4, 9, 30, 2, 5, 46),
    (5, 510, 0, 20, 0, 520),
    (6, 3, 600, 0, 7, 507),
]


def _row(rid, course, when, comment):
    return (rid, when.strftime("%Y-%m-%d %H:%M:%S"), course, "онлайн", 1, "поток", None, None, "Иванов Иван", 7, comment,
            5, 5, None, None, "Да", 0, 0)


def _responses(spark):
    rows, rid = [], 0
    for course, rl, ol, rs, os_, _ in COURSES:
        for n, days_back, text in ((rl, 10, LONG), (ol, 400, LONG), (rs, 20, SHORT), (os_, 500, SHORT)):
            for i in range(n):
                rid += 1
                when = dt.datetime.combine(AS_OF, dt.time()) - dt.timedelta(days=days_back, minutes=i)
                rows.append(_row(rid, course, when, text))
    return spark.createDataFrame(rows, RESPONSES)


def test_rows_kept_per_course(spark):
    kept = selected_reviews(_responses(spark), AS_OF).groupBy("object_id").count().collect()
    got = {r["object_id"]: r["count"] for r in kept}
    assert {c: got.get(c, 0) for c, *_ in COURSES} == {c[0]: c[5] for c in COURSES}


def test_ranks_run_over_days_and_id_blocks(spark):
    # Made-up rows: two groups with undated rows in several id blocks, equal times and NULL ids.
    rows, rid = [], 0
    for group in (1, 2):
        for when in [None] * 9 + [dt.datetime(2026, 5, 1 + n % 3, n % 2) for n in range(20)]:
            rid += 1
            rows.append((group, when, rid << (selection.ID_BLOCK_BITS - 2), rid % 3 == 0))
        rows.append((group, None, None, True))
    df = spark.createDataFrame(rows, "g int, t timestamp_ntz, id long, c boolean")
    got = {(r["g"], r["id"]): (r["rn"], r["rn_2"], r["n"]) for r in selection.rank_newest(df, "g", "t", "id", F.col("c"), {"n": F.col("c")}).collect()}
    expected = {}
    for group in (1, 2):
        own = [r for r in rows if r[0] == group]
        own.sort(key=lambda r: (r[1] or dt.datetime.max, -1 if r[2] is None else r[2]), reverse=True)
        for at, row in enumerate(own):
            expected[group, row[2]] = (at + 1, sum(r[3] for r in own[: at + 1]) if row[3] else 0, sum(r[3] for r in own))
    assert got == expected


def test_length_and_recency_boundaries(spark):
    cut = recent_from(AS_OF)
    assert cut == dt.datetime(2026, 7, 4)
    texts = {6: "абвгде", 7: "абвгдеж", 49: "ж" * 49, 50: "ж" * 50}
    rows = [_row(i, 9, cut, t) for i, t in texts.items()]
    rows += [_row(100, 9, cut - dt.timedelta(seconds=1), "ж" * 50), _row(101, None, cut, "ж" * 50)]
    rows.append((102, None, 9, None, 1, None, None, None, None, 7, "ж" * 60, None, None, None, None, None, None, None))
    ranked_df = usable_ranked(spark.createDataFrame(rows, RESPONSES))
    by_id = {r["response_id"]: r for r in ranked_df.collect()}
    assert set(by_id) == {7, 49, 50, 100, 102}
    assert by_id[49]["is_meaningful_review"] == 0 and by_id[50]["is_meaningful_review"] == 1
    assert by_id[102]["rn"] == 1 and by_id[102]["review_dttm"] is None
    recent = F.col("review_dttm") >= F.lit(cut)
    flags = {r["response_id"]: r["r"] for r in ranked_df.select("response_id", recent.alias("r")).collect()}
    assert flags[50] is True and flags[100] is False and flags[102] is None
