"""Course review mart: the newest meaningful reviews per course, falling back to older ones.

The selection rule, over usable reviews (course and comment present, comment longer than 6
characters):

* meaningful   comment of at least 50 characters
* recent       review time on or after ``as_of`` - 150 days (midnight)
* rn_2         newest-first position among the course's meaningful reviews, 0 for the others
* a course needs at least 10 usable and 10 meaningful reviews;
* a review is kept when rn_2 <= 500 and it is recent, or when its course has fewer than 10
  recent meaningful reviews (the fallback then admits every older review within the cap);
* kept reviews are joined to the catalog; missing courses vanish, repeated catalog rows repeat.

The selection is one lazy plan. Reviews are ranked per course and day, then shifted by the number
of newer ones, so a dominant course is ranked by many tasks; the same small aggregate of days gives
the per-course counts. The catalog join is left to Spark, which broadcasts the
catalog when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.dates import parse_timestamp_text, start_of_day
from martforge.functions.text import char_length, plain_decimal
from martforge.operators.selection import rank_newest
from martforge.sources.readers import read_source
from martforge.sources.tables import (
    cluster_for_write,
    compute_statistics,
    create_table,
    new_run_folder,
    partition_profile,
    publish_snapshot,
)

DEFAULT_AS_OF = dt.date(2026, 12, 1)
DEFAULT_LOADED_AT = dt.datetime(2026, 12, 1, 6, 0, 0)
MIN_LENGTH = 7
MEANINGFUL_LENGTH = 50
RECENT_DAYS = 150
MIN_REVIEWS = 10
RANK_CAP = 500

RESPONSE_COLUMNS = [
    "response_id", "response_date", "review_dttm", "object_id", "event_form", "event_id", "event_name",
    "event_start_date", "event_finish_date", "person_fullname", "person_id", "comment", "general_impression",
    "practical_applicability", "negative_tags", "positive_tags", "recomend", "likes", "dislikes",
]


def recent_from(as_of: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_of - dt.timedelta(days=RECENT_DAYS), dt.time())


def usable_reviews(responses: DataFrame) -> DataFrame:
    """Reviews with a course and a comment that is long enough, with their time, length and meaningful flag."""
    df = responses.select(
        *[c for c in responses.columns],
        parse_timestamp_text("response_date").alias("review_dttm"),
        char_length("comment").cast("int").alias("comment_length"),
    ).where(F.col("object_id").isNotNull() & F.col("comment").isNotNull() & (F.col("comment_length") >= MIN_LENGTH))
    return df.withColumn("is_meaningful_review", F.when(F.col("comment_length") >= MEANINGFUL_LENGTH, 1).otherwise(0).cast("tinyint"))


COURSE_COUNTS = ["total_meaningful_review", "recent_meaningful"]


def ranked_with_counts(responses: DataFrame, as_of: dt.date) -> DataFrame:
    """Usable reviews with both newest-first ranks and the counts of their course that later stages need."""
    meaningful = F.col("is_meaningful_review") == 1
    recent = F.col("review_dttm") >= F.lit(recent_from(as_of))
    counts = {"total_responses": F.lit(True), "total_meaningful_review": meaningful, "recent_meaningful": meaningful & recent}
    ranked = rank_newest(usable_reviews(responses), "object_id", "review_dttm", "response_id", meaningful, counts)
    return ranked.select(*RESPONSE_COLUMNS, "rn", "rn_2", "total_responses", "is_meaningful_review", "comment_length", *COURSE_COUNTS)


def usable_ranked(responses: DataFrame) -> DataFrame:
    """Usable reviews with length, meaningful flag, both newest-first ranks and the course count."""
    return ranked_with_counts(responses, DEFAULT_AS_OF).drop(*COURSE_COUNTS)


def recent_flags(ranked: DataFrame, as_of: dt.date) -> DataFrame:
    """Courses with enough usable reviews; include_flag marks recent reviews within the rank cap."""
    recent = F.col("review_dttm") >= F.lit(recent_from(as_of))
    flag = F.when((F.col("rn_2") <= RANK_CAP) & recent, 1).otherwise(0).cast("tinyint")
    return ranked.where(F.col("total_responses") >= MIN_REVIEWS).withColumn("include_flag", flag)


def final_flags(flagged: DataFrame) -> DataFrame:
    """Lift the age limit for courses with fewer than 10 recent meaningful reviews."""
    final = F.when((F.col("include_flag") == 0) & (F.col("recent_meaningful") < MIN_REVIEWS), 1).otherwise(
        F.col("include_flag")
    )
    others = [c for c in flagged.columns if c not in COURSE_COUNTS]
    return flagged.select(*others, *COURSE_COUNTS, final.cast("tinyint").alias("final_include_flag"))


def selected_reviews(responses: DataFrame, as_of: dt.date) -> DataFrame:
    """Reviews the mart keeps, before the catalog join."""
    final = final_flags(recent_flags(ranked_with_counts(responses, as_of), as_of))
    return final.where(
        (F.col("final_include_flag") == 1)
        & (F.col("rn_2") <= RANK_CAP)
        & (F.col("total_meaningful_review") >= MIN_REVIEWS)
    )


MART_COLUMNS = [
    ("review_id", "response_id", T.LongType(), "review id"),
    ("review_dttm", "review_dttm", T.TimestampNTZType(), "review time"),
    ("course_id", "object_id", T.LongType(), "course id"),
    ("course_type", "catalog", T.StringType(), "catalog section"),
    ("course_status", "learning_status", T.StringType(), "learning status"),
    ("course_nm", "object_name", T.StringType(), "course name"),
    ("course_category_nm", "category", T.StringType(), "course category"),
    ("course_competence_info", "competence", T.StringType(), "competences the course develops"),
    ("course_desc", "description_block", T.StringType(), "course description"),
    ("course_sum_positive_tags_info", "plus_tag", T.StringType(), "summary of positive tags"),
    ("course_sum_negative_tags_info", "minus_tag", T.StringType(), "summary of negative tags"),
    ("course_rating_nval", "rating", T.DecimalType(28, 6), "course rating"),
    ("event_form_nm", "event_form", T.StringType(), "event form"),
    ("event_id", "event_id", T.LongType(), "event id"),
    ("event_nm", "event_name", T.StringType(), "event name"),
    ("event_start_dttm", "event_start_date", T.TimestampNTZType(), "event start"),
    ("event_finish_dttm", "event_finish_date", T.TimestampNTZType(), "event end"),
    ("employee_full_name", "person_fullname", T.StringType(), "reviewer name"),
    ("employee_id", "person_id", T.LongType(), "reviewer id"),
    ("course_review_info", "comment", T.StringType(), "review text"),
    ("course_impression_nval", "general_impression", T.IntegerType(), "general impression, 1 to 5"),
    ("course_applicability_nval", "practical_applicability", T.IntegerType(), "practical applicability, 1 to 5"),
    ("review_negative_tags_info", "negative_tags", T.StringType(), "negative tags"),
    ("review_positive_tags_info", "positive_tags", T.StringType(), "positive tags"),
    ("recommend_info", "recomend", T.StringType(), "recommendation"),
    ("review_like_cnt", "likes", T.IntegerType(), "likes"),
    ("review_dislike_cnt", "dislikes", T.IntegerType(), "dislikes"),
    ("c_changed_dttm", None, T.TimestampNTZType(), "load time"),
    ("review_year", None, T.IntegerType(), "year of the review, the partition"),
]
MART_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t, _ in MART_COLUMNS])
MART_COMMENTS = {n: c for n, _, _, c in MART_COLUMNS}


def review_mart_rows(responses: DataFrame, courses: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """The mart's rows: selected reviews joined to the catalog and renamed to the mart's columns."""
    joined = selected_reviews(responses, as_of).join(courses, "object_id", "inner")
    converted = {
        "rating": plain_decimal("rating"),
        "event_start_date": parse_timestamp_text("event_start_date"),
        "event_finish_date": parse_timestamp_text("event_finish_date"),
    }
    cols = []
    for name, source, dtype, _ in MART_COLUMNS:
        if name == "c_changed_dttm":
            expr = F.lit(loaded_at).cast("timestamp_ntz")
        elif name == "review_year":
            expr = F.year("review_dttm")
        else:
            expr = converted.get(source, F.col(source))
        cols.append(expr.cast(dtype).alias(name))
    return joined.select(*cols)


def _read(spark: SparkSession, tables_dir: str):
    return read_source(spark, tables_dir, "responses"), read_source(spark, tables_dir, "courses")


# ---------------------------------------------------------------------------------------------
# Jobs


def response_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose time text is missing or not a real 'yyyy-MM-dd HH:mm:ss' time, one row per input row."""
    responses = read_source(spark, tables_dir, "responses")
    reason = F.when(F.col("response_date").isNull(), F.lit("null")).when(
        parse_timestamp_text("response_date").isNull(), F.lit("unparseable")
    )
    return responses.select("response_id", "response_date", "object_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def review_usable_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage: usable reviews, their length, meaningful flag, ranks and the course's usable count."""
    return usable_ranked(read_source(spark, tables_dir, "responses"))


def review_recent_flags(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Second stage: courses with at least 10 usable reviews, recent reviews within the cap flagged."""
    return recent_flags(usable_ranked(read_source(spark, tables_dir, "responses")), as_of)


def review_final_flags(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Third stage: the fallback to older reviews for courses short of recent meaningful ones."""
    return final_flags(recent_flags(ranked_with_counts(read_source(spark, tables_dir, "responses"), as_of), as_of))


def publish_review_mart(
    spark: SparkSession, mart: DataFrame, root: str, table: str = "review_mart", create: bool = True
) -> DataFrame:
    """Create (optionally) the typed, commented mart table and replace its whole content with ``mart``.

    The snapshot is staged first; a stop before the swap leaves the previous snapshot readable.
    """
    if create:
        create_table(
            spark, table, MART_SCHEMA, f"{root}/{table}", partition_by=["review_year"],
            comment="Newest meaningful course reviews per course, monthly snapshot",
            column_comments=MART_COMMENTS, overwrite_mode="static", keep_existing=True,
        )
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    staged_path = f"{root}/_staging/{table}-{stamp}"
    published = publish_snapshot(spark, cluster_for_write(mart, "review_year", ["course_id"]), table, staged_path)
    compute_statistics(spark, table)
    return published.select(*MART_SCHEMA.names)


def review_mart(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    root: str | None = None,
    table: str = "review_mart",
) -> DataFrame:
    """Monthly snapshot of the review mart, stored by review year (NULL times in the NULL year)."""
    root = root or new_run_folder(spark, "review_mart")
    responses, courses = _read(spark, tables_dir)
    return publish_review_mart(spark, review_mart_rows(responses, courses, as_of, loaded_at), root, table)


def review_mart_partition_profile(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows, files and bytes per review-year partition of the freshly written review mart."""
    root = root or new_run_folder(spark, "review_mart_partition_profile")
    review_mart(spark, tables_dir, root=root, table="review_mart_profiled")
    return partition_profile(spark.table("review_mart_profiled"), "review_year")


def review_mart_snapshot_check(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    root: str | None = None,
    table: str = "review_mart",
    refresh: bool = True,
) -> DataFrame:
    """Compare every year partition of the published review mart with a fresh build, after its monthly refresh.

    Without ``refresh`` the table is checked as it is, which shows a snapshot that is out of date.
    Per review year present in either: rows published and freshly built, rows only in one of
    them (multiset differences), and the number of distinct write jobs among the partition's
    files (1 when no file of an earlier snapshot or an aborted write remains). ``status`` is
    'ok' when the partition matches exactly and comes from the one refresh.
    """
    responses, courses = _read(spark, tables_dir)
    if refresh:
        review_mart(spark, tables_dir, as_of, loaded_at, root or new_run_folder(spark, "review_mart_snapshot_check"), table)
    published = spark.table(table).select(*MART_SCHEMA.names)
    fresh = review_mart_rows(responses, courses, as_of, loaded_at)
    only_published = published.exceptAll(fresh).groupBy("review_year").agg(F.count(F.lit(1)).alias("rows_only_published"))
    only_fresh = fresh.exceptAll(published).groupBy("review_year").agg(F.count(F.lit(1)).alias("rows_only_fresh"))
    pub_counts = spark.table(table).select(
        "review_year", F.regexp_extract(F.col("_metadata.file_name"), r"part-[0-9]+-([0-9a-f-]{36})", 1).alias("job")
    ).groupBy("review_year").agg(
        F.count(F.lit(1)).alias("published_rows"), F.count_distinct("job").alias("write_jobs")
    )
    fresh_counts = fresh.groupBy("review_year").agg(F.count(F.lit(1)).alias("fresh_rows"))
    out = (
        pub_counts.join(fresh_counts, pub_counts.review_year.eqNullSafe(fresh_counts.review_year), "full")
        .select(F.coalesce(pub_counts.review_year, fresh_counts.review_year).alias("review_year"),
                F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"),
                F.coalesce("fresh_rows", F.lit(0)).cast("bigint").alias("fresh_rows"),
                F.coalesce("write_jobs", F.lit(0)).cast("bigint").alias("write_jobs"))
    )
    for diff, name in ((only_published, "rows_only_published"), (only_fresh, "rows_only_fresh")):
        out = out.join(diff.withColumnRenamed("review_year", "_y"), out.review_year.eqNullSafe(F.col("_y")), "left").drop("_y")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    ok = (F.col("rows_only_published") == 0) & (F.col("rows_only_fresh") == 0) & (F.col("write_jobs") <= 1)
    return out.withColumn("status", F.when(ok, "ok").when(F.col("fresh_rows") == 0, "stale").otherwise("mismatch"))


def course_review_branches(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per course: usable, meaningful and recent meaningful counts, rows kept, catalog presence, branch, cap."""
    responses, courses = _read(spark, tables_dir)
    ranked = usable_ranked(responses)
    meaningful = F.col("is_meaningful_review") == 1
    recent = F.col("review_dttm") >= F.lit(recent_from(as_of))
    capped_rank = F.col("rn_2") <= RANK_CAP
    per_course = ranked.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("usable"),
        F.count(F.when(meaningful, 1)).alias("meaningful"),
        F.count(F.when(meaningful & recent, 1)).alias("recent_meaningful"),
        F.count(F.when(capped_rank & recent, 1)).alias("_kept_recent"),
        F.count(F.when(capped_rank, 1)).alias("_kept_all"),
        F.max(F.when(meaningful & recent, F.col("rn_2"))).alias("_max_recent_rank"),
        F.max(F.when(meaningful, F.col("rn_2"))).alias("_max_rank"),
    )
    branch = (
        F.when(F.col("usable") < MIN_REVIEWS, "under_10_usable")
        .when(F.col("meaningful") < MIN_REVIEWS, "under_10_meaningful")
        .when(F.col("recent_meaningful") >= MIN_REVIEWS, "recent")
        .otherwise("fallback")
    )
    kept = (
        F.when(F.col("branch") == "recent", F.col("_kept_recent"))
        .when(F.col("branch") == "fallback", F.col("_kept_all"))
        .otherwise(F.lit(0))
    )
    capped = (
        ((F.col("branch") == "recent") & (F.coalesce(F.col("_max_recent_rank"), F.lit(0)) > RANK_CAP))
        | ((F.col("branch") == "fallback") & (F.coalesce(F.col("_max_rank"), F.lit(0)) > RANK_CAP))
    )
    catalog_ids = courses.select("object_id").distinct().withColumn("in_catalog", F.lit(True))
    return (
        per_course.withColumn("branch", branch)
        .join(catalog_ids, "object_id", "left")
        .select(
            "object_id", "usable", "meaningful", "recent_meaningful", kept.cast("bigint").alias("kept"),
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "branch", capped.alias("capped"),
        )
    )


def catalog_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses named by reviews but missing from the catalog, or listed in it more than once."""
    responses, courses = _read(spark, tables_dir)
    reviews = responses.where(F.col("object_id").isNotNull()).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("review_rows")
    )
    catalog = courses.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_distinct(F.struct(*[c for c in courses.columns])).alias("_variants"),
    )
    joined = reviews.join(catalog, "object_id", "full").select(
        "object_id",
        F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"),
        F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"),
        "_variants",
    )
    return joined.where(
        ((F.col("review_rows") > 0) & (F.col("catalog_rows") == 0)) | (F.col("catalog_rows") > 1)
    ).select(
        "object_id", "review_rows", "catalog_rows",
        ((F.col("catalog_rows") >= 2) & (F.col("_variants") == 1)).alias("exact_copies"),
    )


def course_rating_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ratings as DECIMAL(28,6) with a status: 'ok', 'null' or 'invalid' (not a plain decimal)."""
    courses = read_source(spark, tables_dir, "courses")
    value = plain_decimal("rating")
    status = F.when(F.col("rating").isNull(), "null").when(value.isNull(), "invalid").otherwise("ok")
    return courses.select("object_id", "rating", value.alias("rating_nval"), status.alias("status"))


def review_mart_course_skew(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per course with usable reviews: its share of all usable reviews and of the mart's rows.

    Shows how far the selection (rank cap, recency, fallback) evens out the mandatory courses
    that dominate the review log. Shares are over all courses; a course absent from the catalog
    keeps usable reviews but no mart rows.
    """
    responses, courses = _read(spark, tables_dir)
    usable = usable_reviews(responses).groupBy("object_id").agg(F.count(F.lit(1)).alias("usable"))
    mart = review_mart_rows(responses, courses, as_of, DEFAULT_LOADED_AT).groupBy(F.col("course_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("mart_rows")
    )
    joined = usable.join(mart, "object_id", "left").withColumn("mart_rows", F.coalesce("mart_rows", F.lit(0)).cast("bigint"))
    totals = joined.agg(F.sum("usable").alias("u"), F.sum("mart_rows").alias("m")).select(F.struct("u", "m").alias("t"))
    t = totals.select("t").scalar()
    return joined.select(
        "object_id",
        F.col("usable").cast("bigint").alias("usable"),
        "mart_rows",
        (F.col("usable") / t["u"]).alias("usable_share"),
        F.when(t["m"] > 0, F.col("mart_rows") / t["m"]).alias("mart_share"),
    )
