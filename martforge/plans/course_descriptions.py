"""Input of the model that writes course descriptions, and the courses whose description needs a new run.

Both start from the reviews that the review mart selects. A course has at most as many of them as the
selection's rank cap allows, so one row can hold them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import parse_timestamp_text
from martforge.plans.reviews import DEFAULT_AS_OF, selected_reviews
from martforge.sources.readers import read_source


def catalogued_selection(responses: DataFrame, courses: DataFrame, as_of: dt.date) -> DataFrame:
    """The mart's reviews for ``as_of``, one row per response_id whatever copies its row or its course has."""
    known = courses.select("object_id").distinct()
    return selected_reviews(responses, as_of).join(known, "object_id", "left_semi").dropDuplicates(["response_id"])


def review_tags(tags: str) -> Column:
    """The different tags of one review: comma-separated parts without surrounding spaces, empty ones left out."""
    parts = F.transform(F.split(F.coalesce(F.col(tags), F.lit("")), ","), lambda t: F.trim(t))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def tag_totals(reviews: DataFrame, column: str) -> DataFrame:
    """Per course, each tag with the number of reviews that name it, most frequent first, then by code point."""
    named = reviews.select("object_id", F.explode(review_tags(column)).alias("tag"))
    counted = named.groupBy("object_id", "tag").agg(F.count(F.lit(1)).alias("reviews"))
    listed = F.array_sort(F.collect_list(F.struct((-F.col("reviews")).alias("order"), "tag", "reviews")))
    return counted.groupBy("object_id").agg(F.transform(listed, lambda t: F.struct(t["tag"].alias("tag"), t["reviews"].alias("reviews"))).alias(column))


def description_records(reviews: DataFrame) -> DataFrame:
    """One record per course of the selected reviews: counts, mean scores, tag totals and the texts, newest first."""
    # Descending order puts NULL last, so reviews without a time are marked to come first.
    place = F.struct(F.col("review_dttm").isNull().alias("undated"), "review_dttm", "response_id", "comment")
    records = reviews.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("general_impression").alias("avg_impression"),
        F.avg("practical_applicability").alias("avg_applicability"),
        F.transform(F.sort_array(F.collect_list(place), asc=False), lambda r: r["comment"]).alias("texts"),
    )
    none = F.array().cast("array<struct<tag:string,reviews:bigint>>")
    for column in ("positive_tags", "negative_tags"):
        records = records.join(tag_totals(reviews, column), "object_id", "left").withColumn(column, F.coalesce(column, none))
    return records.select(F.col("object_id").alias("course_id"), "reviews", "avg_impression", "avg_applicability", "positive_tags", "negative_tags", "texts")


def course_description_input(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What the description model reads about every course with selected reviews."""
    responses, courses = read_source(spark, tables_dir, "responses"), read_source(spark, tables_dir, "courses")
    return description_records(catalogued_selection(responses, courses, as_of))


def month_before(day: dt.date) -> dt.date:
    """The same day of the month before, or that month's last day if it is shorter."""
    last = day.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=min(day.day, last.day))


def selection_changes(responses: DataFrame, courses: DataFrame, as_of: dt.date) -> DataFrame:
    """Per course selected at ``as_of`` or a month before: reviews kept, added and removed, and a status.

    Each selection sees only the reviews written before its own day, and those without a readable time.
    """
    time = parse_timestamp_text("response_date")

    def snapshot(day: dt.date, name: str) -> DataFrame:
        written = responses.where(time.isNull() | (time < F.lit(dt.datetime.combine(day, dt.time()))))
        chosen = catalogued_selection(written, courses, day)
        return chosen.select(F.col("object_id").alias("course_id"), "response_id", F.lit(True).alias(name))

    both = snapshot(as_of, "new").join(snapshot(month_before(as_of), "old"), ["course_id", "response_id"], "full")
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    new, old = F.col("new").isNotNull(), F.col("old").isNotNull()
    totals = both.groupBy("course_id").agg(count(new & old).alias("kept"), count(new & ~old).alias("added"), count(old & ~new).alias("removed"))
    kept, added, removed = (F.col(c) for c in ("kept", "added", "removed"))
    status = (
        F.when(kept + removed == 0, "new").when(kept + added == 0, "gone").when(added + removed == 0, "same").otherwise("changed")
    )
    return totals.withColumn("status", status)


def course_description_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Courses whose selected reviews changed within the last month, so that only their descriptions are written anew."""
    return selection_changes(read_source(spark, tables_dir, "responses"), read_source(spark, tables_dir, "courses"), as_of)
