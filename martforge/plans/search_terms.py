"""Words that set the candidates of a vacancy apart, for better search templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.plans.resumes import filter_hits, read_clean_hits, resume_documents, routing
from martforge.sources.tables import new_run_folder, stage

WORD = r"[\p{L}\p{Nd}]+"


def distinctive_words(candidates: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words per vacancy whose share among its candidates exceeds that among all by most.

    ``candidates`` has each vacancy_code and resume_id once, ``texts`` each resume_id with its text. Case doesn't
    matter, and a word counts once per candidate. Shares are compared as whole numbers, without rounding.
    """
    people = candidates.select("resume_id").distinct()
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), F.lower))
    used = texts.join(people, "resume_id", "left_semi").select("resume_id", F.explode(words).alias("word"))
    overall = used.groupBy("word").agg(F.count(F.lit(1)).alias("found"))
    own = candidates.join(used, "resume_id").groupBy("vacancy_code", "word").agg(F.count(F.lit(1)).alias("resumes"))
    sizes = candidates.groupBy("vacancy_code").agg(F.count(F.lit(1)).alias("size"))
    everyone = people.agg(F.count(F.lit(1)).alias("everyone")).scalar()
    compared = own.join(sizes, "vacancy_code").join(overall, "word").withColumn("everyone", everyone)
    whole = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    ahead = compared.withColumn("ahead", whole("resumes", "everyone") - whole("found", "size")).where("ahead > 0")
    position = F.row_number().over(Window.partitionBy("vacancy_code").orderBy(F.desc("ahead"), "word"))
    return ahead.withColumn("position", position).where(F.col("position") <= n).select(
        "vacancy_code", "word", F.col("position").cast("bigint"), "resumes",
        (F.col("resumes") / F.col("size")).alias("share"), (F.col("found") / F.col("everyone")).alias("overall_share"),
    )


def vacancy_search_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Distinctive words of the candidates that the resume filter keeps for each vacancy."""
    folder = new_run_folder(spark, "vacancy_search_terms")
    resumes = stage(resume_documents(spark, tables_dir, "status", "text"), f"{folder}/resumes")
    kept = filter_hits(read_clean_hits(spark, tables_dir), routing(resumes).where("status = 'flagged'"))
    readable = resumes.where("status <> 'error'").select("resume_id", "text")
    found = kept.where("vacancy_code is not null").select("vacancy_code", "resume_id").distinct().join(readable, "resume_id", "left_semi")
    return distinctive_words(stage(found, f"{folder}/candidates"), readable, n)
