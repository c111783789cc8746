"""Resume language filter: parse fetched resumes, flag English ones, and clean the search results.

Every fetched resume is kept whatever its language. A resume's current fetch is its latest
``fetched_at`` (ties to the larger ``fetch_id``), chosen with a max-of-struct aggregate, which
combines partially before the shuffle. A payload is well-formed when it is one valid JSON
object; a malformed payload routes its resume to 'error' instead of stopping the batch.

A resume is flagged English when at least 80% of the Latin and Cyrillic letters of its title,
job positions and job descriptions are Latin. The search-result filter removes a hit only when
its resume is flagged *and* its vacancy code is one of the restricted codes; all other hits,
including those with a NULL code or an unknown or malformed resume, stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import char_length, join_nonempty
from martforge.operators.joins import scoped_anti_join, semi_join
from martforge.operators.language import (
    majority_label,
    predict_ngram,
    script_counts,
    script_shares,
    threshold_label,
    train_ngram_model,
)
from martforge.sources.readers import read_source
from martforge.sources.tables import new_run_folder, publish_table, stage

RESTRICTED_CODES = (1003, 1004, 10012)
HIT_COLUMNS = ["resume_id", "owner_id", "url", "url_w_contacts", "vacancy_code", "search_status", "area_id"]
HIT_COMMENTS = {
    "resume_id": "resume found",
    "owner_id": "account that the resume belongs to",
    "url": "address of the resume",
    "url_w_contacts": "address that shows the contacts",
    "vacancy_code": "vacancy whose search template found the resume",
    "search_status": "state of the search",
    "area_id": "area searched",
}
LABELS = ("en", "ru")


# The fields that the marts read from a resume.
RESUME_FIELDS = (
    "title string, experience array<struct<start string, end string, company string, position string, description string, "
    "employer struct<id string, name string>>>"
)
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def repeated_keys_resolved(text: str) -> Column:
    """The known fields of an object that names a key more than once, as JSON with the last value of each; else NULL."""
    read = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), f"d struct<{RESUME_FIELDS}>, bad string", _STRICT_JSON)
    return F.when(read["bad"].isNull() & read["d"].isNotNull(), F.to_json(read["d"]))


def json_object(text: str) -> Column:
    """The text as a variant if it is one JSON object with nothing after it, else NULL.

    The parser accepts text after a value, so the object must also parse as the only element of a
    list (no second value without a comma) and as a field's value (none with one). It rejects
    objects that name a key more than once, which are valid JSON: those are read with another parser.
    """
    parsed = lambda value: F.try_parse_json(value)
    enclosed = lambda opening, closing: F.concat(F.lit(opening), text, F.lit(closing))
    whole = parsed(enclosed("[", "]")).isNotNull() & parsed(enclosed('{"d":', "}")).isNotNull()
    only = F.size(F.from_json(enclosed("[", "]"), "array<struct<title string>>", _STRICT_JSON)) == 1
    plain = F.when(whole, parsed(F.col(text)))
    return F.when(F.col(text).rlike(r"^\s*\{"), F.coalesce(plain, F.when(only, parsed(repeated_keys_resolved(text)))))


def is_json_object(text: str) -> Column:
    """Whether a text is one JSON object with nothing after it."""
    return json_object(text).isNotNull()


def parse_documents(fetches: DataFrame) -> DataFrame:
    """Parse payloads once: a validity flag, the title and the job list with the fields the marts use."""
    parsed = fetches.withColumn("_doc", json_object("payload"))

    def field(v: Column, path: str) -> Column:
        return F.try_variant_get(v, path, "string")

    jobs = F.transform(
        F.try_variant_get("_doc", "$.experience", "array<variant>"),
        lambda e: F.struct(
            field(e, "$.start").alias("start_date"),
            field(e, "$.end").alias("end_date"),
            field(e, "$.company").alias("company"),
            field(e, "$.employer.id").alias("employer_id"),
            field(e, "$.employer.name").alias("employer_name"),
            field(e, "$.position").alias("position"),
            field(e, "$.description").alias("description"),
        ),
    )
    return parsed.select(
        *[c for c in fetches.columns],
        F.col("_doc").isNotNull().alias("well_formed"),
        field(F.col("_doc"), "$.title").alias("title"),
        jobs.alias("jobs"),
    )


def document_text() -> Column:
    """Title, then each job's position and description in list order, joined by single spaces.

    NULL and empty parts are skipped; a NULL or missing job list counts as empty.
    """
    jobs = F.coalesce(F.col("jobs"), F.array())
    parts = F.concat(F.array(F.col("title")), F.flatten(F.transform(jobs, lambda j: F.array(j["position"], j["description"]))))
    return join_nonempty(parts)


def classify_fetches(payloads: DataFrame) -> DataFrame:
    """Every fetch parsed, with its text, letter counts and routing status."""
    parsed = parse_documents(payloads).withColumn("text", F.when(F.col("well_formed"), document_text()))
    counted = script_counts(parsed, "text")
    status = F.when(~F.col("well_formed"), "error").when(threshold_label() == "eng", "flagged").otherwise("accepted")
    return counted.withColumn("status", status)


def current_documents(classified: DataFrame, *columns: str) -> DataFrame:
    """Each resume's current fetch (latest fetched_at, then larger fetch_id) with ``columns``, or with all.

    Only these columns are shuffled, so jobs that need no texts name the few that they use.

    Classifying before choosing keeps every later filter (on status or validity) above this
    aggregate, so the parse and the letter counts are never repeated inside pushed-down filters.
    """
    cols = columns or [c for c in classified.columns if c != "resume_id"]
    latest = classified.groupBy("resume_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("_c")
    )
    return latest.select("resume_id", "_c.*")


def resume_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current fetch of every resume: parsed, its text (NULL when malformed), letter counts and status."""
    return current_documents(classify_fetches(read_source(spark, tables_dir, "resume_payloads")), *columns)


def letter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_profile(resume_documents(spark, tables_dir, "well_formed", "latin", "cyrillic", "letters"))


def language_profile(docs: DataFrame) -> DataFrame:
    """Well-formed resumes with letter counts, shares and both rule labels."""
    counted = script_shares(docs.where("well_formed"))
    return counted.withColumn("majority_lang", majority_label()).withColumn("threshold_lang", threshold_label())


def routing(docs: DataFrame) -> DataFrame:
    """Status per resume: 'error' for a malformed current payload, 'flagged' when English, else 'accepted'."""
    return docs.select("resume_id", "status", (F.col("status") == "flagged").alias("is_english"))


def flagged_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing(resume_documents(spark, tables_dir, "status")).where(F.col("status") == "flagged").select("resume_id")


def clean_hits(hits: DataFrame) -> DataFrame:
    """Distinct hits (NULLs equal) with the owner id as BIGINT; a non-integer owner id fails the job."""
    owner = F.col("owner_id")
    as_int = F.when(owner.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(owner.try_cast("bigint"), F.raise_error(F.concat(F.lit("owner_id is not an integer: "), owner)).cast("bigint"))
    )
    return hits.dropDuplicates().select(*[as_int.alias(c) if c == "owner_id" else F.col(c) for c in HIT_COLUMNS])


def read_clean_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_hits(read_source(spark, tables_dir, "search_hits"))


# ---------------------------------------------------------------------------------------------
# Jobs


def resume_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch whose payload is not one valid JSON object, with the payload's length."""
    payloads = read_source(spark, tables_dir, "resume_payloads")
    return payloads.where(~is_json_object("payload")).select("fetch_id", "resume_id", "fetched_at", char_length("payload").alias("payload_chars"))


def resume_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable text of each resume with a well-formed current payload."""
    return resume_documents(spark, tables_dir, "well_formed", "text").where("well_formed").select("resume_id", "text")


def resume_experience_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job of each resume's current, well-formed payload, with employer fields."""
    docs = resume_documents(spark, tables_dir, "well_formed", "jobs").where("well_formed")
    jobs = docs.select("resume_id", F.posexplode("jobs").alias("pos", "job"))
    return jobs.select(
        "resume_id", (F.col("pos") + 1).cast("int").alias("job_index"),
        *[F.col(f"job.{c}").alias(c) for c in ("start_date", "end_date", "company", "employer_id", "employer_name", "position", "description")],
    )


def resume_script_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin and Cyrillic letter counts and shares of each resume's text."""
    prof = letter_profile(spark, tables_dir)
    return prof.select("resume_id", "latin", "cyrillic", "letters", "latin_share", "cyrillic_share")


def resume_lang_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-alphabet label of each resume: 'eng', 'rus' or 'unknown' on a tie."""
    prof = letter_profile(spark, tables_dir)
    return prof.select("resume_id", "latin", "cyrillic", F.col("majority_lang").alias("lang"))


def resume_lang_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80%-Latin label of each resume: 'eng', 'rus' or 'unknown' without letters."""
    prof = letter_profile(spark, tables_dir)
    return prof.select("resume_id", "latin", "cyrillic", F.col("threshold_lang").alias("lang"))


def lang_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumes the majority rule and the 80% rule label differently."""
    prof = letter_profile(spark, tables_dir)
    return prof.where(F.col("majority_lang") != F.col("threshold_lang")).select(
        "resume_id", "latin", "cyrillic", "latin_share", "majority_lang", "threshold_lang"
    )


def english_resume_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One English flag per well-formed resume; blank and letterless texts are not English."""
    prof = letter_profile(spark, tables_dir)
    return prof.select("resume_id", (F.col("threshold_lang") == "eng").alias("is_english"))


def resume_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every fetched resume to 'flagged', 'accepted' or 'error'."""
    return routing(resume_documents(spark, tables_dir, "status"))


def lang_rule_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled resumes counted per (80% rule outcome, recruiter label); 'error' for malformed or unfetched."""
    labels = read_source(spark, tables_dir, "resume_labels")
    prof = letter_profile(spark, tables_dir).select("resume_id", "threshold_lang")
    joined = labels.join(prof, "resume_id", "left")
    return joined.groupBy(F.coalesce("threshold_lang", F.lit("error")).alias("rule_lang"), F.col("lang").alias("label")).agg(
        F.count(F.lit(1)).alias("resumes")
    )


def resume_lang_ngram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram naive Bayes language id trained on recruiter labels; flags resumes not predicted Russian."""
    docs = stage(resume_text(spark, tables_dir), new_run_folder(spark, "resume_lang_ngram"))
    labels = read_source(spark, tables_dir, "resume_labels").select("resume_id", F.col("lang").alias("label"))
    model = train_ngram_model(docs.join(labels, "resume_id"), LABELS)
    predicted = predict_ngram(model, docs, LABELS, "resume_id")
    return predicted.select("resume_id", "predicted_lang", (F.col("predicted_lang") != "ru").alias("flagged"))


def search_hits_clean(spark: SparkSession, tables_dir: str, root: str | None = None, table: str = "search_hits_clean") -> DataFrame:
    """Land the search results as a typed table without exact duplicates."""
    root = root or new_run_folder(spark, "search_hits_clean")
    return publish_table(spark, read_clean_hits(spark, tables_dir), table, root, "Search results, one row per distinct hit", HIT_COMMENTS)


def flagged_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of resumes flagged English, whatever the vacancy."""
    return semi_join(read_clean_hits(spark, tables_dir), flagged_ids(spark, tables_dir), "resume_id")


def removed_search_hits(spark: SparkSession, tables_dir: str, codes: tuple[int, ...] = RESTRICTED_CODES) -> DataFrame:
    """Hits the filter removes: flagged resume and a restricted vacancy code."""
    hits = read_clean_hits(spark, tables_dir).where(F.col("vacancy_code").isin(*codes))
    return semi_join(hits, flagged_ids(spark, tables_dir), "resume_id")


def filter_hits(hits: DataFrame, flagged: DataFrame, codes: tuple[int, ...] = RESTRICTED_CODES) -> DataFrame:
    """Every hit except those pairing a flagged resume with a restricted vacancy code."""
    return scoped_anti_join(hits, flagged, "resume_id", "vacancy_code", codes)


def resume_filter(
    spark: SparkSession,
    tables_dir: str,
    codes: tuple[int, ...] = RESTRICTED_CODES,
    root: str | None = None,
    table: str = "search_hits_published",
) -> DataFrame:
    """Store all fetched resumes, land the search table, then rewrite it without the restricted English hits.

    The filtered rows are written beside the published table and then take its place, so a stop
    before that leaves the old table intact; rerunning changes nothing.
    """
    root = root or new_run_folder(spark, "resume_filter")
    docs = resume_documents(spark, tables_dir)
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    resumes = stage(
        docs.select("resume_id", "fetch_id", "fetched_at", "payload", "well_formed", "text", "status"), f"{root}/resumes-{stamp}"
    )
    landed = search_hits_clean(spark, tables_dir, root=root, table=f"{table}_landed")
    flagged = routing(resumes).where(F.col("status") == "flagged")
    kept = filter_hits(landed, flagged, codes).select(*HIT_COLUMNS)
    return publish_table(spark, kept, table, root, "Search results without English resumes of restricted vacancies", HIT_COMMENTS)


def vacancy_english_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vacancy code: hits, distinct resumes, distinct flagged resumes and their share."""
    hits = read_clean_hits(spark, tables_dir)
    flags = flagged_ids(spark, tables_dir).withColumn("_flagged", F.lit(True))
    per_resume = hits.groupBy("vacancy_code", "resume_id").agg(F.count(F.lit(1)).alias("_hits"))
    joined = per_resume.join(flags, "resume_id", "left")
    out = joined.groupBy("vacancy_code").agg(
        F.sum("_hits").cast("bigint").alias("hits"),
        F.count("resume_id").cast("bigint").alias("resumes"),
        F.count(F.when(F.col("_flagged"), F.col("resume_id"))).cast("bigint").alias("english_resumes"),
    )
    return out.withColumn("english_share", F.col("english_resumes") / F.col("resumes"))


def resume_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumes fetched more than once whose title or routing status differs between first and latest fetch.

    Each fetch is classified on its own (parse, text, letters, status); the first and the latest
    fetch of a resume are picked with min_by / max_by over (fetched_at, fetch_id), which combine
    map-side, so a resume fetched many times never needs a sort of its own.
    """
    classified = classify_fetches(read_source(spark, tables_dir, "resume_payloads"))
    order = F.struct("fetched_at", "fetch_id")
    picked = classified.groupBy("resume_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by(F.struct("title", "status"), order).alias("_first"),
        F.max_by(F.struct("title", "status"), order).alias("_last"),
    )
    title_changed = ~F.col("_first.title").eqNullSafe(F.col("_last.title"))
    status_changed = F.col("_first.status") != F.col("_last.status")
    return picked.where((F.col("fetches") > 1) & (title_changed | status_changed)).select(
        "resume_id",
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("_first.title").alias("first_title"),
        F.col("_last.title").alias("latest_title"),
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("latest_status"),
        title_changed.alias("title_changed"),
        status_changed.alias("status_changed"),
    )


CANDIDATE_COMMENTS = {
    "vacancy_code": "vacancy whose search template found the resume",
    "resume_id": "resume found",
    "status": "ok, missing (never fetched) or error (unreadable)",
    "title": "title of the resume",
    "jobs": "jobs listed in the resume",
    "employed_days": "calendar days covered by at least one job",
}


def covered_days(spans: Column) -> Column:
    """Number of days that at least one (start, end) of an array covers, the end days left out."""
    done = F.struct(F.lit(0).cast("bigint").alias("days"), F.lit(None).cast("date").alias("until"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.datediff(span["end"], F.greatest(span["start"], so_far["until"])), F.lit(0))
        return F.struct((so_far["days"] + new).alias("days"), F.greatest(so_far["until"], span["end"]).alias("until"))

    return F.aggregate(F.array_sort(spans), done, add, lambda so_far: so_far["days"])


def job_spans(jobs: str, fetched_at: str) -> Column:
    """Start and end day of every job with real dates, a job without an end lasting until the fetch."""
    day = lambda text: F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    dated = F.transform(jobs, lambda j: F.struct(
        day(j["start_date"]).alias("start"),
        F.when(j["end_date"].isNull(), F.to_date(fetched_at)).otherwise(day(j["end_date"])).alias("end"),
    ))
    return F.filter(dated, lambda s: s["start"] < s["end"])


def candidate_rows(hits: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per vacancy and resume found, with what the resume's current fetch says about the candidate."""
    ok = F.col("status") != "error"
    facts = classified.select(
        "resume_id", "fetched_at", "fetch_id", F.when(ok, "ok").otherwise("error").alias("status"), "title",
        F.when(ok, F.coalesce(F.size("jobs"), F.lit(0))).cast("bigint").alias("jobs"),
        F.when(ok, F.coalesce(covered_days(job_spans("jobs", "fetched_at")), F.lit(0))).alias("employed_days"),
    )
    current = current_documents(facts, "status", "title", "jobs", "employed_days")
    found = hits.select("vacancy_code", "resume_id").distinct().join(current, "resume_id", "left")
    return found.select("vacancy_code", "resume_id", F.coalesce("status", F.lit("missing")).alias("status"), "title", "jobs", "employed_days")


def vacancy_candidates(spark: SparkSession, tables_dir: str, root: str | None = None, table: str = "vacancy_candidates") -> DataFrame:
    """Publish the candidates of every vacancy: the cleaned search results with the resumes' titles and experience."""
    root = root or new_run_folder(spark, "vacancy_candidates")
    hits = resume_filter(spark, tables_dir, root=root, table=f"{table}_hits")
    classified = parse_documents(read_source(spark, tables_dir, "resume_payloads")).withColumn("status", F.when(F.col("well_formed"), "ok").otherwise("error"))
    return publish_table(spark, candidate_rows(hits, classified), table, root, "Candidates found per vacancy", CANDIDATE_COMMENTS)
