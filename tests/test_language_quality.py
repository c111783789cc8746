"""Accuracy checks of the trigram language classifier, and the alphabet rules on designed texts."""

from pyspark.sql import functions as F

from martforge.operators.language import majority_label, predict_ngram, script_counts, threshold_label, train_ngram_model
from martforge.plans import resumes


def test_ngram_agrees_with_labels_and_confident_rule(spark, sf001):
    pred = resumes.resume_lang_ngram(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/resume_labels.parquet")
    labeled = pred.join(labels, "resume_id").agg(F.avg((F.col("predicted_lang") == F.col("lang")).cast("double"))).first()[0]
    assert labeled >= 0.90
    rule = resumes.resume_lang_threshold(spark, sf001)
    confident = (
        rule.join(labels, "resume_id", "left_anti")
        .where((F.col("latin") + F.col("cyrillic") >= 20)
               & ((F.col("latin") * 20 >= (F.col("latin") + F.col("cyrillic")) * 19)
                  | (F.col("cyrillic") * 20 >= (F.col("latin") + F.col("cyrillic")) * 19)))
        .join(pred, "resume_id")
        .agg(F.avg((F.when(F.col("lang") == "eng", "en").otherwise("ru") == F.col("predicted_lang")).cast("double")))
        .first()[0]
    )
    assert confident >= 0.97


def test_ngram_single_russian_word_and_equal_texts(spark, sf001):
    docs = resumes.resume_documents(spark, sf001).where("well_formed").select("resume_id", "text")
    labels = spark.read.parquet(f"{sf001}/resume_labels.parquet").select("resume_id", F.col("lang").alias("label"))
    model = train_ngram_model(docs.join(labels, "resume_id"), resumes.LABELS)
    probe = spark.createDataFrame(
        [("a", "Бухгалтер"), ("b", "менеджер"), ("c", "Python developer"), ("d", "Python developer"), ("e", "12345")],
        "resume_id string, text string",
    )
    got = {r["resume_id"]: r["predicted_lang"] for r in predict_ngram(model, probe, resumes.LABELS, "resume_id").collect()}
    assert got["a"] == "ru" and got["b"] == "ru"
    assert got["c"] == got["d"] == "en"
    assert "e" not in got


def test_alphabet_rules_on_designed_counts(spark):
    # Made-up texts with chosen letter counts: 80/20 is English, 79/21 and 75% are not, a tie is unknown by majority.
    rows = [
        ("exact80", "a" * 80 + "я" * 20, "eng", "eng"),
        ("latin79", "b" * 79 + "ж" * 21, "eng", "rus"),
        ("latin75", "c" * 75 + "ё" * 25, "eng", "rus"),
        ("tie", "d" * 5 + "Ё" * 5, "unknown", "rus"),
        ("digits", "12345 67", "unknown", "unknown"),
        ("upper", "ЁЛКА", "rus", "rus"),
        ("accented", "café naïve", "eng", "eng"),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "id string, text string")
    out = script_counts(df, "text").select("id", majority_label().alias("m"), threshold_label().alias("t"))
    got = {r["id"]: (r["m"], r["t"]) for r in out.collect()}
    assert got == {r[0]: (r[2], r[3]) for r in rows}


def test_ngram_held_out_accuracy(spark, sf001):
    """Train on four fifths of the labeled resumes and score the fifth it never saw."""
    docs = resumes.resume_documents(spark, sf001).where("well_formed").select("resume_id", "text")
    labels = spark.read.parquet(f"{sf001}/resume_labels.parquet").select("resume_id", F.col("lang").alias("label"))
    fold = F.pmod(F.xxhash64("resume_id"), F.lit(5))
    labeled = docs.join(labels, "resume_id").withColumn("_fold", fold)
    model = train_ngram_model(labeled.where("_fold <> 0"), resumes.LABELS)
    held_out = labeled.where("_fold = 0")
    pred = predict_ngram(model, held_out.select("resume_id", "text"), resumes.LABELS, "resume_id")
    scored = pred.join(held_out, "resume_id")
    total = scored.count()
    accuracy = scored.where(F.col("predicted_lang") == F.col("label")).count() / total
    assert total >= 5 and accuracy >= 0.85
