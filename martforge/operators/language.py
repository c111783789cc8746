"""Language of resume texts: alphabet letter counts, the two alphabet rules, and a trigram classifier.

The rules count letters after Unicode lower-casing: Latin a-z and Cyrillic а-я plus ё. Other
characters (digits, accented Latin, punctuation, emoji) are ignored, so French or German
text counts as Latin.

The classifier is a multinomial naive Bayes model over character trigrams of the letters
(every other character becomes a space). Training and scoring are plain aggregations and one
join; with 60 symbols there are at most 60^3 trigrams per label, so the model has a proven
size bound and is broadcast. Weights are integer-scaled logarithms, so scores are exact sums
and equal texts always get the same label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.text import count_cyrillic, count_latin, safe_ratio

# Letters the classifier sees after lower-casing; everything else is a word boundary.
NGRAM_LETTERS = "a-zа-яё"
NGRAM_SIZE = 3
WEIGHT_SCALE = 1_000_000
# Upper bound of model rows per label: (letters + boundary) ** NGRAM_SIZE.
MAX_NGRAMS = (26 + 33 + 1) ** NGRAM_SIZE


def script_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add Latin, Cyrillic and total letter counts of ``text``."""
    return df.withColumn("latin", count_latin(text)).withColumn("cyrillic", count_cyrillic(text)).withColumn(
        "letters", F.col("latin") + F.col("cyrillic")
    )


def script_shares(df: DataFrame) -> DataFrame:
    """Add the Latin and Cyrillic shares of the letters (NULL without letters)."""
    return df.withColumn("latin_share", safe_ratio("latin", "letters")).withColumn(
        "cyrillic_share", safe_ratio("cyrillic", "letters")
    )


def majority_label(latin: str = "latin", cyrillic: str = "cyrillic") -> Column:
    """'eng' when Latin letters outnumber Cyrillic, 'rus' for the reverse, 'unknown' on a tie."""
    lat, cyr = F.col(latin), F.col(cyrillic)
    return F.when(lat > cyr, "eng").when(cyr > lat, "rus").otherwise("unknown")


def threshold_label(latin: str = "latin", cyrillic: str = "cyrillic", share: tuple[int, int] = (4, 5)) -> Column:
    """'eng' when at least share (4/5 = 80%) of the letters are Latin, else 'rus'; 'unknown' without letters.

    Compared in integers (5 * latin >= 4 * letters), so exactly 80% is English.
    """
    num, den = share
    lat, cyr = F.col(latin), F.col(cyrillic)
    letters = lat + cyr
    return F.when(letters == 0, "unknown").when(lat * den >= letters * num, "eng").otherwise("rus")


def letter_ngrams(text: Column, n: int = NGRAM_SIZE) -> Column:
    """Array of character n-grams of the lower-cased letters, words padded by single spaces.

    A zero-width lookahead captures the n characters starting at every position, so all
    overlapping n-grams come from one linear regular-expression pass.
    """
    letters_only = F.regexp_replace(F.lower(text), f"[^{NGRAM_LETTERS}]+", " ")
    padded = F.concat(F.lit(" "), F.trim(letters_only), F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), 1)


def _grams(df: DataFrame, key: str, text: str) -> DataFrame:
    grams = df.select(key, F.explode(letter_ngrams(F.col(text))).alias("gram"))
    return grams.where((F.length("gram") == NGRAM_SIZE) & (F.trim("gram") != ""))


PRIOR = ""  # pseudo-trigram carrying the label priors; every scored document holds it once


def train_ngram_model(train: DataFrame, labels: Sequence[str], text: str = "text", label: str = "label") -> DataFrame:
    """Per trigram seen in training, one integer log-weight column per label (add-one smoothing).

    The label priors travel as the pseudo-trigram PRIOR. The model holds at most MAX_NGRAMS + 1
    rows whatever the training volume, so its totals are taken over one window partition.
    """
    labels = sorted(labels)
    docs = train.where(F.col(label).isin(*labels)).select(text, label)
    counts = _grams(docs, label, text).groupBy("gram").pivot(label, labels).agg(F.count(F.lit(1)))
    doc_counts = docs.groupBy().pivot(label, labels).agg(F.count(F.lit(1))).withColumn("gram", F.lit(PRIOR))
    both = counts.unionByName(doc_counts).na.fill(0, subset=labels)
    everything = Window.partitionBy()
    is_prior = F.col("gram") == PRIOR
    vocab = F.count(F.when(~is_prior, F.lit(1))).over(everything)
    all_docs = sum((F.col(l) for l in labels), F.lit(0))
    weights = []
    for l in labels:
        label_total = F.sum(F.when(~is_prior, F.col(l))).over(everything)
        ratio = F.when(is_prior, (F.col(l) + 1) / (all_docs + len(labels))).otherwise((F.col(l) + 1) / (label_total + vocab))
        weights.append(F.round(F.log(ratio) * WEIGHT_SCALE).cast("bigint").alias(l))
    return both.select("gram", *weights)


def predict_ngram(model: DataFrame, docs: DataFrame, labels: Sequence[str], key: str, text: str = "text") -> DataFrame:
    """Most likely label per document with at least one letter (ties go to the first label in order).

    The model is broadcast: its size is bounded by MAX_NGRAMS + 1 rows whatever the data volume.
    Trigrams never seen in training weigh 0 for every label.
    """
    labels = sorted(labels)
    has_letter = F.lower(F.col(text)).rlike(f"[{NGRAM_LETTERS}]")
    priors = docs.where(has_letter).select(key, F.lit(PRIOR).alias("gram"))
    scored = _grams(docs, key, text).unionByName(priors).join(F.broadcast(model), "gram", "left").groupBy(key).agg(
        *[F.sum(F.coalesce(F.col(l), F.lit(0))).alias(l) for l in labels]
    )
    best = F.greatest(*[F.col(l) for l in labels])
    choice = None
    for l in reversed(labels):
        choice = F.when(F.col(l) == best, F.lit(l)).otherwise(choice if choice is not None else F.lit(None))
    return scored.select(key, choice.alias("predicted_lang"))
