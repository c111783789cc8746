"""Finding credentials in texts, with built-in expressions only.

Fixed patterns find assignments of passwords and tokens, cloud access keys and long hexadecimal
strings. Character Markov models add what has no fixed form: one model of random strings,
learned from the values that the patterns found, and one of ordinary identifiers, learned from
the words of other texts. A long token is taken for a secret if the first model explains it
better by a margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.tables import new_run_folder, stage

# kind: (order among spans with the same start, pattern, group that holds the value, its least length)
PATTERNS = {
    "assign": (0, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (2, r"[0-9a-f]{24,}", 0, 24),
}
_TOKEN_RULE = ("random", 3, r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."


def row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pattern_spans(docs: DataFrame, kind: str, order: int, pattern: str, group: int, least: int) -> DataFrame:
    """Leftmost, non-overlapping matches: key, kind, order, start, end, value; short values are dropped.

    The text between the matches gives their positions, in characters from 0.
    """
    text = F.col("text")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    matched = docs.where(text.rlike(pattern)).withColumn("row", F.monotonically_increasing_id()).select("key", "row", F.posexplode(parts).alias("n", "part"))
    sizes = matched.select("key", "row", "n", "part.found", "part.value", F.length("part.between").alias("gap"), F.coalesce(F.length("part.found"), F.lit(0)).alias("size"))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("key", "row").orderBy("n"))
    return sizes.withColumn("end", end).where(F.length("value") >= least).select(
        "key", F.lit(kind).alias("kind"), F.lit(order).alias("order"), (F.col("end") - F.col("size")).alias("start"), "end", "value"
    ).distinct()


def known_spans(docs: DataFrame) -> DataFrame:
    """Matches of all fixed patterns in ``docs`` (key, text)."""
    spans = [pattern_spans(docs, kind, *rule) for kind, rule in PATTERNS.items()]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])


def _pair_counts(strings: DataFrame, name: str) -> DataFrame:
    pairs = strings.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
    return pairs.groupBy("pair").agg(F.count(F.lit(1)).alias(name))


def likelihood_ratios(random: DataFrame, ordinary: DataFrame) -> DataFrame:
    """Train both models; returns log ratio per character pair (pair, ratio), one row for each of the alphabet.

    Both inputs hold labelled samples as ``value``. What follows a rare character is estimated from
    how common the next one is overall; without samples a model is uniform.
    """
    size = len(_ALPHABET)
    letter = lambda at: F.substring(F.lit(_ALPHABET), (at + 1).cast("int"), F.lit(1))
    grid = random.sparkSession.range(size * size).select(letter(F.floor(F.col("id") / size)).alias("first"), letter(F.col("id") % size).alias("second"))
    counts = grid.withColumn("pair", F.concat("first", "second"))
    for strings, name in ((random, "random"), (ordinary, "ordinary")):
        long_enough = strings.where(F.length("value") > 1)
        counts = counts.join(F.broadcast(_pair_counts(long_enough, name).where(F.length("pair") == 2)), "pair", "left")
        counts = counts.withColumn(name, F.coalesce(name, F.lit(0)))
    after, before, everywhere = Window.partitionBy("first"), Window.partitionBy("second"), Window.partitionBy(F.lit(0))

    def share(name: str) -> Column:
        overall = (F.sum(name).over(before) + 0.5) / (F.sum(name).over(everywhere) + 0.5 * size)
        return (F.col(name) + 10 * overall) / (F.sum(name).over(after) + 10)

    return counts.select("pair", F.log(share("random") / share("ordinary")).alias("ratio"))


def ordinary_words(docs: DataFrame, sample_texts: int) -> DataFrame:
    """Words of the ``sample_texts`` different texts with the lowest hashes, without what the patterns find."""
    text_hash = F.xxhash64("text")
    lowest = docs.where("text is not null").select(text_hash.alias("h")).distinct().orderBy("h").limit(sample_texts).agg(F.max("h").alias("h")).first()["h"]
    chosen = docs.where(text_hash <= F.lit(lowest).cast("bigint"))
    for _, pattern, _, _ in PATTERNS.values():
        chosen = chosen.withColumn("text", F.regexp_replace("text", pattern, " "))
    return chosen.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{2,}"), F.lit(0))).alias("value"))


def covered_pieces(spans: DataFrame) -> DataFrame:
    """What the spans of each text cover, in order: key, pieces.

    A piece has the uncovered stretch before it (``start`` and ``gap``, its length), its own ``size`` and ``apart``,
    which is false if it only continues the piece before it.
    """
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("end").over(before), F.lit(0))
    rows = spans.select("key", "start", "end").distinct().select("key", "start", "end", done.alias("done")).where("end > done")
    piece = F.struct(
        F.col("done").alias("start"), F.greatest(F.col("start") - F.col("done"), F.lit(0)).alias("gap"),
        (F.col("end") - F.greatest("start", "done")).alias("size"), (F.col("start") >= F.col("done")).alias("apart"), "end",
    )
    return rows.groupBy("key").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))


def cover(text: Column, pieces: Column, fill) -> Column:
    """The text with ``fill(piece)`` in the place of every covered piece."""
    part = lambda start, size: F.substring(text, (start + 1).cast("int"), size.cast("int"))
    rest = part(F.element_at(pieces, -1)["end"], F.length(text))
    return F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(part(p["start"], p["gap"]), fill(p))), ""), rest)


def unusual_tokens(suspects: DataFrame, known: DataFrame, ratios: DataFrame, margin: float = 0.5) -> DataFrame:
    """Long tokens that look random, in what the known spans leave of each text.

    ``margin`` is the least mean log ratio per character pair.
    """
    blank = cover(F.col("text"), F.col("pieces"), lambda p: F.repeat(F.lit(" "), p["size"].cast("int")))
    left = suspects.join(covered_pieces(known), "key", "left").select("key", F.when(F.col("pieces").isNull(), F.col("text")).otherwise(blank).alias("text"))
    tokens = pattern_spans(left, *_TOKEN_RULE)
    pair = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    place = ["key", "kind", "order", "start", "end", "value"]
    scored = tokens.withColumn("pair", F.explode(pair)).join(F.broadcast(ratios), "pair").groupBy(*place).agg(F.avg("ratio").alias("score"))
    return scored.where(F.col("score") >= margin).select(*place)


def secret_spans(docs: DataFrame, sample_texts: int = 2_000, sample_values: int = 20_000) -> DataFrame:
    """All spans that hold a secret: key, kind, order, start, end (characters from 0, end exclusive), value.

    ``docs`` has doc_id and text. The models are trained on at most ``sample_values`` different
    values that the patterns found and on the words of ``sample_texts`` texts. Null and empty texts
    have no spans; repeated rows share theirs.
    """
    spark = docs.sparkSession
    any_rule = "|".join([r for _, r, _, _ in PATTERNS.values()] + [_TOKEN_RULE[2]])
    suspects = docs.where(F.col("text").rlike(any_rule)).select(row_key().alias("key"), "text")
    suspects = stage(suspects, new_run_folder(spark, "secret-suspects"))
    known = stage(known_spans(suspects), new_run_folder(spark, "secret-spans"))
    random = known.select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(sample_values)
    ratios = likelihood_ratios(random, ordinary_words(docs, sample_texts))
    return known.unionByName(unusual_tokens(suspects, known, ratios))


def spans_by_row(spans: DataFrame) -> DataFrame:
    """The spans of each text in order of start, then kind: key, spans."""
    return spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "order", "end", "kind"))).alias("spans"))


def scan(docs: DataFrame) -> DataFrame:
    """Every document row with its ``spans`` (start, order, end, kind); an empty list without secrets."""
    keyed = docs.select("doc_id", row_key().alias("key"))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    found = spans_by_row(secret_spans(docs))
    return keyed.join(found, "key", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with ``mask`` in place of every secret; all other text and columns stay.

    Repeated rows and rows with a null doc_id stay, and null texts stay null.
    """
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    masked = cover(F.col("row.text"), F.col("pieces"), lambda p: F.when(p["apart"], mask).otherwise(""))
    text = F.when(F.col("pieces").isNull(), F.col("row.text")).otherwise(masked)
    return rows.join(covered_pieces(secret_spans(docs)), "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
