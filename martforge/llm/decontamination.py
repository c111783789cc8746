"""Finding test-set passages in training documents, with built-in expressions only.

A passage counts as found where a window of 13 consecutive words of a test item occurs (all its
words, if the item is shorter). Documents are cut into blocks of 7 words: any 13-word window
holds at least one whole block, so looking up the blocks in the set of the items' 7-word runs
finds every place where a window can occur, with one row per 7 words instead of one per word.
Only there are the full windows built and compared. Shorter windows use blocks of half their
length in the same way.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 13

# Everything in ASCII but digits and lower-case letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column | str) -> Column:
    """The words of a text, A-Z in lower case, each followed by one space."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.ltrim(F.regexp_replace(F.concat(lowered, F.lit(" ")), _SEPARATORS, " "))


def _word_list(words: Column) -> Column:
    return F.split(F.rtrim(words), " ")


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Windows of the test items: item_id, window (text), size (its words), words (of the whole item)."""
    words = items.select("item_id", normal_words("text").alias("joined")).where("joined <> ''").select("item_id", _word_list(F.col("joined")).alias("words"))
    size = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    return words.withColumn("size", size).withColumn("start", F.explode(starts)).select(
        "item_id", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("window")
    )


def _broadcast_if_small(texts: DataFrame, most_bytes: int) -> DataFrame:
    """Mark a table of one text column for broadcasting if its rows take at most ``most_bytes`` in a hash table."""
    size = F.octet_length(texts.columns[0]).cast("bigint") + 64
    return F.broadcast(texts) if (texts.agg(F.sum(size)).first()[0] or 0) <= most_bytes else texts


def window_hits(docs: DataFrame, windows: DataFrame, broadcast_bytes: int = 128 << 20) -> DataFrame:
    """Where windows occur in documents: key, start (word position from 0), size, window.

    ``docs`` has a ``key`` and a ``text``. The windows and their blocks are broadcast if they take
    at most ``broadcast_bytes``; larger test sets are joined by shuffling, with the same result.
    """
    blocks_of = F.floor((F.col("size") + 1) / 2).cast("int")
    distinct = windows.select("window", "size", blocks_of.alias("block_words")).distinct()
    sizes = [r["block_words"] for r in distinct.select("block_words").distinct().collect()]
    lookup = _broadcast_if_small(distinct.select("window"), broadcast_bytes)
    words = docs.select("key", normal_words("text").alias("words"))
    found = None
    for n in sorted(sizes):
        own = distinct.where(F.col("block_words") == n)
        list_of = _word_list(F.col("window"))
        runs = own.select(F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(list_of, i, n), " "))).alias("run"))
        runs = runs.select(F.concat("run", F.lit(" ")).alias("block")).distinct()
        blocks = words.select("key", F.regexp_extract_all("words", F.lit(f"(?:[^ ]++ ){{1,{n}}}"), F.lit(0)).alias("blocks"))
        around = F.transform("blocks", lambda b, i: F.struct(i.alias("at"), b.alias("block"), F.get("blocks", i - 1).alias("before"), F.get("blocks", i + 1).alias("after")))
        near = blocks.select("key", F.inline(around)).join(_broadcast_if_small(runs, broadcast_bytes), "block", "left_semi")
        context = near.select(
            "key",
            (F.col("at") * n).alias("block_start"),
            F.when(F.col("before").isNull(), 0).otherwise(n).alias("lead"),
            _word_list(F.concat(F.coalesce("before", F.lit("")), "block", F.coalesce("after", F.lit("")))).alias("around"),
        )
        for size in {min(2 * n - 1, WINDOW_WORDS), min(2 * n, WINDOW_WORDS)} if 2 * n - 1 < WINDOW_WORDS else {2 * n - 1}:
            first = F.greatest(F.lit(1), F.col("lead") + n - size + 1)
            last = F.least(F.col("lead") + 1, F.size("around") - size + 1)
            places = context.where(last >= first).withColumn("i", F.explode(F.sequence(first, last)))
            hits = places.select(
                "key",
                (F.col("block_start") - F.col("lead") + F.col("i") - 1).alias("start"),
                F.lit(size).alias("size"),
                F.array_join(F.slice("around", F.col("i"), size), " ").alias("window"),
            )
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("key", F.lit(0).alias("start"), F.lit(0).alias("size"), F.lit("").alias("window")).where(F.lit(False))
    return found.join(lookup, "window", "left_semi").select("key", "start", "size", "window").distinct()


def contamination(docs: DataFrame, items: DataFrame, hit_share: float = 0.05) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit, item_ids (as sorted strings) and contaminated.

    ``n_hit`` counts the words inside any occurrence of a test item's window; a document is
    contaminated if they make up at least ``hit_share`` of its words. Null and empty texts have
    no words. Rows are told apart by id and text, so repeated rows all get their result, also
    with null ids. Items with a null id count as hits but are not listed. Other columns of
    either table are ignored.
    """
    keyed = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    windows = item_windows(items)
    hits = window_hits(keyed.select("key", "text"), windows)
    end = F.col("start") + F.col("size")
    earlier = Window.partitionBy("key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = hits.select("key", "window", F.greatest(F.lit(0), end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0)))).alias("fresh"))
    per_window = covered.groupBy("key", "window").agg(F.sum("fresh").alias("fresh"))
    words_hit = per_window.groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    listed = per_window.join(windows.where("item_id is not null").select("item_id", "window").distinct(), "window")
    items_hit = listed.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    words = F.col("words")
    counted = keyed.select("doc_id", "key", normal_words("text").alias("words")).select(
        "doc_id", "key", (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))).cast("bigint").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counted.join(words_hit, "key", "left").join(items_hit, "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(hit_share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
        "key",
    )


def without_contaminated(docs: DataFrame, items: DataFrame, hit_share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    bad = contamination(docs, items, hit_share).where("contaminated").select("key").distinct()
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.join(bad, key == bad["key"], "left_anti")
