"""Groups of near-duplicate documents, by circulant MinHash and exact comparison.

A document is the set of its five-word shingles. Two permutations give the whole signature: the
first scatters the shingles over the range of 32-bit numbers, the second, shifted by one place
more for every coordinate, orders them, and the coordinate is the lowest one. Documents that
agree in a band of coordinates are candidates. First, every document is compared with the first and
the last one that it agrees with in each band, so most groups are found with few comparisons. Where
documents that agree in a band still lie in different groups, those that share one of their rarest
shingles, and can be similar enough by size and place of that shingle, are compared as well.
Comparisons use the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.sources.tables import new_run_folder, stage

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 50, 5
COUNT_SLOTS = 1 << 18

_random = np.random.default_rng(2024)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_PLACE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different shingles; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    space = np.concatenate([[True], _IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.array([], dtype=np.uint64)
    # The hash of a word is a difference of running sums, moved to the word's start.
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * _powers(_PLACE, len(data)))])
    words = _mix((sums[ends] - sums[starts]) * _powers(_PLACE_INVERSE, len(data))[starts])
    n = min(len(words), SHINGLE_WORDS)
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * _WORD_FACTORS[k]
    return np.unique(_mix(total))


def signature(hashes: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set."""
    places = _mix(hashes).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)
    out = np.empty(size, dtype=np.uint32)
    step = max(1, 65_536 // len(places))
    for at in range(0, size, step):
        x = places[None, :] - shifts[at : at + step, None]
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[at : at + step] = x.min(axis=1)
    return out


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash per band of coordinates."""
    rows = coordinates.reshape(-1, BAND_ROWS).astype(np.uint64)
    factors = np.resize(_WORD_FACTORS, BAND_ROWS)
    return _mix((_mix(rows + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, two hashes of the whole set and the hashes of its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                own = batch.iloc[at : at + 1_000]
                sets = [shingles(t) for t in own["text"]]
                yield pd.DataFrame({
                    "doc_id": own["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_sum": np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "set_mix": np.array([_mix(s ^ _PLACE).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "bands": [bands(signature(s)) if len(s) else np.array([], dtype=np.int64) for s in sets],
                })

    kept = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return kept.mapInPandas(sketch, "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, bands array<bigint>")


def shared_buckets(representatives: DataFrame, folder: str) -> DataFrame:
    """Every document with each band in which it agrees with others: doc_id, band, hash, first, last.

    Buckets with more than one document are stored below ``folder`` first: the join then reads both
    sides from exchanges of their own, so adaptive execution can split a bucket that holds a large
    share of all documents.
    """
    rows = representatives.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    buckets = rows.groupBy("band", "hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stage(rows.join(stage(buckets, f"{folder}/buckets"), ["band", "hash"]), f"{folder}/members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs a < b of documents that agree in a band, each with the first or last one of its bucket."""
    met = members.select("doc_id", F.explode(F.array("first", "last")).alias("other"))
    return met.where("doc_id <> other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def similarity(left: Column | str, right: Column | str) -> Column:
    """Column expression: sizes of the intersection and the union of two texts' shingle sets."""

    @F.pandas_udf("shared long, total long")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        out, last, own = [], None, None
        for x, y in zip(a, b):
            if x is not last:
                last, own = x, shingles(x)
            other = shingles(y)
            shared = len(np.intersect1d(own, other, assume_unique=True))
            out.append((shared, len(own) + len(other) - shared))
        return pd.DataFrame(out, columns=["shared", "total"])

    return compare(left, right)


def probable_rows(docs: DataFrame, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and a few others that share a bit with one.

    The wanted ids are marked in a bitmap of ``bits`` bits. That bounds what is broadcast (8 MB), and
    keeps most other texts out of the shuffle of the exact join that follows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    marks = wanted.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bitmap = marks.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marked"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("marked", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "bucket")
    return met.where(F.getbit(byte, bit % 8) == 1).select(*docs.columns)


def confirmed_links(pairs: DataFrame, docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` percent of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = stage(wanted, f"{folder}/wanted")
    texts = stage(probable_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), wanted).join(wanted, "doc_id"), f"{folder}/texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", similarity("text_a", "text_b"))
    return both.where(F.col("common.shared") * 100 >= F.col("common.total") * percent).select("a", "b")


def undecided_documents(members: DataFrame, components: DataFrame, folder: str) -> DataFrame:
    """Documents that agree in a band with one of another component: doc_id, component."""
    placed = members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "band", "hash", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("band", "hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = stage(mixed.select("band", "hash"), f"{folder}/mixed")
    return placed.join(mixed, ["band", "hash"]).select("doc_id", "component").distinct()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNT_SLOTS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often shingles occur in the texts, added up over those that share one of ``COUNT_SLOTS`` slots."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _slots(shingles(text)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    found = texts.select("text").mapInPandas(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _prefix(own: int, other: int, percent: int) -> int:
    """How many of its rarest shingles a set must show to meet every similar set of size ``other``."""
    return min(own, own - -(-percent * (own + other) // (100 + percent)) + 1)


def _size_class(size: int) -> tuple[int, int]:
    """Number of the class of similar sizes that ``size`` is in, and the first size of the next class."""
    shift = max(0, size.bit_length() - 4)
    return 8 * shift + (size >> shift), ((size >> shift) + 1) << shift


def meeting_keys(size: int, percent: int) -> list[tuple[bool, int, int]]:
    """Where a set meets similar ones: whether as the smaller one, size class of the smaller one, number of shingles.

    A set looks for larger ones in its own class, and for smaller ones in every class that can hold a similar one.
    """
    out = [(True, _size_class(size)[0], _prefix(size, size, percent))]
    other = max(1, -(-percent * size // 100))
    while other <= size:
        number, following = _size_class(other)
        out.append((False, number, _prefix(size, other, percent)))
        other = following
    return out


def rarest_shingles(texts: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The keys under which texts (doc_id, component, text) meet similar ones.

    One row per key: doc_id, component, key, smaller, size and rest, the number of shingles that are not rarer.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                keys, heads = [], []
                for doc_id, component, text in batch.iloc[at : at + 200][["doc_id", "component", "text"]].itertuples(index=False):
                    own = shingles(text)
                    own = own[np.argsort(counts[_slots(own)], kind="stable")]
                    for smaller, number, n in meeting_keys(len(own), percent) if len(own) else []:
                        keys.append(_mix(own[:n] + np.uint64(number) * _PLACE).view(np.int64))
                        heads.append((doc_id, component, smaller, len(own), n))
                if keys:
                    head = pd.DataFrame(heads, columns=["doc_id", "component", "smaller", "size", "n"])
                    rows = head.loc[head.index.repeat(head["n"])]
                    places = np.concatenate([np.arange(n) for n in head["n"]])
                    yield rows.drop(columns="n").assign(key=np.concatenate(keys), rest=rows["size"].to_numpy() - places)

    return texts.mapInPandas(place, "doc_id bigint, component bigint, key bigint, smaller boolean, size bigint, rest bigint")


def pairs_between_components(texts: DataFrame, folder: str, percent: int) -> DataFrame:
    """Pairs a < b of texts (doc_id, component, text) of different components, with all that are similar.

    Sets that share ``percent`` percent of their union share one of their rarest shingles, and no fewer
    than the needed number follow it in both. A component that holds most of the texts of a key
    isn't compared with itself.
    """
    rows = stage(rarest_shingles(texts, shingle_counts(texts), percent), f"{folder}/rarest")
    sizes = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.bool_or("smaller").alias("smaller"))
    mixed = sizes.groupBy("key").agg(F.max_by("component", "n").alias("home"), F.count(F.lit(1)).alias("n"), F.bool_or("smaller").alias("met"))
    mixed = stage(mixed.where("n > 1 and met").select("key", "home"), f"{folder}/keys")
    met = stage(rows.join(mixed, "key").withColumn("away", F.col("component") != F.col("home")).drop("home"), f"{folder}/met")
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "component", "size", "rest")]
    smaller = met.where("smaller").select("key", "away", *side("a"))
    partners = F.when(F.col("away"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    larger = met.where("not smaller").select("key", F.explode(partners).alias("away"), *side("b"))
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    both = smaller.join(larger, ["key", "away"]).where((F.col("component_a") != F.col("component_b")) & enough)
    return both.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).where("a < b").distinct()


def joined_components(members: DataFrame, components: DataFrame, docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """Components (id) that links between documents of a common bucket join to lower ones (component)."""
    undecided = stage(undecided_documents(members, components, folder), f"{folder}/undecided")
    texts = probable_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), undecided).join(undecided, "doc_id")
    texts = stage(texts, f"{folder}/undecided-texts")
    pairs = stage(pairs_between_components(texts, folder, percent), f"{folder}/pairs")
    links = confirmed_links(pairs, texts, folder, percent)
    side = lambda name: undecided.select(F.col("doc_id").alias(name), F.col("component").alias(f"component_{name}"))
    links = links.join(side("a"), "a").join(side("b"), "b")
    return connected_components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets share at least ``percent`` percent of their union, and
    ``component_id`` is the smallest doc_id that links lead to; that document is kept. Documents
    with equal sets are taken together before any comparison. Texts without words have no shingles
    and are linked with nothing. Rows with a null doc_id are left out; rows that share a doc_id each
    get a result. At 75 percent a pair agrees in none of the bands with a chance of one in a million;
    all linked documents that agree in one get the same component.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    sketched = stage(sketches(docs), f"{folder}/sketches")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    filled = sketched.where("n_shingles > 0")
    classes = stage(filled.groupBy(*same_set).agg(F.min("doc_id").alias("representative")), f"{folder}/classes")
    representatives = sketched.join(classes.withColumnRenamed("representative", "doc_id"), ["doc_id", *same_set], "left_semi")
    members = shared_buckets(representatives, folder)
    pairs = stage(candidate_pairs(members), f"{folder}/pairs")
    components = connected_components(confirmed_links(pairs, docs, folder, percent))
    joined = joined_components(members, components, docs, f"{folder}/between", percent)
    found = classes.join(components.withColumnRenamed("id", "representative"), "representative", "left")
    found = found.select(*same_set, F.coalesce("component", "representative").alias("id"))
    lowest = found.join(joined, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.drop("bands").join(stage(lowest, f"{folder}/lowest"), same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns unchanged.

    Of rows that share the kept doc_id all stay, and so do rows with a null doc_id.
    """
    dropped = near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
