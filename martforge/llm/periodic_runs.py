"""Stretches of words that repeat with a fixed period, and texts with the repetitions taken out.

Words that occur only once in a stretch can't take part in a repetition inside it, so they split it;
the parts are split again by the words that are then alone, until nothing changes. What is left is
compared with itself at every lag. A repetition at a lag holds a long row of equal words, so looking
at some places of each lag is enough to find all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 12
# Any run has this many words in a row that equal those one period later.
GRAM_WORDS = SHORTEST_RUN // 2
_GRAM_FACTORS = np.random.default_rng(11).integers(1, 2**63, GRAM_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Segments (start, end) in which every word occurs at least twice; ``ends`` closes each text."""
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    words, settled = np.int64(codes.max(initial=0) + 1), []
    while len(at):
        sizes = np.bincount(segment)
        long = sizes[segment] >= SHORTEST_RUN
        at, segment = at[long], segment[long]
        _, place, counts = np.unique(segment * words + codes[at], return_inverse=True, return_counts=True)
        alone = counts[place] == 1
        split = np.zeros(len(sizes), dtype=bool)
        split[segment[alone]] = True
        whole = ~split[segment]
        if whole.any():
            own, number = at[whole], segment[whole]
            first = np.flatnonzero(np.diff(number, prepend=-1))
            settled.append(np.stack([own[first], own[np.append(first[1:], len(own)) - 1] + 1], axis=1))
        left = ~whole & ~alone
        at, segment = at[left], segment[left]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
    return np.concatenate([np.empty((0, 2), dtype=np.int64), *settled])


def _equal_ahead(codes: np.ndarray, lag: int, at: int) -> int:
    """Where the row of words that equal those ``lag`` later, and holds ``at``, ends."""
    step = 64
    while at + lag < len(codes):
        later = codes[at + lag : at + lag + step]
        other = np.flatnonzero(codes[at : at + len(later)] != later)
        if len(other):
            return at + int(other[0])
        at, step = at + len(later), 2 * step
    return at


def scan_lags(codes: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of one segment; ``grams`` hashes the words from each place on.

    Periods are tried in ascending order. Equal words inside a known run are explained by it at every
    multiple of its period, so a run is reported once, with its smallest period.
    """
    n, backwards = len(codes), codes[::-1]
    found, known = [], None
    for lag in range(1, n // 2 + 1):
        needed = max(lag, SHORTEST_RUN - lag)
        step = needed - GRAM_WORDS + 1
        hits = np.flatnonzero(grams[: n - lag - GRAM_WORDS + 1 : step] == grams[lag : n - GRAM_WORDS + 1 : step])
        if not len(hits):
            continue
        hits = hits * step
        if found:
            if known is None or len(known) < len(found):
                known = np.array(sorted(found))
            own = known[(lag % known[:, 2] == 0) & (known[:, 1] - known[:, 0] > lag)]
            if len(own):
                before = np.searchsorted(own[:, 0], hits, side="right") - 1
                hits = hits[(before < 0) | (hits >= own[before, 1] - lag)]
        while len(hits):
            at = int(hits[0])
            end = _equal_ahead(codes, lag, at)
            start = n - lag - _equal_ahead(backwards, lag, n - lag - at)
            if end - start >= needed:
                found.append((start, end + lag, lag))
            hits = hits[hits > max(end, at)]
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each list of words, by start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], dtype=np.int64)
    ends = np.cumsum([len(words) for words in texts], dtype=np.int64)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(codes) < SHORTEST_RUN:
        return out
    grams = np.zeros(len(codes) - GRAM_WORDS + 1, dtype=np.uint64)
    for k, factor in enumerate(_GRAM_FACTORS):
        grams += (codes[k : k + len(grams)].astype(np.uint64) + np.uint64(1)) * factor
    for start, end in surviving_segments(codes, ends).tolist():
        own = grams[start : end - GRAM_WORDS + 1]
        if len(np.unique(own)) == len(own):
            continue
        text = int(np.searchsorted(ends, start, side="right"))
        base = start - (int(ends[text - 1]) if text else 0)
        out[text] += [(base + a, b - a, period) for a, b, period in scan_lags(codes[start:end], own)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run repeats after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, repeated in zip(words, np.cumsum(change).tolist()) if not repeated]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, texts_at_once: int = 1_000) -> DataFrame:
    """One row per document: doc_id, n_words, runs and collapsed.

    A run is a stretch of at least 12 words, and of at least two periods, in which every word equals the
    one a period later; its period is the smallest possible and no neighbouring word continues it.
    ``runs`` lists start (a word number from 0), length and period. ``collapsed`` has the words joined by
    single spaces, without those that a run repeats after its first period. Words are separated by ASCII
    white space. Null and empty texts have no words; repeated rows each get their result; other columns
    are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                own = batch.slice(at, texts_at_once)
                texts = [(t or b"").split() for t in own.column("text").to_pylist()]
                found = find_runs(texts)
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in each] for each in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id"),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array(runs, pa.list_(RUN)),
                        pa.array([collapse(words, each) for words, each in zip(texts, found)], pa.binary()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    )
    return scanned.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(scanned: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    longest = scanned.select("doc_id", "runs", "collapsed", F.array_max(ranked).alias("longest"))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        sha256(listed).alias("runs_sha256"),
        sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
