"""Packing documents into as few training sequences of a fixed length as possible.

Lengths are whole numbers up to the sequence length, so the plan needs only the count of
pieces of each length, a table whose size does not depend on the corpus. In the plan, pieces
above a third of a sequence are matched first: at most two of them share a sequence, each with
the longest partner that fits. Shorter ones then go, longest first, to the tightest gap left.
Pieces take their places in the plan by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.tokenizer import ID_BYTES, token_ids
from martforge.sources.tables import new_run_folder, stage


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of ranks.

    The pieces of ``length`` with ranks from ``first_rank`` on fill sequences from
    ``first_sequence`` on, ``per_sequence`` in each, the first of them at ``offset``.
    """
    left = {size: n for size, n in counts.items() if n}
    if any(not 0 < size <= capacity for size in left):
        raise ValueError("a piece is empty or longer than a sequence")
    taken: dict[int, int] = defaultdict(int)
    runs, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)

    def put(size: int, first: int, how_many: int, each: int, room: int) -> None:
        runs.append((size, taken[size], first, each, capacity - room))
        taken[size] += how_many * each
        left[size] -= how_many * each

    def leave(room: int, first: int, how_many: int) -> None:
        if room and how_many:
            gaps[room].append((first, how_many))

    large = sorted(size for size in left if 3 * size > capacity)
    for size in reversed(large):
        while left[size]:
            partner = next((p for p in reversed(large) if p <= min(size, capacity - size) and left[p] > (p == size)), None)
            if partner is None:
                how_many = left[size]
                put(size, sequences, how_many, 1, capacity)
                leave(capacity - size, sequences, how_many)
            elif partner == size:
                how_many = left[size] // 2
                put(size, sequences, how_many, 2, capacity)
                leave(capacity - 2 * size, sequences, how_many)
            else:
                how_many = min(left[size], left[partner])
                put(size, sequences, how_many, 1, capacity)
                put(partner, sequences, how_many, 1, capacity - size)
                leave(capacity - size - partner, sequences, how_many)
            sequences += how_many

    rooms = [room for room in gaps]
    heapq.heapify(rooms)
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        passed = []
        while left[size]:
            while rooms and (rooms[0] < size or not gaps[rooms[0]]):
                room = heapq.heappop(rooms)
                if gaps[room]:
                    passed.append(room)
            if rooms:
                room = rooms[0]
                first, how_many = gaps[room].pop()
            else:
                room, first = capacity, sequences
                how_many = -(-left[size] // (capacity // size))
                sequences += how_many
            each = room // size
            full = min(how_many, left[size] // each)
            rest = left[size] - full * each if full < how_many else 0
            if full:
                put(size, first, full, each, room)
            if rest:
                put(size, first + full, 1, rest, room)
            used = full + bool(rest)
            for width, start, n in ((room - each * size, first, full), (room - rest * size, first + full, bool(rest)), (room, first + used, how_many - used)):
                if width and n:
                    leave(width, start, n)
                    heapq.heappush(rooms, width)
        for room in passed:
            heapq.heappush(rooms, room)
    return pd.DataFrame(runs, columns=["length", "first_rank", "first_sequence", "per_sequence", "offset"], dtype="int64")


def ranked_by_length(pieces: DataFrame, order: list[str]) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0, and count them.

    Any share of the pieces may have the same length, so they are numbered within chunks and
    shifted by the counts of the chunks before. The number of chunks grows with the square root
    of the number of pieces, which keeps both the chunks and their list small.
    """
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    chunks = max(1, int(sum(by_length.values()) ** 0.5))
    dealt = pieces.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = dealt.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")).select("length", "chunk", before.alias("shift"))
    place = F.row_number().over(Window.partitionBy("length", "chunk").orderBy(*order)) - 1
    return dealt.withColumn("place", place).join(shifts, ["length", "chunk"]).withColumn("rank", F.col("place") + F.col("shift")).drop("chunk", "place", "shift"), by_length


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``; other columns stay.

    ``pieces`` is read more than once and must be stored, not computed. ``order`` names columns
    that identify a piece; which of the pieces of equal length takes which place depends on them.
    No pieces give no rows.
    """
    ranked, by_length = ranked_by_length(pieces, order)
    plan = plan_sequences(by_length, capacity).sort_values(["length", "first_rank"], ignore_index=True)
    columns = {c: plan[c].to_numpy() for c in plan}
    width = max(by_length.values(), default=0) + 1
    keys = columns["length"] * width + columns["first_rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(dtype=np.int64), ranks.to_numpy(dtype=np.int64)
        run = np.searchsorted(keys, length * width + rank, side="right") - 1
        within, each = rank - columns["first_rank"][run], columns["per_sequence"][run]
        return pd.DataFrame({"sequence_id": columns["first_sequence"][run] + within // each, "offset": columns["offset"][run] + within % each * length})

    return ranked.withColumn("at", place("length", "rank")).select(*pieces.columns, "at.sequence_id", "at.offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of at most ``capacity``.

    Columns: doc_id, piece, start (ids of the document before the piece), length, ids (binary).
    Only documents longer than ``capacity`` are cut; their first piece takes what is left over,
    so all others are full. A null or empty text is a piece with only the end id.
    """
    ids = docs.select(F.col("doc_id"), token_ids("text", tokenizer_path, end_id).alias("all_ids"))
    total = (F.length("all_ids") / ID_BYTES).cast("int")
    first = (total - 1) % capacity + 1
    cut = ids.withColumn("total", total).withColumn("first", first).select(
        "doc_id", "all_ids", "first", F.posexplode(F.sequence(F.lit(0), ((F.col("total") - F.col("first")) / capacity).cast("int"))).alias("piece", "k")
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity)
    return cut.select(
        "doc_id",
        "piece",
        start.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
        F.substring("all_ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def assemble(packed: DataFrame) -> DataFrame:
    """One row per sequence: its documents, where each begins, and all ids in order.

    Takes the result of ``pack`` with ``ids`` still in it. A sequence has a bounded length, so
    its pieces fit one row.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    # Strings are joined byte by byte, whatever they hold.
    ids = F.array_join(F.transform("parts.ids", lambda x: x.cast("string")), "").cast("binary")
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.piece").alias("pieces"),
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Where every piece of every document goes: the columns of ``token_pieces`` with a checksum
    (ids_crc32) in place of the ids, then sequence_id and offset.

    Texts are encoded once; the small table of pieces is stored before it is packed.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    stored = stage(pieces, new_run_folder(docs.sparkSession, "token-pieces"))
    return pack(stored, capacity, ["doc_id", "piece"])
