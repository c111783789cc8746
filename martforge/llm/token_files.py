"""Token ids of a corpus as compact binary shard files, in ascending document order.

Ids are packed by a word-aligned code: the top four bits of each 64-bit word select how many
ids it holds and how wide they are. Values too wide for a word's 60 data bits are escaped to a
list at the end of their block.

Layout of a shard (little-endian unless stated). Blocks follow each other, then a footer:

* block: ``TOKB``, number of documents, words and escapes (3 x uint32), document ids (int64),
  flags for null document ids (uint8), ids per document (uint32), words, escapes (uint64), newline
* footer: start of every block (uint64), number of blocks (uint32), ids in the shard
  (big-endian uint64), ``TOKF``, newline
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tokenizer import ID_BYTES, text_encoder

# Ids per word and bits per id, by selector. Selector 0 holds the place of one escaped value.
_COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SELECTOR_BIT = np.uint64(60)

_BLOCK, _FOOTER = b"TOKB", b"TOKF"
_TAIL = "<I8s4sc"


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], low).astype(np.int8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned integers as 64-bit words, each holding as many as fit; returns words and escapes."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    bits = _bit_lengths(values)
    chosen = np.full(n, 15, dtype=np.int8)
    chosen[bits > 60] = 0
    for selector in range(14, 0, -1):
        count, width = int(_COUNTS[selector]), _WIDTHS[selector]
        if count > n:
            break
        too_wide = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(bits > width, out=too_wide[1:])
        fits = too_wide[count:] == too_wide[:-count]
        if not fits.any():
            break
        chosen[: len(fits)][fits] = selector
    steps, starts, at = _COUNTS[chosen].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_BIT
    escapes = values[starts[selectors == 0]]
    for selector in np.unique(selectors):
        if selector == 0:
            continue
        own = np.flatnonzero(selectors == selector)
        for k in range(_COUNTS[selector]):
            words[own] |= values[starts[own] + k] << np.uint64(k * _WIDTHS[selector])
    return words, escapes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` coded."""
    selectors = (words >> _SELECTOR_BIT).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    starts = ends - _COUNTS[selectors]
    out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[starts[own]] = escapes
            continue
        mask = np.uint64((1 << int(_WIDTHS[selector])) - 1)
        for k in range(_COUNTS[selector]):
            out[starts[own] + k] = (words[own] >> np.uint64(k * _WIDTHS[selector])) & mask
    return out


def _block(doc_ids: list, ids: list[bytes]) -> bytes:
    words, escapes = pack(np.frombuffer(b"".join(ids), dtype="<u4"))
    missing = np.array([pd.isna(d) for d in doc_ids], dtype=np.uint8)
    known = np.array([0 if m else int(d) for d, m in zip(doc_ids, missing)], dtype="<i8")
    sizes = np.array([len(i) // ID_BYTES for i in ids], dtype="<u4")
    head = _BLOCK + struct.pack("<3I", len(ids), len(words), len(escapes))
    return b"".join([head, known.tobytes(), missing.tobytes(), sizes.tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])


def _read_block(content: bytes, at: int) -> tuple[list, np.ndarray, np.ndarray]:
    if content[at : at + 4] != _BLOCK:
        raise ValueError("not a token block")
    docs, words, escapes = struct.unpack_from("<3I", content, at + 4)
    at += 16
    doc_ids = np.frombuffer(content, "<i8", docs, at)
    missing = np.frombuffer(content, np.uint8, docs, at + 8 * docs)
    sizes = np.frombuffer(content, "<u4", docs, at + 9 * docs)
    at += 13 * docs
    ids = unpack(np.frombuffer(content, "<u8", words, at), np.frombuffer(content, "<u8", escapes, at + 8 * words))
    return [None if m else d for d, m in zip(doc_ids.tolist(), missing)], sizes, ids.astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, block_ids: int = 1 << 18, shard_blocks: int = 512) -> None:
    """Encode every whole text and write the ids to shards in a new folder, by ascending ``doc_id``.

    Each document ends with ``end_id``; a null or empty text has only that id. Rows that share a
    ``doc_id`` are all written, side by side, and null ids come first. Shards follow each other in
    the order of their names. A block holds whole documents and at least ``block_ids`` ids, the
    last one of a task excepted. A shard has at most ``shard_blocks`` blocks (about 300 MB), since it is
    read back whole.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        offsets, size, total = [], 0, 0
        doc_ids, ids, held = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal doc_ids, ids, held, size, total
            data = _block(doc_ids, ids)
            offsets.append(size)
            size, total = size + len(data) + 1, total + held
            doc_ids, ids, held = [], [], 0
            return pd.DataFrame({"data": [data]})

        def footer() -> pd.DataFrame:
            nonlocal offsets, size, total
            tail = np.array(offsets, dtype="<u8").tobytes() + struct.pack("<I", len(offsets)) + struct.pack(">Q", total) + _FOOTER
            offsets, size, total = [], 0, 0
            return pd.DataFrame({"data": [tail]})

        for batch in batches:
            for at in range(0, len(batch), 2_000):
                own = batch.iloc[at : at + 2_000]
                for doc_id, encoded in zip(own["doc_id"].astype(object), encoder.encode_all(own["text"].tolist(), end_id)):
                    doc_ids.append(doc_id)
                    ids.append(encoded)
                    held += len(encoded) // ID_BYTES
                    if held >= block_ids:
                        yield flush()
                        if len(offsets) == shard_blocks:
                            yield footer()
        if ids:
            yield flush()
        if offsets:
            yield footer()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a string's bytes down as they are and a newline after each row. It starts a new
    # file after the footer of a full shard.
    rows = ordered.mapInPandas(blocks, "data binary").select(F.col("data").cast("string"))
    rows.write.option("maxRecordsPerFile", shard_blocks + 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids (binary, four bytes per id).

    ``start`` is the number of ids of all documents before it in the whole corpus. The number of
    ids per shard comes from the footers; that table has one row per file, like Spark's own file
    listing, and is broadcast.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    in_shard = F.conv(F.hex(F.expr("substring(content, length(content) - 12, 8)")), 16, 10).cast("bigint")
    before = F.coalesce(F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("path", in_shard.alias("n")).select("path", before.alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = struct.calcsize(_TAIL)
        for batch in batches:
            for content, shard_start in zip(batch["content"], batch["shard_start"]):
                count, _, magic, _ = struct.unpack_from(_TAIL, content, len(content) - tail)
                if magic != _FOOTER:
                    raise ValueError("not a token file")
                at = int(shard_start)
                for offset in np.frombuffer(content, "<u8", count, len(content) - tail - 8 * count).tolist():
                    doc_ids, sizes, ids = _read_block(content, offset)
                    ends = np.cumsum(sizes, dtype=np.int64)
                    data, cuts = ids.tobytes(), (ends * ID_BYTES).tolist()
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids, dtype="Int64"),
                        "start": at + ends - sizes,
                        "n_tokens": sizes.astype(np.int64),
                        "ids": [data[a:b] for a, b in zip([0, *cuts], cuts)],
                    })
                    at += int(ends[-1])

    return files.join(F.broadcast(starts), "path").select("content", "shard_start").mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
