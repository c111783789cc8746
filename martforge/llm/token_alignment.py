"""Tokens of two vocabularies matched by the bytes they cover.

Every text is encoded by a byte-level vocabulary (A) and a piece vocabulary (B). Where tokens of both end
at the same byte, the text is cut into groups, and the two tokens that end there are linked. How often
two ids are linked in the whole corpus tells which id of one vocabulary stands for which of the other.

Inside a task all work is done on Arrow arrays and tables, for chunks of texts of bounded size. Both
vocabularies begin a token at every single space between words, so each different word of a chunk is encoded
and matched once. The links of a chunk are counted there, Spark adds up the counts of all chunks, and each
chunk gets back those of its own pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tokenizer import ByteLevelEncoder, byte_ranks
from martforge.sources.tables import new_run_folder, stage

CHUNK_BYTES = 4 << 20
WORDS_AT_ONCE = 200
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
# Texts whose words can't be taken one by one: white space at an end or next to a space, or the mark for spaces.
_WHOLE = f"^{_SPACE}| {_SPACE}|{_SPACE} |{_SPACE}$|▁"


class Vocabulary:
    """The bytes of every id, and the ids of a text with a space before it."""

    def __init__(self, spellings: list[bytes], encode):
        self.spellings = pa.array(spellings, pa.large_binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self.encode = encode

    def lists(self, words: list[str], word_ends: np.ndarray, texts: list[str]) -> pa.LargeListArray:
        """Ids of words without white space at their ends, encoded together, and then of whole texts.

        ``word_ends`` says at which byte each word ends, if all follow each other after a space. A text has
        no ids if they don't spell it as it is.
        """
        parts = [" ".join(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        ids = [np.concatenate([np.empty(0, np.int64), *map(self.encode, parts)])]
        token_ends = np.cumsum(self.sizes[ids[0]])
        if words and token_ends[-1] != word_ends[-1]:
            raise ValueError("the vocabulary doesn't spell texts as they are")
        for text in texts:
            own = self.encode(text) if text else np.empty(0, np.int64)
            spelled = b"".join(self.spellings.take(pa.array(own)).to_pylist()) == f" {text}".encode()
            ids.append(own if spelled else own[:0])
        ends = np.searchsorted(token_ends, word_ends) + 1
        offsets = np.concatenate([[0], ends, len(ids[0]) + np.cumsum([len(i) for i in ids[1:]], dtype=np.int64)])
        return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary (.json); strings of special tokens are plain text."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    ranks = byte_ranks(model)
    if ranks is None:
        raise ValueError(f"{path} is no byte-level vocabulary")
    spellings = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        spellings[number] = token
    encoder = ByteLevelEncoder(path, ranks, {})
    return Vocabulary(spellings, lambda text: np.frombuffer(encoder.encode_all([f" {text}"])[0], "<u4").astype(np.int64))


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A piece vocabulary (.model), which puts a space before the text itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in n.lstrip("▁") for n in names):
        raise ValueError(f"{path} has pieces of more than one word")
    spellings = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(spellings, lambda text: np.array(pieces.encode(text), dtype=np.int64))


class Chunk:
    """Texts as lists of units: their words, or the whole text where words can't be taken one by one.

    ``units`` lists the numbers of each text's units; ``a`` and ``b`` have the ids of each different unit.
    """

    def __init__(self, texts: pa.Array, a: Vocabulary, b: Vocabulary):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.or_(pc.match_substring_regex(texts, _WHOLE), pc.equal(texts, ""))
        words = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        coded = words.flatten().dictionary_encode()
        sizes = np.ones(len(texts), dtype=np.int64)
        by_words = ~whole.to_numpy(zero_copy_only=False)
        sizes[by_words] = pc.list_value_length(words).to_numpy()
        numbers = np.empty(sizes.sum(), dtype=np.int64)
        is_word = np.repeat(by_words, sizes)
        numbers[is_word] = coded.indices.to_numpy()
        numbers[~is_word] = len(coded.dictionary) + np.arange(len(texts) - by_words.sum())
        self.units = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pa.array(numbers))
        word_ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy() + 1)
        distinct = coded.dictionary.to_pylist(), word_ends, texts.filter(whole).to_pylist()
        self.a, self.b = a.lists(*distinct), b.lists(*distinct)
        self._drop_unspelled()
        ends = [self._token_ends(ids, v.sizes, name) for ids, v, name in ((self.a, a, "a"), (self.b, b, "b"))]
        #: Tokens that end at the same byte of the same unit: unit, end, a, b, place_a and place_b.
        self.links = ends[0].join(ends[1], ["unit", "end"], join_type="inner", use_threads=False)

    def _drop_unspelled(self) -> None:
        """A unit that only one of the vocabularies spells has no ids in either."""
        length = lambda ids: pc.list_value_length(ids).to_numpy()
        usable = (length(self.a) > 0) & (length(self.b) > 0)
        if not usable.all():
            empty = pa.scalar([], self.a.type)
            self.a, self.b = (pc.if_else(pa.array(usable), ids, empty) for ids in (self.a, self.b))

    @staticmethod
    def _token_ends(ids: pa.LargeListArray, sizes: np.ndarray, name: str) -> pa.Table:
        """Every token with its unit, the byte at which it ends there, its id and its place among all tokens."""
        unit, flat = pc.list_parent_indices(ids), ids.flatten()
        total = pc.cumulative_sum(pa.array(sizes).take(flat))
        before = np.concatenate([[0], total.to_numpy()])[np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())[:-1]])] if len(ids) else []
        end = pc.subtract(total, pa.array(before, pa.int64()).take(unit))
        return pa.table({"unit": unit, "end": end, name: flat, f"place_{name}": pa.array(np.arange(len(flat)))})

    def per_text(self, values: np.ndarray) -> pa.Array:
        """Sums of the values of each text's units."""
        total = np.concatenate([[0], np.cumsum(values[self.units.values.to_numpy()])])[self.units.offsets.to_numpy()]
        return pa.array(np.diff(total).astype(np.int64))

    def per_unit(self, unit: pa.ChunkedArray, values: pa.ChunkedArray | None = None) -> np.ndarray:
        """Sums of the values, or the number, of each unit's links."""
        out = np.zeros(len(self.a), dtype=np.int64)
        np.add.at(out, unit.to_numpy(), 1 if values is None else values.to_numpy())
        return out

    def pair_counts(self) -> pa.Table:
        """How often two ids are linked: a, b and n."""
        times = np.bincount(self.units.values.to_numpy(), minlength=len(self.a))
        counted = self.links.select(["a", "b"]).append_column("n", pa.array(times[self.links["unit"].to_numpy()]))
        return counted.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])

    def groups(self) -> pa.Array:
        """Each text's groups in order, as ``a1,a2|b1;a3|b2,b3``: ids of both vocabularies in decimal digits."""
        joined = lambda offsets, words, mark: pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), mark)
        own = self.links.sort_by([("unit", "ascending"), ("end", "ascending")])
        sides = [
            joined(np.concatenate([[0], own[place].to_numpy() + 1]), ids.flatten().cast(pa.string()), ",")
            for ids, place in ((self.a, "place_a"), (self.b, "place_b"))
        ]
        in_unit = np.concatenate([[0], np.cumsum(self.per_unit(own["unit"]))])
        of_unit = joined(in_unit, pc.binary_join_element_wise(*sides, "|"), ";")
        return joined(self.units.offsets.to_numpy(), of_unit.take(self.units.values), ";")


def in_chunks(docs: DataFrame) -> DataFrame:
    """The doc_id and text of all rows, with the number of a ``chunk`` of about ``CHUNK_BYTES`` of text, or one text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            numbers = []
            for size in pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist():
                if held and held + size > CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
                numbers.append(chunk)
                held += size
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *batch.columns], names=["chunk", "doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(number, f"chunk bigint, doc_id {kind}, text string")


def align_vocabularies(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_links, n_best, count_sum and groups.

    ``path_a`` is a byte-level vocabulary (.json), ``path_b`` a piece vocabulary (.model). ``groups`` lists the
    ids of both between common ends, as ``a1,a2|b1;a3|b2,b3``. A pair of ids counts as often as it is linked
    in all documents; ``count_sum`` adds that up over the document's links, and ``n_best`` counts the links for
    which no other partner of the B id has a higher count. Null and empty texts, and those that one
    vocabulary doesn't spell byte by byte, have no tokens: zeros and ''. Repeated rows each get a result
    and count each time; other columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "token-alignment")
    # The numbers of chunks depend on how rows are dealt to tasks, so they are stored.
    chunks = stage(in_chunks(docs), f"{folder}/chunks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pc.unique(batch.column("chunk")).to_pylist():
                own = batch.filter(pc.equal(batch.column("chunk"), chunk))
                found = Chunk(own.column("text"), byte_vocabulary(path_a), piece_vocabulary(path_b)).pair_counts()
                found = found.add_column(0, "chunk", pa.array(np.full(len(found), chunk)))
                yield from found.cast(pa.schema([("chunk", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])).to_batches()

    pairs = stage(chunks.select("chunk", "text").mapInArrow(count, "chunk bigint, a int, b int, n bigint"), f"{folder}/pairs")
    totals = stage(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), f"{folder}/totals")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    known = stage(totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("int").alias("best")), f"{folder}/known")

    def measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
        chunk = Chunk(texts["text"].combine_chunks(), byte_vocabulary(path_a), piece_vocabulary(path_b))
        # A chunk that was counted in parts asks for some pairs more than once.
        wanted = counts.group_by(["a", "b"], use_threads=False).aggregate([("total", "max"), ("best", "max")])
        wanted = wanted.set_column(0, "a", wanted["a"].cast(pa.int64())).set_column(1, "b", wanted["b"].cast(pa.int64()))
        valued = chunk.links.select(["unit", "a", "b"]).join(wanted, ["a", "b"], join_type="inner", use_threads=False)
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_a": chunk.per_text(pc.list_value_length(chunk.a).to_numpy()),
            "n_b": chunk.per_text(pc.list_value_length(chunk.b).to_numpy()),
            "n_links": chunk.per_text(chunk.per_unit(valued["unit"])),
            "n_best": chunk.per_text(chunk.per_unit(valued["unit"], valued["best_max"])),
            "count_sum": chunk.per_text(chunk.per_unit(valued["unit"], valued["total_max"])),
            "groups": chunk.groups(),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = pairs.select("chunk", "a", "b").join(known, ["a", "b"]).select("chunk", "a", "b", "total", "best")
    return chunks.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(
        measure, f"doc_id {kind}, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    )
