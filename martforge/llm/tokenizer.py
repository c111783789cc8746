"""Token ids of whole texts.

Byte-level vocabularies are encoded from their ranks, straight into arrays, and so are the words of a
vocabulary with marked word ends. Everything else goes through the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ID_BYTES = 4

# A whitespace run that a byte-level split pattern keeps together although a space or line
# break stands inside it or ends the text: such texts are encoded in one piece.
_IRREGULAR_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")
_CUT = "\x00"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_pieces(text: str, special: tuple[str, ...]) -> list[str]:
    """Cut a text before spaces and line breaks, where the tokenizers split anyway.

    The ids of a text are then the ids of its pieces in order. Texts for which that does not
    hold (irregular whitespace, special strings) come back as one piece.
    """
    if _CUT in text or _IRREGULAR_SPACE.search(text) or any(s in text for s in special):
        return [text]
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split(_CUT)


class TextEncoder:
    """Encodes whole texts with the tokenizers library, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none but the end id."""
        end = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
        return [ids + end for ids in self._ids([t or "" for t in texts])]


# How the tokenizers library splits texts for byte-level vocabularies.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ranks(model: dict) -> dict[bytes, int] | None:
    """Ids by byte string, if they also give the order of all merges; else None."""
    vocab, options = model["model"]["vocab"], model["pre_tokenizer"] or {}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
    made = [vocab[a + b] for a, b in merges]
    special = {t["content"] for t in model["added_tokens"]}
    plain = not model["normalizer"] and not any(model["model"].get(k) for k in ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges"))
    if not plain or any(options.get(k) != v for k, v in _BYTE_LEVEL.items()) or made != sorted(set(made)):
        return None
    byte_of = _byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in vocab.items() if token not in special}
    return ranks if len(ranks) == 256 + len(merges) else None


class ByteLevelEncoder:
    """Encodes whole texts as ``TextEncoder`` does, for a byte-level vocabulary, without any cache.

    Strings of tokens that ``special`` leaves out are ordinary text.
    """

    # The split pattern backtracks over white space, for which the library's memory is limited.
    _long_space = re.compile(r"\s{10000}")

    def __init__(self, path: str, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken
        from tokenizers import Tokenizer

        self._encoding = tiktoken.Encoding("byte level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special

    def _ids(self, text: str) -> bytes:
        if self._long_space.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def encode_all(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none but the end id."""
        end = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
        return [(self._ids(text) if text else b"") + end for text in texts]


# How a vocabulary of lower-case words, with marked ends and without white space, is set up.
_WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_NORMALIZER = [("NFC", None), ("Replace", r"\s+"), ("Lowercase", None)]
# Letters that keep their number and place when texts are normalised and lower-cased.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-Яа-я"
_WORD_END = b"\n"


def _word_ranks(model: dict) -> dict[bytes, int] | None:
    """Ids by byte string, with a line break for the end of a word, if they also give the order of all merges; else None."""
    own, split = model["model"], (model["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    steps = [(n["type"], n.get("pattern", {}).get("Regex")) for n in (model["normalizer"] or {}).get("normalizers", [])]
    suffix = own.get("end_of_word_suffix")
    if not suffix or steps != _WORD_NORMALIZER or split[0].get("pattern") != {"Regex": _WORD_SPLIT} or not split[0].get("invert"):
        return None
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in own["merges"]]
    made = [own["vocab"][a + b] for a, b in merges]
    if made != sorted(set(made)) or min(made) < 512:
        return None
    byte_of, special = _byte_characters(), {t["content"] for t in model["added_tokens"]}
    spell = lambda token: bytes(map(byte_of.__getitem__, token))
    ranks = {spell(t): number for t, number in own["vocab"].items() if t not in special and not t.endswith(suffix)}
    ended = {spell(t.removesuffix(suffix)): number for t, number in own["vocab"].items() if t.endswith(suffix)}
    return ranks | {word + _WORD_END: number for word, number in ended.items() if _WORD_END not in word}


class WordEncoder(TextEncoder):
    """Encodes whole texts as ``TextEncoder`` does, for a vocabulary of lower-case words.

    White space only separates words there, and so does a change from letters to punctuation. Each
    different word of the texts is encoded once; words of common letters all together, from their ranks.
    """

    _tail = f"([{_PLAIN_LETTERS}])([!-&(-/:-@\\[-`{{-~])"
    _most_characters = 32 << 20
    _plain = f"^[{_PLAIN_LETTERS}]+$"

    def __init__(self, path: str, ranks: dict[bytes, int], special: list[str]):
        import tiktoken

        super().__init__(path)
        self._special = "|".join(map(re.escape, special)) or r"[^\s\S]"
        self._encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._ends_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._ends_word[[number for word, number in ranks.items() if word.endswith(_WORD_END)]] = True

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of each word or other text without white space, as binary values."""
        plain = pc.match_substring_regex(words, self._plain)
        known, others = words.filter(plain), words.filter(pc.invert(plain))
        text = "".join(f"{w}\n" for w in pc.utf8_lower(known).to_pylist())
        ids = self._encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=()) if text else np.empty(0, np.uint32)
        offsets = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1]) * ID_BYTES
        found = pa.Array.from_buffers(pa.large_binary(), len(known), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
        rest = pa.array(self._ids(others.to_pylist()), pa.large_binary())
        place = np.argsort(np.concatenate([np.flatnonzero(p.to_numpy(zero_copy_only=False)) for p in (plain, pc.invert(plain))]))
        return pa.concat_arrays([found, rest]).take(pa.array(place))

    def encode_all(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none but the end id."""
        if len(texts) > 1 and sum(len(t or "") for t in texts) > self._most_characters:
            half = len(texts) // 2
            return self.encode_all(texts[:half], end_id) + self.encode_all(texts[half:], end_id)
        end = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
        given = pc.fill_null(pa.array(texts, pa.string()), "")
        # Special strings stay whole: no space is put into the texts that hold one.
        special = pc.match_substring_regex(given, self._special)
        words = pc.ascii_split_whitespace(pc.if_else(special, given, pc.replace_substring_regex(given, self._tail, r"\1 \2")))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.cast(pa.large_string())).cast(pa.binary()).take(coded.indices)
        return [own + end for own in pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()]


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder | ByteLevelEncoder:
    """The worker's encoder for a vocabulary file, kept between batches and tasks."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    if (ranks := byte_ranks(model)) is not None:
        return ByteLevelEncoder(path, ranks, special)
    if (ranks := _word_ranks(model)) is not None:
        return WordEncoder(path, ranks, list(special))
    return TextEncoder(path)


def token_ids(text: Column | str, path: str, end_id: int | None = None, rows_at_once: int = 2_000) -> Column:
    """Column expression: the ids of a text as binary, four little-endian bytes per id."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder, rows = text_encoder(path), texts.tolist()
        return pd.Series([ids for i in range(0, len(rows), rows_at_once) for ids in encoder.encode_all(rows[i : i + rows_at_once], end_id)], dtype=object)

    return encode(text)
