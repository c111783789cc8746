"""Token counts without token ids: byte-pair merging of many words at once in numpy arrays.

Words are held as one ragged array of symbols. Every step finds each word's lowest-ranked
adjacent pair and merges it, in all words together, until no word has a pair left to merge;
the symbols that survive are counted. Very long words do the same with an index from each rank to the
places of its pair, so that a step only touches those. Counts of words are cached, since words repeat.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.llm.tokenizer import split_pieces

_NO_MERGE = np.iinfo(np.int64).max
_LONG_WORD = 512


class MergeTable:
    """Merge rules of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        self.vocab, self.suffix = vocab, suffix
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        left = np.array([vocab[a] for a, _ in pairs] or [0], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs] or [0], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs] or [0], dtype=np.int64)
        self._width = max(vocab.values(), default=0) + 1
        ranks = np.arange(len(left))
        first_use = np.full(self._width, _NO_MERGE)
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        # Occurrences of a pair in one word can be merged together unless the symbol it makes
        # takes part in a pair of lower rank, which would then have to go first.
        self._together = first_use[made] > ranks
        self._made = made
        keys = left * self._width + right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], ranks[order]
        self._rules = dict(zip(keys.tolist(), zip(ranks.tolist(), made.tolist()))) if pairs else {}
        self._empty = not pairs

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._empty:
            return np.full(len(left), _NO_MERGE)
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_MERGE)

    def count_long(self, symbols: list[int]) -> int:
        """Number of symbols left of one word, in time that grows little faster than the word."""
        symbol, n, left = list(symbols), len(symbols), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        places: dict[int, list[int]] = {}
        for i in range(n - 1):
            rule = self._rules.get(symbol[i] * self._width + symbol[i + 1])
            if rule:
                places.setdefault(rule[0], []).append(i)
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            at = sorted(places.pop(rank))
            for seen, i in enumerate(at):
                j = after[i]
                rule = self._rules.get(symbol[i] * self._width + symbol[j]) if j < n and symbol[i] >= 0 else None
                if not rule or rule[0] != rank:
                    continue
                symbol[i], symbol[j], after[i] = rule[1], -1, after[j]
                left -= 1
                if after[i] < n:
                    before[after[i]] = i
                lower = False
                for a, b in ((before[i], i), (i, after[i])):
                    new = self._rules.get(symbol[a] * self._width + symbol[b]) if a >= 0 and b < n else None
                    if new:
                        if new[0] not in places:
                            heappush(waiting, new[0])
                        places.setdefault(new[0], []).append(a)
                        lower |= new[0] < rank
                if lower:  # That pair goes first, then the rest of this one.
                    if rank not in places:
                        heappush(waiting, rank)
                    places.setdefault(rank, []).extend(at[seen + 1 :])
                    break
        return left

    def count(self, words: list[str]) -> np.ndarray:
        """Number of symbols left of each word, given in the vocabulary's own characters."""
        out = np.zeros(len(words), dtype=np.int64)
        vocab, end = self.vocab, self.suffix
        symbols, sizes = [], np.zeros(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            known = [vocab[c] for c in word[:-1] if c in vocab]
            if word and word[-1] + end in vocab:
                known.append(vocab[word[-1] + end])
            if len(known) > _LONG_WORD:
                out[i] = self.count_long(known)
                continue
            symbols += known
            sizes[i] = len(known)
        symbol = np.array(symbols, dtype=np.int64)
        word_of = np.repeat(np.arange(len(words)), sizes)
        while len(symbol):
            rank = np.full(len(symbol), _NO_MERGE)
            inside = word_of[:-1] == word_of[1:]
            rank[:-1][inside] = self.ranks(symbol[:-1][inside], symbol[1:][inside])
            starts = np.flatnonzero(np.r_[True, ~inside])
            lengths = np.diff(np.r_[starts, len(symbol)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NO_MERGE
            out[word_of[starts[done]]] = lengths[done]
            active = np.repeat(~done, lengths)
            symbol, word_of, rank = symbol[active], word_of[active], rank[active]
            if not len(symbol):
                break
            lowest = np.repeat(lowest[~done], lengths[~done])
            hit = rank == lowest
            at = np.flatnonzero(hit)
            new_run = np.r_[True, (np.diff(at) > 1) | (word_of[at[1:]] != word_of[at[:-1]])]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            first_in_word = np.r_[True, word_of[at[1:]] != word_of[at[:-1]]]
            chosen = ((np.arange(len(at)) - run_start) % 2 == 0) & (self._together[rank[at]] | first_in_word)
            at = at[chosen]
            symbol[at] = self._made[rank[at]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            symbol, word_of = symbol[keep], word_of[keep]
        return out


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizers library would give them."""

    max_entries = 1_000_000
    max_piece_chars = 64

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self._table = MergeTable(model["model"]["vocab"], model["model"]["merges"], model["model"].get("end_of_word_suffix") or "")
        self._special = tuple(t["content"] for t in model.get("added_tokens", []))
        self._parts = Tokenizer.from_file(path)
        self._counts: dict[str, int] = {}

    def _words(self, piece: str) -> list[str]:
        if self._parts.normalizer:
            piece = self._parts.normalizer.normalize_str(piece)
        return [word for word, _ in self._parts.pre_tokenizer.pre_tokenize_str(piece)]

    def _between_special(self, text: str) -> tuple[list[str], int]:
        """The text's parts between special strings (leftmost, longest first), and how many of those."""
        parts, found, start = [], 0, 0
        while True:
            at = min(((i, -len(s), s) for s in self._special if (i := text.find(s, start)) >= 0), default=None)
            if at is None:
                return [*parts, text[start:]], found
            parts.append(text[start : at[0]])
            start, found = at[0] + len(at[2]), found + 1

    def count(self, texts: list[str | None]) -> list[int]:
        pieces = [split_pieces(t, self._special) if t else [] for t in texts]
        missing = list(set().union(*pieces) - self._counts.keys()) if pieces else []
        owner, words, extra = [], [], np.zeros(len(missing), dtype=np.int64)
        for i, piece in enumerate(missing):
            parts, extra[i] = self._between_special(piece)
            for part in parts:
                found = self._words(part) if part else []
                words += found
                owner += [i] * len(found)
        totals = extra + np.bincount(np.array(owner, dtype=np.int64), weights=self._table.count(words), minlength=len(missing)).astype(np.int64)
        fresh = dict(zip(missing, totals.tolist()))
        known = self._counts
        known.update(fresh)
        out = [sum(map(known.__getitem__, p)) for p in pieces]
        if len(known) > self.max_entries:
            known.clear()
        else:
            for piece in missing:
                if len(piece) > self.max_piece_chars:
                    del known[piece]
        return out


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file, kept between batches and tasks."""
    return TokenCounter(path)


def token_count(text: Column | str, path: str, rows_at_once: int = 500) -> Column:
    """Column expression: number of tokens of a whole text.

    Special strings inside a text count as one token each, as the library reads them by default.
    A null or empty text has 0 tokens. Rows are counted on their own, so repeated rows and other
    columns do not matter. ``rows_at_once`` bounds how many texts are split at a time.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, rows = token_counter(path), texts.tolist()
        return pd.Series([n for i in range(0, len(rows), rows_at_once) for n in counter.count(rows[i : i + rows_at_once])], dtype="int64")

    return count(text)
