"""Scoring documents for quality from their statistics.

Random Fourier features of the statistics approximate a Gaussian kernel. A ridge regression on
them is fitted from sums that each partition contributes, and isotonic calibration on rows that
the regression hasn't seen turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_STATISTICS = 15
_LETTERS = bytes(range(65, 91)), bytes(range(97, 123))
_GROUPS = [*_LETTERS, b"0123456789", b" ", b"\t\n\r", b".,;:'\"()-?", b"!", bytes(range(128, 256))]


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per whole text; null texts count as empty."""
    out = np.zeros((len(texts), N_STATISTICS))
    for i, text in enumerate(texts):
        if not text:
            continue
        data = text.encode("utf-8", "surrogatepass")
        size, words, lines = len(data), text.split(), text.split("\n")
        shares = [(size - len(data.translate(None, group))) / size for group in _GROUPS]
        n_words = max(len(words), 1)
        out[i, : len(shares)] = shares
        out[i, len(shares) :] = (
            max(0.0, 1 - sum(shares)),
            np.log1p(size),
            np.log1p(size / n_words),
            len(set(words)) / n_words,
            np.log1p(len(set(words))),
            len(set(lines)) / len(lines),
            np.log1p(size / len(lines)),
        )
    return out


@dataclass
class QualityModel:
    """A fitted scorer; ``steps`` and ``chances`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.chances)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing curve closest to the labels: mean value and mean label of each pooled block."""
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []
    for value, label in zip(values[order], labels[order]):
        blocks.append([value, label, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _in_partitions(rows: DataFrame, sums, schema: str) -> list:
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            own = sums(np.stack(batch["statistics"].to_numpy()), batch["label"].to_numpy(dtype=float))
            total = own if total is None else [a + b for a, b in zip(total, own)]
        if total is not None:
            yield pd.DataFrame({name: [np.asarray(part).tobytes()] for name, part in zip(("a", "b"), total)})

    rows = rows.mapInPandas(partial, schema).collect()
    return [sum(np.frombuffer(r[name]) for r in rows) for name in ("a", "b")] if rows else []


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, waves: int = 256, ridge: float = 1e-3, partitions: int = 8) -> QualityModel:
    """Learn from labelled documents.

    ``labels`` has doc_id and label (0 or 1); rows with nulls are left out. At most ``sample_rows``
    of them are used, those with the lowest hashes of their ids: three quarters for the regression,
    the rest for calibration. Without any, all scores are 0.5.
    """
    mixed = F.xxhash64("doc_id")
    sample = labels.where("doc_id is not null and label is not null").select("doc_id", "label", mixed.alias("h")).orderBy("h", "label").limit(sample_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select(statistics("text").alias("statistics"), F.col("label").cast("double").alias("label"), (F.pmod(F.shiftright("h", 8), F.lit(4)) == 0).alias("calibrates"))
    # The sample is bounded, and so is what each of a fixed number of partitions sums up.
    rows = rows.repartition(partitions).persist()
    fitted = rows.where("not calibrates")
    generator = np.random.default_rng(7)
    model = QualityModel(
        np.zeros(N_STATISTICS), np.ones(N_STATISTICS),
        generator.normal(size=(N_STATISTICS, waves)) / np.sqrt(N_STATISTICS / 2), generator.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.array([0.0]), np.array([0.5]),
    )
    schema = "a binary, b binary"
    moments = _in_partitions(fitted, lambda x, y: [np.vstack([np.ones_like(x[0]) * len(x), x.sum(0)]).ravel(), (x**2).sum(0)], schema)
    if moments:
        n, total = moments[0].reshape(2, -1)
        model.mean = total / n
        spread = np.sqrt(np.maximum(moments[1] / n - model.mean**2, 0))
        model.scale = np.where(spread > 1e-9, spread, 1.0)

        def equations(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
            z = model.features(x)
            return [(z.T @ z).ravel(), z.T @ y]

        square, right = _in_partitions(fitted, equations, schema)
        model.weights = np.linalg.solve(square.reshape(waves + 1, -1) + ridge * n[0] * np.eye(waves + 1), right)
        held = rows.where("calibrates").toPandas()
        if len(held):
            values = model.features(np.stack(held["statistics"].to_numpy())) @ model.weights
            model.steps, model.chances = isotonic(values, held["label"].to_numpy())
        else:
            model.steps, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    rows.unpersist()
    return model


def statistics(text: Column | str) -> Column:
    """Column expression: the statistics of a whole text."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(texts.tolist())), dtype=object)

    return of(text)


def score(text: Column | str, model: QualityModel) -> Column:
    """Column expression: chance that a whole text is of good quality, from 0 to 1.

    It depends on the text alone; null and empty texts get the same score.
    """

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(text_statistics(texts.tolist())), dtype="float64")

    return of(text)
