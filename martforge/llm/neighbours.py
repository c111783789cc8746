"""Nearest vectors by inner product, through a few random projections and a kd-tree.

Gaussian projections are stable: the squared distance of two projected vectors, over their own
squared distance, follows a chi-square distribution. One kd-tree, fitted on a bounded sample of
projected vectors, divides all vectors into cells. A query first visits its own cell, and then only
the cells that the stopping test leaves open: those not so far away in the projection that a
nearer vector there is improbable. Within a cell it visits the leaves of a finer tree from near to
far, compares the original vectors there, and stops by the same test.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, factorial, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.tables import new_run_folder, stage

PROJECTIONS = 8
SAMPLE_ROWS = 1 << 18
_LEAF = 64
_CELL_SAMPLES = 64
_FOUND = "query_id bigint, vec_id bigint, score double"


def _directions(length: int) -> np.ndarray:
    """Directions to project on. The first row is for a coordinate that makes all vectors equally long.

    With that coordinate, the nearest vector has the largest inner product; queries have 0 there.
    """
    return np.random.default_rng(11).normal(size=(length + 1, PROJECTIONS))


def _chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of chi-square with PROJECTIONS degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(PROJECTIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until few are left; returns their rows."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= _LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = np.argmax(own.max(0) - own.min(0))
        order = np.argpartition(own[:, widest], len(rows) // 2)
        open_parts += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search(
    query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, certainty: float
) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, if they reach its ``floor``: query_id, vec_id, score."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max()
    directions = _directions(vectors.shape[1])
    points = vectors @ directions[1:] + np.sqrt(longest - squares)[:, None] * directions[0]
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    members = np.full((len(leaves), _LEAF), -1)
    for i, rows in enumerate(leaves):
        members[i, : len(rows)] = rows
    found = []
    for at in range(0, len(queries), 256):
        own, own_ids, least = queries[at : at + 256], query_ids[at : at + 256], floor[at : at + 256]
        places = own @ directions[1:]
        gaps = np.maximum(np.maximum(low - places[:, None], places[:, None] - high), 0)
        distances = np.einsum("qlp,qlp->ql", gaps, gaps)
        order = np.argsort(distances, axis=1, kind="stable")
        lengths = np.einsum("ij,ij->i", own, own)
        best = np.full((len(own), k), -np.inf)
        best_ids = np.full((len(own), k), np.iinfo(np.int64).max)
        active = np.arange(len(own))
        for step in range(len(leaves)):
            leaf = order[active, step]
            bound = np.maximum(best[active, -1], least[active])
            worst = lengths[active] + longest - 2 * bound
            next_distance = distances[active, leaf]
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = np.where(next_distance > 0, next_distance / np.maximum(worst, 1e-12), 0)
            going = _chi_square(ratio) < certainty
            active, leaf, bound = active[going], leaf[going], bound[going]
            if not len(active):
                break
            rows = members[leaf]
            scores = np.einsum("qd,qmd->qm", own[active], vectors[rows])
            row_ids = ids[rows]
            scores[(rows < 0) | (row_ids == own_ids[active, None])] = -np.inf
            better = scores.max(1) >= bound
            active_better = active[better]
            all_scores = np.hstack([best[active_better], scores[better]])
            all_ids = np.hstack([best_ids[active_better], np.where(np.isneginf(scores[better]), np.iinfo(np.int64).max, row_ids[better])])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[active_better] = np.take_along_axis(all_scores, top, 1)
            best_ids[active_better] = np.take_along_axis(all_ids, top, 1)
        filled = ~np.isneginf(best) & (best >= least[:, None])
        found.append(pd.DataFrame({"query_id": np.repeat(own_ids, filled.sum(1)), "vec_id": best_ids[filled], "score": best[filled]}))
    return pd.concat(found, ignore_index=True)


@dataclass(frozen=True)
class CellTree:
    """A balanced kd-tree: the axis and the place of every cut, each followed by those of its two halves."""

    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, depth: int) -> CellTree:
        """Cut points ``depth`` times at the median of their widest axis."""
        axes, cuts, parts = np.zeros(2**depth - 1, dtype=np.int64), np.zeros(2**depth - 1), [points]
        for i in range(len(axes)):
            own = parts[i]
            if len(own):
                axes[i] = np.argmax(own.max(0) - own.min(0))
                cuts[i] = np.median(own[:, axes[i]])
            low = own[:, axes[i]] <= cuts[i]
            parts += [own[low], own[~low]]
        return CellTree(axes, cuts)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Number of each point's cell."""
        at, rows = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
        for _ in range((len(self.axes) + 1).bit_length() - 1):
            at = 2 * at + 1 + (points[rows, self.axes[at]] > self.cuts[at])
        return at - len(self.axes)


def usable(vectors: DataFrame) -> DataFrame:
    """Different vectors that can be compared: vec_id and values, without null, zero or non-finite ones."""
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = vectors.where("vec_id is not null and embedding is not null").where(~bad & F.exists(values, lambda v: v != 0))
    return good.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("values")).distinct()


def _stacked(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float64)


def projected(vectors: DataFrame) -> DataFrame:
    """The vectors with their length, squared norm (square) and projection (place)."""

    @F.pandas_udf("square double, place array<double>")
    def project(values: pd.Series) -> pd.DataFrame:
        squares, places = np.zeros(len(values)), np.zeros((len(values), PROJECTIONS))
        lengths = values.map(len).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own = _stacked(values.iloc[rows])
            squares[rows], places[rows] = np.einsum("ij,ij->i", own, own), own @ _directions(length)[1:]
        return pd.DataFrame({"square": squares, "place": list(places)})

    return vectors.withColumn("p", project("values")).select("vec_id", "values", F.size("values").alias("length"), "p.square", "p.place")


def _cell(tree: CellTree, place: Column | str) -> Column:
    @F.pandas_udf("bigint")
    def cell(places: pd.Series) -> pd.Series:
        return pd.Series(tree.cells(_stacked(places)) if len(places) else [], dtype="int64")

    return cell(place)


def open_cells(queries: DataFrame, boxes: pd.DataFrame, longest: float, certainty: float) -> DataFrame:
    """Adds ``cells``, all but the query's own one that may hold a vector that reaches its floor.

    ``boxes`` has the bounds of each cell's projected vectors: length, cell, low, high.
    """
    bounds = {n: (b["cell"].to_numpy(), _stacked(b["low"]), _stacked(b["high"])) for n, b in boxes.groupby("length")}

    @F.pandas_udf("array<bigint>")
    def visit(length: pd.Series, place: pd.Series, square: pd.Series, floor: pd.Series, home: pd.Series) -> pd.Series:
        out = []
        worst = (square + longest - 2 * floor).to_numpy()
        for n, own, far, cell in zip(length, place, worst, home):
            numbers, low, high = bounds.get(n, (np.zeros(0, dtype=np.int64), np.zeros((0, PROJECTIONS)), np.zeros((0, PROJECTIONS))))
            gaps = np.maximum(np.maximum(low - own, own - high), 0)
            near = _chi_square((gaps * gaps).sum(1) / max(far, 1e-12)) < certainty
            out.append(numbers[near & (numbers != cell)])
        return pd.Series(out)

    return queries.withColumn("cells", visit("length", "place", "square", "floor", "cell"))


def compared(queries: DataFrame, data: DataFrame, k: int, certainty: float, block_rows: int) -> DataFrame:
    """The nearest vectors of the cells that each query visits: query_id, vec_id, score.

    ``queries`` has the array ``cells`` and a ``floor`` that scores must reach. Full cells and the queries
    of much visited ones are divided, so that no task holds more than about ``block_rows`` vectors
    and four times as many queries.
    """
    visits = queries.select("vec_id", "values", "length", "floor", F.explode("cells").alias("cell"))
    place = ["length", "cell"]
    parts = lambda rows, name, size: rows.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    sizes = F.broadcast(parts(data, "parts", block_rows).join(parts(visits, "query_parts", 4 * block_rows), place))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    keys = [*place, "part", "query_part"]
    left = visits.join(sizes, place).withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    right = data.join(sizes, place).withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(
            asked["vec_id"].to_numpy(), _stacked(asked["values"]), asked["floor"].to_numpy(), held["vec_id"].to_numpy(), _stacked(held["values"]), k, certainty
        )

    left, right = left.select("vec_id", "values", "floor", *keys), right.select("vec_id", "values", *keys)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, certainty: float = 0.98, block_rows: int = 8_192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` holds are compared with all
    others. Ties go to the smaller vec_id. The tree is fitted on at most ``SAMPLE_ROWS`` vectors and
    has a cell per ``block_rows`` vectors, up to one per 64 of the sample; all vectors are in it. A
    true neighbour is missed with a chance of about 1 - ``certainty``. Null, zero and non-finite
    vectors take no part, and vectors of different lengths are never compared. Repeated rows count
    once; of equal vectors, only the ``k`` + 1 with the smallest vec_id can be among the nearest.
    """
    folder = new_run_folder(vectors.sparkSession, "neighbours")
    copy = F.row_number().over(Window.partitionBy("values").orderBy("vec_id"))
    data = usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    data = stage(projected(data), f"{folder}/vectors")
    total = data.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("square"), F.lit(0.0)).alias("longest")).first()
    height = F.sqrt(F.greatest(F.lit(total["longest"]) - F.col("square"), F.lit(0.0)))
    lifted = F.array(*[F.col("place")[i] + height * F.lit(float(d)) for i, d in enumerate(_directions(0)[0])])
    data = data.select("vec_id", "values", "length", lifted.alias("place"))
    sample = data.select("place").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()["place"]
    depth = ceil(log2(max(1, min(total["n"] / block_rows, SAMPLE_ROWS / _CELL_SAMPLES))))
    tree = CellTree.fit(_stacked(sample) if len(sample) else np.zeros((0, PROJECTIONS)), depth)
    data = data.withColumn("cell", _cell(tree, "place"))
    side = lambda f: F.array(*[f(F.col("place")[i]) for i in range(PROJECTIONS)])
    boxes = data.groupBy("length", "cell").agg(side(F.min).alias("low"), side(F.max).alias("high")).toPandas()

    queries = projected(usable(vectors.where(is_query))).withColumn("cell", _cell(tree, "place"))
    at_home = queries.withColumn("cells", F.array("cell")).withColumn("floor", F.lit(float("-inf")))
    home = stage(_best(compared(at_home, data, k, certainty, block_rows), k).drop("rank"), f"{folder}/home")
    # A little below the last score found, since sums may differ in their last digits.
    floors = home.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), (F.min("score") - F.abs(F.min("score")) * 1e-9).alias("least"))
    floor = F.when(F.col("n") == k, F.col("least")).otherwise(float("-inf"))
    queries = queries.join(floors, "vec_id", "left").withColumn("floor", floor)
    queries = stage(open_cells(queries, boxes, total["longest"], certainty), f"{folder}/queries")
    away = compared(queries, data, k, certainty, block_rows)
    return _best(home.unionByName(away), k).select("query_id", "rank", "vec_id", "score")
