"""Joins of weekly feature tables and of flagged ids, and the key audit that precedes them.

Wide joins: every feature table is shuffled once on the full key; the left outer joins then
reuse the first join's partitioning, so four inputs cost four exchanges and no more. The
staged and sliced strategies reproduce a memory-bounding rewrite of that join; they are not
equivalent to it (a key in main and p5 but not p4 loses p5's measures), which the audit and the
strategy diff make visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_all(base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each frame to ``base`` on ``keys`` in turn; NULL keys match nothing."""
    out = base
    for other in others:
        out = out.join(other, list(keys), "left")
    return out


def key_presence(tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per distinct key over all tables, the number of rows each table holds for it.

    One tagged union and one aggregation (partial, then final) serve every table at once;
    NULL key parts group as one value.
    """
    tagged = None
    for name, df in tables.items():
        part = df.select(*keys, F.lit(name).alias("_table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = [F.count(F.when(F.col("_table") == name, F.lit(1))).alias(f"rows_{name}") for name in tables]
    return tagged.groupBy(*keys).agg(*counts)


def scoped_anti_join(rows: DataFrame, flagged: DataFrame, key: str, scope_col: str, scope: Sequence) -> DataFrame:
    """Remove the rows whose ``key`` is flagged *and* whose ``scope_col`` is in ``scope``.

    Rows with a NULL key or a NULL scope value are kept (a plain negated predicate would drop
    them because NOT NULL is NULL).
    """
    ids = flagged.select(F.col(key).alias("_flagged_key")).distinct()
    cond: Column = (F.col(key) == F.col("_flagged_key")) & F.col(scope_col).isin(list(scope))
    return rows.join(ids, cond, "left_anti")


def semi_join(rows: DataFrame, flagged: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among the flagged keys (each row at most once)."""
    return rows.join(flagged.select(key).distinct(), key, "left_semi")
