"""Data dictionary of the published tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.plans import interactions, resumes, wide
from martforge.sources.tables import column_catalog, new_run_folder


def mart_column_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the wide marts, the search results and a first weekly refresh, and list all of their columns.

    Per column: its type, its description and the numbers of rows and NULLs, as stored with the table. A
    missing description or number shows a load that didn't document or analyse its table.
    """
    root = root or new_run_folder(spark, "mart_column_catalog")
    week = f"weekly_rolling_catalogued_{uuid.uuid4().hex[:12]}"
    interactions.weekly_rolling_append(spark, tables_dir, root=root, table=week)
    resumes.search_hits_clean(spark, tables_dir, root=root)
    wide.wide_mart(spark, tables_dir, root=root)
    wide.wide_mart_staged(spark, tables_dir, root=root)
    wide.wide_mart_sliced(spark, tables_dir, root=root)
    # The staged marts publish both of their stages as tables.
    names = ["wide_stage_main_p3", "wide_stage_p4_p5", "wide_mart", "wide_mart_staged", "wide_mart_sliced", "search_hits_clean"]
    return column_catalog(spark, {**{n: n for n in names}, "weekly_rolling_append": week})
