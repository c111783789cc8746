"""Table sinks: typed, commented Parquet tables, snapshot and partition refreshes, statistics.

Plain Parquet has no transactions, so every replacement is built beside the published rows first:

* a whole table is built under another name, analysed, and then takes the place of the old one;
* a full snapshot is written to a staging folder and then swapped in with a static
  ``INSERT OVERWRITE`` (stale partitions disappear; a stop before the swap leaves the previous
  snapshot readable, and the mart is never read while it is being overwritten);
* an incremental refresh uses dynamic partition overwrite, so only the partitions present in
  the new rows are replaced and a rerun of the same input is idempotent.

Tables are external (they carry a LOCATION), so dropping a definition never deletes data.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATOMIC_STATS_TYPES = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for staged and published output.

    It is the cluster's checkpoint folder: ``spark.checkpoint.dir``, or else the context's
    checkpoint directory. Without one there is no folder that all executors are known to reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{shared_work_dir(spark)}/martforge-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_type(spark: SparkSession, name: str) -> str | None:
    """'MANAGED', 'EXTERNAL' or 'VIEW' for an existing table, None when absent."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
    return rows[0]["data_type"].strip().upper() if rows else None


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: list[str] | tuple[str, ...] = (),
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    overwrite_mode: str = "static",
    keep_existing: bool = False,
) -> None:
    """Drop a previous definition if present, then create a typed, commented Parquet table.

    With ``keep_existing``, a table that is there already stays as it is, with its rows: jobs that
    refresh a published table replace its content only from a finished result.

    ``overwrite_mode`` fixes how ``INSERT OVERWRITE`` behaves on this table: 'static' replaces
    the whole table, 'dynamic' replaces only the partitions present in the new rows. It is
    stored with the table, so it does not depend on the session's settings.
    A managed table of the same name is never dropped, since that would delete its data.
    """
    existing = table_type(spark, name)
    if keep_existing and existing is not None:
        return
    if existing == "MANAGED":
        raise ValueError(f"table {name} exists as a managed table; refusing to drop it")
    if existing is not None:
        spark.sql(f"DROP TABLE {name}")
    comments = column_comments or {}
    partition_by = list(partition_by)
    ordered = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_quote(comments[f.name])}" if f.name in comments else "")
        for f in ordered
    )
    ddl = f"CREATE TABLE {name} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    ddl += f" LOCATION {_quote(location)} OPTIONS (partitionOverwriteMode {_quote(overwrite_mode)})"
    if comment:
        ddl += f" COMMENT {_quote(comment)}"
    spark.sql(ddl)


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows into a table, matching columns by name (the table's order, partitions last)."""
    spark = df.sparkSession
    target = spark.table(name).schema
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target]).write.insertInto(name, overwrite=overwrite)


def cluster_for_write(df: DataFrame, partition_col: str, sort_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Group rows of a partition into few, right-sized tasks and sort them for writing.

    The rebalance hint hash-partitions on the table's partition column, and adaptive execution
    then splits partitions that are too large (a big date is written by several tasks) and
    merges small ones, so the file count stays close to one file per partition instead of
    tasks x partitions. No sampling pass over the input is needed. Files come out sorted by
    (partition column, sort columns).
    """
    keys = [partition_col, *sort_cols]
    return df.hint("rebalance", partition_col).sortWithinPartitions(*keys)


def stage(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write rows to a new staging folder and return them read back from it.

    Reading back cuts the lineage: later steps, including overwriting a table the rows were
    computed from, read only the staged files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not partition_by:
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return df.sparkSession.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in df.schema])


def publish_snapshot(spark: SparkSession, df: DataFrame, name: str, staging_path: str) -> DataFrame:
    """Replace a whole table with a new snapshot, built in staging first.

    The table must use the 'static' overwrite mode, so partitions absent from the new snapshot
    are removed. Returns the published table.
    """
    staged = stage(df, staging_path)
    insert_into(staged, name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    comment: str,
    column_comments: dict[str, str],
    partition_by: str | None = None,
    sort_cols: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Build, comment and analyse a new version of a table, then put it in the place of the old one.

    The new version gets a folder of its own below ``root``. A run that stops before the end leaves the old
    table as it was. The files of the old version are not removed, so a reader in the middle of them can
    finish. Returns the published rows with the columns of ``df``.
    """
    existing = table_type(spark, name)
    if existing not in (None, "EXTERNAL"):
        raise ValueError(f"{name} exists and is not an external table; refusing to replace it")
    version = uuid.uuid4().hex[:12]
    new, old = f"{name}__new_{version}", f"{name}__old_{version}"
    create_table(spark, new, df.schema, f"{root}/{name}-{version}", [partition_by] if partition_by else (), comment, column_comments)
    insert_into(cluster_for_write(df, partition_by, sort_cols) if partition_by else df, new)
    compute_statistics(spark, new)
    if existing:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    if existing:
        spark.sql(f"DROP TABLE {old}")
    return spark.table(name).select(*df.columns)


def replace_partitions(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace only the partitions present in ``df``; the table must use the 'dynamic' mode.

    Spark writes the new partitions to a job folder and moves them in on commit, so a rerun with
    the same rows leaves the table unchanged and an interrupted write leaves no partial partition.
    """
    insert_into(df, name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def compute_statistics(spark: SparkSession, name: str) -> None:
    """Table and column statistics after a load (columns of nested types are skipped)."""
    schema = spark.table(name).schema
    cols = [f"`{f.name}`" for f in schema.fields if isinstance(f.dataType, _ATOMIC_STATS_TYPES)]
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(cols)}")


def column_statistics(spark: SparkSession, name: str, column: str) -> dict[str, str]:
    """Read back the statistics stored for one column, as name -> value text."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} `{column}`").collect()
    return {r["info_name"]: r["info_value"] for r in rows}


def table_row_count(spark: SparkSession, name: str) -> int | None:
    """The number of rows stored with a table's statistics, None before they were computed."""
    stored = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Statistics'").first()
    found = re.search(r"(\d+) rows", stored["data_type"]) if stored else None
    return int(found[1]) if found else None


def column_catalog(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """What the catalog knows about every column of some tables, given as label -> table name.

    One row per column: table_name (the label), column_name, data_type, description, row_count and null_count.
    The last three are NULL where no comment or statistics were stored. Only metadata is read.
    """
    rows = []
    for label, name in tables.items():
        count = table_row_count(spark, name)
        for field in spark.table(name).schema.fields:
            nulls = column_statistics(spark, name, f"{field.name}").get("num_nulls")
            known = nulls is not None and nulls.isdigit()
            rows.append((label, field.name, field.dataType.simpleString(), field.metadata.get("comment"), count, int(nulls) if known else None))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, description string, row_count bigint, null_count bigint")


def partition_profile(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows, data files and bytes per partition of a file-based table.

    Only file metadata and row counts are read; the NULL partition forms its own row.
    """
    per_file = df.select(
        F.col(partition_col),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy(partition_col, "file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size"))
    return per_file.groupBy(partition_col).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
    )


def read_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with lo <= col < hi. On a partition column this prunes partitions at planning time."""
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))
