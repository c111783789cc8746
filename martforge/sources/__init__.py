"""Source readers and table sinks."""

from martforge.sources.readers import read_source, read_stream_source, table_path
from martforge.sources.schemas import SOURCE_SCHEMAS
from martforge.sources.tables import (
    cluster_for_write,
    column_statistics,
    compute_statistics,
    create_table,
    insert_into,
    new_run_folder,
    partition_profile,
    publish_snapshot,
    read_range,
    replace_partitions,
    shared_work_dir,
    stage,
    table_type,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "cluster_for_write",
    "column_statistics",
    "compute_statistics",
    "create_table",
    "insert_into",
    "new_run_folder",
    "partition_profile",
    "publish_snapshot",
    "read_range",
    "read_source",
    "read_stream_source",
    "replace_partitions",
    "shared_work_dir",
    "stage",
    "table_path",
    "table_type",
]
