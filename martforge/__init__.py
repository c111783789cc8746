"""martforge: Spark-native operators and pipelines for HR analytics data marts.

The library is organised by concern:

* ``functions``  column expressions (reporting weeks, strict parsing, letter counts)
* ``sources``    declared schemas, table readers and the table writers that publish marts
* ``operators``  DataFrame -> DataFrame building blocks (dense weekly grids, rolling sums,
                 carry-forward islands, newest-first selection, wide joins, language rules)
* ``plans``      complete jobs that read the source tables from a folder and return the
                 result DataFrame, one function per job
* ``streaming``  Structured Streaming variants of the interaction and search-hit jobs

Everything runs on built-in Spark expressions; no row-at-a-time Python UDF is used.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
