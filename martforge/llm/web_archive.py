"""Web archive (WARC) files of captured pages, and their capture histories.

Archives are written and read by Spark's own sources, so they can lie in any store it reaches.
A payload is stored once: later captures of the same content become revisit records. Reading
gives one index run per archive, sorted by URL key and time; the runs are merged, one range of
keys per task, by a tree of losers.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_INDEX = "url_key string, captured_at timestamp, page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, archive string, position bigint"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record per page to archives in a new folder.

    ``pages`` has page_id, url, html and captured_at. Of the pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is stored as a response and the others
    as revisits of it; smaller payloads are always stored. Null html is an empty payload, null URLs
    are left out of the record. Repeated rows are written as often as they occur.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "captured_at", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("html"))
    sized = sized.withColumn("digest", sha1_base32(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    repeated = sized.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = sized.join(repeated, "digest", "left")
    revisit = F.coalesce((F.col("first") != F.col("page_id")) & (F.col("size") >= least_bytes), F.lit(False))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    time = F.date_format(F.coalesce("captured_at", F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ssXXX")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", time),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("first"))), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("body")),
        F.lit("\r\n"),
        "body",
    )
    known.withColumn("body", body).select(record).write.option("lineSep", _END).text(folder)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from the top domain down, then port, path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record of an archive."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {at}")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        end = head_end + 4 + int(fields["Content-Length"])
        yield at, fields, content[head_end + 4 : end]
        at = end + 4


def _page_of(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record read from the archives; the rows of each archive are sorted by key and time."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for at, fields, block in read_records(content):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    if fields["WARC-Type"] == "response":
                        size, own = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if own != digest:
                            raise ValueError(f"damaged payload in {path} at {at}")
                    url = fields.get("WARC-Target-URI")
                    rows.append((url_key(url), pd.Timestamp(fields["WARC-Date"]).tz_convert(None), _page_of(fields["WARC-Record-ID"]), url, size, digest, fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To")), path, at))
                rows.sort(key=lambda r: (r[0], r[1], r[8], r[9]))
                table = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in _INDEX.split(", ")])
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    return files.select("path", "content").mapInPandas(index, _INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists through a tree of losers: each inner node keeps the run that lost there."""
    k = len(runs)
    at = [0] * k
    head = lambda r: (0, runs[r][at[r]]) if at[r] < len(runs[r]) else (1, ())
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if head(a) <= head(b) else (b, a)
    best = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if head(losers[node]) < head(best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(index: DataFrame) -> DataFrame:
    """All captures, ordered by URL key and time across the whole result.

    ``index`` is the result of ``index_archives``. Ranges of (key, time, archive, position) are dealt
    to tasks, so a single URL can span several of them; each task merges the runs of its archives.
    """
    order = ["url_key", "captured_at", "archive", "position"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True)
        keys = list(zip(rows["url_key"], rows["captured_at"], rows["archive"], rows["position"], range(len(rows))))
        runs = [[keys[i] for i in own] for own in rows.groupby("archive", sort=False).indices.values()]
        yield rows.iloc[[key[-1] for key in merge_runs(runs)]]

    return index.repartitionByRange(*order).sortWithinPartitions("archive", *order[:2], "position").mapInPandas(merge, _INDEX)
