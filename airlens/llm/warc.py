"""Web archives: write pages as WARC records, read them back, merge their index.

Records are written by Spark's text writer, one row per record, into gzipped
WARC/1.1 files in the shared folder.  Payloads seen before are
written as revisit records without the payload.  Reading parses each archive in
one task and sorts its captures by URL key and time; these sorted runs are cut at
common boundaries, and each key range merges its slices of all runs through a
loser tree.  The ranges in order form one capture history of all archives.
"""

from __future__ import annotations

import bisect
import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airlens.session import new_output_folder, read_table

RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
#: Date of records whose table has no capture time.
UNDATED = "1970-01-01T00:00:00Z"
#: Captures per key range, and captures sampled per range to place the boundaries.
RANGE_ROWS, SAMPLED_PER_RANGE = 20_000, 40
#: Unpacked bytes of an average archive file, and of the headers of one record.
ARCHIVE_BYTES, HEADER_BYTES = 64 << 20, 500
HISTORY = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, record_offset long, record_length long")
FIELDS = [column.split()[0] for column in HISTORY.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, from five hexadecimal digits to four symbols at a time."""
    digest = F.sha1(payload)
    return F.translate(
        F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def records_per_archive(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """How many records of average size fill one archive."""
    mean = pages.agg(F.avg(F.coalesce(F.octet_length(F.col("html").cast("string")), F.lit(0)))).first()[0]
    return max(1, int(archive_bytes / ((mean or 0) + HEADER_BYTES)))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page below ``folder``, in files of about ``archive_bytes`` before compression.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id becomes the response and the others revisit it.
    ``pages`` has page_id, url and html, and may have captured_at (ISO 8601, UTC).
    A null html is an empty payload, a null url an empty address.  A repeated
    page_id counts as the same page, so all its rows have the same record type.
    """
    captured = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None).cast("string")
    # Line breaks would end a header early.
    one_line = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"[\r\n]", "")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), one_line(F.col("url")).alias("url"),
        one_line(F.coalesce(captured, F.lit(UNDATED))).alias("date"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload")).withColumn("digest", base32_sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    head = F.concat(F.lit(HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    kind = F.when(revisit, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
              "\r\nWARC-Refers-To: "), record_id(F.col("first_id")))).otherwise(F.lit("response"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.col("date"), F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(RECORD_END), block)
    rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_archive(pages, archive_bytes)).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sortable form of an address: host labels reversed, then path and query, without scheme, www and fragment."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + query


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of each record of an unpacked archive, one record in memory at a time."""
    at = 0
    while archive.readline():
        start, headers = at, {}
        at += len("WARC/1.1\r\n")
        while (line := archive.readline()) != b"\r\n":
            name, value = line.decode("utf-8").removesuffix("\r\n").split(": ", 1)
            headers[name] = value
            at += len(line)
        block = archive.read(int(headers["Content-Length"]))
        archive.read(len(RECORD_END))
        at += len("\r\n") + len(block)
        yield start, at - start, headers, block
        at += len(RECORD_END)


def page_of(record: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record or "")
    return int(found[1]) if found else None


def capture(archive: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> tuple:
    url, http = headers["WARC-Target-URI"], block[: block.index(b"\r\n\r\n")].decode("utf-8")
    size = int(re.search(r"Content-Length: (\d+)", http)[1])
    return (url_key(url), headers["WARC-Date"], page_of(headers["WARC-Record-ID"]), url, headers["WARC-Type"],
            page_of(headers.get("WARC-Refers-To")), size, headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            archive, offset, length)


def order(entry: tuple) -> tuple:
    """URL key, time, page (pages without id first), then place in the archives."""
    return entry[0], entry[1], -1 if entry[2] is None else entry[2], entry[8], entry[9]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a loser tree: one comparison per tree level for each entry."""
    k = len(runs)
    at, last = [0] * k, (1,)
    head = lambda r: (0, *order(runs[r][at[r]])) if at[r] < len(runs[r]) else last
    heads, losers = [head(r) for r in range(k)], [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not last:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_history(archives: DataFrame, boundaries: list[tuple[str, str, int]]) -> DataFrame:
    """Captures of all archives in order of URL key and time.

    ``archives`` holds path and content of WARC files.  ``boundaries`` cut the
    order into key ranges.  Columns: those of HISTORY, key_range and place (from
    0 within the range); (key_range, place) orders the whole history.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with gzip.open(io.BytesIO(content)) as archive:
                    run = sorted((capture(path, *record) for record in read_records(archive)), key=order)
                key_range = lambda entry: bisect.bisect_right(boundaries, order(entry)[:3])
                slices = [(i, list(part)) for i, part in groupby(run, key_range)]
                if slices:
                    yield pd.DataFrame({"key_range": [i for i, _ in slices], "run": [
                        [dict(zip(FIELDS, entry)) for entry in part] for _, part in slices]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        merged = pd.DataFrame(merge_runs([[tuple(e[f] for f in FIELDS) for e in run] for run in part["run"]]),
                              columns=FIELDS).astype({"page_id": "Int64", "refers_to": "Int64"})
        return merged.assign(key_range=part["key_range"].iloc[0], place=range(len(merged)))

    fields = ", ".join(column.replace(" ", ": ") for column in HISTORY.split(", "))
    slices = archives.select("path", "content").mapInPandas(index, f"key_range int, run array<struct<{fields}>>")
    return slices.groupBy("key_range").applyInPandas(merge, f"{HISTORY}, key_range int, place long")


@F.pandas_udf(StringType())
def url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def history_boundaries(pages: DataFrame, range_rows: int = RANGE_ROWS) -> list[tuple[str, str, int]]:
    """Keys that cut the pages' captures into ranges of about ``range_rows``.

    A fixed share of the captures is put in order by Spark; of these only every
    SAMPLED_PER_RANGE-th stays on the driver.
    """
    captured = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(UNDATED)
    one_in = max(1, range_rows // SAMPLED_PER_RANGE)
    sample = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(one_in)) == 0).select(
        url_keys(F.coalesce(F.col("url").cast("string"), F.lit(""))).alias("key"),
        F.coalesce(captured, F.lit(UNDATED)).alias("date"), F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page"))
    per_range = max(1, range_rows // one_in)
    ordered = sample.distinct().orderBy("key", "date", "page").toLocalIterator()
    return [tuple(row) for i, row in enumerate(ordered, 1) if i % per_range == 0]


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Write ``pages`` as archives below ``folder``, read them back and return their capture history.

    An empty table gives archives without records and an empty history.
    """
    write_archives(pages, folder, min_revisit_bytes, archive_bytes)
    archives = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return capture_history(archives, history_boundaries(pages, range_rows))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, in order of URL key and time."""
    history = archive_pages(read_table(spark, tables_dir, "pages"), new_output_folder(spark, "archives"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                          "captured_at", "archive", "record_offset", "record_length", "key_range", "place")
