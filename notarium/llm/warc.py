"""Web archives (WARC): write pages as records, and a Spark data source that reads them back.

The reader plans whole files into partitions. Predicates on the record type and other headers are pushed
down to it: a record's headers are parsed first, and the content of one that they rule out is passed
over. The same holds for all payloads when they are not asked for.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith

from notarium.session import cut_lineage, fresh_dir

SCHEMA = """record_id string, record_type string, target_uri string, refers_to string, payload_digest string,
payload_bytes long, payload binary"""
HEADER_COLUMNS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
_SKIPPED_AT_ONCE = 1 << 20


def write_archive(pages: DataFrame, path: str, min_shared_bytes: int = 1000) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzipped WARC files in folder ``path``.

    Of pages with equal payloads of at least ``min_shared_bytes`` the one with the largest page_id is
    stored, as a response; the others become revisit records that refer to it. A null html is an empty
    payload, and a null url gives a record without one. A page without a page_id gets a record id made from
    its url and payload.
    """
    payload = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(payload), F.sha1(payload.cast("binary"))
    digests = cut_lineage(pages.select("page_id", digest.alias("digest"), size.alias("size")).where(f"size >= {min_shared_bytes}"), "payload-digests")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("stored_id is not null and not page_id <=> stored_id").select(
        F.col("page_id").alias("of"), F.col("digest").alias("same"), "stored_id"
    ).distinct()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    again = F.col("stored_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", size), F.lit("\r\n"))
    body = F.when(again, http).otherwise(F.concat(http, payload))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.coalesce(F.col("page_id").cast("string"), F.sha1(F.to_json(F.struct("url", "digest")))))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(
            line("WARC-Refers-To", record_id(F.col("stored_id"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
    )
    digested = pages.select("page_id", "url", "html", digest.alias("digest"))
    # A page_id can occur with several payloads, of which only the shared one may be left out.
    same = digested["page_id"].eqNullSafe(revisits["of"]) & (digested["digest"] == revisits["same"])
    records = digested.join(revisits, same, "left").select(F.concat(headers, body))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"[a-z][a-z0-9+.-]+:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def _headers(file: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the next blank line, by lower-case name, and the bytes that were read."""
    found, size, name = {}, 0, None
    while line := file.readline():
        size += len(line)
        text = line.rstrip(b"\r\n").decode("utf-8", "replace")
        if not text:
            break
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            found[name := name.strip().lower()] = value.strip()
    return found, size


def read_records(file: io.BufferedReader, wanted, with_payload: bool) -> Iterator[tuple]:
    """The records of one archive as rows of ``SCHEMA``, of those whose headers are ``wanted``."""
    while start := file.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {start[:40]!r}")
        headers, _ = _headers(file)
        left = int(headers["content-length"])
        payload = size = None
        row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
        if wanted(row):
            size = left
            if headers.get("content-type", "").startswith("application/http"):
                http, read = _headers(file)
                left -= read
                size = int(http.get("content-length", left)) if row["record_type"] == "revisit" else left
            if with_payload:
                payload = file.read(left)
                left -= len(payload)
            yield (*row.values(), size, payload)
        while left:
            passed = len(file.read(min(left, _SKIPPED_AT_ONCE)))
            if not passed:
                raise ValueError("the archive ends within a record")
            left -= passed


@dataclass
class ArchiveFiles(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionbytes", 64 << 20))
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with given values; Spark applies the rest."""
        kinds = {EqualTo: "value", In: "value", StringStartsWith: "value", IsNotNull: None}
        for one in filters:
            column = getattr(one, "attribute", ())
            if type(one) in kinds and len(column) == 1 and column[0] in HEADER_COLUMNS:
                self.tests.append((column[0], type(one).__name__, getattr(one, kinds[type(one)] or "", None)))
            else:
                yield one

    def _wanted(self, row: dict[str, str | None]) -> bool:
        checks = {
            "EqualTo": lambda have, value: have == value, "In": lambda have, value: have in value,
            "StringStartsWith": lambda have, value: have.startswith(value), "IsNotNull": lambda have, value: True,
        }
        return all(row[column] is not None and checks[kind](row[column], value) for column, kind, value in self.tests)

    def partitions(self) -> list[ArchiveFiles]:
        """Group the files by size; a file is never split, as a payload may look like a record's start."""
        store, path = _file_system(self.path)
        info = store.get_file_info(path)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path)
        groups, size = [], self.partition_bytes
        for file in files:
            if size + file.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [ArchiveFiles(paths) for paths in groups] or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        store, _ = _file_system(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw:
                plain = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from read_records(io.BufferedReader(plain, 1 << 20), self._wanted, self.with_payload)


class ArchiveSource(DataSource):
    """``spark.read.format("warc")``; options: ``payload`` (true), ``partitionBytes`` (64 MB)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader({k.lower(): v for k, v in self.options.items()})


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``path``. Turns on filter pushdown for the session's Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and list what the archive holds.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri). The digest of a
    response is taken from the payload read back, that of a revisit, which has none, from its header.
    """
    path = fresh_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    responses = read_archive(spark, path).where("record_type = 'response'")
    revisits = read_archive(spark, path, payload=False).where("record_type = 'revisit'")
    listed = responses.withColumn("digest", F.sha1("payload")).drop("payload").union(
        revisits.withColumn("digest", F.substring_index("payload_digest", ":", -1)).drop("payload")
    )
    return listed.select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), "target_uri",
    )
