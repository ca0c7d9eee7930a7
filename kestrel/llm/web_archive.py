"""Web archives (WARC) written in shards and read back.

A first pass measures each compressed record.  Running totals in page order then
deal the pages to files, so the same pages always give the same files, however
many tasks work on them.  A second pass compresses the records where the pages lie
and sends each to its file, once.  Files appear under a temporary name; each is
renamed once all are written, and the manifest comes last: a folder without a
manifest is not an archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch
from kestrel.operators.common import cumulative
from kestrel.shipping import ship_by_value

FILE_BYTES = 32 << 20
MOST_FILES = 100_000  # files grow beyond their size before there are more
REVISIT_BYTES = 450  # about what a revisit record takes
NO_PAGE = -2**63
PIECE = 1 << 13
WRITTEN_AT = "2000-01-01T00:00:00Z"  # the same for every run, so that files are too
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
MANIFEST = "file string, records long, first_page long, last_page long, bytes long"
SIZES = "page_id long, mark string, payload_bytes long, bytes long"
MEMBERS = "file int, page_id long, mark string, refers_to long, url string, payload_bytes long, member binary"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, mark: str, length: int, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """A response with its ``payload``, or the revisit of page ``refers_to``."""
    name = lambda page: f"<urn:uuid:{hashlib.sha1(f'{page} {mark}'.encode()).hexdigest()[:32]}>"
    revisit = refers_to is not None
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{head}Content-Length: {length}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": written_at,
        "WARC-Target-URI": "".join((url or "urn:unknown").split()), "WARC-Payload-Digest": f"sha1:{mark}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else page_id, "Payload-Length": length}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": refers_to}
    header = "".join(f"{key}: {value}\r\n" for key, value in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member that ends in a zero byte, without that byte: the writer adds it as line end."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    if member[-1]:  # records of 16 MB or more: an empty member follows
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += pack.flush()
    return member[:-1]


def _responses(batches: Iterator[pa.RecordBatch], written_at: str) -> Iterator[list[tuple]]:
    """Page, url, digest, payload length and compressed response of every page, some hundred at a time."""
    for batch in batches:
        rows = []
        for page_id, url, html in zip(*batch.columns):
            page_id, url, payload = page_id.as_py(), url.as_py(), (html.as_py() or "").encode()
            mark = digest(payload)
            rows.append((page_id, url, mark, len(payload), _member(_record(page_id, url, mark, len(payload), payload, None, written_at))))
            if len(rows) == 500:
                yield rows
                rows = []
        if rows:
            yield rows


def _sizes(written_at: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _responses(batches, written_at):
            yield _batch([(page_id, mark, length, len(member) + 1) for page_id, _, mark, length, member in rows],
                         ("page_id", "mark", "payload_bytes", "bytes"), (pa.int64(), pa.string(), pa.int64(), pa.int64()))
    return run


def _deal(starts: list[tuple[int, str]], written_at: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Responses with the number of their file; ``starts`` holds the first page and digest of each."""
    names = ("file", "page_id", "mark", "refers_to", "url", "payload_bytes", "member")
    types = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _responses(batches, written_at):
            yield _batch([(bisect_right(starts, (NO_PAGE if page_id is None else page_id, mark)) - 1, page_id, mark, None, url, length, member)
                          for page_id, url, mark, length, member in rows], names, types)
    return run


def _files(starts: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the number of its file before each notice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("page_id").to_pylist(), batch.column("mark").to_pylist())
            files = [bisect_right(starts, (NO_PAGE if page_id is None else page_id, mark)) - 1 for page_id, mark in keys]
            yield pa.record_batch([pa.array(files, pa.int32()), *batch.columns], names=["file", *batch.schema.names])
    return run


def _settle(written_at: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The final record of each page: rows come sorted, and before a page to be a revisit comes a notice of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notice = None
        for batch in batches:
            files, members = [], []
            for file, page_id, mark, refers_to, url, length, member in zip(*(column.to_pylist() for column in batch.columns)):
                if refers_to is not None:
                    notice = page_id, mark, refers_to
                    continue
                if notice and notice[:2] == (page_id, mark):
                    member = _member(_record(page_id, url, mark, length, b"", notice[2], written_at))
                files.append(file)
                members.append(member)
            yield pa.record_batch([pa.array(files, pa.int32()), pa.array(members, pa.binary())], names=["file", "member"])
    return run


def _batch(rows: list[tuple], names: tuple, types: tuple) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], names=list(names))


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_revisit: int = 0,
                  written_at: str = WRITTEN_AT) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as ``.warc.gz`` files below ``folder``; returns the manifest.

    A null ``html`` is an empty payload.  Of pages with equal payloads of
    ``least_revisit`` bytes or more, the one with the largest ``page_id`` is
    stored and the others are revisits of it.  Rows that repeat that page, and
    equal payloads without any ``page_id``, are all stored.  ``folder`` must not
    hold an archive yet.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "web-archive")
    rows = pages.select("page_id", "url", "html")
    sizes = scratch.save(rows.mapInArrow(_sizes(written_at), SIZES))
    alike = sizes.where(F.col("payload_bytes") >= least_revisit).select("page_id", "mark")
    stored = alike.groupBy("mark").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    notices = scratch.save(alike.join(stored, "mark").where("stored is not null and not page_id <=> stored")
                           .select("page_id", "mark", F.col("stored").alias("refers_to")).distinct())
    # Files are ranges of pages: a running total of record sizes says where each begins.
    page = F.coalesce("page_id", F.lit(NO_PAGE)).alias("page")
    planned = (sizes.select(page, "mark", "bytes").groupBy("page", "mark").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("records"))
               .join(notices.select(page, "mark", F.lit(REVISIT_BYTES).alias("small")), ["page", "mark"], "left")
               .withColumn("bytes", F.coalesce(F.col("small") * F.col("records"), "bytes")))
    total = planned.agg(F.sum("bytes")).first()[0] or 0
    place = F.floor((F.col("cum_bytes") - F.col("bytes")) / max(file_bytes, total // MOST_FILES))
    begun = cumulative(planned, ["page", "mark"], ["bytes"]).groupBy(place.alias("place")).agg(
        F.min(F.struct("page", "mark")).alias("start"), F.sum("records").alias("records"),
        F.min("page").alias("first_page"), F.max("page").alias("last_page")).orderBy("place").collect()
    starts = [tuple(row["start"]) for row in begun]
    dealt = rows.mapInArrow(_deal(starts, written_at), MEMBERS)
    kinds = dict(zip(dealt.columns, (field.dataType for field in dealt.schema)))
    where = scratch.save(notices.mapInArrow(_files(starts), "file int, page_id long, mark string, refers_to long"))
    told = where.select("*", *[F.lit(None).cast(kinds[name]).alias(name) for name in ("url", "payload_bytes", "member")])
    hidden = f"{folder.rstrip('/')}/_writing"
    (told.union(dealt).repartition(max(1, len(starts)), "file")
     .sortWithinPartitions("file", "page_id", "mark", F.col("refers_to").asc_nulls_last(), "url")
     .mapInArrow(_settle(written_at), "file int, member binary")
     .select("file", F.col("member").cast("string").alias("value")).write.partitionBy("file").option("lineSep", "\0").text(hidden))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    system = path(hidden).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = []
    for number, row in enumerate(begun):
        name = f"pages-{number:08d}.warc.gz"
        file, = (x for x in system.listStatus(path(f"{hidden}/file={number}")) if x.isFile())
        if not system.rename(file.getPath(), path(f"{folder}/{name}")):
            raise OSError(f"{folder} already holds {name}")
        listed.append((name, row["records"], *(None if x == NO_PAGE else x for x in (row["first_page"], row["last_page"])), file.getLen()))
    system.delete(path(hidden), True)
    scratch.drop(sizes, notices, where)
    manifest = f"{folder}/manifest"
    spark.createDataFrame(listed, MANIFEST).coalesce(1).write.parquet(manifest)
    return spark.read.parquet(manifest)


def _members(data: memoryview) -> Iterator[bytes]:
    """The uncompressed members of a gzip file."""
    at = 0
    while at < len(data):
        pack, parts = zlib.decompressobj(31), []
        while not pack.eof:
            piece = data[at:at + PIECE]
            if not piece:
                raise ValueError("archive file ends inside a record")
            parts.append(pack.decompress(piece))
            at += len(piece) - len(pack.unused_data)
        yield b"".join(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for record in _members(memoryview(content.as_buffer())):
                if not record:
                    continue
                header, _, rest = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
                block = rest[:int(fields["Content-Length"])]
                if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                payload, number = block.partition(b"\r\n\r\n")[2], lambda key: int(fields[key]) if fields.get(key) else None
                stored = fields["WARC-Type"] == "response"
                rows.append((number("Page-ID"), len(payload) if stored else number("Payload-Length"),
                             digest(payload) if stored else fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], number("Refers-To-Page-ID")))
            if rows:
                yield _batch(rows, names, types)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of an archive: page, payload length and digest, type, and the page it revisits.

    Every file that the manifest lists must be there at its full length, and no other.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    there = files.select(F.substring_index("path", "/", -1).alias("file"), F.col("length").alias("bytes"), F.lit(1).alias("there"))
    wrong = there.join(manifest.withColumn("listed", F.lit(1)), ["file", "bytes"], "full").where("there is null or listed is null").select("file").first()
    if wrong:
        raise ValueError(f"{folder} and its manifest differ in {wrong['file']}")
    return files.select("content").mapInArrow(_read, PAGES)


ship_by_value(__name__)
