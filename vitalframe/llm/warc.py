"""Web pages to WARC archives and back.

Crawlers often deliver an archive as one long gzip stream, in which no record
can be read without inflating all that comes before it. The normaliser inflates
each such file once, writes every record as a gzip member of its own, and a
sidecar index says where each record begins and ends.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import scratch_path

#: Payloads smaller than this are always stored in full.
LEAST_REVISIT_BYTES = 0
#: Inflated bytes after which a new archive begins.
ARCHIVE_BYTES = 32 << 20
#: zlib's code for gzip, the compression level, and the compressed bytes read at a time.
GZIP, LEVEL, PIECE = 31, 3, 64 << 10
#: Spark's text writer ends every value with a separator. A gzip member without content is one that readers skip.
EMPTY_MEMBER = zlib.compressobj(LEVEL, wbits=GZIP).flush()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, refers_to string, record_type string, payload_digest string, payload_bytes long"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    fields += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflate(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, in chunks of bounded size."""
    member = zlib.decompressobj(GZIP)
    for start in range(0, len(data), PIECE):
        piece = data[start : start + PIECE]
        while piece:
            yield member.decompress(piece)
            piece = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)


def records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Cuts an inflated archive into its records, each with its header and the two line ends after it."""
    held, wanted = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while True:
            if not wanted:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                wanted = end + 8 + int(header_fields(bytes(held[:end]))["content-length"])
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = 0
    if held:
        raise ValueError("the archive ends within a record")


def header_fields(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _describe(record: bytes) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    fields, (http, _, payload) = header_fields(head), body[:-4].partition(b"\r\n\r\n")
    full = fields["warc-type"] == "response"
    page = [None if u is None else u.removeprefix("<urn:page:").removesuffix(">") or None for u in (fields.get("warc-record-id"), fields.get("warc-refers-to"))]
    label = digest(payload) if full else fields["warc-payload-digest"].removeprefix("sha1:")
    return (*page, fields["warc-type"], label, len(payload) if full else int(header_fields(http)["content-length"]))


def _write_archives(files: DataFrame, path: str) -> None:
    """Write each value of `files`, the bytes of a gzip file, as a file of its own."""
    writer = files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)


def write_pages(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = LEAST_REVISIT_BYTES) -> None:
    """Write the pages (page_id, url, html) as WARC archives, each one gzip stream.

    Of pages with equal payloads of at least `least_revisit` bytes, the one with
    the smallest page_id is a response and the others revisit it. A missing html
    is an empty payload; a missing page_id comes last and has an empty record id.
    """
    named = pages.select(F.col("page_id").cast("string").alias("id"), pages["page_id"], pages["url"], F.coalesce(pages["html"], F.lit("")).cast("binary").alias("payload"))
    named = named.withColumn("sha", F.sha1("payload"))
    firsts = named.groupBy("sha").agg(F.min("page_id").cast("string").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisit = (F.octet_length("payload") >= least_revisit) & ~F.col("id").eqNullSafe(F.col("first"))
    planned = named.join(firsts, "sha", "left").select("id", "url", "payload", F.when(revisit, F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, parts, size = zlib.compressobj(LEVEL, wbits=GZIP), [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to")), strict=True):
                page_id, url, payload, refers_to = (v.as_py() for v in row)
                record = page_record(page_id, url, payload, refers_to, date)
                parts.append(stream.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [b"".join([*parts, stream.flush()])]})
                    stream, parts, size = zlib.compressobj(LEVEL, wbits=GZIP), [], 0
        if size:
            yield pa.RecordBatch.from_pydict({"content": [b"".join([*parts, stream.flush()])]})

    _write_archives(planned.mapInArrow(run, "content binary"), path)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under `source`, however they are compressed, with a gzip member for each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                members = []
                for record in records(inflate(content.as_py())):
                    member = zlib.compressobj(LEVEL, wbits=GZIP)
                    members.append(member.compress(record) + member.flush())
                yield pa.RecordBatch.from_pydict({"content": [b"".join(members)]})

    _write_archives(spark.read.format("binaryFile").load(source).select("content").mapInArrow(run, "content binary"), target)


def index_archives(spark: SparkSession, source: str) -> DataFrame:
    """Reads archives with a member per record: where each record lies, and what its header and payload say."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.partition(" ")[0] for field in INDEX_SCHEMA.split(", ")]
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data, at, rows = memoryview(content.as_py()), 0, []
                while at < len(data):
                    member, record, end = zlib.decompressobj(GZIP), bytearray(), at
                    while not member.eof:
                        piece = data[end : end + PIECE]
                        record += member.decompress(piece)
                        end += len(piece)
                    end -= len(member.unused_data)
                    if record:
                        rows.append((path.as_py(), at, end - at, *_describe(bytes(record))))
                    at = end
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)) if rows else {n: [] for n in names}, schema=arrow_schema)

    text, number = pa.string(), pa.int64()
    arrow_schema = pa.schema([(field.partition(" ")[0], text if field.endswith("string") else number) for field in INDEX_SCHEMA.split(", ")])
    return spark.read.format("binaryFile").load(source).select("path", "content").mapInArrow(run, INDEX_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` under the new folder `folder`: raw archives, normalised ones and their index, which is returned.

    The archives are in `raw` and `records`, the index is a Parquet table in `index`.
    """
    spark = pages.sparkSession
    write_pages(pages, f"{folder}/raw")
    normalise_archives(spark, f"{folder}/raw", f"{folder}/records")
    index_archives(spark, f"{folder}/records").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, as read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = archive_pages(pages, scratch_path(spark))
    kind = pages.schema["page_id"].dataType
    return index.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "archive", "offset", "length")
