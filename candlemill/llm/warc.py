"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so a reader can seek to its offset. All I/O goes through Spark's built-in
writer and reader, so each task's output is committed atomically on any file system available to the session.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from candlemill.files import HadoopFileSystem
from candlemill.llm.frames import broadcast_if_small
from candlemill.llm.words import to_utf8_bytes
from candlemill.llm.workers import map_rows

RECORD_SCHEMA = (
    "file string, offset long, length long, page_id long, record_type string, url string, warc_date string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)

# The revisit profile that the WARC 1.1 standard defines for an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_PAGE_RECORD = re.compile(r"<urn:page:(-?\d+)>")

_DECOMPRESS_CHUNK_BYTES = 1 << 13
_MAX_CONCURRENT_RENAMES = 32


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:sha1:{digest}>" if page_id is None else f"<urn:page:{page_id}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use as a header value, preventing header injection through line breaks."""
    return quote(url or "about:blank", _URL_PUNCTUATION)


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def format_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    original: Mapping | None,
) -> bytes:
    """Serialize a response record, or a revisit record with only HTTP headers if the `original` capture is given."""
    digest = _payload_digest(payload)
    block = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["page_id"], digest)
        headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = original["date"]
    else:
        block += payload
    return (
        _head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _pack_archives(members: Iterable[bytes], file_bytes: int) -> Iterator[bytearray]:
    """Pack gzip members into archives of at most `file_bytes`. An oversized member gets its own archive."""
    archive = bytearray()
    for member in members:
        if archive and len(archive) + len(member) > file_bytes:
            yield archive
            archive = bytearray()
        archive += member
    if archive:
        yield archive


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record so that it ends in a zero byte, which Spark's text writer can then emit as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    16 MB or more, so an empty member is appended to those.
    """
    member = gzip.compress(record, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    """Rename Spark's part files to `.warc.gz` concurrently, since each rename is a round trip to storage."""
    fs = HadoopFileSystem(spark, folder)
    part_paths = [f"{folder}/{name}" for name in fs.names(folder)]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda path: fs.move(path, f"{path.removesuffix('.txt')}.warc.gz"),
                part_paths,
            )
        )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` capture that each duplicate refers to. The aggregation uses digests, not full payloads."""
    hashed = captures.withColumn("digest", unhex(sha1("payload")))
    by_digest = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    candidates = by_digest.agg(
        F.max(struct("page_id", "url", "date")).alias("original"),
        count("*").alias("count"),
    )
    originals = candidates.filter("count > 1 AND original.page_id IS NOT NULL").select(
        "digest", "original.*"
    )
    joined = hashed.alias("own").join(
        broadcast_if_small(originals).alias("first"), "digest", "left"
    )
    is_revisit = col("first.page_id").isNotNull() & ~col("first.page_id").eqNullSafe(
        col("own.page_id")
    )
    original = when(is_revisit, struct("first.page_id", "first.url", "first.date"))
    return joined.select(
        "own.page_id", "own.url", "own.date", "payload", original.alias("original")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = 32 << 20,
    compression_level: int = 3,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: every row with the highest page ID becomes a
    response record and the rest become revisit records. `captured_at` is a timezone-naive UTC timestamp.
    Write and read tasks hold a whole file in memory, so files are capped at `file_bytes` unless one record is larger.

    Null HTML defaults to an empty payload, a null or empty URL to `about:blank` and a null timestamp to the Unix
    epoch. A page with a null ID can be a revisit but never an original. Other columns are ignored, and empty input
    produces archives with no records.
    """
    # Unlike `date_format`, a cast bypasses the session time zone, in which the timestamp may not exist.
    timestamp = coalesce(
        captured_at.cast("timestamp_ntz").cast("string"), lit("1970-01-01 00:00:00")
    )
    date = concat(
        translate(substring(timestamp, 1, len("yyyy-MM-dd HH:mm:ss")), " ", "T"),
        lit("Z"),
    )
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        date.alias("date"),
        to_utf8_bytes("html").alias("payload"),
    )

    def compress_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        members = (
            _compress_record(format_record(*row), compression_level) for row in rows
        )
        return (
            (memoryview(archive)[:-1],)
            for archive in _pack_archives(members, file_bytes)
        )

    archives = map_rows(
        _with_originals(captures, min_revisit_bytes),
        compress_partition,
        "archive binary",
        results_per_batch=1,
    )
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep="\0")
    _rename_part_files(pages.sparkSession, folder)


def _iter_gzip_members(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    view, offset = memoryview(archive), 0
    while offset < len(view):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end == len(view):
                raise ValueError(f"the member at byte {offset} is cut off")
            chunks.append(
                decompressor.decompress(view[end : end + _DECOMPRESS_CHUNK_BYTES])
            )
            end = min(end + _DECOMPRESS_CHUNK_BYTES, len(view))
        end -= len(decompressor.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_page_id(record_id: str | None) -> int | None:
    match = _PAGE_RECORD.fullmatch(record_id or "")
    return int(match[1]) if match else None


def parse_record(record: bytes) -> tuple:
    """Parse a record into the `RECORD_SCHEMA` fields from `page_id` onward, verifying a response's SHA-1 digest."""
    headers, body = _split_headers(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(headers.get("content-length", 0)) :] != _BLANK_LINE
    ):
        raise ValueError("a gzip member does not hold exactly one record")
    block = body.removesuffix(_BLANK_LINE)
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        payload = None
    else:
        size = len(payload)
        expected_digest = digest
        digest = _payload_digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} does not have its stated digest"
            )
    page_id = _parse_page_id(headers.get("warc-record-id"))
    refers_to = _parse_page_id(headers.get("warc-refers-to"))
    metadata = (
        headers.get(name) for name in ("warc-type", "warc-target-uri", "warc-date")
    )
    return page_id, *metadata, size, digest, refers_to, payload


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder's `.warc.gz` files as one row per record, with the `file`, `offset` and `length` that locate it.

    Revisit records have the size and digest of the full payload, but a null `payload`. Each task loads one whole
    file at a time. A corrupt file fails the job with an error naming the file, rather than silently dropping records.
    """

    def parse_partition(archives: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in archives:
            file_name = path.rpartition("/")[2]
            try:
                for offset, length, record in _iter_gzip_members(content):
                    if record:
                        *metadata, payload = parse_record(record)
                        yield file_name, offset, length, *metadata, (
                            payload if with_payloads else None
                        )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return map_rows(archives.select("path", "content"), parse_partition, RECORD_SCHEMA)
