"""Web archives (WARC): writing pages as records and reading archives sequentially.

Every record is a gzip member of its own. The reader decompresses step by step, takes each
record's length from its headers and verifies its payload digest. Pages with equal payloads are
stored once; the others refer to the stored one as revisits.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table, shared_folder, stored

#: Payloads of fewer bytes are stored every time; a revisit record wouldn't be smaller.
MIN_SHARED_BYTES = 100
CHUNK = 1 << 16
GZIP = 31


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every machine reaches, and the path in it."""
    parts = urlparse(uri)
    return fs.FileSystem.from_uri(parts.path if parts.scheme in ("", "file") else uri)


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
               "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {quote(url or '', safe='%:/?#[]@!$&()*+,;=~')}",
               f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(wbits=GZIP)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Members:
    """Decompressed bytes of a gzip file, member by member, a chunk at a time."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.plain, self.member = source, b"", b"", None

    def start(self) -> bool:
        """Go to the next member; false at the end of the file."""
        if not self.packed:
            self.packed = self.source.read(CHUNK)
        self.member = zlib.decompressobj(wbits=GZIP)
        return bool(self.packed)

    def more(self) -> bool:
        """Decompress another chunk of this member; false at its end."""
        if self.member.eof:
            return False
        data = self.member.unconsumed_tail or self.packed or self.source.read(CHUNK)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.plain += self.member.decompress(data, CHUNK)
        self.packed = self.member.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.plain:
            if not self.more():
                raise ValueError("a record ends inside its headers")
        found, self.plain = self.plain.split(mark, 1)
        return found

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its headers say")
            part, self.plain = self.plain[:n], self.plain[n:]
            n -= len(part)
            yield part


def _headers(block: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode().split("\r\n")[1:])}


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(headers, payload length, payload) of each record; a revisit has its full length but no payload.

    Raises ``ValueError`` if a record is cut off, has extra bytes, or doesn't match its digest.
    """
    members = _Members(source)
    while members.start():
        headers = _headers(members.until(b"\r\n\r\n"))
        http = members.until(b"\r\n\r\n")
        length = int(_headers(http)["content-length"])
        rest = int(headers["content-length"]) - len(http) - 4
        digest, parts = hashlib.sha256(), []
        for part in members.take(rest):
            digest.update(part)
            parts.append(part)
        if headers["warc-type"] == "response" and (
                rest != length or f"sha256:{digest.hexdigest()}" != headers["warc-payload-digest"]):
            raise ValueError(f"record {headers['warc-record-id']} doesn't match its digest")
        while members.more():
            pass
        if members.plain != b"\r\n\r\n":
            raise ValueError(f"record {headers['warc-record-id']} is longer than its headers say")
        members.plain = b""
        yield headers, length, b"".join(parts)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into ``folder``; returns their ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id becomes a
    response and the others revisits of it. Null pages have an empty payload. Each attempt at a task
    writes a file of its own and only finished ones are returned. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select(
        "page_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(first, "digest").where("page_id != refers_to")
                .select(F.col("page_id").alias("revisit_id"), "refers_to").distinct())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open_folder(folder)
        files.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    out.write(record_bytes(page_id or "", url, payload, hashlib.sha256(payload).hexdigest(), refers_to))
        yield pd.DataFrame({"path": [path.rsplit("/", 1)[1]]})

    return (pages.join(revisits, F.col("page_id") == F.col("revisit_id"), "left")
            .select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
            .mapInPandas(write, "path string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``archives`` (``path``) names in ``folder``, one row each."""

    def page(urn: str | None) -> str | None:
        return urn.strip("<>").rpartition(":")[2] or None if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open_folder(folder)
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{path}", compression=None) as source:
                    for headers, length, payload in read_records(source):
                        rows.append((page(headers["warc-record-id"]), headers["warc-target-uri"], length,
                                     headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"],
                                     page(headers.get("warc-refers-to")), payload))
                        size += len(payload)
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return (archives.repartition("path").mapInPandas(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string, payload binary")
        .withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")}))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into archives, read them back and report each record."""
    folder = f"{shared_folder(spark)}/archives"
    archives = stored(write_archives(read_table(spark, tables_dir, "pages"), folder))
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
