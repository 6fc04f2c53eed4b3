"""Web archives: writing pages as WARC records, normalising archives and reading them by offset.

Some writers compress a whole archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own and lists the members' offsets in a file
beside the archive, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.session import checkpointed, new_run_dir

CHUNK = 1 << 20
BREAK = b"\r\n\r\n"
RECORDS_PER_ARCHIVE = 10_000


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, or of a local path, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page but leaves out the payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + BREAK
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or 'urn:none').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    ]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    headers.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(headers).encode() + BREAK + http + payload + BREAK


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a header block, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def inflated(stream) -> Iterator[bytes]:
    """Decompressed chunks of a gzip stream of one or more members."""
    member, waiting = zlib.decompressobj(31), b""
    while data := waiting or stream.read(CHUNK):
        yield member.decompress(data, CHUNK)
        waiting = member.unconsumed_tail
        if member.eof:
            waiting, member = member.unused_data, zlib.decompressobj(31)


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an uncompressed archive, holding one record and one chunk at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (head := held.find(BREAK)) >= 0:
            end = head + 2 * len(BREAK) + int(fields(bytes(held[:head]))["content-length"])
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def write_monolithic(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id, url, html, refers_to``) as archives of one gzip stream each; returns their ``path``.

    Every attempt of a task writes files of its own name, and only those of
    finished tasks are returned, so lost executors leave no half archive behind.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = gzip = None
        number = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                if stream is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, local = opened(path)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    stream, gzip = system.open_output_stream(local, compression=None), zlib.compressobj(wbits=31)
                ids = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                page, original = ids
                stream.write(gzip.compress(record(page, url, html, original)))
                number += 1
                if number % RECORDS_PER_ARCHIVE == 0:
                    stream.write(gzip.flush())
                    stream.close()
                    stream = None
                    yield pd.DataFrame({"path": [path]})
        if stream is not None:
            stream.write(gzip.flush())
            stream.close()
            yield pd.DataFrame({"path": [path]})

    return checkpointed(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "path string"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with a gzip member per record; returns the new ``path`` and its ``index``.

    The index is a text file with a line ``offset length record-id`` for every
    record.  An archive is read once, in chunks.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, local = opened(path)
                system.create_dir(local.rpartition("/")[0], recursive=True)
                from_system, from_local = opened(source)
                offset = 0
                with (
                    from_system.open_input_stream(from_local, compression=None) as stream,
                    system.open_output_stream(local, compression=None) as out,
                    system.open_output_stream(f"{local}.index", compression=None) as index,
                ):
                    for whole in records(inflated(stream)):
                        member = zlib.compressobj(wbits=31)
                        data = member.compress(whole) + member.flush()
                        out.write(data)
                        name = fields(whole[: whole.index(BREAK)])["warc-record-id"]
                        index.write(f"{offset} {len(data)} {name}\n".encode())
                        offset += len(data)
                yield pd.DataFrame({"path": [path], "index": [f"{path}.index"]})

    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return checkpointed(spread.mapInPandas(rewrite, "path string, index string"))


READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, verified boolean"


def read_by_offset(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read alone at its offset.

    ``verified`` tells whether a stored payload has the digest and length that its headers state.
    """

    def page(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, index in zip(batch["path"], batch["index"]):
                system, local = opened(path)
                with system.open_input_stream(opened(index)[1], compression=None) as stream:
                    entries = [line.split(maxsplit=2) for line in stream.read().decode().splitlines()]
                rows = []
                with system.open_input_file(local) as file:
                    for offset, length, _ in entries:
                        whole = zlib.decompress(file.read_at(int(length), int(offset)), 31)
                        head, _, block = whole.partition(BREAK)
                        http, _, payload = block[: -len(BREAK)].partition(BREAK)
                        warc, size = fields(head), int(fields(http)["content-length"])
                        digest = warc["warc-payload-digest"].partition(":")[2]
                        stored = warc["warc-type"] == "response"
                        sha = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        right = not stored or (len(payload) == size and sha == digest)
                        ids = page(warc["warc-record-id"]), page(warc.get("warc-refers-to"))
                        rows.append((ids[0], size, digest, warc["warc-type"], ids[1], right))
                names = [c.split()[0] for c in READ.split(", ")]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, READ)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with equal html, all but the one with the largest id refer to that one."""
    html = F.coalesce("html", F.lit("")).alias("html")
    hashed = pages.select("page_id", "url", html).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copied = hashed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copied = checkpointed(copied.select("digest", "original"))
    return hashed.join(copied, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to")
    )


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages under a new folder, normalise the archives and read every record back.

    A null html is an empty payload.  Rows with a null id are stored whole.
    Repeated rows give one record each, an empty table gives no archive and an
    empty result; columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    written = write_monolithic(with_originals(pages), f"{folder}/written")
    return read_by_offset(normalise(written, f"{folder}/normalised"))


def archive_round_trip_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All pages of a corpus folder, as read back from their archives in the shared work folder."""
    return archive_round_trip(spark.read.parquet(f"{folder}/pages.parquet"), new_run_dir(spark, "warc"))
