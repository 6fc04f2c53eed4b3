"""Secrets in texts, also behind layers of encoding.

Each text starts a worklist of layers.  A layer is scanned, and whatever in it
decodes (URL and Unicode escapes, base64, compressed data inside base64)
becomes a further layer, until nothing new decodes.  A layer equal to one of
those it came from is a cycle and is not followed.  Every decoded character
remembers the characters of the text that it came from, so finds in any layer
are reported as spans of the text itself.

What was compressed can be far larger than the text.  It is kept in a temporary
file where it is large and read to its end; finds in it are reported as the span
of the compressed data.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import html
import lzma
import mmap
import re
import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shapes of secrets: key-value assignments, cloud access keys and long hexadecimal strings.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_BYTES, HEX_RUN = bytes(b in b"0123456789abcdef" for b in range(256)), b"\x01" * 24
KINDS = ("assign", "access", "hex")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:\d{1,7}|[xX][0-9A-Fa-f]{1,6});")
# Base64 may be wrapped into lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
URL_SAFE = bytes.maketrans(b"-_", b"+/")
# Every secret, encoded or not, has as many printable characters in a row; wrongly decoded data hardly ever does.
PRINTED = re.compile(rb"[\x20-\x7e]{12}")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\0|x[\x01\x5e\x9c\xda]")
BYTES_ASSIGN, BYTES_ACCESS, BYTES_HEX, BYTES_BASE64 = (
    re.compile(p.pattern.encode(), p.flags & re.IGNORECASE) for p in (ASSIGN, ACCESS, HEX, BASE64)
)
BYTES_ESCAPED = re.compile(ESCAPED.pattern.replace(")+", "){1,1000}").encode())
PIECE = 1 << 16  # bytes decoded at a time
IN_MEMORY = 8 << 20  # larger decoded data is kept in a temporary file

Span = tuple[int, int, int]  # start, kind, end


def find_secrets(text: str) -> list[Span]:
    """Secrets written plainly, as ``(start, kind, end)`` in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    if HEX_RUN in text.encode(errors="surrogatepass").translate(HEX_BYTES):  # much faster than the pattern
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A decoded text; ``starts`` and ``ends`` give each character's span in the original (none: itself)."""

    def __init__(self, text: str, starts=None, ends=None, seen: frozenset[bytes] = frozenset()):
        self.text, self.starts, self.ends = text, starts, ends
        self.seen = seen | {hashlib.sha1(text.encode(errors="surrogatepass")).digest()}

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def inner(self, text: str, starts, ends) -> Layer | None:
        """The layer decoded from this one, or none where that closes a cycle."""
        layer = Layer(text, starts, ends, self.seen)
        return layer if len(layer.seen) > len(self.seen) else None


def _unescape(run: str) -> tuple[str, list[int]] | None:
    """The characters that a run of escapes stands for, and how many characters of the run each took."""
    try:
        if run[0] == "&":
            text = html.unescape(run)
            return (text, [len(run)]) if len(text) == 1 else None
        if run[:2] == "\\u":
            text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
            return text, [12 if ord(c) > 0xFFFF else 6 for c in text]
        width = 3 if run[0] == "%" else 4
        text = bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode()
        return text, [width * len(c.encode()) for c in text]
    except ValueError:
        return None


def unwrap_escapes(layer: Layer) -> Layer | None:
    """The whole layer with its URL and Unicode escapes decoded once; none if it has no valid ones."""
    text, parts, starts, ends, at = layer.text, [], [], [], 0
    if not ("%" in text or "\\" in text or "&#" in text):
        return None

    def copy(start: int, stop: int) -> None:
        parts.append(text[start:stop])
        starts.append(np.arange(start, stop))
        ends.append(np.arange(start + 1, stop + 1))

    for m in ESCAPED.finditer(text):
        if decoded := _unescape(m[0]):
            copy(at, m.start())
            edges = m.start() + np.concatenate(([0], np.cumsum(decoded[1])))
            parts.append(decoded[0])
            starts.append(edges[:-1])
            ends.append(edges[1:])
            at = m.end()
    if not at:
        return None
    copy(at, len(text))
    first, last = np.concatenate(starts), np.concatenate(ends)
    if layer.starts is not None:
        first, last = np.asarray(layer.starts)[first], np.asarray(layer.ends)[last - 1]
    return layer.inner("".join(parts), first, last)


class Output:
    """Takes decoded data in pieces and gives it back as a whole."""

    def __init__(self):
        self.file = tempfile.SpooledTemporaryFile(IN_MEMORY)

    def data(self) -> bytes | mmap.mmap:
        with self.file as file:
            if file.tell() > IN_MEMORY:
                file.flush()
                return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            file.seek(0)
            return file.read()


def _decode(data: bytes | mmap.mmap, start: int, end: int, skip: int) -> bytes | mmap.mmap:
    """A base64 run decoded from one of its first four characters on.

    What stands before the encoded data, such as a path, may look like part of
    it; one of the four ways of decoding is right whatever its length.
    """
    out, rest = Output(), b""
    for at in range(start, end, PIECE):
        rest += data[at : min(at + PIECE, end)].translate(URL_SAFE, b"\r\n\t =")
        if at == start:
            rest = rest[skip:]
        whole = len(rest) // 4 * 4
        out.file.write(binascii.a2b_base64(rest[:whole]))
        rest = rest[whole:]
    if len(rest) > 1:
        out.file.write(binascii.a2b_base64(rest + b"=" * (4 - len(rest))))
    return out.data()


def _inflate(data: bytes | mmap.mmap, at: int) -> tuple[bytes | mmap.mmap, int, bool]:
    """The compressed streams from a place on that directly follow each other, where they end, and whether they do."""
    out = Output()
    while magic := COMPRESSED.match(data, at):
        kind = magic[0][:1]
        stream = bz2.BZ2Decompressor() if kind == b"B" else lzma.LZMADecompressor() if kind == b"\xfd" else zlib.decompressobj(47)
        try:
            while not stream.eof and at < len(data):
                given = data[at : at + PIECE]
                at += len(given)
                while not stream.eof:
                    piece = stream.decompress(given, PIECE)
                    out.file.write(piece)
                    given = getattr(stream, "unconsumed_tail", b"")
                    if len(piece) < PIECE and not given:
                        break
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            return out.data(), at, False
        if not stream.eof:
            return out.data(), at, False
        at -= len(stream.unused_data)
    return out.data(), at, True


def inflated(data: bytes | mmap.mmap) -> Iterator[tuple[int, int, bytes | mmap.mmap, bool]]:
    """Start, end and content of compressed data, wherever it begins, and whether it could be read to its end."""
    at = 0
    while magic := COMPRESSED.search(data, at):
        content, end, whole = _inflate(data, magic.start())
        # Two bytes alone may look like the start of a stream by chance.
        if PRINTED.search(content) or not whole and len(magic[0]) > 2:
            yield magic.start(), end, content, whole
        at = end if whole else magic.end()


def _unescape_bytes(run: bytes) -> bytes:
    if run[:1] == b"&":
        return html.unescape(run.decode()).encode(errors="surrogatepass")
    if run[:2] == b"\\u":
        units = bytes.fromhex(run.replace(b"\\u", b"").decode())
        return units.decode("utf-16-be", "surrogatepass").encode(errors="surrogatepass")
    return bytes.fromhex(run.replace(b"%", b"").replace(b"\\x", b"").decode())


def inner_data(data: bytes | mmap.mmap) -> Iterator[tuple[bytes | mmap.mmap, bool]]:
    """Everything that decodes in decoded data, one layer at a time, and whether it was read to its end."""
    for _, _, content, whole in inflated(data):
        yield content, whole
    if any(data.find(c) >= 0 for c in (b"%", b"\\", b"&#")) and BYTES_ESCAPED.search(data):
        out, at = Output(), 0
        for m in BYTES_ESCAPED.finditer(data):
            for start in range(at, m.start(), PIECE):
                out.file.write(data[start : min(start + PIECE, m.start())])
            out.file.write(_unescape_bytes(m[0]))
            at = m.end()
        for start in range(at, len(data), PIECE):
            out.file.write(data[start : start + PIECE])
        yield out.data(), True
    for m in BYTES_BASE64.finditer(data):
        for skip in range(4):
            decoded = _decode(data, m.start(), m.end(), skip)
            if PRINTED.search(decoded) or COMPRESSED.search(decoded):
                yield decoded, True


def kinds_within(data: bytes | mmap.mmap) -> tuple[set[int], bool]:
    """Kinds of the secrets in decompressed data and all its layers, and whether every layer was read to its end."""
    kinds, complete, seen, work = set(), True, {hashlib.sha1(b"").digest()}, [iter([(data, True)])]
    while work:
        layer, whole = next(work[-1], (None, True))
        complete &= whole
        if layer is None:
            work.pop()
        elif (own := hashlib.sha1(layer).digest()) not in seen:
            assigns = layer.find(b"=") >= 0 or layer.find(b":") >= 0
            if assigns and any(len(m[2]) >= MIN_ASSIGNED for m in BYTES_ASSIGN.finditer(layer)):
                kinds.add(0)
            if layer.find(b"AKIA") >= 0 and any(m.end() - m.start() >= MIN_ACCESS for m in BYTES_ACCESS.finditer(layer)):
                kinds.add(1)
            if BYTES_HEX.search(layer):
                kinds.add(2)
            seen.add(own)
            work.append(inner_data(layer))
    return kinds, complete


def unwrap_base64(layer: Layer) -> tuple[list[Layer], set[Span], bool]:
    """Layers of text in base64, secrets in compressed data in base64, and whether all of that was read to its end."""
    out, spans, complete = [], set(), True
    for m in BASE64.finditer(layer.text):
        run = m[0].encode()
        places = m.start() + np.flatnonzero(np.frombuffer(run, np.uint8) > 32) if b"\n" in run else np.arange(m.start(), m.end())
        for skip in range(4):
            data = _decode(run, 0, len(run), skip)
            if PRINTED.search(data):
                at = np.arange(len(data))
                first, last = places[skip + at * 4 // 3], places[skip + (at * 4 + 6) // 3 - 1]
                if layer.starts is None:
                    starts, ends = first, last + 1
                else:
                    starts, ends = np.asarray(layer.starts)[first], np.asarray(layer.ends)[last]
                # Secrets are ASCII, so each byte can stand for a character.
                if inner := layer.inner(str(data, "latin-1"), starts, ends):
                    out.append(inner)
            for start, end, content, whole in inflated(data):
                kinds, inner_whole = kinds_within(content)
                complete &= whole and inner_whole
                stop = m.end() if end == len(data) else int(places[skip + (end * 4 + 2) // 3 - 1]) + 1
                first, last = layer.origin(int(places[skip + start * 4 // 3]), stop)
                spans |= {(first, kind, last) for kind in kinds}
    return out, spans, complete


def scan_text(text: str) -> tuple[list[Span], list[Span], bool]:
    """Plain secrets, all secrets of all layers as spans of the text, and whether every layer was read to its end."""
    base = find_secrets(text)
    spans, work, complete, seen = set(base), [Layer(text)], True, set()

    def queue(layer: Layer) -> None:
        """Unescaping leaves base64 as it is, so a layer is often reached in two ways; it is scanned once."""
        key = hashlib.sha1(layer.text.encode(errors="surrogatepass"))
        key.update(np.asarray(layer.starts, np.int64))
        if key.digest() not in seen:
            seen.add(key.digest())
            work.append(layer)

    while work:
        layer = work.pop()
        if layer.starts is not None:
            for start, kind, end in find_secrets(layer.text):
                first, last = layer.origin(start, end)
                spans.add((first, kind, last))
        if escaped := unwrap_escapes(layer):
            queue(escaped)
        inner, compressed, whole = unwrap_base64(layer)
        for found in inner:
            queue(found)
        spans |= compressed
        complete &= whole
    return base, sorted(spans), complete


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_assign", "n_access", "n_hex")]
    + [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    + [T.StructField("read_whole", T.BooleanType())]
)


@F.pandas_udf(FOUND)
def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            base, spans, complete = scan_text(text or "")
            counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans), complete))
        yield pd.DataFrame(rows, columns=FOUND.names)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts of plain secrets and spans of all secrets per document.

    Spans count code points, end exclusive.  A null or empty text has none.
    Repeated rows give repeated results, an empty table an empty one; columns
    other than ``doc_id`` and ``text`` are ignored.  ``read_whole`` is false
    where compressed data is damaged or ends too early, so only its start could be read.
    """
    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret, in whatever layer, replaced by a mark; overlapping spans become one."""
    out, at = [], 0
    for start, _, end in scan_text(text)[1]:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else redact(t) for t in texts], dtype=object)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced by a mark; a null text stays null and other columns stay as they are."""
    return docs.withColumn("text", redacted("text"))


def scan_documents_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents of a corpus folder."""
    return scan_documents(spark.read.parquet(f"{folder}/documents.parquet"))
