"""Secret scan that also looks inside encoded text.

Every text is scanned for credentials; then its encoded parts (URL and Unicode
escapes, base64, compressed data) are unwrapped into new layers, which are
scanned and unwrapped in turn until nothing new appears.  A layer seen before
is not entered again, so nested or self-similar encodings end.  A find in a
layer is reported at the place in the text that it was decoded from; in wrapped
base64 these are the lines that hold it.

Documents are independent, so the scan is one narrow pass without a shuffle.
A null text counts as empty.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")

# What counts as a secret: an assigned credential, a cloud access key id, a long hexadecimal string.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_HINT = re.compile(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]")

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_ESCAPED_LINE = re.compile(r"[^\n]*(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})[^\n]*")
# Base64 in one line or wrapped; only the last line may be short.
_BREAK = r"[\x20\t]*\r?\n[\x20\t]*"
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{_BREAK}[A-Za-z0-9+/_-]{{16,}}+)*+(?:{_BREAK}[A-Za-z0-9+/_-]{{1,15}}+)?+={{0,2}}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_SEPARATOR = re.compile(r"[/_-]")
_UTF8 = re.compile(rb"(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})*+")
# The shortest secret is an assigned one: a keyword of 5 characters, a sign and 6 characters.
_SHORTEST = 12
_URL_SAFE = str.maketrans("-_", "+/")

# Compressed layers are unpacked and scanned in pieces of this many bytes, each with the end of the one before.
_PIECE = 1 << 24
_OVERLAP = 1 << 20

SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, layer: int>>"


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    if ("=" in text or ":" in text) and _ASSIGN_HINT.search(text):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


class _Layer:
    """Decoded text; ``starts`` and ``ends`` give each character's place in the original text."""

    def __init__(self, text: str, starts, ends):
        self.text, self.starts, self.ends = text, starts, ends

    def place(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


class _Same:
    """A sequence that holds one value at every index."""

    def __init__(self, value: int):
        self.value = value

    def __getitem__(self, _):
        return self.value


def _unescape(layer: _Layer) -> Iterator[_Layer]:
    if "%" not in layer.text and "\\" not in layer.text:
        return
    for line in _ESCAPED_LINE.finditer(layer.text):
        out, starts, ends = [], [], []
        at = line.start()

        def copy(upto: int) -> None:
            out.append(layer.text[at:upto])
            starts.extend(layer.starts[i] for i in range(at, upto))
            ends.extend(layer.ends[i] for i in range(at, upto))

        for m in _ESCAPES.finditer(layer.text, line.start(), line.end()):
            copy(m.start())
            run = m.group()
            if run[0] == "%":
                raw = binascii.unhexlify(run.replace("%", ""))
                text = raw.decode("utf-8", "replace")
            else:
                raw, text = b"", chr(int(run[2:], 16))
            for i in range(len(text)):
                one = len(raw) == len(text)
                starts.append(layer.starts[m.start() + 3 * i if one else m.start()])
                ends.append(layer.ends[m.start() + 3 * i + 2 if one else m.end() - 1])
            out.append(text)
            at = m.end()
        copy(line.end())
        yield _Layer("".join(out), starts, ends)


def _packed(data: bytes, at: int = 0) -> bool:
    head = data[at : at + 2]
    return head == b"\x1f\x8b" or (len(data) > at + 2 and head[0] == 0x78 and int.from_bytes(head, "big") % 31 == 0)


def _inflated(pieces: Iterable[bytes]) -> Iterator[bytes]:
    unpacker = zlib.decompressobj(wbits=47)
    for piece in pieces:
        while piece and not unpacker.eof:
            yield unpacker.decompress(piece, _PIECE)
            piece = unpacker.unconsumed_tail
    yield unpacker.flush()


def _packed_size(data: bytes) -> int:
    """Size of the gzip or zlib stream that ``data`` begins with, 0 if it is none."""
    unpacker, rest = zlib.decompressobj(wbits=47), data
    try:
        while rest and not unpacker.eof:
            unpacker.decompress(rest, _PIECE)
            rest = unpacker.unconsumed_tail
    except zlib.error:
        return 0
    return len(data) - len(unpacker.unused_data)


def _unpack(data: bytes) -> Iterator[str]:
    """The text under all gzip and zlib layers of ``data``, in overlapping pieces."""
    first, rest = data, iter(())
    while _packed(first):
        inner = _inflated(chain([first], rest))
        try:
            first, rest = next(inner), inner
        except zlib.error:
            break
    decoder, tail = getincrementaldecoder("utf-8")(), ""
    try:
        for piece in chain([first], rest):
            if piece:
                text = tail + decoder.decode(piece)
                yield text
                tail = text[-_OVERLAP:]
    except (UnicodeDecodeError, zlib.error):
        return


def _decode_tokens(layer: _Layer) -> Iterator[_Layer]:
    for m in _BASE64.finditer(layer.text):
        lines = [line.span() for line in _BASE64_LINE.finditer(layer.text, m.start(), m.end())]
        yield from _decode_block(layer, lines, m.end())


def _decode_block(layer: _Layer, lines: list[tuple[int, int]], block_end: int) -> Iterator[_Layer]:
    """Texts in the base64 of ``lines``, which may begin at a line or after a separator.

    Places that are a multiple of four characters apart decode to the same
    bytes, so four decodings serve all of them.
    """
    block = "".join(layer.text[start:end] for start, end in lines)
    edges = list(accumulate((end - start for start, end in lines), initial=0))
    padding = block_end - lines[-1][1]
    rest = layer.text[block_end : block_end + 1]
    decoded: dict[int, bytes] = {}
    read = [0] * 4

    def place(first: int, last: int, begin: int) -> tuple[int, int]:
        """Place of the lines that hold the characters ``first`` to ``last`` of a text that begins at ``begin``."""
        a, b = bisect_right(edges, first) - 1, min(bisect_right(edges, last), len(lines)) - 1
        start = lines[a][0] + max(begin - edges[a], 0)
        return layer.place(start, block_end if b == len(lines) - 1 else lines[b][1])

    for begin in sorted({*edges[:-1], *(m.end() for m in _SEPARATOR.finditer(block))}):
        shift = begin % 4
        if begin < read[shift] or len(block) - begin < 2:
            continue
        if shift not in decoded:
            token = block[shift:].translate(_URL_SAFE)
            token = token[: len(token) - (len(token) % 4 == 1)]
            decoded[shift] = base64.b64decode(token + "=" * (-len(token) % 4))
        data, at = decoded[shift], begin // 4 * 3
        if _packed(data, at):
            used = _packed_size(data[at:])
            if used:
                start, end = place(begin, shift + (at + used - 1) * 4 // 3 + 1, begin)
                for text in _unpack(data[at:]):
                    yield _Layer(text, _Same(start), _Same(end))
                continue
        end = _UTF8.match(data, at).end()
        if len(lines) > 1 and lines[-1][1] - lines[-1][0] < 16 and not padding:
            # The short last line may be a word of the text that follows.
            last = max((edges[-2] - shift) * 3 // 4, at)
            whole = (len(block) - begin) % 4 == 0 or rest in ("", "\r", "\n")
            if not (whole and end == len(data) and data[last:].decode("utf-8", "replace").replace("\n", " ").isprintable()):
                end = min(end, last)
        if end - at < _SHORTEST:
            continue
        read[shift] = shift + end * 4 // 3
        text = data[at:end].decode("utf-8", "replace")
        if len(lines) == 1:
            start, stop = place(begin, begin, begin)
            yield _Layer(text, _Same(start), _Same(stop))
        else:
            firsts = [shift + i * 4 // 3 for i in range(at, end) if data[i] & 0xC0 != 0x80]
            places = [place(first, first + 1, begin) for first in firsts]
            yield _Layer(text, [start for start, _ in places], [stop for _, stop in places])


def _inner(layer: _Layer) -> Iterator[_Layer]:
    return chain(_unescape(layer), _decode_tokens(layer))


def scan(text: str) -> list[dict]:
    """Secrets of a text and of all its decoded layers, each place and kind once, in order of place."""
    found = {(start, KINDS.index(kind), end): 0 for kind, start, end in _matches(text)}
    places = range(len(text))
    whole = _Layer(text, places, range(1, len(text) + 1))
    # Each layer is finished before the next is unpacked, so one piece per depth is held.
    work, seen = [(whole, _inner(whole))], set()
    while work:
        layer, layers = work[-1]
        inner = next(layers, None)
        if inner is None:
            work.pop()
            continue
        if not inner.text or inner.text == layer.text:
            continue
        # The same text elsewhere holds other secrets' places, so the place counts as well.
        key = (sha256(inner.text.encode("utf-8", "surrogatepass")).digest(), inner.place(0, len(inner.text)))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in _matches(inner.text):
            start, end = inner.place(start, end)
            find = (start, KINDS.index(kind), end)
            found[find] = min(found.get(find, len(work)), len(work))
        work.append((inner, _inner(inner)))
    return [
        {"kind": KINDS[kind], "start": start, "end": end, "layer": layer}
        for (start, kind, end), layer in sorted(found.items())
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, place in code points (end exclusive) and layer (0: plain text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "layer": pa.int32()}))
        for batch in batches:
            found = [scan(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets {SCHEMA}")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plain secrets per document, their digest, and all secrets found."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.withColumn("plain", plain).select(
        "doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
