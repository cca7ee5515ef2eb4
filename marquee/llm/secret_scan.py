"""Secret scans that look through encodings.

A document is layer 0 of a worklist. Each layer is scanned, then unwrapped:
URL and Unicode escapes are decoded in place, base64 runs become layers of
their own, and compressed data in them is unpacked. A base64 run goes on over
line ends and is decoded at all four alignments, because words, paths or other
lines may stand right before the encoded data. New layers join the list until
none is left; a layer text met before at the same place is not looked at again,
so loops end. Every character of a layer knows the part of the document that it came
from, and each find is reported as the span of the document that holds it.
"""

from __future__ import annotations

import binascii
import bz2
from collections.abc import Iterator
import hashlib
import lzma
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}")
#: Line ends, also escaped ones as in JSON, with the white space around them.
BREAK = re.compile(r"[\t\x20]*+(?:(?:[\r\n]|\\[rn])[\t\x20]*+)++")
#: The shortest secret, 'token=' and a value of 8, has 14 characters, and 19 in base64.
SHORTEST, SHORTEST_ENCODED = 14, 19
SIGN = "[A-Za-z0-9+/_-]"
ENCODED = re.compile(rf"(?<!{SIGN}){SIGN}++(?:(?:{BREAK.pattern}{SIGN}++)++|(?<={SIGN}{{{SHORTEST_ENCODED}}}))={{0,2}}")
#: Every secret, and every encoding of one in text, is such a run.
PRINTED = re.compile(rb"[\t\n\r\x20-\x7e]{%d}" % SHORTEST)
#: How gzip, zlib, bzip2 and xz data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
#: Unpacked data is read in pieces of this many bytes, each with the end of the one before.
PIECE, OVERLAP = 1 << 22, 1 << 12
#: What may be the beginning of an encoded run or an escape at the end of a piece, read backwards.
UNFINISHED = re.compile(rb"(?:[A-Za-z0-9+/_=%\\{}-]++|[\r\n][\t\x20]*+|[\t\x20]++(?=[\r\n]|[rn]\\))*+")
SPAN = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("layer", T.LongType()),
])

Origin = tuple[np.ndarray, np.ndarray]


def plain_finds(text: str) -> list[tuple[int, int, int]]:
    """Finds in a text as it stands: (start, place in KINDS, end), sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def may_hide(text: str) -> bool:
    """False for texts in which nothing can be encoded."""
    return "%" in text and ESCAPED.search(text) is not None or "\\" in text or next(encoded_runs(text), None) is not None


def unescaped(text: str, origin: Origin) -> tuple[str, Origin] | None:
    """The text with URL and Unicode escapes decoded, or None if nothing changes."""
    starts, ends = origin
    parts, first, last, at = [], [], [], 0
    for m in ESCAPED.finditer(text):
        run = m.group()
        if run[0] == "%":
            new = bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
        else:
            code = int(run[2:].strip("{}"), 16)
            new = chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
        parts += [text[at:m.start()], new]
        if len(run) == 3 * len(new):  # one escape for each character: exact places
            own = (starts[m.start():m.end():3], ends[m.start() + 2:m.end():3])
        else:
            own = (np.full(len(new), starts[m.start()]), np.full(len(new), ends[m.end() - 1]))
        first += [starts[at:m.start()], own[0]]
        last += [ends[at:m.start()], own[1]]
        at = m.end()
    if not parts:
        return None
    return "".join([*parts, text[at:]]), (np.concatenate([*first, starts[at:]]), np.concatenate([*last, ends[at:]]))


def unpacked(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Pieces of the compressed data that ``data`` begins with, and how much of ``data`` it takes (all, until its end is met).

    A piece never ends inside an encoded run: such a run goes to the next
    piece as a whole, so only runs are held at more than a piece's length.
    """
    if data[:1] == b"\x1f":
        reader = zlib.decompressobj(31)
    elif data[:1] == b"\x78":
        reader = zlib.decompressobj(15)
    elif data[:1] == b"B":
        reader = bz2.BZ2Decompressor()
    else:
        reader = lzma.LZMADecompressor()
    rest, held, told = data, bytearray(), 0  # of what is held, ``told`` bytes have been in a piece before
    try:
        while True:
            piece = reader.decompress(rest, PIECE)
            held += piece
            whole = len(held) - UNFINISHED.match(piece[::-1]).end()
            if whole > len(held) - len(piece):
                yield bytes(held[:whole]), len(data) - len(reader.unused_data)
                cut = max(0, whole - OVERLAP)
                del held[:cut]
                told = whole - cut
            rest = getattr(reader, "unconsumed_tail", b"")
            if reader.eof or (not piece and not rest):
                break
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass
    if len(held) > told:
        yield bytes(held), len(data) - len(reader.unused_data)


def encoded_runs(text: str) -> Iterator[tuple[str, np.ndarray, int]]:
    """Each base64 run without its line ends and padding, the places of its characters, and its end with padding."""
    for m in ENCODED.finditer(text):
        if m.end() - m.start() >= SHORTEST_ENCODED:
            cuts = [m.start(), *[at for b in BREAK.finditer(text, m.start(), m.end()) for at in b.span()], m.start() + len(m.group().rstrip("="))]
            lines = list(zip(cuts[::2], cuts[1::2], strict=True))
            if sum(b - a for a, b in lines) >= SHORTEST_ENCODED:
                yield "".join(text[a:b] for a, b in lines), np.concatenate([np.arange(a, b) for a, b in lines]), m.end()


def decoded_runs(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """Layers for the text and the compressed data in each base64 run, one character a byte."""
    starts, ends = origin
    for run, places, stop in encoded_runs(text):
        run = run.replace("-", "+").replace("_", "/")
        for shift in range(4):
            own = run[shift:len(run) - ((len(run) - shift) % 4 == 1)]
            data = binascii.a2b_base64(own + "=" * (-len(own) % 4))
            if PRINTED.search(data):  # four characters hold three bytes
                byte = np.arange(len(data))
                yield data.decode("latin-1"), (starts[places[shift + byte * 4 // 3]], ends[places[shift - (-(byte + 1) * 4 // 3) - 1]])
            for m in PACKED.finditer(data):
                first = starts[places[shift + m.start() * 4 // 3]]
                for piece, used in unpacked(data[m.start():]):
                    if PRINTED.search(piece):
                        upto = m.start() + used
                        last = ends[stop - 1 if upto == len(data) else places[shift - (-upto * 4 // 3) - 1]]
                        yield piece.decode("latin-1"), (np.full(len(piece), first), np.full(len(piece), last))


def inner_layers(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """The layers directly inside a text, none of them empty."""
    new = unescaped(text, origin)
    if new and new[0]:
        yield new
    yield from decoded_runs(text, origin)


def digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def find_secrets(text: str | None) -> list[dict]:
    """All finds of one document, by start, then kind as in KINDS; layer 0 is the text itself."""
    text = text or ""
    found = {(a, k, b): 0 for a, k, b in plain_finds(text)}
    if may_hide(text):
        whole = (np.arange(len(text)), np.arange(1, len(text) + 1))
        seen = {(digest(text), 0, len(text))}
        work = [inner_layers(text, whole)]  # depth first, so that one unpacked piece is held at a time
        while work:
            layer, (starts, ends) = next(work[-1], ("", whole))
            if not layer:
                work.pop()
            elif (mark := (digest(layer), int(starts[0]), int(ends[-1]))) not in seen:
                seen.add(mark)
                for a, k, b in plain_finds(layer):
                    found.setdefault((int(starts[a]), k, int(ends[b - 1])), len(work))
                if may_hide(layer):
                    work.append(inner_layers(layer, (starts, ends)))
    return [{"kind": KINDS[k], "start": a, "end": b, "layer": depth} for (a, k, b), depth in sorted(found.items())]


def scan(df: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Replace ``text`` by ``secrets``: an array of ``kind, start, end, layer``.

    Places are code points of the document, ends exclusive; ``layer`` counts
    the encodings around a find. Null and empty texts hold no secrets. Other
    columns stay; one named like the result is replaced.
    """
    kept = [c for c in df.columns if c not in (text, secrets)]
    schema = T.StructType([*[df.schema[c] for c in kept], T.StructField(secrets, T.ArrayType(SPAN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            found = [find_secrets(t.as_py()) for t in batch.column(names.index(text))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*[batch.column(names.index(c)) for c in kept], pa.array(found, kind)], [*kept, secrets])

    return df.mapInArrow(run, schema)


def redact(df: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping finds become one. Nulls stay null."""

    def clean(value: str | None) -> str | None:
        if value is None:
            return None
        out, at = [], 0
        for span in find_secrets(value):
            if span["start"] >= at:
                out += [value[at:span["start"]], mask]
            at = max(at, span["end"])
        return "".join([*out, value[at:]]) if out else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.names.index(text)
            yield batch.set_column(place, text, pa.array([clean(t.as_py()) for t in batch.column(place)], pa.string()))

    return df.mapInArrow(run, df.schema)
