"""Fill-in-the-middle training texts by piece tables.

A piece names a buffer and a byte range in it. The buffers, a document's text and the sentinels, never change:
cutting a document splits its piece, an arrangement permutes the pieces, and the inverse permutation brings the document
back. Only writing or hashing a text walks over its pieces, slice by slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT, MARKS = 0, 1
# What stands before the prefix, the middle and the suffix.
SENTINELS = b"<P><M><S>"
WIDTH = 3
# The parts of a text (0 prefix, 1 middle, 2 suffix) in the order in which each form writes them.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
# Bytes looked at in one go; memory beside the text itself doesn't grow with it.
CHUNK = 1 << 20


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


def cut(piece: Piece, *at: int) -> list[Piece]:
    """The piece split at these offsets into its buffer, given in ascending order."""
    edges = (piece.start, *at, piece.end)
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of the form, each behind its sentinel."""
    return [piece for part in ORDERS[form] for piece in (Piece(MARKS, WIDTH * part, WIDTH * part + WIDTH), parts[part])]


def original(output: bytes, form: str) -> list[Piece]:
    """The pieces of `output` that make up the text it was written from."""
    if form == PLAIN:
        return [Piece(TEXT, 0, len(output))]
    # The text holds no sentinel, so the first find of each is the one that was put there.
    starts = [output.index(SENTINELS[WIDTH * part:WIDTH * part + WIDTH]) for part in ORDERS[form]]
    parts = [Piece(TEXT, a + WIDTH, b) for a, b in zip(starts, (*starts[1:], len(output)))]
    return [parts[ORDERS[form].index(part)] for part in range(len(parts))]


def slices(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    buffers = memoryview(text), memoryview(SENTINELS)
    return (buffers[piece.buffer][piece.start:piece.end] for piece in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """Hex SHA-256 of what the pieces spell, without writing it out."""
    total = hashlib.sha256()
    for part in slices(pieces, text):
        total.update(part)
    return total.hexdigest()


def _starts(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, mask) by chunk: the bytes at which a unit, a run of A-Z and a-z or any other single character, starts."""
    in_word = False
    for at in range(0, len(text), CHUNK):
        data = np.frombuffer(text, dtype=np.uint8, count=min(CHUNK, len(text) - at), offset=at)
        letter = ((data | 32) - np.uint8(97)) < 26
        goes_on = letter & np.r_[in_word, letter[:-1]]
        in_word = bool(letter[-1])
        yield at, ~(goes_on | ((data & 0xC0) == 0x80))


def count_units(text: bytes) -> int:
    return sum(int(np.count_nonzero(mask)) for _, mask in _starts(text))


def unit_offset(text: bytes, unit: int) -> int:
    """The byte at which this unit starts, counted from 0; the text's end if it has no more than `unit`."""
    for at, mask in _starts(text):
        found = int(np.count_nonzero(mask))
        if unit < found:
            return at + int(np.flatnonzero(mask)[unit])
        unit -= found
    return len(text)


def count_chars(text: bytes, piece: Piece) -> int:
    """Code points of a piece of the text."""
    ends = ((at, min(at + CHUNK, piece.end)) for at in range(piece.start, piece.end, CHUNK))
    return sum(int(np.count_nonzero((np.frombuffer(text, np.uint8, b - a, a) & 0xC0) != 0x80)) for a, b in ends)


def _numbers(name: str) -> list[int]:
    """Four numbers below 2**32 that are drawn by a name."""
    return np.frombuffer(hashlib.sha256(name.encode()).digest()[:16], dtype=">u4").tolist()


FILLED = "n_units long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
RESTORED = "text string, sha256 string"


def _as_struct(rows: list[tuple], schema: str) -> pa.Array:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    kind = {"long": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, type=kind[k]) for c, k in zip(columns, kinds)], names=list(names))


def fill_middle(doc_id: Column, text: Column, fim_percent: int = 90, spm_percent: int = 20, seed: int = 1) -> Column:
    """A struct of the training text made from a document: n_units, form, prefix_chars, middle_chars, output, output_sha256.

    The document is cut at two of its units (words of A-Z and a-z, or single other characters), each place as likely
    as any other, into prefix, middle and suffix. fim_percent of the documents are rearranged, of these
    spm_percent with the suffix first; the others stay plain, and so do empty texts and those that hold a
    sentinel. prefix_chars and middle_chars are code points, null for plain texts. Where to cut and how to arrange hang on
    seed and doc_id alone, so rows that share both doc_id and text give the same; a null doc_id counts as an empty one. A null text is empty.
    """

    def one(name: str, data: bytes) -> tuple:
        first, second, draw, turn = _numbers(name)
        units = count_units(data)
        whole = Piece(TEXT, 0, len(data))
        if not data or draw % 100 >= fim_percent or any(SENTINELS[i:i + WIDTH] in data for i in range(0, len(SENTINELS), WIDTH)):
            return units, PLAIN, None, None, data, digest([whole], data)
        parts = cut(whole, *(unit_offset(data, at) for at in sorted((first % (units + 1), second % (units + 1)))))
        form = "spm" if turn % 100 < spm_percent else "psm"
        pieces = arranged(parts, form)
        return units, form, count_chars(data, parts[0]), count_chars(data, parts[1]), b"".join(slices(pieces, data)), digest(pieces, data)

    @F.arrow_udf(FILLED)
    def run(names: pa.Array, texts: pa.Array) -> pa.Array:
        return _as_struct([one(name.as_py(), data.as_py()) for name, data in zip(names, texts)], FILLED)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    return run(name, F.coalesce(text, F.lit("")).cast("binary"))


def restore(output: Column, form: Column) -> Column:
    """A struct of the document behind a training text, rebuilt from its output and form alone: text and sha256."""

    @F.arrow_udf(RESTORED)
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = []
        for data, form in zip(outputs, forms):
            data = data.as_py()
            pieces = original(data, form.as_py())
            rows.append((b"".join(slices(pieces, data)), digest(pieces, data)))
        return _as_struct(rows, RESTORED)

    return run(output.cast("binary"), form)
