"""Pack tokenised documents into fixed-length training sequences by minimum bin slack.

Each task packs the documents of its own partition, a buffer of tokens at a
time, so packing needs no shuffle and no step sees the whole corpus. Documents
longer than a sequence first give full sequences; what is left of each
document is a piece shorter than a sequence. A subset-sum dynamic program over
the counts of the remaining piece lengths, held as one bit per reachable sum, then picks the
multiset of lengths that fills a sequence closest to its capacity. Sequences that
can't be filled exactly wait for the next buffer; at the end of a partition the
waiting pieces are laid end to end, cut where a sequence ends, and the last
stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens that a task gathers before it packs them.
BUFFER_TOKENS = 2_000_000
# Words whose ids a process keeps at hand before it starts afresh.
KNOWN_WORDS = 1_000_000
# A task's sequences are numbered from its partition number shifted by this many bits.
SEQUENCE_BITS = 33


class WordTokenizer:
    """Token ids of UTF-8 texts, for a lower-casing vocabulary that drops white space.

    Such a tokenizer encodes each stretch between white space on its own, so
    each distinct one is encoded once and its ids are kept as packed bytes. Nothing is
    assumed about a stretch but this: punctuation after a letter or digit starts a new
    token, and a stretch of letters alone is one word, whose last token ends it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        # "<|" may open a special token, which must keep its case.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = set().union(*split).difference(self.known)
        if fresh:
            self._learn(fresh)
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def _learn(self, stretches: set[bytes]) -> None:
        parts = {}
        for stretch in stretches:
            core = stretch.rstrip(b".,!#$%&*")
            if len(core) < len(stretch) and core[-1:].isalnum() and b"<|" not in core:
                parts[stretch] = core, stretch[len(core):]
        wanted = (stretches - parts.keys()).union(*parts.values()).difference(self.known)
        words, others = [], []
        for part in wanted:
            (words if part.decode().isalpha() else others).append(part)
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(words):
                self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(words, [0, *ends], ends))
            else:
                others += words
        for part, coded in zip(others, self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)):
            self.known[part] = np.array(coded.ids, dtype="<u4").tobytes()
        for stretch, (core, tail) in parts.items():
            self.known[stretch] = self.known[core] + self.known[tail]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process, so that tasks which follow each other share the words it knows."""
    return WordTokenizer(path)


def fullest(counts: dict[int, int], capacity: int) -> tuple[int, dict[int, int]]:
    """The largest sum up to capacity of a multiset of lengths, and how often it takes each length.

    counts says how many pieces of each length there are. Bit s of `reach` is
    set when some choice adds up to s; long lengths come first, so short ones are left
    for later gaps, and the search ends at the first exact fill.
    """
    reach, steps, whole = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left:
            take = min(take, left)
            grown = (reach | reach << (take * length)) & whole
            if grown != reach:
                steps.append((length, take, reach))
                reach = grown
            left -= take
            take *= 2
        if reach >> capacity & 1:
            break
    total = best = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] += take
            best -= take * length
    return total, dict(chosen)


class _Packer:
    """Deals the pieces of one partition to sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)  # by length: (document, start)
        self.rows: list[tuple] = []  # (document, start, length, sequence, offset)

    def add(self, document: int, length: int) -> None:
        full = length - length % self.capacity
        for start in range(0, full, self.capacity):
            self.rows.append((document, start, self.capacity, self._next(), 0))
        if length > full:
            self.waiting[length - full].append((document, full))

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def fill(self) -> None:
        """Form sequences as long as the waiting pieces fill one exactly."""
        while self.waiting:
            total, chosen = fullest({n: len(p) for n, p in self.waiting.items()}, self.capacity)
            if total < self.capacity:
                break
            for _ in range(min(len(self.waiting[n]) // c for n, c in chosen.items())):
                sequence, offset = self._next(), 0
                for length, count in chosen.items():
                    for _ in range(count):
                        self.rows.append((*self.waiting[length].pop(), length, sequence, offset))
                        offset += length
            for length in chosen:
                if not self.waiting[length]:
                    del self.waiting[length]

    def finish(self) -> None:
        """Lay the waiting pieces end to end; cut them at sequence ends, and the last stretch into powers of two."""
        pieces = [(d, s, n) for n in sorted(self.waiting, reverse=True) for d, s in self.waiting[n]]
        self.waiting.clear()
        rest = sum(n for _, _, n in pieces)
        room = offset = 0
        for document, start, length in pieces:
            while length:
                if not room:
                    room = self.capacity if rest >= self.capacity else 1 << (rest.bit_length() - 1)
                    sequence, offset = self._next(), 0
                part = min(room, length)
                self.rows.append((document, start, part, sequence, offset))
                start, length, offset, room, rest = start + part, length - part, offset + part, room - part, rest - part


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): one row per piece of a document.

    A document's tokens are its ids and then end_id. ids holds the piece's tokens
    as little-endian unsigned 32-bit integers; start counts the document's tokens before it and offset
    the sequence's. Every token lies in exactly one piece. A null text counts as empty: its only token is end_id.
    Each row is a document of its own, also when it repeats a doc_id or has none. An empty table gives no pieces.
    docs should be a stored table: a task that runs again must see the same rows in the same order.
    """
    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        packer = _Packer(capacity, TaskContext.get().partitionId() << SEQUENCE_BITS)
        docs_here: dict[int, tuple] = {}  # number: (doc_id, tokens of four bytes)
        end = end_id.to_bytes(4, "little")
        gathered = number = 0

        def placed() -> Iterator[pa.RecordBatch]:
            rows, packer.rows = packer.rows, []
            for at in range(0, len(rows), 4096):
                part = rows[at:at + 4096]
                pieces = [(s, n, docs_here[d][1][4 * s:4 * (s + n)], len(docs_here[d][1]) // 4, q, o) for d, s, n, q, o in part]
                ids = pa.array([docs_here[d][0] for d, *_ in part], type=id_type)
                values = [pa.array(v, type=f.type) for v, f in zip(zip(*pieces), schema)]
                yield pa.RecordBatch.from_arrays([ids, *values], ["doc_id", *schema.names])
            waiting = {d for pieces in packer.waiting.values() for d, _ in pieces}
            for done in docs_here.keys() - waiting:
                del docs_here[done]

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = [t or b"" for t in some.column("text").to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    docs_here[number] = (doc_id, ids + end)
                    packer.add(number, len(ids) // 4 + 1)
                    number += 1
                    gathered += len(ids) // 4 + 1
                if gathered >= BUFFER_TOKENS:
                    packer.fill()
                    yield from placed()
                    gathered = 0
        if number:
            packer.fill()
            packer.finish()
            yield from placed()

    return columns.mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packing_plan(pieces: DataFrame) -> DataFrame:
    """The pieces without their tokens, but with the CRC-32 of them."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
