"""Packing: exact round trip of all tokens, little padding, and the subset-sum search against brute force."""

import os
import random
from itertools import product

import numpy as np
import pytest

from contrail.llm.packing import WordTokenizer, fullest, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "a\x1cb\xa0c d é it's \x85 x​y ’s I'm 12ab", "<|startof text|> < |endoftext|>x<|endoftext|>. <|ENDOFTEXT|>!", "İ K ß ä a ́b",
    "it's. 'sun, don't!! x.) '.. a.,!b 12. É. É. 's! _a. ²³.", "ǅ ﬁ. ªº中文。 中. ก็ ١٢. Ⅷ.", "", " \n",
]


def test_stretches_encode_like_whole_texts():
    tokenizer = WordTokenizer(PATH)
    want = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in ODD]
    assert [np.frombuffer(i, dtype="<u4").tolist() for i in tokenizer.encode([t.encode() for t in ODD])] == want


def test_fullest_sum():
    rng = random.Random(0)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(rng.randrange(1, 5))}
        total, chosen = fullest(counts, 50)
        sums = {sum(n * c for n, c in zip(counts, some)) for some in product(*(range(c + 1) for c in counts.values()))}
        assert total == max(s for s in sums if s <= 50) == sum(n * c for n, c in chosen.items())
        assert all(0 < c <= counts[n] for n, c in chosen.items())


@pytest.mark.parametrize("parts", [1, 5])
def test_every_token_lies_in_one_place(spark, scratch, parts):
    rng = random.Random(parts)
    rows = [(i, " ".join(rng.choices(["the", "cat,", "sat", "unbelievable", "42"], k=rng.choice([3, 90, 90, 700])))) for i in range(120)]
    rows += [(None, "no id"), (7, "same id again"), (500, None), *((600 + i, t) for i, t in enumerate(ODD))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(parts).write.parquet(scratch)
    pieces = pack(spark.read.parquet(scratch), PATH, capacity=256).collect()
    tokenizer, documents, sequences = WordTokenizer(PATH), {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append(p)
        if p.doc_id != 7:
            documents.setdefault(p.doc_id, []).append(p)
    for doc_id, text in rows:
        if doc_id != 7:
            own = sorted(documents[doc_id], key=lambda p: p.start)
            assert b"".join(p.ids for p in own) == tokenizer.encode([(text or "").encode()])[0] + b"\x01\0\0\0"
            assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        size = sum(p.length for p in own)
        assert size <= 256 and size & (size - 1) == 0  # full, or a power of two that needs no padding
    assert pack(spark.read.parquet(scratch).limit(0), PATH).count() == 0


def test_punctuation_after_words_encodes_like_whole_texts():
    # Made up for the test.
    texts = [f"word{tail} last9{tail}{tail} ünü{tail}x" for tail in (".", ",", "!", "#", "$", "%", "&", "*", "%%%.", "#$*&!")]
    tokenizer = WordTokenizer(PATH)
    want = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, dtype="<u4").tolist() for i in tokenizer.encode([t.encode() for t in texts])] == want
