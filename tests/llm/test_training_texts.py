"""Fill-in-the-middle texts and repeated lines against plain versions on small, odd tables."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from contrail.llm import fill_middle, line_dedup


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_fill(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_filled_middles_equal_the_plain_version_and_come_back(spark, monkeypatch):
    rng = random.Random(3)
    alphabet = ["a", "Bc", "é", "😀", " ", "\n", "\x00", "1", "<", "P>", "ß", "́", "z" * 9]
    rows = [(i, "".join(rng.choices(alphabet, k=rng.randrange(40)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "x <M> y"), (None, "no id at all"), (None, None), (503, "word é " * 400_000), (504, "a" * (2 << 20)), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash"))
    made = frame.select("*", fill_middle.fill_middle(F.col("doc_id"), F.col("text")).alias("made"))
    got = made.select("doc_id", "text", "made.*", fill_middle.restore(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_fill(r.doc_id, r.text)
        assert r.output_sha256 == sha(r.output)
        assert r.back.text == (r.text or "") and r.back.sha256 == sha(r.text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_units_are_found_across_chunks(monkeypatch):
    monkeypatch.setattr(fill_middle, "CHUNK", 3)
    text = "ab cdefgh é😀 xyz1"
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    data = text.encode()
    assert fill_middle.count_units(data) == len(units)
    offsets = [len("".join(units[:i]).encode()) for i in range(len(units) + 1)]
    assert [fill_middle.unit_offset(data, i) for i in range(len(units) + 1)] == offsets
    assert fill_middle.count_chars(data, fill_middle.Piece(fill_middle.TEXT, 0, len(data))) == len(text)


def plain_kept(rows, min_chars, min_docs):
    """Per distinct row, the lines it keeps."""
    rows = set(rows)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add((i, text))
    last = {k: max((i for i, _ in h if i is not None), default=None) for k, h in holders.items()}
    stays = lambda i, line: len(holders.get(key(line), ())) < min_docs or last[key(line)] == i
    return {(i, text): [line for line in (text or "").split("\n") if stays(i, line)] for i, text in rows}


@pytest.mark.parametrize("share", [1, 15, 1000])
def test_repeated_lines_equal_the_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", share)
    rng = random.Random(4)
    lines = [f"Line number {n} of the notices" for n in range(12)] + ["  LINE number 3 of the notices\t", "short", "", "　 wide blank stays part of it", "É" * 12]
    rows = [(i, "\n".join(rng.choices(lines, weights=[n % 5 + 0.2 for n in range(len(lines))], k=rng.randrange(1, 9)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (7, "Another text\nLine number 3 of the notices"), rows[3], rows[3]]
    rows.append((-5, "\n".join(["Line number 4 of the notices"] * 200 + ["its own line, long enough"] * 3)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit(1)).withColumn("doc", F.lit(2))
    want = plain_kept(rows, 12, 5)
    bitmaps = line_dedup.keep_bitmaps(frame, 12, 5)
    marked = line_dedup.with_bitmaps(frame, bitmaps, "map", "gone").select("doc_id", "text", "gone", line_dedup.kept_text(F.col("text"), F.col("map")).alias("kept"))
    got = marked.collect()
    assert len(got) == len(rows)
    for r in got:
        kept = want[(r.doc_id, r.text)]
        assert (r.kept, r.gone) == ("\n".join(kept), len((r.text or "").split("\n")) - len(kept))
    assert sum(r.gone for r in got) > 200
    whole = line_dedup.drop_repeated_lines(frame, 12, 5)
    assert whole.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in whole.collect()), key=str) == sorted(((i, None if t is None else "\n".join(want[(i, t)])) for i, t in rows), key=str)


def test_lines_of_documents_without_id_and_of_empty_tables(spark):
    line = "a line that every one of them has, as a notice"
    rows = [(None, f"{line}\n{n}") for n in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.text) > 1 for r in line_dedup.drop_repeated_lines(frame).collect()) == [False] * 5 + [True]
    with_id = frame.union(spark.createDataFrame([(1, line)], frame.schema))
    assert [r.doc_id for r in line_dedup.drop_repeated_lines(with_id).where(F.length("text") > 1).collect()] == [1]
    assert line_dedup.drop_repeated_lines(frame.limit(0)).count() == 0
