"""Document operators against brute force on small, odd tables."""

import ipaddress
import random
import re
from datetime import datetime

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm import decontamination, language, pseudonyms, quality, simhash

DOCS = "doc_id long, text string, lang string, copy string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    base = [words(rng, rng.randrange(30, 200)) for _ in range(12)]
    rows = [(i, t, "en", "x") for i, t in enumerate(base)]
    for i in range(60):  # copies with a changed word or none
        t = rng.choice(base).split()
        if i % 3:
            t[rng.randrange(len(t))] = "changed"
        rows.append((100 + i, " ".join(t), "en", None))
    rows += [(500, None, None, None), (501, "", None, None), (502, " \n", None, None), (503, "Two words", None, None), (504, "two\twords", None, None)]
    rows += [rows[0], (600, words(rng, 30_000), None, None)]
    return spark.createDataFrame(rows, DOCS), rows


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {}
    for start in sorted(prints):
        reached = [start] if start not in group else []
        while reached:
            one = reached.pop()
            if one not in group:
                group[one] = start
                reached += [o for o in prints if o not in group and (prints[o] ^ prints[one]).bit_count() <= max_bits]
    return group


@pytest.mark.parametrize("max_bits", [3, 5])
def test_near_duplicate_groups(documents, max_bits):
    docs, rows = documents
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = plain_groups(prints, max_bits)
    got = simhash.near_duplicates(docs, max_bits=max_bits).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}


def test_links_of_a_crowded_bucket_are_found_in_blocks(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    prints = {n: centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))) for n in range(150)}
    prints = {n: p for p, n in {p: n for n, p in prints.items()}.items()}
    frame = spark.createDataFrame([(p,) for p in prints.values()], "fingerprint long")
    pairs = simhash.links(frame, 3, block=16).collect()
    assert all((r.src % 2**64 ^ r.dst % 2**64).bit_count() <= 3 for r in pairs)
    parent = {p: p for p in prints.values()}
    find = lambda p: p if parent[p] == p else find(parent[p])
    for r in pairs:
        parent[find(r.src)] = find(r.dst)
    want = plain_groups(prints, 3)
    same = lambda groups: {frozenset(k for k in prints if groups(k) == g) for g in map(groups, prints)}
    assert same(lambda n: find(prints[n])) == same(lambda n: want[n])


def test_one_document_of_each_group_stays(documents):
    docs, rows = documents
    want = plain_groups({i: plain_fingerprint(t) for i, t, *_ in rows}, 3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_are_judged_by_their_own_text(spark):
    rng = random.Random(9)
    a, b, c, d, e = (words(rng, 60, 5000) for _ in range(5))
    rows = [(1, a), (1, b), (None, a), (None, c), (None, c), (None, d), (2, d), (3, e), (3, e), (None, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(frame).collect()]
    assert sorted((r for r in kept if r[1]), key=str) == sorted([(1, a), (1, b), (None, c), (2, d), (3, e)], key=str)
    assert len(kept) == 6  # and one text without words
    bench = spark.createDataFrame([(7, b), (8, c)], "item_id long, text string")
    clean = [tuple(r) for r in decontamination.drop_contaminated(frame, bench).collect()]
    assert sorted(clean, key=str) == sorted((r for r in rows if r[1] not in (b, c)), key=str)


def plain_leaks(docs, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams = {}
    for item, text in items:
        w = split(text)
        for i in range(max(0, len(w) - window) + 1 if w else 0):
            grams.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    out = {}
    for doc, text, *_ in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in grams:
                    hit.update(range(i, i + n))
                    found |= grams[g]
        out[doc] = (len(w), len(hit), sorted(found), bool(hit))
    return out


@pytest.mark.parametrize("shortest", [10, 3])
def test_benchmark_leaks(spark, shortest):
    rng = random.Random(shortest)
    items = [(i, words(rng, rng.randrange(shortest, 40), 5000).replace("w1", "É-Ab")) for i in range(20)] + [(98, ""), (99, None), (100, "!?")]
    items += items[:2]
    docs = [(0, None), (1, ""), (2, "...")]
    for i in range(3, 60):
        part = rng.choice(items[:20])[1].split()
        cut = part[rng.randrange(len(part)):][:rng.randrange(5, 30)] if i % 2 else part
        docs.append((i, "-".join([words(rng, 37), " ".join(cut).upper().replace("É", "é" if i % 5 else "É"), words(rng, 9)])))
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(frame, bench).collect()}
    want = plain_leaks(docs, items, 10)
    assert got == want and any(w[3] for w in want.values())
    kept = decontamination.drop_contaminated(frame, bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[3]}
    assert decontamination.contamination(frame, bench.limit(0)).where("contaminated").count() == 0


def test_leaks_with_letters_that_depend_on_their_neighbours(spark):
    texts = ["Α.Σ. ΟΔΟΣ:ΑΘΗΝΑ", "ΟΔΟΣ:ΑΘΗΝΑ ΟΔΟΣ'Α", "İ.Σ a ΟΔΟΣ.B"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.contamination(frame, frame.withColumnRenamed("doc_id", "item_id")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == plain_leaks(list(enumerate(texts)), list(enumerate(texts)), 10)
    assert all(r.contaminated for r in got)


def test_pseudonyms_keep_formats_and_links(spark):
    # All names and numbers here are made up for the test.
    texts = {
        1: "Call +1 (017) 555-7713, mail Ann.97@mail7.example.com, card 4845168114407329.",
        2: "4845 1681 1440 7329 and +1 017-555-7713 on 2015-01-31; ann.97@mail7.example.com",
        3: "Not valid: 4845168114407328, 999.1.1.1, 2015-02-30, v1.2.3.4.5", 4: None, 5: "", 6: "213.174.22.103",
    }
    frame = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id int, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame, "secret").collect()}
    assert {i: r.n_replaced for i, r in got.items()} == {1: 3, 2: 4, 3: 0, 4: 0, 5: 0, 6: 1}
    assert [got[i].text for i in (3, 4, 5)] == [texts[i] for i in (3, 4, 5)]
    for i in (1, 2, 6):
        shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]+" if i == 6 else "[0-9]", "9", t)))
        assert shape(got[i].text) == shape(texts[i]) and got[i].text != texts[i]
    digits = lambda t: re.sub("[^0-9]", "", t)
    card = digits(got[1].text.split("card ")[1])
    assert digits(got[2].text[:19]) == card and re.search(r"\S+@", got[1].text)[0].lower() == re.search(r"\S+@", got[2].text)[0]
    assert sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(card)) % 10 == 0
    other = pseudonyms.pseudonymise(frame, "another").where("doc_id = 6").first().text
    assert other != got[6].text


def test_personal_data_in_other_forms(spark):
    # All numbers here are made up for the test.
    values = [
        "(286) 555-5136", "286-555-5136", "286.555.5136", "030 1234567", "(030) 1234567", "030/1234567", "01 23 45 67 89", "020 7946 0958", "06221 54100", "0612345678",
        "+33 1 23 45 67 89", "+41 44 668 18 00", "+46 8 123 456 78", "+49 6221 54100", "+44 (0)20 7946 0958", "+1 286-555-5136", "+49 30 1234567",
        "3782 822463 10005", "3782-822463-10005", "5/3/2015", "5.3.2015", "12/31/2015", "1/31/2015", "2015-3-5", "05/03/2015",
    ]
    others = ["3782 822463 10006", "31/31/2015", "0.123456789", "3.0123456789", "12 345 678", "555-5136", "1234567890", "10:30:15", "05 2015"]
    texts = [f"See {v} 2015-01-31, or not." for v in values] + [f"See {v}, or not." for v in others]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {texts[r.doc_id]: r for r in pseudonyms.pseudonymise(frame, "secret").collect()}
    assert {t: r.n_replaced for t, r in got.items()} == {t: 2 if i < len(values) else 0 for i, t in enumerate(texts)}
    assert all(v not in got[t].text for v, t in zip(values, texts)) and all(got[t].text == t for t in texts[len(values):])
    new = {v: re.sub("[^0-9]", "", got[t].text.split(" ", 1)[1].rsplit(" ", 3)[0]) for v, t in zip(values, texts)}
    # One number has one pseudonym, with its country code or without.
    assert new["+1 286-555-5136"] == "1" + new["(286) 555-5136"] == "1" + new["286.555.5136"]
    assert new["+49 30 1234567"][2:] == new["030 1234567"][1:] and new["030 1234567"][0] == "0"


def test_numbers_and_dates_of_more_kinds(spark):
    # All numbers here are made up for the test, but for the account numbers, which are the published examples.
    values = [
        "123-45-6789", "GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000",
        "2001:db8:85a3:0:0:8a2e:370:7334", "2001:db8::8a2e:370:7334", "2001:0DB8:85A3::8A2E:370:7334", "::1", "fe80::1",
        "March 5, 2015", "Mar 5, 2015", "5 March 2015", "5 Mar 2015", "December 31 1999", "May 1, 2001",
    ]
    others = [
        "000-45-6789", "666-45-6789", "123-00-6789", "912-45-6789", "GB30 NWBK 6016 1331 9268 19", "DE88370400440532013000", "std::string", "ab::cd", "a :: b",
        "1::2::3", "1:2:3:4:5:6:7:8:9", "10:30:15", "February 30, 2015", "March 2015", "AB12 is a word", "Marching 5, 2015",
    ]
    texts = [f"See {v} EUR, or not." for v in values + others]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {(values + others)[r.doc_id]: r for r in pseudonyms.pseudonymise(frame, "secret").collect()}
    assert {v: r.n_replaced for v, r in got.items()} == {v: int(v in values) for v in values + others}
    new = {v: r.text[4:-13] for v, r in got.items()}
    assert all(new[v] != v if v in values else new[v] == v for v in new)
    assert re.fullmatch("[0-9]{3}-[0-9]{2}-[0-9]{4}", new["123-45-6789"])
    assert new["GB29 NWBK 6016 1331 9268 19"].replace(" ", "") == new["GB29NWBK60161331926819"]
    for v in ("GB29NWBK60161331926819", "DE89370400440532013000"):
        assert new[v][:2] == v[:2] and int("".join(str(int(c, 36)) for c in new[v][4:] + new[v][:4])) % 97 == 1
    assert new["2001:db8:85a3::8a2e:370:7334".replace("85a3::", ":")] != new["fe80::1"]
    assert new["2001:db8:85a3:0:0:8a2e:370:7334"] == new["2001:0DB8:85A3::8A2E:370:7334"]
    assert all(ipaddress.ip_address(new[v]).version == 6 for v in values if "::" in v)
    day = {datetime.strptime(new[v].replace(",", ""), form) for v, form in (("March 5, 2015", "%B %d %Y"), ("Mar 5, 2015", "%b %d %Y"), ("5 March 2015", "%d %B %Y"), ("5 Mar 2015", "%d %b %Y"))}
    assert len(day) == 1


def test_without_a_key_every_run_draws_its_own(spark):
    frame = spark.createDataFrame([(1, "Call 286-555-5136.", 3)], "doc_id int, text string, N_replaced int")  # a made-up number
    runs = {pseudonyms.pseudonymise(frame, counted=None).first()["text"] for _ in range(3)}
    assert len(runs) == 3 and pseudonyms.pseudonymise(frame, counted=None).first()["N_replaced"] == 3
    plan = pseudonyms.pseudonymise(frame, "a very secret key")._jdf.queryExecution().toString()
    assert "a very secret key" not in plan
    assert pseudonyms.pseudonymise(frame, "k").first() == pseudonyms.pseudonymise(frame, "k").first()


def test_social_security_numbers_stay_valid(spark):
    numbers = spark.range(1, 900).where("id <> 666").select(F.format_string("%03d%02d%04d", F.col("id"), F.col("id") % 99 + 1, F.col("id") * 7 + 1).alias("n"))
    new = [r[0] for r in numbers.select(pseudonyms._social_security(F.col("n"), F.lit("k"))).collect()]
    assert len(set(new)) == len(new) and all(re.fullmatch(pseudonyms.SOCIAL_SECURITY, n) for n in new)


def test_permutations_are_one_to_one(spark):
    key = F.lit("k")
    days = spark.range(17 * 4297).select(pseudonyms.permute_number(F.col("id"), pseudonyms.DAYS, key, "day").alias("p"))
    assert tuple(days.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()) == (73049, 0, 73048)
    codes = spark.range(676).select(F.concat(F.chr(97 + F.col("id") % 26), F.lit("-"), F.chr((65 + F.col("id") / 26).cast("int"))).alias("c"))
    assert codes.select(pseudonyms.permute_text(F.col("c"), key, "code").alias("p")).distinct().count() == 676


SYLLABLES = {"en": "the ing tion wh sh and", "de": "der sch ung keit ein ich", "fr": "eau que oi ment les é", "es": "ción llo que ñ los ez"}


def test_languages_of_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        part = SYLLABLES[lang].split()
        text = " ".join("".join(rng.choices(part, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60)))
        rows.append((i, text.upper() if i % 9 == 0 else text, lang))
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(frame.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !", "en"), (903, "ß", None)], frame.schema)
    got = {r.doc_id: r for r in language.identify(frame.unionByName(odd), model, ["doc_id", "lang"]).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 300]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identify(frame, language.train(frame.limit(0)), ["doc_id"])
    assert nothing.where("lang_pred = 'und' and score = 0").count() == len(rows)


def test_labelled_texts_without_letters_teach_nothing(spark):
    frame = spark.createDataFrame([(1, "12 !", "en", 5), (2, "3", "de", 6)], "doc_id int, text string, lang string, score int")
    model = language.train(frame)
    assert [r.lang_pred for r in language.identify(frame, model, ["doc_id"]).collect()] == ["und"] * 2
    asked = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    assert language.identify(asked, model, ["doc_id"]).first()["lang_pred"] == "und"


def test_quality_of_held_out_documents(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        text = ". ".join(words(rng, 12, 3000) for _ in range(8))
        bad = i % 4 == 0
        rows.append((i, (text.upper().replace(" ", "!! ") if i % 8 else " ".join([text.split()[0]] * 90)) if bad else text, int(not bad)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.train(frame, frame.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id int, text string")
    got = {r.doc_id: r for r in quality.score(frame.select("doc_id", "text").unionByName(odd), model).collect()}
    assert np.mean([got[i].predicted == label for i, _, label in rows if i >= 200]) > 0.95
    assert got[900].score == got[901].score and all(r.predicted == (r.score >= 0.5) for r in got.values())
    assert quality.score(frame, quality.train(frame, frame.limit(0))).count() == len(rows)


def test_quality_cut_counts_every_labelled_document(spark):
    rng = random.Random(4)
    rows = [(i, (words(rng, 60).upper() + "!!") if i % 50 == 0 else words(rng, 60), int(i % 50 > 0)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.train(frame, frame, sample=500)  # holds about 10 of the 40 bad ones
    assert [r.doc_id for r in quality.score(frame, model).where("predicted = 0").orderBy("doc_id").collect()] == list(range(0, 2000, 50))
