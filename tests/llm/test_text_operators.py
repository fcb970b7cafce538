"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.llm.bpe import WordBpe, decode_documents, encode_and_decode, encode_documents
from blotter.llm.components import connected_components
from blotter.llm.language import identify_languages, learn_languages
from blotter.llm.packing import best_fit, near_copy_clusters, pack_documents, sketch
from blotter.llm.passages import drop_repeated_passages, repeated_passages, seed_places, shared_spans
from blotter.llm.quality import keep_good_documents
from blotter.llm.secrets import find_secrets, redact_secrets
from blotter.llm.sharding import shard_by_bytes
from blotter.llm.shingles import word_hashes

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component string"


def documents(spark, texts, langs=None):
    """Documents with an extra column whose name operators use too."""
    return spark.createDataFrame(
        [(i, t, langs[i] if langs else "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)], COLUMNS)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randrange(20, 120)) for _ in range(12)]
    near = []
    for text in base[:6]:
        for edits in (1, 2, 4):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            near.append(" ".join(words))
    # A large group of near copies, which are compared in blocks.
    crowd = [base[7] + f" tail{i}" for i in range(45)]
    return [None, "", "  \n", "two words", "Two  Words", *base, *near, base[0], *crowd, prose(rng, 30000)]


def shingles(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages(spark):
    rng = random.Random(5)
    passage, short = prose(rng, 70, 9999), prose(rng, 20, 9999)
    texts = [f"{prose(rng, 40, 9999)} {passage} {prose(rng, 33, 9999)}", f"{prose(rng, 90, 9999)} {passage}",
             f"{prose(rng, 60, 9999)} {short}", f"{short} {prose(rng, 60, 9999)}", None, "", passage]
    docs = documents(spark, texts)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.cluster_id) for r in found} == {(1, 70, 0), (6, 70, 0)}
    assert {(1, 0), (6, 0)} <= {(r.doc_id, r.kept_doc_id) for r in found} <= {(1, 0), (6, 0), (6, 1)}
    left = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert left == {**dict(enumerate(texts[:6])), 1: texts[1].removesuffix(passage)}


def test_passages_with_scattered_edits():
    rng = random.Random(9)
    for n in [50, 73, 100, 100, 180, 400] * 10:
        words = prose(rng, n, 9999).split()
        copy = list(words)
        for k in range(n // 50):  # one edit for each 50 words: changed, left out or put in
            at = (2 * k + 1) * len(copy) // (2 * (n // 50)) + rng.randrange(-3, 4)
            copy[at:at + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        one, two = shingles(" ".join(words), 5), shingles(" ".join(copy), 5)
        if len(copy) < 50 or len(one & two) < 0.8 * len(one | two):
            continue
        earlier = f"{prose(rng, 60, 9999)} {' '.join(words)} {prose(rng, 30, 9999)}"
        before = prose(rng, 40, 9999)
        later = f"{before} {' '.join(copy)} {prose(rng, 50, 9999)}"
        seeds = [set(seed_places(word_hashes(t)[0])[1].tolist()) for t in (earlier, later)]
        assert seeds[0] & seeds[1]
        assert [(s, w) for s, _, w in shared_spans(later, earlier, 0.8, 50)] == [(len(before) + 1, len(copy))]


def test_each_copy_of_a_passage_in_a_later_document(spark):
    rng = random.Random(12)
    passage = prose(rng, 80, 9999)
    parts = [prose(rng, 60, 9999) for _ in range(5)]
    texts = [f"{parts[0]} {passage} {parts[1]}", f"{parts[2]} {passage} {parts[3]} {passage} {parts[4]}"]
    found = repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, texts[1][r.start_byte:r.end_byte]) for r in found) == [(1, passage)] * 2


def test_passages_around_a_common_line(spark):
    rng = random.Random(13)
    texts, want = [], set()
    for _ in range(40):
        line = prose(rng, 40, 9999)
        passage = f"{line} {prose(rng, 15, 9999)}"
        texts += [f"{prose(rng, 30, 9999)} {part} {prose(rng, 30, 9999)}" for part in (line, passage, passage)]
        want.add((len(texts) - 1, len(texts) - 2, 55))
    found = repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.kept_doc_id, r.n_words) for r in found} == want


def test_repetitive_texts_are_aligned_as_a_whole():
    rng = random.Random(17)
    line = prose(rng, 30, 9999)
    numbered = lambda: " ".join(f"{line} n{rng.random()}" for _ in range(5000))
    a, b = numbered(), f"{prose(rng, 40, 9999)} {numbered()}"
    (start, end, words), = shared_spans(b, a, 0.8, 50)
    assert words >= 5000 * 31 - 40 and end - start > 0.99 * len(a)
    assert shared_spans(line, b, 0.8, 50) == []


def test_byte_pair_encoding(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    odd = [*texts[:8], "ΟΔΟΣ don't WE'LL <|endoftext|> é 12 🙂🙂 中文", "ab" * 900, "x" * 399 + "yz"]
    encoded = encode_documents(documents(spark, odd), vocabulary)
    at_once = {r.doc_id: r for r in encode_and_decode(documents(spark, odd), vocabulary).collect()}
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    decoded = {r.doc_id: r.decoded for r in decode_documents(encoded, vocabulary).collect()}
    for i, text in enumerate(odd):
        want = theirs.encode(text or "", add_special_tokens=False).ids
        assert (ids[i], decoded[i]) == (want, theirs.decode(want, skip_special_tokens=False))
        assert (at_once[i].n_tokens, at_once[i].decoded) == (len(want), decoded[i])
        assert np.frombuffer(at_once[i].id_bytes, "<u4").tolist() == want
    assert WordBpe(vocabulary).encode(None).tolist() == []


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["tha", "ing", "er", "wo"], "bb": ["sch", "ung", "zu", "ä"], "cc": ["eau", "ç", "oi", "qu"]}
    make = lambda name: " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(20))
    langs = [sorted(parts)[i % 3] for i in range(90)]
    texts = [make(name) for name in langs]
    model = learn_languages(documents(spark, texts[:60], langs))
    test = documents(spark, [*texts[60:], None, "", "12 !?"])
    got = [r.lang_pred for r in identify_languages(test, model).orderBy("doc_id").collect()]
    assert got == [*langs[60:], "und", "und", "und"]
    nothing = learn_languages(documents(spark, ["text"]).withColumn("lang", F.lit(None).cast("string")))
    assert identify_languages(documents(spark, ["text"]), nothing).first()["lang_pred"] == "und"


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    good = [prose(rng, 80).replace("w1", "W, ") for _ in range(60)]
    bad = [" ".join(f"###{w}$$" for w in prose(rng, 60).split()) for _ in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, ""]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    docs = documents(spark, texts)
    kept = {r.doc_id for r in keep_good_documents(docs, labels).collect()} - {120, 121}
    assert kept == set(range(0, 120, 2))
    assert keep_good_documents(docs, labels.limit(0)).count() == len(texts)


def test_secrets(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # made-up credentials
    keys = [key() for _ in range(40)]
    texts = [f'set token = "{k}" here' for k in keys] + [
        f"see www.example{i}.com/docs/file{i}.html now" for i in range(40)] + [None, "", "no finding"]
    docs = documents(spark, texts)
    assert {r.doc_id for r in find_secrets(docs).collect()} == set(range(40))
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[3] == 'set token = "[SECRET]" here' and [clean[i] for i in range(40, 83)] == texts[40:]
    assert find_secrets(documents(spark, [None, "plain"])).count() == 0


def test_secrets_in_their_usual_forms(spark):
    rng = random.Random(7)
    some = lambda n, signs="0123456789abcdef": "".join(rng.choices(signs, k=n))  # made-up credentials
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{some(64, upper)}\n{some(64, upper)}\n-----END RSA PRIVATE KEY-----"
    forms = [("API_KEY=", some(32)), ("password=", some(20)), ("see ", "AKIA" + some(16, upper)),
             ("use ", "ghp_" + some(36)), ("password=", "hx7Kq2vz"), ("", block)] * 6
    texts = [f"run {name}{value} now" for name, value in forms] + [
        f"see www.example{i}.com/docs/file{i}.html?page=index{i} now, the key: nothing" for i in range(40)]
    clean = {r.doc_id: r.text for r in redact_secrets(documents(spark, texts)).collect()}
    assert [clean[i] for i in range(len(texts))] == [f"run {name}[SECRET] now" for name, _ in forms] + texts[len(forms):]


def test_packing(spark):
    placed = best_fit([6, 5, 4, 3, 2], ["a", "b", "a", "c", None], [1, 1, 2, 3, None], 10)
    assert placed == [(0, 0), (1, 0), (1, 5), (0, 6), (2, 0)] or len({b for b, _ in placed}) <= 3
    texts = ["a " * n for n in (5, 8, 25, 3, 3, 1)] + [None, " "]
    rows = pack_documents(documents(spark, texts), capacity=10).collect()
    words, inside = {}, {}
    for r in rows:
        words[r.doc_id] = words.get(r.doc_id, 0) + r.n_words
        inside.setdefault(r.bin, []).append(r)
    assert words == {0: 5, 1: 8, 2: 25, 3: 3, 4: 3, 5: 1}
    for rows in inside.values():
        spans = sorted((r.position, r.position + r.n_words) for r in rows)
        assert spans[-1][1] <= 10 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert len({r.doc_id % 3 for r in rows}) == len(rows)
        assert not {3, 4} <= {r.doc_id for r in rows}


def test_near_copies_are_packed_apart(spark):
    text = prose(random.Random(14), 60)
    rows = pack_documents(documents(spark, [text, f"{text} tail"]), capacity=500).collect()
    assert len(rows) == len({r.bin for r in rows}) == 2
    same = documents(spark, ["one text"] * 3).withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit(None).cast("string"))
    assert len({r.bin for r in pack_documents(same).collect()}) == 3
    assert pack_documents(same.limit(0)).count() == 0


def test_most_near_copies_share_a_cluster():
    rng = random.Random(15)
    texts = []
    for _ in range(80):
        words = prose(rng, rng.randrange(30, 400), 5000).split()
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    clusters = near_copy_clusters([sketch(word_hashes(t)[0]) for t in texts])
    sets = [shingles(t, 5) for t in texts]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert sum(clusters[a] == clusters[b] for a, b in near) >= 0.95 * len(near) > 200
    assert all(a // 4 == b // 4 for a, b in combinations(range(len(texts)), 2) if clusters[a] == clusters[b])


def test_shards(spark, texts):
    rng = random.Random(8)
    many = [*texts[:30], *(prose(rng, rng.randrange(5, 60)) for _ in range(400)), *["copy " * 30] * 90]
    rows = shard_by_bytes(documents(spark, many), 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(many)))
    loads, slots, by_text = {}, {}, {}
    for r in rows:
        assert r["size"] == len((many[r.doc_id] or "").encode()) + 16
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        if many[r.doc_id] is not None:
            by_text.setdefault(many[r.doc_id], set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert len(loads) == 6 and max(loads.values()) <= 1.2 * max(sum(loads.values()) / 6, 90 * 166)
    assert shard_by_bytes(documents(spark, many).limit(0), 6).count() == 0
