"""Token files against direct encoding, and their layout, with texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.llm.token_files import TextEncoder, read_token_files, token_checksums, write_token_files
from blotter.session import new_run_dir

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def odd_texts():
    rng = random.Random(1)
    signs = [*"ab  \n\t.'1ſé中🙂\x1c\x1f\x85\xa0 　​᠎", "'s", "<|endoftext|>", "the ", " of", "\r\n"]
    return ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]


def test_units_encode_like_whole_texts(tokenizer):
    texts = [*odd_texts(), None, "x" * 5000]
    theirs = tokenizers.Tokenizer.from_str(tokenizer)
    got = [np.frombuffer(i, "<u4").tolist() for i in TextEncoder(tokenizer).encode(texts)]
    assert got == [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_units_beside_signs_numbers_and_special_tokens(tokenizer, monkeypatch):
    rng = random.Random(3)
    signs = [*"aZé×÷5²٣ \n.'-$ж҂Ωé\xa0\u2003’“«", "'s", "'ll", " '", "<|endoftext|>", "<|endo", "ftext|>", "  "]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(5000)]
    theirs = tokenizers.Tokenizer.from_str(tokenizer)
    want = [theirs.encode(t, add_special_tokens=False).ids for t in texts]
    for size in (64, 4 << 20):
        monkeypatch.setattr("blotter.llm.token_files.BLOCK_BYTES", size)
        monkeypatch.setattr("blotter.llm.token_files.KNOWN_BYTES", 40 * size)
        assert [np.frombuffer(i, "<u4").tolist() for i in TextEncoder(tokenizer).encode(texts)] == want


def test_repeated_words_are_looked_up_once(tokenizer):
    encoder, asked = TextEncoder(tokenizer), []

    class Asked(type(encoder.known)):
        def __getitem__(self, unit):
            asked.append(unit)
            return super().__getitem__(unit)

    encoder.known.__class__ = Asked
    encoder.encode(["so it is, and so it was"] * 100)
    assert asked and len(asked) == len(set(asked))


def test_files_hold_all_ids_in_order(spark, tokenizer):
    rng = random.Random(2)
    texts = {i: t for i, t in enumerate([*odd_texts()[:200], None, ""])}
    rows = [(i, t, 7) for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    path = new_run_dir(spark, "token-test")
    write_token_files(docs, path, tokenizer, end_id=2)
    theirs, at, want = tokenizers.Tokenizer.from_str(tokenizer), 0, {}
    for i, t in texts.items():
        ids = np.array([*theirs.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    files = read_token_files(spark, path)
    assert {r.doc_id: tuple(r[1:]) for r in token_checksums(files).collect()} == want
    assert all(r.n_tokens == len(r.token_ids) for r in files.collect())


def test_repeated_and_null_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (None, "c"), (1, "a b"), (1, None)], "doc_id long, text string")
    for table, lengths in ((docs, [1, 2, 3, 3]), (docs.limit(0), [])):
        path = new_run_dir(spark, "token-test")
        write_token_files(table, path, tokenizer, end_id=2)
        found = sorted(token_checksums(read_token_files(spark, path)).collect(), key=lambda r: r.start)
        assert sorted(r.n_tokens for r in found) == lengths
        assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def test_layout_serves_selective_reads(spark, tokenizer, tmp_path):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('number ', id, ' of many') as text").coalesce(1)
    write_token_files(docs, f"file://{tmp_path}/tokens", tokenizer, end_id=2)
    file = next(p for p in sorted((tmp_path / "tokens").glob("*.parquet")) if pq.read_metadata(p).num_rows)
    group = pq.read_metadata(file).row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["token_ids"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["first"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    plan = read_token_files(spark, f"file://{tmp_path}/tokens").select("doc_id", "n_tokens")._jdf.queryExecution().toString()
    assert "token_ids" not in plan.split("Physical Plan")[-1]
