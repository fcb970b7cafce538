"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

The vocabulary is a ``tokenizers`` JSON file whose words end in a suffix:
text is brought to NFC and lower case, white space is dropped, and each word
is encoded as bytes.  A word's parts are held in one contiguous array beside
the merge ranks of neighbouring parts; the lowest rank is merged until none
is left.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.staging import read_table

SPACE = r"\t-\r \x85\xa0  -     　"
#: Contractions, runs of letters, single digits, runs of other characters.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
#: Words kept with their ids by each worker process; the table is emptied when it is full.
CACHED_WORDS = 250_000
#: Rows whose results a task holds at once.
RESULT_ROWS = 256
#: Longer words use a heap, since scanning them for each merge takes too long.
SCANNED_PARTS = 400
NO_MERGE = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + self.suffix] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        if len(parts) > SCANNED_PARTS:
            return self._encode_long(parts)
        merge, none = self.merges.get, (NO_MERGE, 0)
        ranks = [merge(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) is not none:
            i = ranks.index(least)
            parts[i] = least[1]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = merge((parts[i], parts[i + 1]), none)
            if i:
                ranks[i - 1] = merge((parts[i - 1], parts[i]), none)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges, with the next one taken from a heap over linked parts."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (m := self.merges.get((parts[i], parts[after[i]]))):
                heapq.heappush(heap, (m[0], i, parts[i], parts[after[i]]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or blank one."""
        pieces = self.specials.split(text or "") if self.specials else [text or ""]
        known, out = self.known, []
        for piece in pieces:
            if piece in self.special:
                out.append(np.uint32(self.special[piece]).tobytes())
                continue
            # Each character is lowered by itself, so a capital sigma never takes its word-final form.
            words = self.words.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
            if len(known) >= CACHED_WORDS:
                known = self.known = {}
            for word in words:
                if word not in known:
                    known[word] = np.array(self.encode_word(word), "<u4").tobytes()
            out.extend(map(known.__getitem__, words))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: list[int]) -> str:
        """The tokens' text, separated by blanks: the vocabulary file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def word_bpe(vocabulary: str) -> WordBpe:
    """The encoder of this process, kept from task to task with the words it knows."""
    return WordBpe(vocabulary)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, RESULT_ROWS):
            yield batch.slice(start, RESULT_ROWS)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` of each row of ``docs``; ``vocabulary`` is the file's content."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in _parts(batches):
            ids = [bpe.encode(t.as_py()).view(np.int32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, decoded`` of rows with doc_id and ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([bpe.decode(i.as_py()) for i in batch.column(1)], pa.string())],
                ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, id_bytes, decoded`` in one pass; ids take four little-endian bytes each.

    A null text has no tokens, like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in _parts(batches):
            ids = [bpe.encode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())],
                ["doc_id", "n_tokens", "id_bytes", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        both, "doc_id long, n_tokens long, id_bytes binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    decoded = encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("id_bytes", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
