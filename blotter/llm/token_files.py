"""Write documents as token ids to Parquet files that training jobs read selectively, and read them back.

A file has one row per document, in ascending order of doc_id: ``part`` (the
file's number), ``doc_id``, ``first`` (ids before the document in its part),
``n_tokens`` and the list ``token_ids``.  Token ids are dictionary-encoded and the
ascending columns delta-encoded.  Small pages with an index let a reader fetch
the tokens of a few documents, and counts can be read without any tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.bpe import SPACE, byte_letters
from blotter.llm.staging import read_table
from blotter.session import new_run_dir

#: Kinds of bytes.  LEAD begins a letter of two bytes (Latin or Cyrillic); OTHER is the rest beyond ASCII.
LETTER, DIGIT, BLANK, SIGN, QUOTE, LEAD, OTHER = range(7)
LEADS = {*range(0xC3, 0xCA), 0xD0, 0xD1}
#: Blanks beyond ASCII, as the number that their UTF-8 bytes make.
WIDE_BLANKS = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x80, 0x3001)) if re.match(f"[{SPACE}]", c)]
#: Units that are one piece, which the vocabulary's merges alone encode.
LETTERS = rb"(?:[A-Za-z]|[\xc4-\xc9\xd0\xd1][\x80-\xbf]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+"
PIECE = rb" ?(?:" + LETTERS + rb"|[0-9]+|[!-/:-@\[-`{-~]+)|\n"
#: Bytes of units in one generation of known units; a worker process keeps two.
KNOWN_BYTES = 2 << 20
#: Longer units hardly come again.
KEPT_BYTES = 64
#: Bytes of text that are encoded at once; a longer text is encoded by itself.
BLOCK_BYTES = 4 << 20

COLUMNS = "part int, doc_id long, first long, n_tokens int, token_ids array<int>"
#: Row groups of 32 MB; pages of 64 kB or 1,000 documents.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
}


def kind_of(byte: int) -> int:
    if byte > 127:
        return LEAD if byte in LEADS else OTHER
    c = chr(byte)
    return LETTER if c.isalpha() else DIGIT if c.isdigit() else BLANK if c in "\t\n\v\f\r " else QUOTE if c == "'" else SIGN


#: By kind: those that may stand before it with a boundary between.  A quote is never parted from letters ('s, 'll).
PARTED = {BLANK: {LETTER, DIGIT, SIGN, QUOTE, OTHER}, SIGN: {LETTER, DIGIT}, QUOTE: {LETTER, DIGIT},
          DIGIT: {LETTER, SIGN, QUOTE}, LETTER: {DIGIT, SIGN}}
KINDS = bytes(map(kind_of, range(256)))
BOUNDARIES = bytes(pair >> 3 in PARTED.get(pair & 7, ()) for pair in range(256))


def unit_starts(data: bytes, texts: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Where the units of texts start in ``data``, their UTF-8 bytes one after another; ``texts`` holds their offsets.

    Byte-level pieces never reach over the start of a unit: a word with the blanks
    before it, a number, or signs.  ``special`` tokens are never parted.
    """
    byte = np.frombuffer(data, np.uint8)
    kind = np.frombuffer(bytearray(data.translate(KINDS)), np.uint8)
    lead = np.flatnonzero(kind == LEAD)
    # The signs × and ÷ stand among the letters.
    lead = lead[(byte[lead] != 0xC3) | ((byte[lead + 1] != 0x97) & (byte[lead + 1] != 0xB7))]
    kind[lead] = kind[lead + 1] = LETTER
    start = np.zeros(len(byte) + 1, bool)
    start[1:-1] = np.frombuffer((kind[:-1] << 3 | kind[1:]).tobytes().translate(BOUNDARIES), bool)
    # Blanks beyond ASCII belong to the blanks after them.
    wide = 1 + np.flatnonzero((kind[:-1] == OTHER) & (kind[1:] == BLANK))
    two = byte[wide - 2].astype(np.int64) << 8 | byte[wide - 1]
    start[wide[np.isin(two, WIDE_BLANKS) | np.isin(byte[wide - 3].astype(np.int64) << 16 | two, WIDE_BLANKS)]] = False
    for token in special:
        at = data.find(token)
        while at >= 0:
            start[at + 1:at + len(token)] = False
            at = data.find(token, at + 1)
    start[texts] = True
    return np.flatnonzero(start[:-1])


class KnownUnits(dict):
    """The ids of each unit of text; a new unit is encoded when it is first asked for.

    Units that are asked for again come over from the ``older`` generation.
    """

    def __init__(self, tokenizer: Tokenizer, older: dict[bytes, bytes]) -> None:
        self.tokenizer, self.merges, self.older = tokenizer, tokenizer.model, older
        # Every unit comes once, so the library's own table of words is of no use.
        self.merges._resize_cache(0)
        self.piece, self.letters = re.compile(PIECE), dict(enumerate(byte_letters()))
        self.size = 0

    def __missing__(self, unit: bytes) -> bytes:
        found = self.older.pop(unit, None)
        if found is None:
            found = self.encode(unit)
        if len(unit) <= KEPT_BYTES:
            self.size += len(unit)
            self[unit] = found
        return found

    def encode(self, unit: bytes) -> bytes:
        if self.piece.fullmatch(unit):
            ids = [p.id for p in self.merges.tokenize(unit.decode("latin-1").translate(self.letters))]
        elif unit[:1] == b"\n" and unit[1:2].isalpha():
            # A single line end is a piece of its own.
            return self[b"\n"] + self[unit[1:]]
        else:
            ids = self.tokenizer.encode(unit.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()


class TextEncoder:
    """Encodes with a tokenizer file's content, each distinct unit of a block of texts only once."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = KnownUnits(self.tokenizer, {})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers; none for a null text."""
        return [ids[a:b].tobytes() for ends, ids in self.encode_blocks(pa.array(texts, pa.string()))
                for a, b in zip(ends[:-1], ends[1:])]

    def encode_blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of successive texts: where the ids of each text begin, with the end of the last, and all ids."""
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        first = 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            places = offsets[first:end + 1]
            size = int(places[-1] - places[0])
            data = texts.buffers()[2].slice(int(places[0]), size).to_pybytes() if size else b""
            yield self._encode_block(data, places - places[0])
            first = end

    def _encode_block(self, data: bytes, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not data:
            return np.zeros(len(texts), np.int32), np.zeros(0, np.int32)
        starts = unit_starts(data, texts, self.special)
        bounds = np.append(starts, len(data)).astype(np.int32)
        units = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        found = [self.known[u] for u in units.dictionary.to_numpy(zero_copy_only=False)]
        if self.known.size > KNOWN_BYTES:
            self.known.older = {}
            self.known = KnownUnits(self.tokenizer, self.known)
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))).take(units.indices)
        return ids.offsets.to_numpy()[np.searchsorted(starts, texts)], ids.values.to_numpy()


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this process, kept from task to task."""
    return TextEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, followed by ``end_id``, to a new folder ``path``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file whose special
    tokens are no plain words.  Null texts count as empty.  Null ids
    come first; rows that share an id are ordered by the hash of their text.  An
    empty table gives a file without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for ends, ids in encoder.encode_blocks(batch.column(1)):
                rows = len(ends) - 1
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(rows + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, part, np.int32)), batch.column(0).slice(row, rows), pa.array(first + ends[:-1].astype(np.int64)),
                     pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    ["part", "doc_id", "first", "n_tokens", "token_ids"])
                row += rows
                first += int(ends[-1])

    # The last key tells equal rows apart, so that many of them can be dealt to several files.
    order = ["doc_id", "_text", "_row"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("_text"),
                       F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(encode, COLUMNS).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``, the number of ids of all documents before.

    Only the counts are read to find where each part starts, one number per part.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    totals = sorted((r.part, r.n) for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.cumsum([0] + [n for _, n in totals]).tolist()
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, _before long")
    return (files.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "token_ids"))


def token_checksums(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows read from token files, counted from the ids themselves."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = memoryview(batch.column(2).values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = batch.column(2).offsets.to_numpy().astype(np.int64)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((4 * ends[:-1]).tolist(), (4 * ends[1:]).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("doc_id", "start", "token_ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and give the place and checksum of each, as read back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment
    variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_checksums(read_token_files(spark, path))
