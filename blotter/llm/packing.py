"""Best-fit packing of documents into training sequences, with conflicts.

Open bins are kept in the order of their free room.  Each bin carries one
bitmap of its documents' sources and one of their duplicate clusters.  A
document goes to the tightest bin with room for it whose bitmaps hold neither
its source nor its cluster; the search moves on to the next tightest bin
until one is compatible.

Documents are packed in groups of bounded size.  Only those of one group can meet
in a bin, so near copies are looked for within each group, by sketches that are
taken while the words are counted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.shingles import shingle_hashes, word_hashes
from blotter.llm.staging import read_table

CAPACITY = 2048
#: Documents packed together by one task; bins never span two such groups.
GROUP_ROWS = 4096
SHINGLE = 5
#: Smallest shingle hashes that stand for a document, and how many of them bring two documents together.
SKETCH, KEYS = 48, 8
#: Share of two sketches' smallest hashes that near copies have in common; a little below the
#: similarity of 0.8 looked for, as it varies by chance.
SIMILAR = 0.7


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item, largest items first; items of one source or cluster never share a bin.

    A source or cluster of None conflicts with nothing.
    """
    bits: dict[tuple, int] = {}
    bit = lambda kind, name: 0 if name is None or name != name else 1 << bits.setdefault((kind, name), len(bits))
    room: list[tuple[int, int]] = []
    used: list[list[int]] = []
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = bit("source", sources[i]), bit("cluster", clusters[i])
        k = bisect_left(room, (sizes[i], -1))
        while k < len(room) and (used[room[k][1]][0] & source or used[room[k][1]][1] & cluster):
            k += 1
        if k < len(room):
            free, b = room.pop(k)
        else:
            free, b = capacity, len(used)
            used.append([0, 0])
        used[b][0] |= source
        used[b][1] |= cluster
        placed[i] = b, capacity - free
        insort(room, (free - sizes[i], b))
    return placed


def sketch(words: np.ndarray) -> np.ndarray:
    """The smallest distinct hashes of a text's shingles, in order."""
    hashes = shingle_hashes(words, SHINGLE)
    if len(hashes) > 4 * SKETCH:
        # Repeats are rare, so a few more than needed nearly always hold enough distinct ones.
        least = np.unique(np.partition(hashes, 2 * SKETCH)[:2 * SKETCH])
        if len(least) >= SKETCH:
            return least[:SKETCH]
    return np.unique(hashes)[:SKETCH]


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the smallest hashes of both together are mostly in each."""
    union = np.unique(np.concatenate([a, b]))[:SKETCH]
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) >= SIMILAR * len(union)


def near_copy_clusters(sketches: list[np.ndarray]) -> list[int]:
    """A cluster for each document, the same for near copies.

    Documents with one of their few smallest hashes in common are compared with
    the first such document and with the one before, so the work grows with the
    number of documents and not with the square of a group of copies.
    """
    root = list(range(len(sketches)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    first: dict[int, tuple[int, int]] = {}
    for i, mine in enumerate(sketches):
        for key in mine[:KEYS].tolist():
            start, last = first.get(key, (i, i))
            for other in {start, last} - {i}:
                if find(other) != find(i) and _alike(mine, sketches[other]):
                    root[find(i)] = find(other)
            first[key] = start, i
    return [find(i) for i in range(len(sketches))]


def _counted(docs: DataFrame) -> DataFrame:
    """``doc_id, source, words, sketch`` of each row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t.as_py())[0] for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, words), pa.int64()),
                 pa.array([sketch(w).tobytes() for w in words], pa.binary())], ["doc_id", "source", "words", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        count, "doc_id long, source string, words long, sketch binary")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, first_word, n_words, bin, position``: where each document's words go.

    Sequences hold ``capacity`` words.  A longer document is cut into full
    pieces, each alone in its sequence, and a rest that is packed like a
    short document.  Documents of one source, and near copies (a Jaccard similarity
    of 0.8 or more of their 5-word shingles, estimated), never share a sequence;
    a null source conflicts with nothing.  Documents without words, with a null
    text too, take no room and get no row; an empty table gives an empty result.
    Repeated rows are packed like others, as near copies of each other; ties go to
    the smaller doc_id.  ``docs`` needs doc_id, text and source.
    """
    last = F.floor((F.col("words") - 1) / capacity).cast("int")
    pieces = (_counted(docs).where("words > 0").withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("first_word", F.col("piece").cast("long") * capacity)
              .withColumn("n_words", F.least(F.col("words") - F.col("first_word"), F.lit(capacity).cast("long")))
              # A full piece meets no other document.
              .withColumn("sketch", F.when(F.col("n_words") < capacity, F.col("sketch"))))
    groups = max(1, docs.count() // GROUP_ROWS)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"])
        clusters = near_copy_clusters([np.frombuffer(s or b"", np.uint64) for s in frame["sketch"]])
        placed = best_fit(frame["n_words"].tolist(), frame["source"].tolist(), clusters, capacity)
        # The group's number fills the upper half, so that bins of all groups differ.
        frame["bin"] = [(int(g) << 32) + b for g, (b, _) in zip(frame["pack_group"], placed)]
        frame["position"] = [p for _, p in placed]
        return frame[["doc_id", "piece", "first_word", "n_words", "bin", "position"]]

    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "sketch"), F.lit(groups))).drop("words")
            .groupBy("pack_group").applyInPandas(
                pack, "doc_id long, piece int, first_word long, n_words long, bin long, position long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents."""
    return pack_documents(read_table(spark, data_dir, "documents"))
