"""Repeated passages across documents, by minimum hashes of their neighbourhoods.

Copied passages rarely begin at a line break, so seeds are taken where the text
itself says so: runs of words that have the lowest hash of some neighbourhood.
Two documents that share a passage, word for word or with scattered edits, then
share a seed, wherever it stands.  Documents that share a seed are aligned over
their whole texts to find the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.shingles import mix, word_hashes
from blotter.llm.spans import replace_spans
from blotter.llm.staging import discard, keep_likely, read_table, stage

SHINGLE = 5
#: Shortest passage that counts, in words.
LEAST_WORDS = 50
#: Words of a seed, and neighbouring places of which the lowest hash is one.  Any
#: 25 equal words hold a seed, and a passage of 50 words or more with a Jaccard
#: similarity of 0.8 always has 25 equal words between two edits.
SEED, NEIGHBOURS = 10, 16
CORE = SEED + NEIGHBOURS - 1
#: Equal runs of so many words show how two texts are aligned.
ANCHOR = 5
#: Most changed words between two equal runs of one passage.
GAP = 10


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``width`` values."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = best(out[:-step], out[step:])
        span += step
    return out


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words, from those of runs of one, two, four and more."""
    part, width, whole, done = words, 1, None, 0
    while done < size:
        if size & width:
            rest = part[done:]
            n = min(len(rest), len(rest) if whole is None else len(whole))
            whole = rest if whole is None else mix(whole[:n] * np.uint64(0x9E3779B97F4A7C15) + rest[:n])
            done += width
        if done < size:
            part = mix(part[:-width] * np.uint64(0x9E3779B97F4A7C15) + part[width:])
            width *= 2
    return whole


def seed_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each seed: the lowest hash of some ``NEIGHBOURS`` places around it."""
    if len(words) < SEED + NEIGHBOURS - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(words, SEED)
    lowest = _sliding(hashes, NEIGHBOURS, np.minimum)
    edge = np.zeros(NEIGHBOURS - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), NEIGHBOURS, np.maximum) == hashes)
    return places, hashes[places]


def _key_rows(ids: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    """``key, doc_id``: each document's distinct keys."""
    keys = [np.unique(k) for k in keys]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)),
         pa.array(np.repeat(np.array(ids, np.int64), [len(k) for k in keys]))], ["key", "doc_id"])


def _seeds(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _key_rows(batch.column(0).to_pylist(), [seed_places(word_hashes(t.as_py())[0])[1] for t in batch.column(1)])

    return docs.select("doc_id", "text").mapInArrow(cut, "key long, doc_id long")


def _equal_places(a: np.ndarray, b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``a`` whose next ``width`` words ``b`` holds too, and such a place of ``b``.

    Of several places of ``b`` the one counts that is nearest to where the last
    words with a single place lead, so repetitive texts are aligned as a whole.
    """
    if min(len(a), len(b)) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    x, y = run_hashes(a, width), run_hashes(b, width)
    order = np.argsort(y, kind="stable")
    y = y[order]
    low = np.searchsorted(y, x)
    found = np.flatnonzero(y[np.minimum(low, len(y) - 1)] == x)
    low = low[found]
    high, place = np.searchsorted(y, x[found], side="right"), order[low]
    several = high - low > 1
    if several.any():
        known = np.where(several, 0, np.arange(len(found)))
        wanted = np.clip(found + (place - found)[np.maximum.accumulate(known)], 0, len(b) - 1)
        keys = np.searchsorted(y, y) * len(b) + order
        after = np.searchsorted(keys, low * len(b) + wanted)
        right, left = order[np.minimum(after, high - 1)], order[np.maximum(after - 1, low)]
        place = np.where(np.abs(right - wanted) < np.abs(left - wanted), right, left)
    return found, place


def _merge(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for x, y in sorted(spans):
        if merged and x <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], y)
        else:
            merged.append([x, y])
    return merged


def _equal_runs(a: np.ndarray, b: np.ndarray, exact: list[list[int]]) -> np.ndarray:
    """``start, end, shift`` of equal runs of ``ANCHOR`` words or more, in order; ``b`` holds each ``shift`` words further on.

    Runs well inside an ``exact`` passage add nothing to it and are left out, as
    are those from which no run of ``CORE`` words can be reached over small gaps.
    """
    i, j = _equal_places(a, b, ANCHOR)
    if not len(i):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(i)]]) - 1
    start, end, shift = i[first], i[last] + ANCHOR, (j - i)[first]
    group = np.cumsum(np.concatenate([[0], start[1:] > end[:-1] + GAP]))
    inner = np.zeros(len(a), bool)
    for x, y in exact:
        inner[x + 1:max(x + 1, y - 1)] = True
    kept = np.isin(group, group[end - start >= CORE]) & ~(inner[start] & inner[end - 1])
    return np.stack([start, end, shift], axis=1)[kept]


def _near_spans(runs: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Stretches of equal runs with small gaps whose aligned shingles reach the Jaccard ``similarity``."""
    start, end, shift = runs.T
    score, before = end - start, np.full(len(runs), -1)
    for r in range(1, len(runs)):
        gap, other = start[r] - end[:r], start[r] + shift[r] - end[:r] - shift[:r]
        fits = np.flatnonzero((np.minimum(gap, other) > -SHINGLE) & (np.maximum(gap, other) <= GAP) & (end[:r] < end[r]))
        if len(fits):
            before[r] = fits[np.argmax(score[fits])]
            score[r] += score[before[r]]
    spans, seen = [], np.zeros(len(runs), bool)
    for r in np.argsort(-score, kind="stable"):
        chain = []
        while r >= 0 and not seen[r]:
            seen[r] = True
            chain.append(r)
            r = before[r]
        x, y, d = runs[chain[::-1]].T if chain else np.empty((3, 0), np.int64)
        overlap = np.maximum(0, np.maximum(y[:-1] - x[1:], y[:-1] + d[:-1] - x[1:] - d[1:]))
        equal = np.cumsum(np.maximum(0, y - x - np.append(0, overlap)[:len(x)] - SHINGLE + 1))
        for s in range(len(x)):
            both = equal[s:] - equal[s] + y[s] - x[s] - SHINGLE + 1
            either = (y[s:] - x[s]) + (y[s:] + d[s:] - x[s] - d[s]) - 2 * (SHINGLE - 1) - both
            spans.append((int(x[s]), int(y[s + np.flatnonzero(both >= similarity * either)[-1]])))
    return spans


def shared_spans(mine: str, theirs: str, similarity: float, least: int) -> list[tuple[int, int, int]]:
    """``start_byte, end_byte, words`` of the passages of ``mine`` that ``theirs`` also holds."""
    (a, starts, ends), (b, _, _) = word_hashes(mine), word_hashes(theirs)
    exact = _merge([(int(i), int(i) + least) for i in _equal_places(a, b, least)[0]])
    near = [(x, y) for x, y in _near_spans(_equal_runs(a, b, exact), similarity) if y - x >= least]
    return [(int(starts[x]), int(ends[y - 1]), y - x) for x, y in _merge([*map(tuple, exact), *near])]


def surrounding_keys(words: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Keys of the text around ``common`` seeds: each run of ``least`` words, and each two seeds so near, whatever is between."""
    places, hashes = seed_places(words)
    some = np.isin(hashes, common)
    places, hashes = places[some], hashes[some]
    keys = [np.empty(0, np.uint64)]
    if len(words) >= least:
        runs = run_hashes(words, least)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.maximum(0, places - least + SEED), 1)
        np.add.at(edges, places + 1, -1)
        keys.append(runs[np.cumsum(edges)[:len(runs)] > 0])
    for step in range(1, len(places)):
        near = places[step:] - places[:-step] <= least - SEED
        if not near.any():
            break
        keys.append(mix(hashes[:-step][near] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:][near]))
    return np.concatenate(keys)


def _surroundings(docs: DataFrame, common: DataFrame, least: int) -> DataFrame:
    """``key, doc_id`` of the text around each document's ``common`` seeds."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _key_rows(batch.column(0).to_pylist(), [
                surrounding_keys(word_hashes(t.as_py())[0], np.array(k.as_py(), np.int64).view(np.uint64), least)
                for t, k in zip(batch.column(1), batch.column(2))])

    seeds = common.groupBy("doc_id").agg(F.collect_list("key").alias("seeds"))
    return (keep_likely(docs, "doc_id", common).join(seeds, "doc_id").select("doc_id", "text", "seeds")
            .mapInArrow(cut, "key long, doc_id long"))


def _first_holders(keys: DataFrame, label: str) -> DataFrame:
    """``keys`` of more than one document, with the first holder ``kept_doc_id`` and the number of holders."""
    keys = stage(keys, "passage-keys")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("kept_doc_id"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
    shared = stage(keys.join(first, "key"), label)
    discard(keys)
    return shared


def _candidates(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, kept_doc_id``: documents to compare.

    The first holder of a seed may hold only a part of the passage, such as a
    common line.  Seeds of three documents or more therefore lead on to the
    first holder of each longer text around them, so every run of ``least``
    words meets an earlier document that holds it, without comparing all
    holders of a common line with each other.
    """
    seeds = _first_holders(_seeds(docs), "passage-seeds")
    around = _first_holders(_surroundings(docs, seeds.where("uses > 2"), least), "passage-surroundings")
    pairs = stage(seeds.union(around).where("doc_id > kept_doc_id").select("doc_id", "kept_doc_id").distinct(), "passage-pairs")
    discard(seeds, around)
    return pairs


def find_passages(docs: DataFrame, similarity: float = 0.8, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, kept_doc_id, start_byte, end_byte, n_words`` of each repeated passage.

    A passage of ``least`` words or more that an earlier document (by doc_id)
    holds too, word for word or with a Jaccard ``similarity`` of its 5-word
    shingles and at most ``GAP`` changed words in a row, is to be removed,
    each time it stands in the later document; ``kept_doc_id`` is the earlier
    one (a row for each that is found).  The first document with a passage keeps it.
    Null, empty and shorter texts have no passages, and what only one document
    repeats doesn't count.  Start and end are places in the text's UTF-8
    bytes.  ``docs`` needs distinct doc_ids.
    """
    docs = docs.select("doc_id", "text")
    pairs = _candidates(docs, least)

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(
                [(r.doc_id, r.kept_doc_id, *span) for r in frame.itertuples()
                 for span in shared_spans(r.text, r.kept_text, similarity, least)],
                columns=["doc_id", "kept_doc_id", "start_byte", "end_byte", "n_words"])

    texts = keep_likely(docs, "doc_id", pairs)
    kept_texts = keep_likely(docs.select(F.col("doc_id").alias("kept_doc_id"), F.col("text").alias("kept_text")), "kept_doc_id", pairs)
    return stage(pairs.join(texts, "doc_id").join(kept_texts, "kept_doc_id")
                 .select("doc_id", "kept_doc_id", "text", "kept_text")
                 .mapInPandas(verify, "doc_id long, kept_doc_id long, start_byte long, end_byte long, n_words long"),
                 "passages")


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least: int = LEAST_WORDS) -> DataFrame:
    """``find_passages`` with ``cluster_id``, the first document linked through repeated passages."""
    found = find_passages(docs, similarity, least)
    clusters = connected_components(found, "doc_id", "kept_doc_id")
    return found.join(clusters, F.col("doc_id") == F.col("node")).drop("node").withColumnRenamed("component", "cluster_id")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; a document of which nothing is left goes."""
    return replace_spans(docs, find_passages(docs), "", drop_emptied=True)
