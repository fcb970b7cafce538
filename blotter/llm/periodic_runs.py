"""Find stretches of a text that repeat themselves with a fixed period of words.

Equal stretches are measured with longest common extensions.  Only suffixes
that start at the positions of a difference cover are sorted: any two places
reach such positions after the same few words, and a range minimum over the
sorted suffixes' common beginnings tells how far they agree from there.  A run
of period ``p`` agrees with itself ``p`` words on over at least ``2 p`` words, so
comparing every ``2 p``-th word with the one ``p`` further finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residues modulo COVER of which every difference modulo COVER is one of two of them.
COVER = 31
RESIDUES = np.array([1, 5, 11, 24, 25, 27])
#: A run has at least this many words, and at least this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words compared at once; a longer text is compared by itself.
BATCH_WORDS = 1 << 17
PAIRS = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _shifts() -> np.ndarray:
    """Words until two places are both in the cover, by their residues."""
    inside = np.isin(np.arange(2 * COVER) % COVER, RESIDUES)
    place = np.arange(COVER)
    both = inside[place[:, None, None] + place] & inside[place[None, :, None] + place]
    return both.argmax(axis=2)


SHIFTS = _shifts()


def equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on agree, up to ``most``."""
    found, left = most.copy(), np.flatnonzero(most > 0)
    step = 0
    while len(left):
        same = words[a[left] + step] == words[b[left] + step]
        found[left[~same]] = step
        step += 1
        left = left[same]
        left = left[most[left] > step]
    return found


class Extensions:
    """Longest common extensions of places in ``words``."""

    def __init__(self, words: np.ndarray) -> None:
        # Numbers that no word has end the last comparison.
        self.words = np.concatenate([words, np.arange(-2 * COVER, 0)])
        blocks = len(words) // COVER + 1
        places = (np.arange(blocks)[:, None] * COVER + RESIDUES).ravel()
        content = np.ascontiguousarray(sliding_window_view(self.words, COVER)[places])
        names = content.view(f"V{content.itemsize * COVER}").ravel().tolist()
        ranks = [pd.factorize(np.array(names, dtype=object))[0].astype(np.int64)]
        # Each round orders the suffixes by twice as many blocks.
        step = len(RESIDUES)
        while ranks[-1].max(initial=0) + 1 < len(places) and step < len(places):
            last = ranks[-1]
            after = np.concatenate([last[step:] + 1, np.zeros(step, np.int64)])
            ranks.append(np.unique(last * (len(places) + 1) + after, return_inverse=True)[1].reshape(-1))
            step *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank, kind="stable")
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero((a < len(places)) & (b < len(places)))
            same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            common[same] += 1 << level
            a[same] += len(RESIDUES) << level
            b[same] += len(RESIDUES) << level
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            row, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def _sample(self, place: np.ndarray) -> np.ndarray:
        return place // COVER * len(RESIDUES) + np.searchsorted(RESIDUES, place % COVER)

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each ``a`` and its ``b`` (another place) on."""
        shift = SHIFTS[a % COVER, b % COVER]
        found = equal_words(self.words, a, b, shift)
        far = np.flatnonzero(found == shift)
        at, to = a[far] + shift[far], b[far] + shift[far]
        one, two = self.rank[self._sample(at)], self.rank[self._sample(to)]
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            mine = level == k
            blocks[mine] = np.minimum(self.least[k][low[mine]], self.least[k][high[mine] - (1 << k)])
        at, to = at + blocks * COVER, to + blocks * COVER
        found[far] += blocks * COVER + equal_words(self.words, at, to, np.full(len(far), COVER))
        return found


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare, for texts laid end to end from the longest to the shortest."""
    ends = np.cumsum(sizes)
    periods = np.arange(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1)
    step = np.maximum((LEAST_PERIODS - 1) * periods, LEAST_WORDS - periods)
    holders = np.searchsorted(-sizes, -np.maximum(LEAST_PERIODS * periods, LEAST_WORDS), side="right")
    reach = np.where(holders > 0, ends[holders - 1], 0)
    counts = -(-reach // step)
    first = np.concatenate([[0], np.cumsum(counts)])
    for start in range(0, int(first[-1]), PAIRS):
        pair = np.arange(start, min(start + PAIRS, int(first[-1])))
        which = np.searchsorted(first, pair, side="right") - 1
        yield (pair - first[which]) * step[which], periods[which]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Rows of start, length and period of each text's runs; texts are arrays of word numbers from 0."""
    order = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    # A number of its own ends each text, so nothing extends beyond it.
    parts = [part for k, t in enumerate(order) for part in (texts[t], [-3 * COVER - k])]
    words = np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
    sizes = np.array([len(texts[t]) + 1 for t in order], np.int64)
    starts = np.cumsum(sizes) - sizes
    back = words[::-1]
    enough = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for place, period in _grid(sizes):
        inside = place + period < len(words)
        place, period = place[inside], period[inside]
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        # Most pairs agree by chance on a few words only: too few for any run.
        ahead = equal_words(words, place, place + period, np.minimum(enough, len(words) - place - period))
        behind = equal_words(back, len(words) - place, len(words) - place - period, np.minimum(enough - ahead, place))
        near = ahead + behind >= enough
        places.append(place[near])
        periods.append(period[near])
    place, period = np.concatenate(places), np.concatenate(periods)
    none = np.empty((0, 3), np.int64)
    if not len(place):
        return [none] * len(texts)
    # Only texts with such pairs are sorted.
    owner = np.searchsorted(starts, place, side="right") - 1
    used = np.unique(owner)
    kept = np.concatenate([words[starts[t]:starts[t] + sizes[t]] for t in used])
    moved = np.cumsum(sizes[used]) - sizes[used]
    slot = np.searchsorted(used, owner)
    place = place - starts[owner] + moved[slot]
    ahead = Extensions(kept).length(place, place + period)
    behind = Extensions(kept[::-1]).length(len(kept) - place, len(kept) - place - period)
    start, end = place - behind, place + period + ahead
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([slot, start - moved[slot], end - start, period], axis=1)[long], axis=0)
    # A stretch also repeats with multiples of its smallest period.
    found = found[np.concatenate([[True], (found[1:, :3] != found[:-1, :3]).any(axis=1)])[:len(found)]]
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    out = [none] * len(texts)
    for group in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1) if len(found) else []:
        out[order[used[group[0, 0]]]] = group[:, 1:]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words that lie in a run after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _answers(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0]
    found = find_runs(np.split(numbers, np.cumsum([len(t) for t in texts])[:-1]))
    runs = [[dict(zip(("start", "length", "period"), map(int, r))) for r in f] for f in found]
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    text = pa.array([_collapsed(t, f) for t, f in zip(texts, found)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, kind), text],
                                      ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: each text's runs, and the text with each run cut to one period.

    Words are parted by spaces and the ASCII controls 9 to 13 and compared byte
    by byte.  A run is a stretch of at least 24 words and three of its
    smallest periods that can't be extended; runs may overlap.  ``start`` counts
    words from 0.  ``collapsed`` joins the words left with one space.  A null or
    blank text has no runs and an empty ``collapsed``; repeated rows and
    null ids are answered row by row, an empty table with no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if texts and held + len(words) > BATCH_WORDS:
                    yield _answers(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
        if texts:
            yield _answers(ids, texts)

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, f"doc_id long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the run of most periods, and digests of all runs and of the collapsed text, by document."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div (-best.period)").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
