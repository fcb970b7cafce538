"""Runs of repeated words against a search of every stretch, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm.periodic_runs import Extensions, find_runs, periodic_runs, run_digests


def every_run(words):
    """Each period's longest stretches, kept where no smaller period has the same one."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(1)
    some = lambda n, k: [rng.randrange(k) for _ in range(n)]
    yield from ([], [1], [1] * 23, [1] * 24, [1] * 500, [1, 2] * 12, [1, 2] * 11 + [1])
    for _ in range(60):
        unit = some(rng.randrange(1, 60), rng.choice([2, 3, 500]))
        yield some(rng.randrange(40), 3) + unit * rng.randrange(1, 9) + unit[:rng.randrange(len(unit))] + some(30, 3)
        yield some(rng.randrange(300), 2)
    yield (some(9, 2) * 9 + [7]) * 6 + some(50, 900)


def test_runs_of_all_texts_at_once():
    many = list(texts())
    found = find_runs([np.array(t, np.int64) for t in many])
    assert [[tuple(r) for r in f.tolist()] for f in found] == [every_run(t) for t in many]
    assert find_runs([]) == []


def test_common_extensions():
    rng = np.random.default_rng(2)
    words = np.concatenate([np.tile(rng.integers(0, 3, 70), 5), rng.integers(0, 2, 300)])
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    def common(i, j):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n
    assert Extensions(words).length(a, b).tolist() == [common(i, j) for i, j in zip(a, b)]


def test_documents(spark):
    line = " ".join(f"W{i}" for i in range(10))
    rows = [(1, f"x {line}\n{line}\t{line} y z", "a"), (2, None, "b"), (3, " \n", "c"), (None, "a " * 30, "d"),
            (1, "plain words", "e"), (4, "A a " * 11, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert got == [(1, [(1, 30, 10)], f"x {line} y z"), (2, [], ""), (3, [], ""), (None, [(0, 30, 1)], "a"),
                   (1, [], "plain words"), (4, [], ("A a " * 11).strip())]
    digests = run_digests(docs).collect()
    assert [r[1:6] for r in digests] == [(1, 1, 30, 10, 3000), (0,) + (None,) * 4, (0,) + (None,) * 4,
                                         (1, 0, 30, 1, 30000), (0,) + (None,) * 4, (0,) + (None,) * 4]
    assert periodic_runs(docs.limit(0)).count() == 0
