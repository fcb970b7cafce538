"""Vector operators against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import vector_topk
from blotter.llm.vector_dedup import near_duplicate_vectors
from blotter.llm.vector_topk import top_products


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 24))
    rows = [centres[i % 40] + (0.02 if i % 40 < 6 else 2.0) * rng.standard_normal(24) for i in range(300)]
    rows = [r.astype(np.float32).astype(float).tolist() for r in rows]
    return rows + [rows[0], rows[7], None, [0.0] * 24, [float("nan")] * 24, [None, *rows[1][1:]], [float("inf")] * 24]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score int")


def usable(vectors):
    return [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()]


def test_top_products(spark, vectors):
    ids = usable(vectors)
    whole = {i: np.floor(1024 * np.array(vectors[i])).astype(int) for i in ids}
    want = {}
    for q in (i for i in ids if i % 20 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in ids if i != q)[:10]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = top_products(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want
    assert top_products(table(spark, vectors[:1]), F.col("vec_id") == 0).count() == 0


def test_many_queries_in_little_memory(spark, monkeypatch):
    rows = np.floor(np.random.default_rng(2).standard_normal((2500, 16)) * 64) / 1024
    docs = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    # Runs the search of a task in this process, where its memory can be measured.
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, search, schema: measured(df, search, schema))
    peaks = []

    def measured(df, search, schema):
        frame = df.toPandas()
        tracemalloc.start()
        found = list(search(iter([frame])))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return spark.createDataFrame([r for f in found for r in f.itertuples(index=False, name=None)], schema)

    got = top_products(docs, F.lit(True), k=1).collect()
    whole = np.floor(1024 * rows).astype(int)
    products = whole @ whole.T
    np.fill_diagonal(products, -1 << 40)
    assert {r.query_id: (r.vec_id, r.score) for r in got} == {
        i: (int(p.argmax()), int(p.max())) for i, p in enumerate(products)}
    assert max(peaks) < 64 << 20


def test_near_duplicate_vectors(spark, vectors):
    ids = [i for i in usable(vectors) if any(vectors[i])]
    unit = np.array([vectors[i] for i in ids])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    least = np.array(ids)
    for _ in ids:
        least = np.where(linked, least[None, :], 10 ** 6).min(axis=1)
    n, component = dict(zip(ids, linked.sum(axis=1) - 1)), dict(zip(ids, least))
    got = near_duplicate_vectors(table(spark, vectors)).collect()
    assert len(got) == len(vectors)
    assert sum(r.n_links for r in got) >= 0.9 * sum(n.values()) > 0
    for r in got:
        assert r.n_links <= n.get(r.vec_id, 0) and r.component_id == component.get(r.vec_id, r.vec_id)
        assert r.kept == (r.component_id == r.vec_id)
