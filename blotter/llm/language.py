"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes long, predicts
the next byte.  A byte not yet seen after a context costs an escape to the
next shorter one.  A text belongs to the language whose frozen statistics
encode it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.staging import keep_likely, read_table

ORDER = 3
#: Documents per language that the context trees are learned from.
TRAINING_DOCUMENTS = 1000
UNKNOWN = "und"
#: Range of the hash that orders documents for training.
POSITIONS = 1 << 40


def byte_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct run of four bytes, as a number, and its count; the text starts after line breaks."""
    data = np.frombuffer(b"\n" * ORDER + text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    return np.unique(grams, return_counts=True)


class ContextTree:
    """Frozen byte counts of one language, per context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for order in range(ORDER, -1, -1):
            keys, place = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(place, counts)
            contexts, place, followers = np.unique(keys >> 8, return_inverse=True, return_counts=True)
            self.levels.append((order, keys, seen, contexts, np.bincount(place, seen), followers))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of each run's last byte after the three before it."""
        cost, waiting = np.full(len(grams), 8.0), np.ones(len(grams), bool)
        spent = np.zeros(len(grams))
        for order, keys, seen, contexts, totals, followers in self.levels:
            run = grams & np.uint32((1 << 8 * (order + 1)) - 1)
            c = np.minimum(np.searchsorted(contexts, run >> 8), len(contexts) - 1)
            known = waiting & (contexts[c] == run >> 8)
            k = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
            found = known & (keys[k] == run)
            whole = np.log2(totals[c] + followers[c])
            cost[found] = (spent + whole - np.log2(seen[k]))[found]
            waiting &= ~found
            spent += np.where(known & ~found, whole - np.log2(followers[c]), 0.0)
        return np.where(waiting, spent + 8.0, cost)


class LanguageModel:
    """The context trees of all languages, with the costs of known runs worked out."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.names = sorted(counts["lang"].unique())
        parts = [counts[counts["lang"] == name] for name in self.names]
        self.trees = [ContextTree(p["gram"].to_numpy().astype(np.uint32), p["n"].to_numpy(np.float64)) for p in parts]
        self.grams = np.unique(counts["gram"].to_numpy().astype(np.uint32))
        self.costs = self._bits(self.grams).astype(np.float32)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([t.bits(grams) for t in self.trees], axis=1) if self.trees else np.empty((len(grams), 0))

    def predict(self, text: str) -> tuple[str, float]:
        """The language with the shortest code, and its share of the probability."""
        if not self.names:
            return UNKNOWN, 0.0
        grams, counts = byte_grams(text)
        k = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[k] == grams
        bits = counts[known] @ self.costs[k[known]].astype(np.float64)
        if not known.all():
            bits = bits + counts[~known] @ self._bits(grams[~known])
        best = int(bits.argmin())
        return self.names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count byte runs of up to ``documents`` labelled texts per language, chosen by a hash of doc_id."""
    docs = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(POSITIONS)).alias("place")
    # The first places hold about four times the documents wanted, so that few are ranked; one row per language is broadcast.
    ends = docs.groupBy("lang").agg((F.lit(4.0 * documents * POSITIONS) / F.count(F.lit(1))).alias("end"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (docs.select("doc_id", "lang", place).join(F.broadcast(ends), "lang").where("place < end")
              .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= documents).select("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, n = byte_grams(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])

    texts = keep_likely(docs, "doc_id", chosen).join(chosen, "doc_id", "left_semi")
    return LanguageModel(texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` from each whole text and nothing else.

    A null text and one without a letter get ``und`` and score 0; ties go to
    the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) if letter else (UNKNOWN, 0.0)
                     for t, letter in zip(batch.column(1), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    return docs.select("doc_id", "text", letter).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
