"""Quality scores by co-training a text classifier and a metadata classifier.

Both views start from the same labelled documents.  In each round a view
labels the unlabelled documents that it is sure of, and the other view learns
from them.  Scores of both views are calibrated and combined on labelled
documents that neither was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.shingles import shingle_hashes, word_hashes
from blotter.llm.staging import read_table

#: Labelled documents, and as many without a label, that the classifiers are fitted on.
FITTED_DOCUMENTS = 8000
ROUNDS = 4
#: A view passes on a label when it gives it at least this probability.
CONFIDENT = 0.97
HASHED_NAMES = 32

_KINDS = np.full(256, 6)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
                                b".,;:'\"-", b"\n")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7


def text_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters and of repeated words and phrases in a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 8) / max(len(raw), 1)
    words = word_hashes(text)[0]
    n = max(len(words), 1)
    _, uses = np.unique(words, return_counts=True)
    pairs = np.unique(shingle_hashes(words, 2))
    repeated = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
    return np.array([*kinds, *np.sqrt(kinds), np.log1p(n), len(raw) / n / 10, len(uses) / n ** 0.8,
                     uses.max(initial=0) / n, len(pairs) / n, repeated, np.sqrt(repeated)])


def metadata_features(source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> np.ndarray:
    """Source and language, hashed to a few places, and the stated length."""
    places = [pd.util.hash_array(s.fillna("").astype(str).to_numpy(object), categorize=True) % HASHED_NAMES
              for s in (source, lang)]
    length = np.log1p(np.clip(n_chars.fillna(0).to_numpy(np.float64), 0, None))
    return np.concatenate([np.eye(HASHED_NAMES)[p.astype(int)] for p in places] + [np.stack([length, length ** 2 / 10], 1)],
                          axis=1)


@dataclass
class Logistic:
    """Ridge logistic regression on standardised features, fitted by Newton steps."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def fit(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = self._inputs(x)
        w = np.zeros(z.shape[1])
        penalty = np.full(len(w), ridge)
        penalty[-1] = 1e-3
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (y - p) - penalty * w)
            w += np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w
        return self

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.clip((x - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._inputs(x) @ self.weights, -30, 30)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x)))


@dataclass
class QualityModel:
    """Two views, a calibration of each, and their combination."""

    views: list[Logistic]
    calibrations: list[Logistic]
    combined: Logistic

    def scores(self, inputs: list[np.ndarray]) -> list[np.ndarray]:
        logits = [v.logits(x)[:, None] for v, x in zip(self.views, inputs)]
        return [*(c.predict(z) for c, z in zip(self.calibrations, logits)), self.combined.predict(np.concatenate(logits, 1))]


def co_train(labelled: list[np.ndarray], y: np.ndarray, unlabelled: list[np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views; every fourth labelled row is kept for calibration."""
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    check = held if held.any() else ~held
    views: list[Logistic] = []
    given: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0))] * 2
    for _ in range(rounds + 1):
        views = [Logistic().fit(np.concatenate([x[~held], u[rows]]), np.concatenate([y[~held], guess]))
                 for x, u, (rows, guess) in zip(labelled, unlabelled, given)]
        sure = []
        for view, u in zip(views, unlabelled):
            p = view.predict(u) if len(u) else np.empty(0)
            rows = np.flatnonzero(np.maximum(p, 1 - p) >= CONFIDENT)
            sure.append((rows, (p[rows] > 0.5).astype(float)))
        given = sure[::-1]
    logits = [v.logits(x[check])[:, None] for v, x in zip(views, labelled)]
    return QualityModel(views, [Logistic().fit(z, y[check]) for z in logits],
                        Logistic().fit(np.concatenate(logits, 1), y[check]))


def _inputs(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.stack([text_features(t) for t in frame["text"]]) if len(frame) else np.empty((0, 23)),
            metadata_features(frame["source"], frame["lang"], frame["n_chars"])]


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS) -> QualityModel | None:
    """Fit on up to ``documents`` labelled and as many other rows, chosen by a hash of doc_id.

    None if the labels of the chosen documents don't hold both classes.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    by_hash = lambda ids: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    columns = ["doc_id", "text", "source", "lang", "n_chars"]
    known = by_hash(docs.select("doc_id").join(labels, "doc_id"))
    others = by_hash(docs.select("doc_id").join(labels, "doc_id", "left_anti"))

    def features(rows: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        def work(frames):
            for frame in frames:
                one, two = _inputs(frame)
                yield pd.DataFrame({"quality": frame["quality"], "one": list(one), "two": list(two)})

        got = (docs.select(*columns).join(F.broadcast(rows), "doc_id").select("text", "source", "lang", "n_chars", "quality")
               .mapInPandas(work, "quality double, one array<double>, two array<double>").toPandas())
        return got["quality"].to_numpy(), [np.stack(got[c].to_list()) if len(got) else None for c in ("one", "two")]

    y, labelled = features(known.select("doc_id", F.col("quality").cast("double")))
    if len(set(y)) < 2:
        return None
    _, unlabelled = features(others.select("doc_id", F.lit(None).cast("double").alias("quality")))
    unlabelled = [x[:0] if u is None else u for u, x in zip(unlabelled, labelled)]
    return co_train(labelled, (y > 0).astype(float), unlabelled)


def quality_scores(model: QualityModel | None) -> Column:
    """``text_score, metadata_score, score`` of a row with text, source, lang and n_chars.

    Scores are probabilities of good quality.  Any column may be null; an
    empty or null text is scored like any other.  Without a model all are 1.
    """
    @F.pandas_udf("text_score double, metadata_score double, score double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        frame = pd.DataFrame({"text": text, "source": source, "lang": lang, "n_chars": n_chars})
        found = model.scores(_inputs(frame)) if model else [np.ones(len(frame))] * 3
        return pd.DataFrame(dict(zip(("text_score", "metadata_score", "score"), found)))

    return score("text", "source", "lang", F.col("n_chars").cast("double"))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Scores of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", quality_scores(model).alias("q")).select("doc_id", "q.*")
            .withColumn("kept", F.col("score") >= least))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose combined score reaches ``least``, with all their columns."""
    return docs.where(quality_scores(learn_quality(docs, labels))["score"] >= least)
