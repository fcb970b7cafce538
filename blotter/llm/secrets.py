"""Find credentials in texts; a random forest removes false findings.

Candidates are tokens and key blocks of a known form, values given to a
credential's name, and other long unbroken runs of letters, digits and signs; a
name before the value is no part of it.  The forest judges each by its length,
its changes between kinds of characters, the share that common words cover, path
signs and the words beside it.  A known form is proof enough without the forest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.spans import replace_spans
from blotter.llm.staging import read_table, stage

CANDIDATE = re.compile(rb"[A-Za-z0-9_+/=.@-]{16,}")
#: A name that is given the value after it, within one run.
NAME = re.compile(rb"[A-Za-z_][A-Za-z0-9_.-]*=+(?=[^=])")
#: Tokens that their issuers' prefixes tell, and private key blocks.
KNOWN = re.compile(
    rb"-----BEGIN (?P<kind>[A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?)-----.{1,20000}?-----END (?P=kind)-----"
    rb"|(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"
    rb"|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
    rb"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})(?![A-Za-z0-9])", re.S)
#: A value of any length from 6 given to a credential's name; after a colon, a bare word is prose.
GIVEN = re.compile(
    rb"(?:key|secret|token|passw(?:or)?d|passwd|pwd|credential|auth)[A-Za-z0-9_-]{0,30}[\"'`]?[ \t]{0,3}(?P<sign>:?=|:|=>)[ \t]{0,3}"
    rb"(?:(?P<q>[\"'`])(?P<quoted>[^\"'`\r\n]{6,500})(?P=q)|(?P<bare>[^\s\"'`,;&<>(){}\[\]]{6,})(?![(\[{]))", re.I)
#: A name of a credential just before a value.
ASSIGNED = re.compile(rb"(?:key|secret|token|passw(?:or)?d|credential|auth|bearer)\W{0,3}[=:]?\W{0,3}$", re.I)
#: Words that often stand in identifiers, file names, addresses and placeholders.
COMMON_WORDS = re.compile(
    rb"about|admin|and|api|build|changeme|class|com|config|data|default|docs|dummy|example|file|for|home|html|http|image"
    rb"|index|info|ing|lib|local|mail|main|name|net|org|page|password|placeholder|public|sample|src|system|temp|test|the"
    rb"|tion|user|version|with|www|your", re.I)
#: Findings that the forest is fitted on.
FITTED_FINDINGS = 20_000
FEATURES = ("length", "digits", "changes", "entropy", "covered", "path_signs", "named", "quoted")
KINDS = bytes(0 if 97 <= b < 123 else 1 if 65 <= b < 91 else 2 if 48 <= b < 58 else 3 for b in range(256))


def candidate_features(data: bytes, start: int, end: int, named: bool = False) -> tuple[float, ...]:
    """The forest's view of one candidate, in the order of ``FEATURES``."""
    value = data[start:end]
    n, kinds = len(value), value.translate(KINDS)
    shares = [value.count(bytes([b])) / n for b in set(value)]
    return (float(n), kinds.count(2) / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            -sum(p * log2(p) for p in shares), sum(len(w) for w in COMMON_WORDS.findall(value)) / n,
            sum(map(value.count, b"/.@")) / n, float(named or bool(ASSIGNED.search(data[max(0, start - 40):start]))),
            float(data[start - 1:start] in (b'"', b"'", b"`") and data[end:end + 1] == data[start - 1:start]))


def candidate_places(data: bytes) -> list[tuple[int, int, bool, bool]]:
    """Start, end, known form and credential's name of each candidate; the surest kind comes first, and none overlap."""
    found = [(*m.span(), True, False) for m in KNOWN.finditer(data)]
    for m in GIVEN.finditer(data):
        start, end = m.span("quoted" if m["quoted"] else "bare")
        if m["quoted"] or m["sign"] != b":" or re.search(rb"\d", m["bare"]):
            found.append((start, end - (not m["quoted"] and data[end - 1:end] == b"."), False, True))
    for m in CANDIDATE.finditer(data):
        name = NAME.match(m[0])
        start = m.start() + (name.end() if name else 0)
        if m.end() - start >= 16 and re.search(rb"\d", data[start:m.end()]):
            found.append((start, m.end(), False, False))
    apart: list[tuple[int, int, bool, bool]] = []
    for place in sorted(found, key=lambda x: (x[0], -x[2], -x[3])):
        if not apart or place[0] >= apart[-1][1]:
            apart.append(place)
        elif place[2:] > apart[-1][2:]:
            apart[-1] = (min(place[0], apart[-1][0]), max(place[1], apart[-1][1]), *place[2:])
    return apart


def secret_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, start_byte, end_byte, known`` and features of each candidate, in whole texts."""
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(doc_id, start, end, float(known), *candidate_features(data, start, end, named))
                         for start, end, known, named in candidate_places(data)]
            yield pd.DataFrame(rows, columns=["doc_id", "start_byte", "end_byte", "known", *FEATURES])

    return docs.select("doc_id", "text").where("text is not null").mapInPandas(
        scan, "doc_id long, start_byte long, end_byte long, known double, " + ", ".join(f"{f} double" for f in FEATURES))


def label_findings(candidates: DataFrame) -> DataFrame:
    """Label findings by rule: known forms, and varied values given to a credential's name that are no paths, are secrets."""
    return candidates.withColumn("label", F.expr(
        "double(known = 1 or named = 1 and covered < 0.4 and entropy > 2.5"
        " and (path_signs = 0 or digits > 0 and (path_signs < 0.1 or path_signs * length < 1.5)))"))


def classify_findings(candidates: DataFrame, labelled: DataFrame, findings: int = FITTED_FINDINGS) -> DataFrame:
    """Add ``probability`` of being a secret, from a forest fitted on up to ``findings`` labelled rows.

    With labels of one class only, that class holds for every candidate.
    """
    sample = labelled.orderBy(F.xxhash64("doc_id", "start_byte"), "doc_id", "start_byte").limit(findings)
    sample = stage(sample.select(*FEATURES, "label"), "secret-labels")
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return candidates.withColumn("probability", F.lit(classes[0] if classes else 0.0))
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=20, maxDepth=6, seed=5,
                                    rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_class")
    scored = forest.fit(inputs.transform(sample)).transform(inputs.transform(candidates))
    return scored.withColumn("probability", vector_to_array("_chance")[1]).drop("_features", "_raw", "_chance", "_class")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """``doc_id, start_byte, end_byte, probability`` of each secret.

    ``labelled`` holds findings with the features and a label of 0 or 1; by
    default the candidates themselves are labelled by rule.  Null and empty
    texts hold none.  Places count the text's UTF-8 bytes.
    """
    candidates = stage(secret_candidates(docs), "secret-candidates")
    scored = classify_findings(candidates, label_findings(candidates) if labelled is None else labelled)
    scored = scored.withColumn("probability", F.greatest("probability", "known"))
    return scored.where(F.col("probability") >= least).select("doc_id", "start_byte", "end_byte", "probability")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by a mark."""
    return replace_spans(docs, stage(find_secrets(docs), "secrets"), "[SECRET]")
