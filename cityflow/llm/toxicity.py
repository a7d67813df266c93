"""Toxicity as a severity grade, by cumulative-link ordinal regression on words and stems.

One weight per feature serves all grades; ordered thresholds on the weighted sum
separate them: P(grade > k) = sigmoid(weights . words - threshold k). The
expected severity is the sum of these chances. An absolute-value penalty leaves
few words with a weight, so scoring a corpus is a lookup per word.

Where labels only say yes or no, a first fit weighs the evidence in the labelled
texts, and the positive ones are graded by it into equal groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workspace import bounded_text_batches

# Labelled texts the model learns from at most (expected number, drawn by a hash of the id).
TRAINING_TEXTS = 12_000
GRADES = 3
MIN_TEXTS_WITH_WORD = 4
# Standard deviations by which a word's share of toxic texts must differ from chance to become a feature.
MIN_ASSOCIATION = 4.0
PENALTY = 5e-5
# Chance of any grade above 0 from which a text is flagged; harmless texts stay near 1 percent.
FLAG_CHANCE = 0.2

_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words as UTF-8; ASCII marks and white space separate them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()


def features_of(words: Iterable[bytes]) -> Iterator[bytes]:
    """Every word, and the stems of 4 and 5 bytes of longer ones, which inflected insults share."""
    for word in words:
        yield word
        if len(word) > 4:
            yield word[:4] + b"*"
        if len(word) > 5:
            yield word[:5] + b"*"


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def __post_init__(self) -> None:
        self.heads = {w.rstrip(b"*")[:4] for w in self.weights}

    def evidence(self, text: str) -> float:
        """Weighted sum over the text's distinct features, each counted by 1 + log(occurrences)."""
        likely = [w for w in words_of(text) if w[:4] in self.heads]
        hits = Counter(f for f in features_of(likely) if f in self.weights)
        return float(sum(self.weights[w] * (1 + np.log(n)) for w, n in sorted(hits.items())))

    def exceed(self, evidence: np.ndarray) -> np.ndarray:
        """P(grade > k) for every text and threshold."""
        return _sigmoid(np.asarray(evidence)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(texts: list[str], grades: np.ndarray, penalty: float = PENALTY, steps: int = 300) -> SeverityModel:
    """Penalised maximum likelihood by accelerated proximal gradient steps; grades are 0, 1, ... without gaps."""
    counted = [Counter(features_of(words_of(t))) for t in texts]
    spread, marked = Counter(w for c in counted for w in c), Counter(w for c, g in zip(counted, grades) if g for w in c)
    rate = (grades > 0).mean()
    vocabulary = sorted(w for w, n in spread.items() if n >= MIN_TEXTS_WITH_WORD
                        and abs(marked[w] - n * rate) >= MIN_ASSOCIATION * np.sqrt(n * rate * (1 - rate)))
    place = {w: i for i, w in enumerate(vocabulary)}
    entries = [(i, place[w], 1 + np.log(n)) for i, c in enumerate(counted) for w, n in c.items() if w in place]
    rows, columns, values = (np.array(x) for x in zip(*entries)) if entries else (np.empty(0, int),) * 3
    n, top = len(texts), int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)])
    thresholds = -np.log(above / (1 - above))
    weights = look = np.zeros(len(vocabulary))
    # Step size from the largest curvature, found by a few power iterations.
    vector = np.ones(len(vocabulary))
    for _ in range(8):
        vector /= max(np.linalg.norm(vector), 1e-12)
        through = np.bincount(rows, values * vector[columns], n)
        vector = np.bincount(columns, values * through[rows], len(vocabulary))
    step = 1 / max(0.5 * np.linalg.norm(vector) / n, 1e-9)
    momentum = 1.0
    for _ in range(steps):
        evidence = np.bincount(rows, values * look[columns], n)
        ends = np.concatenate(([-np.inf], thresholds, [np.inf]))
        high, low = _sigmoid(ends[grades + 1] - evidence), _sigmoid(ends[grades] - evidence)
        slope = (1 - high - low) / n  # of the loss, by evidence
        mass = np.maximum(high - low, 1e-9)
        gradient = np.array([((low * (1 - low) / mass)[grades == k + 1].sum()
                              - (high * (1 - high) / mass)[grades == k].sum()) / n for k in range(top)])
        thresholds = np.maximum.accumulate(thresholds - 2.0 * gradient + np.arange(top) * 1e-9)
        moved = look - step * np.bincount(columns, values * slope[rows], len(vocabulary))
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        look = after + (momentum - 1) / faster * (after - weights)
        weights, momentum = after, faster
    return SeverityModel({w: float(x) for w, x in zip(vocabulary, weights) if x}, thresholds)


def grade_by_evidence(texts: list[str], toxic: np.ndarray, grades: int) -> np.ndarray:
    """0 for harmless texts; toxic ones get 1 up to grades - 1 by a yes-or-no model's evidence."""
    if not 0 < toxic.sum() < len(toxic) or grades < 3:
        return toxic.astype(int)
    model = fit_ordinal(texts, toxic.astype(int))
    evidence = np.array([model.evidence(t) for t in texts])
    cuts = np.quantile(evidence[toxic], np.arange(1, grades - 1) / (grades - 1))
    graded = np.where(toxic, 1 + np.searchsorted(cuts, evidence), 0)
    return np.unique(graded, return_inverse=True)[1]  # without gaps where evidence is tied


def fit_severity(labelled: DataFrame, grades: int = GRADES, training_texts: int = TRAINING_TEXTS) -> SeverityModel | None:
    """Model learned from rows (id, text, toxic); None if they do not hold both toxic and harmless texts.

    A bounded sample is gathered in one task; the words with a weight come back.
    """
    labelled = labelled.filter("id is not null and text is not null and toxic is not null")
    share = min(1.0, training_texts / max(labelled.count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t, bool(x)) for b in batches for t, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        toxic = np.array([x for _, x in rows], bool)
        if 0 < toxic.sum() < len(toxic):
            texts = [t for t, _ in rows]
            model = fit_ordinal(texts, grade_by_evidence(texts, toxic, grades))
            words = [*model.weights, *[None] * len(model.thresholds)]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()),
                                              "value": pa.array([*model.weights.values(), *model.thresholds])})

    found = sample.select("text", F.col("toxic").cast("int")).repartition(1).mapInArrow(
        fit, "word binary, value double").collect()
    thresholds = np.sort([r["value"] for r in found if r["word"] is None])
    return SeverityModel({bytes(r["word"]): r["value"] for r in found if r["word"] is not None},
                         thresholds) if len(thresholds) else None


def score_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """doc_id, severity (expected grade) and toxic (the chance of a grade above 0 exceeds FLAG_CHANCE).

    A null text counts as empty. Without a model every text has severity 0.
    """
    bounded_text_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                chances = np.zeros((batch.num_rows, 1))
            else:
                chances = model.exceed(np.array([model.evidence(t.as_py() or "") for t in batch.column(1)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(1)), pa.array(chances[:, 0] > FLAG_CHANCE)],
                ["doc_id", "severity", "toxic"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, docs.select("doc_id").schema.add("severity", "double").add("toxic", "boolean"))
