"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram binds its three
letters, each permuted by its place, into one vector; a text bundles (sums) the
vectors of its trigrams; a language's prototype bundles the texts known to be
in it. A text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workers import worker_state
from cityflow.llm.workspace import bounded_text_batches

DIMENSIONS = 1024
# Training texts per language (expected number); prototypes change little beyond some thousands.
TRAINING_TEXTS = 4000
UNDETERMINED = "und"
# Characters profiled at a time, so that a very long text needs bounded memory.
CHUNK = 1 << 20
_UNIT = 1 << 20


def _letters() -> np.ndarray:
    """Code point -> itself for letters, 0 for everything else."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint64)


def trigram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams (three 21-bit code points) and their counts; a run of non-letters counts as one 0."""
    found = []
    for at in range(0, len(text), CHUNK):
        piece = " " + text[at:at + CHUNK].lower() + " "
        codes = letters[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")]
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        if len(codes) > 2:
            found.append(np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
    keys, inverse = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([n for _, n in found])).astype(np.int64)


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """One +1/-1 vector per code point, from a 64-bit mixing function of the code and the word's place."""
    with np.errstate(over="ignore"):
        x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(
            1, dimensions // 64 + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def trigram_vectors(keys: np.ndarray, dimensions: int) -> np.ndarray:
    """Letter vectors rotated by their place in the trigram and multiplied."""
    mask = np.uint64((1 << 21) - 1)
    codes, at = np.unique(np.concatenate([keys >> np.uint64(42), (keys >> np.uint64(21)) & mask, keys & mask]),
                          return_inverse=True)
    first, second, third = np.split(at, 3)
    base = letter_vectors(codes, dimensions)
    return np.roll(base, 2, 1)[first] * np.roll(base, 1, 1)[second] * base[third]


def profiles(texts: list[str | None], dimensions: int) -> np.ndarray:
    """Unit profile vector of every text; all zero for a text without letters."""
    letters = worker_state("letters", _letters)
    counted = [trigram_counts(t or "", letters) for t in texts]
    out = np.zeros((len(texts), dimensions), np.float32)
    keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    vectors = trigram_vectors(keys, dimensions).astype(np.float32)
    start = 0
    for i, (own, counts) in enumerate(counted):
        if len(own) and own[-1]:
            out[i] = counts.astype(np.float32) @ vectors[at[start:start + len(own)]]
            out[i] /= max(float(np.linalg.norm(out[i])), 1e-9)
        start += len(own)
    return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def fit_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS,
                   training_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Prototype of every language in labelled (id, text, lang); rows without id, text or lang are left out.

    Languages with more than training_texts rows are thinned to about that many
    by a hash of the id. What reaches the driver is one vector per language.
    """
    labelled = labelled.filter("id is not null and text is not null and lang is not null")
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(training_texts) / F.count("*")).alias("share"))
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return {}
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    sample = labelled.filter(chance < wanted[F.col("lang")])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in _slices(batches):
            units = np.round(profiles(batch.column(0).to_pylist(), dimensions) * _UNIT).astype(np.int64)
            names = np.array(batch.column(1).to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + units[names == name].sum(0)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([n for n in sums for _ in range(dimensions)], pa.string()),
            "at": pa.array(list(range(dimensions)) * len(sums), pa.int32()),
            "total": pa.array(np.concatenate(list(sums.values())) if sums else [], pa.int64())})

    totals = sample.select("text", "lang").mapInArrow(bundle, "lang string, at int, total long")
    out = {name: np.zeros(dimensions) for name in shares}
    for row in totals.groupBy("lang", "at").agg(F.sum("total").alias("total")).collect():
        out[row["lang"]][row["at"]] = row["total"]
    return {name: v / np.linalg.norm(v) for name, v in sorted(out.items()) if v.any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Adds lang_pred and score (the cosine, 0 to 1) to docs.

    A null text or one without a letter is `und` with score 0, as is every text
    where no language was learned. Of equal cosines the first name wins.
    """
    bounded_text_batches(docs.sparkSession)
    names = [*prototypes] or [UNDETERMINED]
    matrix = np.array([*prototypes.values()] or [np.zeros(DIMENSIONS)], np.float32).T
    at = docs.columns.index(text)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    places = [docs.columns.index(f.name) for f in kept]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            units = profiles(batch.column(at).to_pylist(), len(matrix))
            cosines = units @ matrix
            best = cosines.argmax(1)
            found = units.any(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places),
                 pa.array([names[b] if f else UNDETERMINED for b, f in zip(best, found)], pa.string()),
                 pa.array(np.where(found, cosines.max(1).clip(0, 1), 0.0).astype(np.float64))],
                [*(f.name for f in kept), "lang_pred", "score"])

    schema = docs.select(*[F.col(f"`{f.name}`") for f in kept]).schema
    return docs.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for one fold of the ids (and rows without an id), which no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from the rows that are not held out."""
    training = docs.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                            fit_prototypes(training)).drop("text")
