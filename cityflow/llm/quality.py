"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Every text becomes a vector of transformed statistics. For each language and
source the minimum covariance determinant (MCD) estimates centre and scatter of
the ordinary texts, however many odd ones there are among them; texts too far
from the centre by Mahalanobis distance are rejected.

The estimate nests as FAST-MCD does: blocks of bounded size, drawn by a hash,
concentrate on their tightest three quarters; the blocks of a group are
averaged; then every row of the group within the cut takes part in the final
moments, which Spark sums. A group that holds most of the corpus is many blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace, bounded_text_batches

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
FEATURES = ["f_word_length", "f_marks", "f_capitals", "f_variety"]
BLOCK_ROWS = 4000
# Groups below this size use the estimate of their language, then that of all texts.
MIN_GROUP_ROWS = 200
# Groups up to which their sizes and estimates (some 200 bytes each) are sent to every executor.
BROADCAST_GROUPS = 200_000
# Normal quantile whose tail the distance cut leaves: only gross outliers go.
CUT_Z = 6.5
# Smallest standard deviation of a statistic: keeps the scatter regular where texts are alike.
FLOOR = 0.02

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def text_statistics(text: str) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the feature vector of one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    inside = b"".join(words)
    word_chars = len(inside.translate(None, _CONTINUATION))
    symbols = len(inside) - len(inside.translate(None, SYMBOLS))
    lines, seen, repeated_lines = data.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated_lines += bool(line.strip())
        seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(distinct := set(windows)) < len(windows):
        counts, until = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, until)
                until = at + 3
    marks = len(inside) - len(inside.translate(None, _MARKS))
    capitals = len(inside) - len(inside.translate(None, _CAPITALS))
    chars = max(word_chars, 1)
    features = (np.log(chars / max(n, 1)), np.sqrt(marks / chars), np.sqrt(capitals / chars),
                np.sqrt((len(distinct) + 1) / (len(windows) + 1)))
    return n, word_chars, symbols, repeated_lines, repeated, *map(float, features)


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of docs with the statistics and features of the text (null: empty)."""
    bounded_text_batches(docs.sparkSession)
    names = [*STATISTICS, *FEATURES]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * len(STATISTICS) + [pa.float64()] * len(FEATURES)
        for batch in batches:
            rows = [text_statistics(t.as_py() or "") for t in batch.column(len(keep))]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(pa.array, columns, types)],
                                             [*keep, *names])

    schema = docs.select(*keep).schema
    for name in names:
        schema = schema.add(name, "long" if name in STATISTICS else "double")
    return docs.select(*keep, F.col(text).cast("string")).mapInArrow(count, schema)


def concentrate(rows: np.ndarray, share: float = 0.75, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """MCD of one block: from medians and median deviations, keep the nearest `share` until they stay the same."""
    n, d = rows.shape
    center = np.median(rows, 0)
    spread = np.maximum(1.4826 * np.median(np.abs(rows - center), 0), FLOOR)
    scatter, size, before = np.diag(spread ** 2), max(int(np.ceil(share * n)), min(n, d + 1)), None
    floor = np.eye(d) * FLOOR ** 2
    for _ in range(steps):
        away = rows - center
        distance = np.einsum("ij,ij->i", away @ np.linalg.inv(scatter), away)
        nearest = np.sort(np.argsort(distance, kind="stable")[:size])
        if before is not None and np.array_equal(nearest, before):
            break
        before = nearest
        center = rows[nearest].mean(0)
        scatter = np.atleast_2d(np.cov(rows[nearest].T, bias=True)) + floor
    away = rows - center
    middle = np.median(np.einsum("ij,ij->i", away @ np.linalg.inv(scatter), away))
    return center, scatter * max(middle / chi_square(d, 0.0), 1.0)


def chi_square(d: int, z: float) -> float:
    """Wilson and Hilferty's quantile of the chi-square distribution at the normal quantile z."""
    return d * (1 - 2 / (9 * d) + z * np.sqrt(2 / (9 * d))) ** 3


def _distance(center: Column, inverse: Column, values: list[Column]) -> Column:
    """Squared Mahalanobis distance; inverse is the row-major inverse scatter."""
    away, d = [v - center[i] for i, v in enumerate(values)], len(values)
    return sum((away[i] * away[j] * inverse[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def _levels(lang: str, source: str) -> Column:
    """Keys of the groups a row belongs to: language and source, language, all."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)]
    return F.array(F.struct(F.lit(2).alias("level"), text[0].alias("g1"), text[1].alias("g2")),
                   F.struct(F.lit(1).alias("level"), text[0].alias("g1"), F.lit("").alias("g2")),
                   F.struct(F.lit(0).alias("level"), F.lit("").alias("g1"), F.lit("").alias("g2")))


def deal_blocks(measured: DataFrame, sizes: DataFrame, lang: str, source: str) -> DataFrame:
    """Rows of every group key with their block: distinct feature vectors with their number of copies there.

    Copies of one text are counted first and then spread evenly over the blocks of
    the group, so that each block is a fair sample of some BLOCK_ROWS rows.
    """
    keys = ["level", "g1", "g2"]
    counted = measured.groupBy(lang, source, *FEATURES).agg(F.count("*").alias("all_copies"))
    dealt = counted.select(F.explode(_levels(lang, source)).alias("k"), F.xxhash64(lang, source, *FEATURES).alias("first"),
                           "all_copies", *FEATURES).select("k.*", "first", "all_copies", *FEATURES).join(sizes, keys)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("rows") / BLOCK_ROWS)).cast("long")
    dealt = dealt.withColumn("blocks", blocks).withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), F.least("all_copies", "blocks") - 1)))
    return dealt.select(*keys, *FEATURES, F.expr("pmod(pmod(first, blocks) + turn, blocks)").alias("block"),
                        F.expr("(all_copies - turn + blocks - 1) div blocks").alias("copies"))


def robust_estimates(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Centre and inverse scatter (arrays) for every group key (level, g1, g2) with its number of rows."""
    d, keys = len(FEATURES), ["level", "g1", "g2"]
    rows = measured.select(F.explode(_levels(lang, source)).alias("k"), *FEATURES).select("k.*", *FEATURES)
    sizes = Workspace(measured.sparkSession, "groups").save(rows.groupBy(*keys).agg(F.count("*").alias("rows")), "sizes")
    by_group = F.broadcast if sizes.count() <= BROADCAST_GROUPS else lambda groups: groups
    # Dealt by block, not by group: one group may hold most rows.
    blocked = deal_blocks(measured, by_group(sizes), lang, source).repartition(*keys, "block")

    def block(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.loc[frame.index.repeat(frame["copies"])]
        values = frame[FEATURES].to_numpy()
        center, scatter = concentrate(values[np.lexsort(values.T)])
        return pd.DataFrame({**{k: [frame[k].iat[0]] for k in keys}, "n": [len(frame)],
                             "first": [center * len(frame)], "second": [scatter.ravel() * len(frame)]})

    parts = blocked.groupBy(*keys, "block").applyInPandas(
        block, "level int, g1 string, g2 string, n long, first array<double>, second array<double>")
    weight = F.sum("n")
    start = parts.groupBy(*keys).agg(
        F.array(*[F.sum(F.col("first")[i]) / weight for i in range(d)]).alias("center"),
        F.array(*[F.sum(F.col("second")[i]) / weight for i in range(d * d)]).alias("scatter"))

    values = [F.col(f) for f in FEATURES]
    within = rows.join(by_group(_inverted(start, keys)), keys).filter(
        _distance(F.col("center"), F.col("inverse"), values) <= chi_square(d, 2.5))
    sums = within.groupBy(*keys).agg(
        F.array(*[F.avg(v) for v in values]).alias("center"),
        F.array(*[F.covar_pop(a, b) for a in values for b in values]).alias("scatter"))
    return _inverted(sums, keys).join(sizes, keys)


def _inverted(estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces scatter by its inverse, with the floor on its diagonal."""
    d = len(FEATURES)

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["inverse"] = [np.linalg.inv(np.reshape(s, (d, d)) + np.eye(d) * FLOOR ** 2).ravel()
                                for s in frame.pop("scatter")]
            yield frame

    return estimates.select(*keys, "center", "scatter").mapInPandas(
        invert, "level int, g1 string, g2 string, center array<double>, inverse array<double>")


def judge_quality(docs: DataFrame, lang: str = "lang", source: str = "source", cut_z: float = CUT_Z) -> DataFrame:
    """doc_id, the statistics, base_failed, distance and kept for every document.

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated three-word windows. Others are kept unless their
    distance from the centre of their language and source exceeds the cut. Null
    languages and sources are groups of their own.
    """
    work = Workspace(docs.sparkSession, "quality")
    measured = work.save(measure(docs, ["doc_id", lang, source]), "measured")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    estimates = work.save(robust_estimates(measured.filter(~F.col("base_failed")), lang, source)
                          .filter((F.col("rows") >= MIN_GROUP_ROWS) | (F.col("level") == 0)), "estimates")

    judged = measured.withColumn("_keys", _levels(lang, source))
    for level in (2, 1, 0):
        own = estimates.filter(F.col("level") == level).select(
            F.struct("level", "g1", "g2").alias(f"_k{level}"), F.struct("center", "inverse").alias(f"_e{level}"))
        judged = judged.join(own, judged["_keys"][2 - level] == own[f"_k{level}"], "left").drop(f"_k{level}")
    best = F.coalesce("_e2", "_e1", "_e0")
    distance = _distance(best["center"], best["inverse"], [F.col(f) for f in FEATURES])
    return judged.withColumn("distance", distance).select(
        "doc_id", *STATISTICS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(len(FEATURES), cut_z)))
        .alias("kept"))
