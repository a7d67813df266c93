"""Stages of the corpus pipeline on made-up texts."""

import random

from corpus_pipeline import STAGES, in_known_language


def test_short_texts_keep_their_place(spark):
    short = ["Avec.", "Jazz.", "Kiwi.", "Fjord.", "Quiz.", "Yak.", "Zulu.", "Oboe."]
    rows = [(0, "the other thing that they then gathered there", "en"), (1, "123 456", None)]
    rows += [(i, text, None) for i, text in enumerate(short, 2)]
    kept = in_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, *range(2, 10)]


def test_unlabelled_documents_stay(spark):
    rows = [(0, "some words", None), (1, "123", None), (2, None, None)]
    kept = in_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_all_stages_carry_other_columns_through(spark, scratch_dir):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("rin", "sto", "ved", "wal", "xem")]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(12)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts += [texts[0], f"{texts[1]} {passage}", f"{passage} {' '.join(reversed(texts[2].split()))}", "reach me at someone@mail.example \x7f today", "123", None]
    # columns that the operators use for their own work
    names = "removed kept mark data base revealing key bin fill score lang_pred length".split()
    rows = [(i, t, "en", "web", len(t or ""), *([f"{i}"] * len(names))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    for number, (name, stage) in enumerate(STAGES[:-1]):
        out = stage(spark, docs, "")
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        out.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert all(r[n] == str(r["doc_id"]) for r in docs.collect() for n in names)
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(left) == [*range(12), 13, 14, 15]
    assert "<email>" in left[15] and passage in left[13] and passage not in left[14]
    packed = STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(left) and len({r["sequence_id"] for r in packed}) < len(left)
