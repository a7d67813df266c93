"""Text operators on small made-up rows, against plain-Python versions of the same rules."""

import hashlib
import os
import re

import numpy as np
import pytest

from cityflow.llm import duplicates, language, packing, pieces, privacy, quality, repeats, toxicity

ENGLISH = "the cat and the dog were in the house with their friend when rain began to fall "
GERMAN = "der hund und die katze waren im haus mit ihrem freund als der regen zu fallen begann "
COLUMNS = "doc_id long, text string, lang string, source string, score double"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    """Rows with a clashing extra column (score) and now and then a null language."""
    rows = [(i, t, None if i % 7 == 3 else "de" if t and "der" in t else "en", "s", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [None, "", " \n\t ", "word", "12 34 !!", "日本語 текст é", ENGLISH * 300, ENGLISH, ENGLISH, GERMAN, "a\x00b", "be\x7ffore"]


def test_languages_are_told_apart(spark):
    texts = [(ENGLISH if i % 2 else GERMAN)[i % 9:] + str(i) for i in range(60)] + ODD
    rows = {r["doc_id"]: r for r in language.identify_languages(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(60))
    assert [rows[60 + i]["lang_pred"] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_languages_of_an_empty_table(spark):
    assert language.identify_languages(table(spark, ODD).limit(0)).count() == 0


def brute_components(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))


def test_near_duplicates_match_brute_force(spark):
    rng, vocabulary = np.random.default_rng(5), [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(vocabulary, 40)) for _ in range(6)]
    texts = list(ODD)
    for b in base:
        for edits in (0, 0, 1, 2, 3, 4, 6):
            words = b.split()
            for at in rng.integers(0, len(words), edits):
                words[at] = "X"
            texts.append(" ".join(words))
    docs = table(spark, texts)
    got = duplicates.link_near_duplicates(docs, words=2).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == brute_components(
        list(enumerate(texts)), 2, 80)
    kept = duplicates.drop_near_duplicates(docs, words=2)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in got if r["kept"])


def brute_repeats(rows, length=100):
    first = {}
    for i, data in rows:
        for at in range(len(data) - length + 1):
            first[data[at:at + length]] = min(first.get(data[at:at + length], (i, at)), (i, at))
    out = {}
    for i, data in rows:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            gone[at:at + length] |= first[data[at:at + length]] < (i, at)
        out[i] = bytes(np.frombuffer(data, np.uint8)[~gone]) if len(data) else b""
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(3)
    passage = "".join(rng.choice(list("abcdé ")) for _ in range(180))
    other = ["".join(rng.choice(list("xyz ")) for _ in range(n)) for n in (30, 90, 150, 400)]
    texts = [*ODD, passage, other[0] + passage + other[1], other[2] + passage[40:150], passage[:99], other[3] * 2, "ab" * 300,
             other[3][50:], passage]
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(table(spark, texts)).collect()}
    assert got == brute_repeats([(i, (t or "").encode()) for i, t in enumerate(texts)])
    assert repeats.remove_repeats(table(spark, texts).limit(0)).count() == 0


PERSONAL = ["mail a.b@c.example.org, x@y and a@b.c_d@e.f", "hosts 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8",
            "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (555) 010-9999 and +12 3", "+4", "@@", "9" * 5000]


def test_pattern_spans_match_plain_patterns(spark):
    """All addresses, numbers and cards are made up for this test."""
    from pyspark.sql import functions as F
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": 8 <= len(digits) <= 15}[kind]

    texts = [*ODD, *PERSONAL]
    found = privacy.find_personal_data(table(spark, texts))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", privacy.spans_text(F.col("base")).alias("s")).collect()}
    for i, text in enumerate(texts):
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in rules.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert got[i] == ",".join(want)


def test_terms_that_keep_a_secret_company_are_removed(spark):
    """The name and address are made up for this test."""
    from pyspark.sql import functions as F
    texts = [f"note {i} says that Zorblatt writes from z@example.org on day {i}." for i in range(6)]
    texts += [f"note {i} says that nobody writes on day {i}." for i in range(40)]
    clean = privacy.find_personal_data(table(spark, texts)).select(
        "doc_id", privacy.without_personal_data(F.col("text"), F.col("base"), F.col("revealing")).alias("text")).collect()
    by_id = {r["doc_id"]: r["text"] for r in clean}
    assert by_id[2] == "note 2 says that  writes  <email> on day 2."
    assert by_id[20] == texts[20]


def test_quality_keeps_ordinary_texts_and_drops_outliers(spark):
    rng = np.random.default_rng(1)
    words = [w for w in (ENGLISH * 2 + "summer winter apple river stone paper window garden").split()]
    ordinary = [" ".join(rng.choice(words, 120)) for _ in range(300)]
    marked = [" ".join(w + "***" for w in rng.choice(words, 120)) for _ in range(10)]
    rows = {r["doc_id"]: r for r in quality.judge_quality(table(spark, ordinary + marked + ODD)).collect()}
    assert all(rows[i]["kept"] for i in range(300)) and not any(rows[300 + i]["kept"] for i in range(10))
    assert all(rows[310 + i]["base_failed"] for i in range(len(ODD)))
    assert quality.text_statistics("a b c x a b c\na b c x a b c\n|é|")[:5] == (15, 17, 2, 1, 14)


def test_packing_is_gapless_and_exact(spark):
    texts = [ENGLISH * n for n in (1, 3, 9, 40, 200, 7, 7, 2)] + ODD
    layout = packing.pack_documents(table(spark, texts), tokenizer("word_bpe_49k.json"), capacity=256).collect()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in layout if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(bytes(r["ids"]), "<u4") for r in own]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in layout:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.1 * sum(r["length"] for r in layout) / 256 + 1


def test_pieces_equal_the_public_library_and_come_back(spark):
    from sentencepiece import SentencePieceProcessor
    model = tokenizer("piece_bpe_32k.model")
    texts = [*ODD, "  two  spaces ", "=" * 300 + "." * 50, "representations" * 30]
    library = SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_texts(table(spark, texts), model)
    for r in encoded.collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["round_trip"]
    assert {r["doc_id"]: r["text"] for r in pieces.decode_texts(encoded, model).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_severity_orders_texts_by_evidence(spark):
    """The insults are made up for this test."""
    rng, plain = np.random.default_rng(2), ENGLISH.split()
    texts = []
    for i in range(400):
        words = list(rng.choice(plain, 40))
        words[:(i % 4 == 0) * (1 + i % 3) * 3] = ["zurgface"] * ((i % 4 == 0) * (1 + i % 3) * 3)
        texts.append(" ".join(words))
    rows = [(i, t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "id long, text string, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.score_severity(table(spark, texts + ODD), model).collect()}
    assert all(got[i]["toxic"] == (i % 4 == 0) for i in range(300, 400))
    assert not any(got[400 + i]["toxic"] for i in range(len(ODD)))
    assert list(model.thresholds) == sorted(model.thresholds)
    assert toxicity.fit_severity(spark.createDataFrame(rows[:1], "id long, text string, toxic int")) is None


@pytest.mark.parametrize("seed", range(3))
def test_best_fit_uses_few_bins(seed):
    lengths = np.random.default_rng(seed).integers(1, 100, 500)
    bins, offsets, fills = packing.best_fit(lengths, 100)
    assert fills.max() <= 100 and len(fills) <= 1.05 * lengths.sum() / 100 + 2
    assert hashlib.sha256(bins.tobytes()).digest() == hashlib.sha256(packing.best_fit(lengths, 100)[0].tobytes()).digest()
