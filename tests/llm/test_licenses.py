"""Licence scans against plain searches for word sequences."""

import random
import re

from cityflow.llm import licenses
from cityflow.llm.licenses import NOTICES, PHRASES, SuffixAutomaton, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_longest_known_sequences_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 8))] for _ in range(rng.randint(1, 4))]
        places = {}
        for n, t in enumerate(templates):
            for i in range(len(t)):
                for j in range(i + 1, len(t) + 1):
                    places.setdefault(tuple(t[i:j]), set()).add((n, j))
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        automaton = SuffixAutomaton(templates)
        got = {place: (state, length) for place, state, length in automaton.statistics(text)}
        for i in range(len(text)):
            longest = max(n for n in range(i + 2) if n == 0 or tuple(text[i + 1 - n:i + 1]) in places)
            assert (got[i][1] if i in got else 0) == longest
            if longest:
                assert sorted(automaton.ends[got[i][0]]) == sorted(places[tuple(text[i + 1 - longest:i + 1])])


def test_names_stand_where_a_plain_search_finds_them(spark, monkeypatch):
    rng = random.Random(4)
    pieces = ["GNU", "General", "Public", "License", "general-public", "Apache", "license.", "cc", "BY", "mit", "é", "3.0", "ǅ"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    texts += [None, "", " ", "CC BY-NC 4.0", "ccby cc  by", "x" * 5000 + " mit license", "GNU\x00General\x7fPublic\tLicense"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    got = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        found, want = words(text), []
        for phrase, label in PHRASES.items():
            p = phrase.split()
            want += [(at, label) for at in range(len(found)) if found[at:at + len(p)] == p]
        assert got[i]["n_words"] == len(found)
        assert sorted(tuple(n) for n in got[i]["names"]) == sorted(want)
    assert scan_licenses(df.limit(0)).count() == 0
    monkeypatch.setattr(licenses, "_SLICE", 7)
    for text in filter(None, texts):
        assert [w.decode() for part in licenses.words_of(text.encode()) for w in part] == words(text)


def test_edited_notices_are_found_and_other_texts_are_not(spark):
    filler = "the copy of this work and any person may use it without notice in all parts of the software or license "
    edited = NOTICES["mit"].replace("merge, publish,", "").replace("substantial portions", "big parts")
    texts = [filler * 20 + edited + filler * 5 + NOTICES["apache"], filler * 50, NOTICES["gpl"][:150], edited * 30]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    first, plain, part, many = [r["notices"] for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert [n["label"] for n in first] == ["mit", "apache"]
    start = len(words(filler * 20))
    # the last five words follow an edit and are too few to count
    assert (first[0]["first_word"], first[0]["end_word"]) == (start, start + len(words(edited)) - 5)
    assert plain == [] and part == [] and [n["label"] for n in many] == ["mit"] * 30
