"""Repeated passages; the texts are made up for the test."""

from cityflow.llm.repeats import remove_repeats

# Two texts around one 32-byte string, chosen so that 32 bits of a polynomial hash of the whole agree.
ONE = "kfiwsbpsrsbnrduynxjgknvutikxizfofovfhhvjftkmn  wbsbvlzgmzzshmfukawxxe upfvjfghcctmjctzmaojwxyumthwgo"
OTHER = "ywrbmliabpejzkrsopoqzqzeuycipoadgrvfhhvjftkmn  wbsbvlzgmzzshmfukawifpnrs uwzunydxqvhfxupvqctctslujcd"


def test_only_equal_bytes_are_repeated(spark):
    docs = spark.createDataFrame([(1, ONE), (2, OTHER), (3, ONE)], "doc_id long, text string")
    removed = {r["doc_id"]: r["removed"] for r in remove_repeats(docs).collect()}
    assert removed == {1: [], 2: [], 3: [[0, 100]]}
