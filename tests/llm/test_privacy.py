"""Terms that give protected values away; names, addresses and texts are made up for the test."""

from cityflow.llm.privacy import find_personal_data, without_personal_data
from pyspark.sql import functions as F

FAR = "and so on with many plain words that say nothing at all " * 4


def _cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs)
    out = found.select("doc_id", without_personal_data(F.col("text"), F.col("base"), F.col("revealing")).alias("t"))
    return [r["t"] for r in out.orderBy("doc_id").collect()]


def test_disclosing_term_goes_from_the_whole_document(spark):
    texts = [f"Zimbrel wrote this. {FAR} Write to q17@mail.example now. {FAR} Signed (Zimbrel)"] * 2 + [FAR] * 60
    for text in _cleaned(spark, [t + str(i) for i, t in enumerate(texts)])[:2]:
        assert "<email>" in text and "Zimbrel" not in text and "plain words" in text


def test_value_in_one_document_loses_the_names_spelled_in_it(spark):
    text = f"Orla Quenby says hello to a hapax. {FAR} orla.quenby@mail.example"
    cleaned = _cleaned(spark, [text] + [FAR] * 60)[0]
    assert "Orla" not in cleaned and "Quenby" not in cleaned and "hapax" in cleaned and cleaned.endswith("<email>")


def test_copies_are_no_evidence(spark):
    text = f"A hapax stands here. {FAR} q17@mail.example"
    assert all("hapax" in t for t in _cleaned(spark, [text] * 3 + [FAR] * 60)[:3])
