"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last keep the columns of the documents. run() writes each result as Parquet in
the shared checkpoint folder and reads it back as the input of the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm import duplicates, language, packing, privacy, queries, repeats
from cityflow.llm.workspace import Workspace, beside_others

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language; short texts stay, however little they share with the labelled ones.

    Where no document has a label there is no language to compare with, and every text with a letter stays.
    """
    prototypes = language.fit_prototypes(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))

    def judged(rows: DataFrame) -> DataFrame:
        known = language.predict_language(rows, prototypes).filter(F.col("lang_pred") != language.UNDETERMINED)
        return known.select(*rows.columns)

    return beside_others(docs, COLUMNS, judged)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return beside_others(docs, COLUMNS, duplicates.drop_near_duplicates)


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """docs with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with nothing else go."""
    def cut(rows: DataFrame) -> DataFrame:
        left = repeats.remove_repeats(rows, as_text=True).filter((F.size("removed") == 0) | (F.trim("kept") != ""))
        return _with_text(left, F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept")), rows.columns)

    return beside_others(docs, COLUMNS, cut)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind and revealing terms removed."""
    def cleaned(rows: DataFrame) -> DataFrame:
        text = privacy.without_personal_data(F.col("text"), F.col("base"), F.col("revealing"))
        return _with_text(privacy.find_personal_data(rows), text, rows.columns)

    return beside_others(docs, COLUMNS, cleaned)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences."""
    return packing.pack_layout(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    work = Workspace(spark, "pipeline")
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = work.save(stage(spark, docs, data_dir), f"stage{number}")
        if number > 1:
            work.drop(f"stage{number - 1}")
    return docs
