"""The operators applied to the tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm import (duplicates, language, licenses, packing, pieces, privacy, quality, repeats, topk, toxicity,
                          webpages)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    return language.identify_languages(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector id."""
    return topk.search_top_k(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.judge_quality(read(spark, data_dir, "documents")).drop("distance")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 2048 tokens."""
    return packing.pack_layout(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return webpages.extract_main_text(read(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern spans, and all spans."""
    found = privacy.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(privacy.spans_text(F.col("base")), 256).alias("base_sha256"),
                        privacy.spans_text(F.concat("base", "revealing")).alias("spans"))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    learn = labels.filter(~language.held_out(F.col("doc_id"))).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(learn, "doc_id").withColumnRenamed("doc_id", "id")
    return toxicity.score_severity(docs, toxicity.fit_severity(labelled))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the outcome of decoding them again."""
    return pieces.encode_texts(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates of every document, on two-word shingles."""
    return duplicates.link_near_duplicates(read(spark, data_dir, "documents"), words=2).drop("mark")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when 100-byte strings that occur earlier are removed."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return repeats.remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + length).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document; the score is 1 for a name, else the best covered notice's share."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    named = F.transform("names", lambda n: n["label"])
    quoted = F.transform("notices", lambda n: n["label"])
    places = F.transform("names", lambda n: n["word"])
    covered = F.coalesce(F.array_max(F.transform("notices", lambda n: n["cover"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(covered).alias("score"))
