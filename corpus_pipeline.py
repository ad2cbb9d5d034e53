"""Turn raw documents into packed training sequences, in four stored stages.

Each stage takes (spark, docs, data_dir) and keeps or drops whole documents; the last one packs
what is left. ``run`` writes each stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import language_id, near_duplicates, packing, toxicity
from roadsense.llm.batches import hand_over_fewer_texts
from roadsense.llm.bpe import BpeTokenizer
from roadsense.session import new_run_dir
from roadsense.sources.tables import read_table

#: Below this probability a document's language counts as unknown.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language cannot be told.

    Where no document has a lang, nothing tells languages apart, and all documents with letters stay.
    """
    hand_over_fewer_texts(spark)
    network = language_id.learn_languages(docs)
    if network is None:
        return docs.where(language_id.has_letters(F.col("text")))
    return docs.where(language_id.language(network, F.col("text"))["score"] >= LEAST_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    hand_over_fewer_texts(spark)
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    hand_over_fewer_texts(spark)
    return near_duplicates.without_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    hand_over_fewer_texts(spark)
    return packing.pack(packing.token_pieces(docs, BpeTokenizer(spark)))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the packed pieces."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
