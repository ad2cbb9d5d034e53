"""Jobs of the corpus operators over stored tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm import bpe, filter_audit, language_id, near_duplicates, packing, phrases, simhash, top_k, toxicity, warc
from roadsense.llm.batches import hand_over_fewer_texts
from roadsense.llm.token_counts import count_tokens
from roadsense.session import new_run_dir
from roadsense.sources.tables import read_table


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE tokens of every document, encoded and decoded, as counts and digests."""
    return bpe.token_digests(_documents(spark, data_dir), bpe.BpeTokenizer(spark))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source of documents, in every order of applying them."""
    documents = _documents(spark, data_dir).select("doc_id", "text", F.col("source").alias("part"))
    return filter_audit.audit(documents, read_table(spark, data_dir, "labels"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and its group of documents with fingerprints close by."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, piece by piece."""
    return packing.pack(packing.token_pieces(_documents(spark, data_dir), bpe.BpeTokenizer(spark)))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a new folder of WARC files, and list the captures read back from them."""
    folder = new_run_dir(spark, "page_archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    return warc.capture_table(warc.read_records(spark, folder))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that stand out in the documents of each language."""
    return phrases.collocations(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every 20th vector, on components in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.whole_steps(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary: doc_id and n_tokens."""
    return _documents(spark, data_dir).select("doc_id", count_tokens(spark, F.col("text")).alias("n_tokens"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never sees a third of them (held_out)."""
    documents = _documents(spark, data_dir)
    held_out = _held_out(3, 1)
    network = language_id.learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that sees no label of a fifth of them (held_out)."""
    documents, held_out = _documents(spark, data_dir), _held_out(5, 0)
    scored = toxicity.score_documents(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    hand_over_fewer_texts(spark)
    return read_table(spark, data_dir, "documents")


def _held_out(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
