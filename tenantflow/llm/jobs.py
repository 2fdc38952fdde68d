"""The operators applied to whole tables: each job is a function of (spark, tables_dir).

Tokenizer files are read from ``tokenizer_dir``, which defaults to the environment's TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm import byte_bpe, jaccard, language, online_packing, packing, quality, substrings, token_counts, topk, url_filter
from tenantflow.session import prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_top_k(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` best matches of every 20th vector among all others, by integer inner product."""
    rows = _table(spark, tables_dir, "embeddings").where(topk.usable("embedding"))
    vectors = rows.select("vec_id", F.expr("transform(embedding, x -> floor(64D * double(x)))").alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document, with its place in the packed sequences."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, _file(tokenizer_dir, "byte_bpe_50k.json"), ["doc_id"])
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def online_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences filled in one pass, without padding."""
    docs = _table(spark, tables_dir, "documents")
    pieces = online_packing.placed_pieces(docs, _file(tokenizer_dir, "byte_bpe_50k.json"))
    return online_packing.merge_leftovers(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    rated = quality.rate_documents(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return rated.select("doc_id", "quality.*").drop("common")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's window."""
    count = token_counts.token_counter(_file(tokenizer_dir, "word_bpe_49k.json"))
    counted = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), ["page_id"])


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, from which no language is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = _table(spark, tables_dir, "documents")
    names, bits = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language_of(F.col("text"), names, bits).alias("found"))
    return judged.select("doc_id", "held_out", "found.*")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    path = _file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.coder(path)("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links between those that share 90 % of their 3-word runs."""
    return jaccard.join_similar(_table(spark, tables_dir, "documents"), jaccard.Similarity(words=3, percent=90))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document also holds, nearly or exactly."""
    return substrings.repeated_passages(_table(spark, tables_dir, "documents"))
