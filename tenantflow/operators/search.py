"""Term search through a stored inverted index, without regard to case and accents.

A term is a run of letters and digits, in lower case and without combining marks. The index lists
the documents of each term with their number of hits, in parts by the term's hash and ordered by term.
A search reads the parts of its terms only, and of them the row groups that may hold those.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.session import written

POSTINGS = "term string, doc bigint, hits bigint, part int"


def fold(word: str) -> str:
    """Lower case, without accents."""
    return "".join(c for c in unicodedata.normalize("NFD", word.lower()) if not unicodedata.combining(c))


def _folded(words: pa.Array) -> pa.Array:
    return pa.array([None if w is None else fold(w) for w in words.to_pylist()], pa.string())


def _part(term: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(parts)).cast("int")


def build_index(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", parts: int = 64) -> None:
    """Write the index of all documents to the new folder ``path``.

    Words are counted per document before anything is shuffled. Only distinct words with characters
    beyond ASCII are folded in Python.
    """
    words = F.split(F.col(text), r"[^\p{L}\p{N}\p{M}]+")
    counts = docs.select(F.col(id).cast("bigint").alias("doc"), F.explode(words).alias("word")).where("word <> ''").groupBy("word", "doc").agg(F.count("*").alias("hits"))
    counts = written(counts, "word-counts")
    plain = F.col("word").rlike(r"^\p{ASCII}*$")
    others = counts.where(~plain).select("word").distinct()
    others = others.withColumn("term", F.explode(F.split(F.arrow_udf(_folded, "string")("word"), r"[^\p{L}\p{N}]+"))).where("term <> ''")
    terms = counts.where(plain).select(F.lower("word").alias("term"), "doc", "hits").unionByName(counts.join(others, "word").select("term", "doc", "hits"))
    postings = terms.groupBy("term", "doc").agg(F.sum("hits").alias("hits")).withColumn("part", _part(F.col("term"), parts))
    # A frequent term's postings are dealt to several tasks by document.
    spread = postings.repartition("part", F.pmod("doc", F.lit(8))).sortWithinPartitions("part", "term", "doc")
    spread.write.partitionBy("part").parquet(f"{path}/parts={parts}")


def search(spark: SparkSession, path: str, terms: Iterable[str], parts: int = 64) -> DataFrame:
    """``doc, hits`` of the documents that hold any of ``terms``."""
    wanted = sorted({fold(t) for t in terms})
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/parts={parts}")
    read = F.array(*[_part(F.lit(t), parts) for t in wanted])
    return postings.where(F.array_contains(read, F.col("part")) & F.col("term").isin(wanted)).groupBy("doc").agg(F.sum("hits").alias("hits"))
