"""Jobs over the tables ``documents``, ``labels`` and ``embeddings``, as functions of (spark, base folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm.bpe import encode_texts
from pagelens.llm.collocations import mine_phrases
from pagelens.llm.contamination import find_benchmark
from pagelens.llm.likelihood import score_likelihood
from pagelens.llm.lines import remove_repeated_lines
from pagelens.llm.packing import pack_documents
from pagelens.llm.quality import fit_quality, score_quality
from pagelens.llm.shingles import similar_groups
from pagelens.llm.substrings import remove_repeats
from pagelens.llm.topk import top_k
from pagelens.llm.toxicity import score_toxicity, train_toxicity
from pagelens.sources.tables import read_table

#: From this score on, a document counts as a member of the class.
SURE = 0.7


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(parts: int) -> F.Column:
    """A document's fold: the checksum of its number, by which labels are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, base, "documents"), tokenizer_file())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from each document because their passage of 35 words occurs elsewhere."""
    kept = remove_repeats(read_table(spark, base, "documents"), length=35, one_blank=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; a third of the documents is held out from training."""
    docs, held_out = read_table(spark, base, "documents"), _fold(3) == 1
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, base, "labels"), learnable=~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text without the groups of lines that an earlier document holds."""
    return remove_repeated_lines(read_table(spark, base, "documents")).select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, base, "documents"), tokenizer_file(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in 1/256 steps."""
    rows = read_table(spark, base, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.filter(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document; a quarter of the documents is held out from training."""
    docs, held_out = read_table(spark, base, "documents"), _fold(4) == 2
    model = fit_quality(docs, read_table(spark, base, "labels"), learnable=~held_out)
    return score_quality(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SURE).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Masked log-likelihood of each document under a network trained on all of them."""
    return score_likelihood(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct sequences of four words."""
    groups = similar_groups(read_table(spark, base, "documents"), words_each=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item, and a digest of those items."""
    found = find_benchmark(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), size=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def collocated_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most firmly."""
    return mine_phrases(read_table(spark, base, "documents"), longest=4, least=30, best=2000)
