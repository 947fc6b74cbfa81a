"""Named queries with the signature ``(spark, data_dir)`` that apply each corpus operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.llm import bpe, packing, quality
from claimyard.llm.exact_dedup import find_exact_duplicates
from claimyard.llm.jaccard_join import JaccardJoin
from claimyard.llm.language_id import train_language_classifier
from claimyard.llm.license_catalogue import builtin_catalogue
from claimyard.llm.licenses import scan_licenses
from claimyard.llm.line_dedup import LineDedup
from claimyard.llm.lm_scoring import score_documents
from claimyard.llm.nearest_neighbours import search_index
from claimyard.llm.tokenizer import Tokenizer
from claimyard.llm.vector_index import build_index
from claimyard.partitioning import repartition_if_needed

# Files in $TOKENIZER_DIR.
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# DuckDB reference query equivalent to ``exact_dedup``.
EXACT_DEDUP_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY squeezed ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS squeezed
      FROM documents)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: documents, labels or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC32 of doc_id so that any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors, by cosine similarity, for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), Tokenizer.load(BYTE_TOKENIZER_FILE)
    ).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 90%."""
    return JaccardJoin(shingle_words=3, percent=90).classes(
        _read_documents(spark, data_dir)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document matches in full or contains a notice for."""
    return scan_licenses(_read_documents(spark, data_dir), builtin_catalogue(spark))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under n-gram and unigram models trained on 80% of the corpus."""
    return score_documents(
        _read_documents(spark, data_dir), training=~_in_fold(1, 5)
    ).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, using a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, using a classifier trained on two thirds of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    classifier = train_language_classifier(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        classifier.predict("text").alias("likeliest"),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("likeliest.lang").alias("lang_pred"),
        "likeliest.score",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a sequence and offset within 2,048-token sequences."""
    return build_packing_plan(_read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents with the word-level tokenizer, replacing each piece's ids with a checksum to avoid moving them."""
    pieces = packing.split_documents(docs, Tokenizer.load(WORD_TOKENIZER_FILE))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines removed from each document as near-duplicates of earlier lines, and the remaining text's length and digest."""
    deduplicated = LineDedup().drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
    )
