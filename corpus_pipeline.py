"""Turn raw documents into packed training sequences: filter by quality and language, deduplicate, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage except
the last returns the retained documents with the input schema. Empty input produces empty output. Rows with a null
doc_id are filtered like any other, but cannot be identified as duplicates, so deduplication never drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.llm import quality
from claimyard.llm.arrays import limit_arrow_batches
from claimyard.llm.exact_dedup import drop_exact_duplicates
from claimyard.llm.jaccard_join import JaccardJoin
from claimyard.llm.language_id import train_language_classifier
from claimyard.llm.queries import build_packing_plan, read_table
from claimyard.partitioning import repartition_if_needed
from claimyard.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def _prepare_documents(docs: DataFrame) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    return repartition_if_needed(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Keep all if there are no labels."""
    docs = _prepare_documents(docs)
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= quality.QUALITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one of the corpus languages.

    The classifier is trained on the ``lang`` column. If it is all null, only documents without letters are dropped.
    """
    docs = _prepare_documents(docs)
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(classifier.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and documents that differ only in whitespace."""
    return drop_exact_duplicates(_prepare_documents(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, percent=80).drop_near_copies(
        _prepare_documents(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing plan that assigns each document chunk a position in a 2,048-token sequence."""
    return build_packing_plan(_prepare_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
