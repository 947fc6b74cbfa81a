"""Exact de-duplication by recipes of content-defined chunks, in native expressions only.

A text is cut into chunks, each distinct chunk gets an identifier, and two texts are equal exactly if their ordered
lists of identifiers are. The bytes of a chunk are shuffled once, after each task has dropped its own repeats, to verify
that no two chunks share an identifier. Whole documents are never shuffled: only their recipes are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimyard.llm.joins import semi_join, anti_join
from claimyard.operators.joins import lookup
from claimyard.session import materialize

MIN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 8192

# A chunk ends after a few bytes that each lie in a fixed quarter of all values. Beyond its usual size fewer of them
# suffice, so that texts with a small alphabet are cut by their content too.
_TYPICAL_CHUNK_BYTES = 1024
_STRICT_WINDOW, _LAX_WINDOW = 5, 3


def find_exact_duplicates(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document.

    Texts are equal if they are identical without their ASCII white space; a null text is empty. Of equal texts the one
    with the most characters stays, then the one with the smallest doc_id. A repeated row is counted and returned as
    often as it occurs; a row without doc_id cannot be named and is left out. ``fingerprint_bits`` does not change the
    result, as chunks that share a fingerprint are told apart by their bytes.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.length(text).alias("characters"),
        F.regexp_replace(text, r"\s+", "").alias("squeezed"),
    )
    recipes = _build_chunk_recipes(texts, fingerprint_bits)
    best = F.min(F.struct(-F.col("characters"), "doc_id"))["doc_id"]
    groups = recipes.groupBy("recipe").agg(
        best.alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup(recipes, groups.filter(F.col("group_size") > 1), ["recipe"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. A repeated row stays once; rows without doc_id all stay."""
    copies = materialize(
        find_exact_duplicates(docs)
        .filter(F.col("group_size") > 1)
        .select("doc_id", "kept"),
        "copies",
    )
    staying = anti_join(docs, copies.filter(~F.col("kept")).select("doc_id"))
    repeated = (
        copies.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if repeated.isEmpty():
        return staying
    return anti_join(staying, repeated).union(
        semi_join(staying, repeated).dropDuplicates(["doc_id", "text"])
    )


def chunks(text: Column) -> Column:
    """Cut the UTF-8 bytes of a text where its content says so, so that an edit changes only the chunks around it.

    The chunks are strings with one Latin-1 character per byte.
    """

    def ending(shortest: int, longest: int, window: int) -> str:
        return f".{{{shortest - window},{longest - window}}}?" + "".join(
            map(_boundary_byte_class, range(window))
        )

    early = ending(MIN_CHUNK_BYTES, _TYPICAL_CHUNK_BYTES, _STRICT_WINDOW)
    late = ending(_TYPICAL_CHUNK_BYTES, MAX_CHUNK_BYTES, _LAX_WINDOW)
    pattern = f"(?s){early}|{late}|.{{1,{MAX_CHUNK_BYTES}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
    )


def _boundary_byte_class(seed: int) -> str:
    """A character class with one of every four consecutive byte values, so that it meets every script."""
    choices = hashlib.sha512(bytes([seed])).digest()
    return (
        "["
        + "".join(
            rf"\x{4 * group + choice % 4:02x}" for group, choice in enumerate(choices)
        )
        + "]"
    )


def _build_chunk_recipes(texts: DataFrame, bits: int) -> DataFrame:
    """(doc_id, characters, text_sha256, recipe).

    A chunk's identifier is its fingerprint and, where several chunks have that fingerprint, its rank among them.
    """

    def fingerprint(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)

    cut = chunks(F.col("squeezed"))
    digest = F.sha2("squeezed", 256).alias("text_sha256")
    recipe = F.transform(cut, fingerprint).alias("recipe")
    recipes = materialize(
        texts.select("doc_id", "characters", digest, recipe), "recipes"
    )

    uses = texts.select("doc_id", F.posexplode(cut).alias("position", "chunk"))
    distinct = (
        uses.select("chunk")
        .distinct()
        .select(fingerprint(F.col("chunk")).alias("fingerprint"))
    )
    shared = materialize(
        distinct.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count"),
        "clashes",
    )
    if shared.isEmpty():
        return recipes

    doubtful = materialize(
        semi_join(uses.withColumn("fingerprint", fingerprint(F.col("chunk"))), shared),
        "chunks",
    )
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    ranks = doubtful.select("fingerprint", "chunk").distinct().withColumn("rank", rank)
    in_order = F.sort_array(F.collect_set(F.struct("position", "rank")))["rank"].alias(
        "ranks"
    )
    per_document = (
        lookup(doubtful, ranks, ["fingerprint", "chunk"])
        .groupBy("doc_id")
        .agg(in_order)
    )
    return (
        recipes.join(per_document, "doc_id", "left")
        .withColumn("recipe", F.struct("recipe", "ranks"))
        .drop("ranks")
    )
