"""Test corpus generators and single-machine reference implementations of the operators."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "bin",
        "block",
        "bucket",
        "chunk",
        "component",
        "count",
        "digest",
        "first",
        "ids",
        "item",
        "keep_id",
        "kept",
    ),
    *(
        "left",
        "length",
        "license",
        "line",
        "lines",
        "lot",
        "node",
        "offset",
        "quality",
        "recipe",
        "score",
        "size",
    ),
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with the operators' internal ones."""
    return (
        create_df(spark, schema, rows)
        .coalesce(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko li mu ne ra si to vu de"
) -> str:
    """Generate reproducible synthetic text from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parents[larger] = smaller
    return {node: find_root(node) for node in parents}


def find_similarity_components(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Find the connected components of the Jaccard similarity graph by comparing all pairs of sets."""

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        return 100 * len(left & right) >= threshold_percent * len(left | right)

    return find_connected_components(
        sets,
        (
            pair
            for pair in itertools.combinations(sets, 2)
            if is_similar(*map(sets.get, pair))
        ),
    )
