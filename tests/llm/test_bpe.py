"""Tests for byte-pair encoding, checked against the ``tokenizers`` package and a naive merge loop."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from claimyard.llm import bpe, queries
from claimyard.llm.arrays import lengths_to_offsets
from claimyard.llm.merge_trees import MergeTable
from claimyard.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from claimyard.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from tests.builders import create_df
from tests.llm.corpus import create_documents_df, generate_text

FRAGMENTS = (
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'S",
        "s",
        "l",
        "a",
        "1",
        "²",
        "!",
        "É",
        "İ",
        "Σ",
        "é",
        "中",
        "😀",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        " ",
        "​",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
)


@functools.cache
def both(file_name: str) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    return Tokenizer.load(file_name), tokenizers.Tokenizer.from_file(str(path))


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def encode_with_reference_tokenizer(file_name: str, text: str | None) -> list[int]:
    return both(file_name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=30)
)
def test_encode_matches_reference_tokenizer(file_name, batch):
    assert both(file_name)[0].encode(batch) == [
        token_ids_to_bytes(encode_with_reference_tokenizer(file_name, text))
        for text in batch
    ]


@pytest.mark.parametrize("words", [3, 400], ids=["single trees", "forest"])
def test_merges_leftmost_lowest_rank_pair_first(words):
    merges = {
        (0, 0): 3,
        (1, 0): 4,
        (3, 3): 5,
        (4, 2): 6,
        (3, 0): 7,
        (2, 1): 8,
        (6, 6): 9,
    }
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    def apply_merges(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            _, i = min(candidates)
            word = [*word[:i], merges[word[i], word[i + 1]], *word[i + 2 :]]
        return word

    rng = random.Random(words)
    batch = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 40)) for _ in range(words)]
    symbols, offsets = MergeTable(merges).apply(
        np.concatenate(batch), lengths_to_offsets([len(word) for word in batch])
    )
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == [
        apply_merges(word) for word in batch
    ]


def test_edge_case_documents_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 70_000),
        (4, generate_text(1, 60_000)),
        (None, "x <|endoftext|>"),
        (5, "é"),
        (5, "é"),
    ]
    tokenizer = both(BYTE_TOKENIZER_FILE)[0]
    encoded_df = bpe.encode(create_documents_df(spark, rows), tokenizer)
    assert encoded_df.collect() == [
        (
            doc_id,
            token_ids_to_bytes(
                encode_with_reference_tokenizer(BYTE_TOKENIZER_FILE, text)
            ),
        )
        for doc_id, text in rows
    ]
    assert bpe.decode(encoded_df, tokenizer).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert (
        bpe.encode_and_decode(create_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(spark):
    tokenizer, reference_tokenizer = both(BYTE_TOKENIZER_FILE)
    ids = [
        *encode_with_reference_tokenizer(BYTE_TOKENIZER_FILE, "😀")[:-1],
        999_999,
        50256,
        64,
    ]
    decoded_df = bpe.decode(
        create_df(
            spark,
            "doc_id bigint, ids binary",
            [(1, token_ids_to_bytes(ids)), (2, None)],
        ),
        tokenizer,
    )
    assert decoded_df.collect() == [
        (1, reference_tokenizer.decode(ids, skip_special_tokens=False)),
        (2, ""),
    ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE).read_bytes()
    )
    with pytest.raises(ValueError, match="supported"):
        Tokenizer({**config, "normalizer": {"type": "NFKC"}})


def test_corpus_digests_match_reference(spark, corpus_dir, texts):
    def compute_digests(text: str) -> tuple[int, str, str]:
        ids = encode_with_reference_tokenizer(BYTE_TOKENIZER_FILE, text)
        return (
            len(ids),
            hashlib.sha256(token_ids_to_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sorted(texts.items())
    ]
    assert sorted(queries.bpe_digests(spark, corpus_dir).collect()) == expected
