"""Test the compiled tokenizer against the tokenizers library and a reference BPE implementation."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm.arrays import start_offsets
from spokewise.llm.queries import TOKENIZER_FILE
from spokewise.llm.token_counts import TokenCounter, with_token_counts
from spokewise.llm.transducer import CountingTransducer, Vocabulary
from tests.building import values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
)

EDGE_CASE_FRAGMENTS = [
    *[
        "'s",
        "'t",
        "'re",
        "'ll",
        "'",
        "'S",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "\x1c",
        "\x85",
        "﻿",
    ],
    *[
        "a",
        "the",
        "é",
        "é",
        "漢",
        "\U0001f600",
        "1",
        "٣",
        "²",
        "!",
        "--",
        "\x00",
        "<|endoftext|>",
        "<|",
    ],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> TokenCounter:
    return TokenCounter(tokenizer_file)


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_on_arbitrary_text(counter, library_counts, texts):
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_match_library_on_all_edge_case_fragment_triples(
    counter, library_counts
):
    texts = list(map("".join, itertools.product(EDGE_CASE_FRAGMENTS, repeat=3)))
    assert counter.count(texts).tolist() == library_counts(texts)


def test_state_maps_compose_across_chunks_of_long_pretokens(counter, library_counts):
    texts = [
        "a" * 50_001,
        "b" + "a" * 9_000,
        "-" * 7_000,
        "=-" * 3_000,
        " " * 999 + "x",
        "0" * 4_999,
        "漢" * 2_000,
    ]
    texts.append("".join(random.Random(0).choices("ACGT", k=30_000)))
    assert counter.count(texts).tolist() == library_counts(texts)


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_reference_bpe_on_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)

    def count_reference_tokens(pretoken: bytes) -> int:
        parts = [bytes([byte]) for byte in pretoken]
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(itertools.pairwise(parts))
            if pair in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return len(parts)

    transducer = CountingTransducer(Vocabulary(merges), max_states=5)
    for _ in range(2):
        pretokens = [bytes(rng.choices(b"ab", k=rng.randint(1, 80))) for _ in range(40)]
        data = np.frombuffer(b"".join(pretokens), np.uint8)
        starts = start_offsets(np.array([len(pretoken) for pretoken in pretokens]))
        assert transducer.count(data, starts).tolist() == list(
            map(count_reference_tokens, pretokens)
        )


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file, library_counts):
    docs = make_edge_case_documents(spark)
    result_df = with_token_counts(docs, tokenizer_file)
    texts, counts = zip(*values(result_df, "text", "n_tokens"))
    assert list(counts) == library_counts(texts)
    assert_extra_columns_preserved(result_df, docs)
    assert with_token_counts(make_documents(spark, []), tokenizer_file).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
