"""Test encoding and token length statistics against direct tokenization of full texts."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from catalogsift.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from catalogsift.llm.tokens import DEFAULT_TOKENIZER, TOKEN, Encoder
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    plain_ids,
    generate_prose,
)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    parts = [
        *"  \n\t\r.,'aZ9é×я中😀\xa0\x85\u2003\x1c\0",
        "'s",
        "the",
        "<|endoftext|>",
        "\u0301",
    ]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, TOKEN).tolist() for ids in encoded] == [
            e.ids for e in expected
        ]


def test_computes_totals_truncation_and_quantiles_from_histogram(spark):
    rows = (
        [(n, generate_prose(n % 12, n % 12 * 150)) for n in range(16)]
        + EDGE_CASE_DOCUMENTS
        + LONG_DOCUMENTS
    )
    lengths = sorted(len(plain_ids(text)) for _, text in rows)
    histogram_df = length_histogram(create_documents_df(spark, rows, "n_tokens", "ids"))

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    columns = (
        "n_tokens n_docs docs_at_least truncated_tokens total_docs total_tokens".split()
    )
    assert bag(histogram_df, *columns) == Counter(
        (
            n,
            count,
            sum(length >= n for length in lengths),
            sum_truncated_lengths(n),
            len(rows),
            sum(lengths),
        )
        for n, count in Counter(lengths).items()
    )
    limits = [0, 1, 1024, 4096, lengths[-2], 10**9]
    assert bag(truncated_totals(histogram_df, limits)) == Counter(
        (limit, sum(length > limit for length in lengths), sum_truncated_lengths(limit))
        for limit in limits
    )
    quantile_indices = {0.0: 0, 0.1: 2, 0.5: 14, 0.7: 20, 0.71: 21, 1.0: 29}
    quantiles = dict(length_quantiles(histogram_df, list(quantile_indices)).collect())
    assert quantiles == {
        probability: lengths[index] for probability, index in quantile_indices.items()
    }


def test_empty_input_returns_empty_statistics(spark):
    histogram_df = length_histogram(create_documents_df(spark, []))
    assert histogram_df.collect() == []
    assert truncated_totals(histogram_df, [8]).collect() == []
    assert length_quantiles(histogram_df, [0.5]).collect() == []
