"""Small synthetic corpora and shared helpers for the tests."""

import os
import random
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalogsift.llm.tokens import DEFAULT_TOKENIZER

SYLLABLES = "ba ke mi no ru sa te vo zu ñe ül çi".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic words mixed with stop words. Different seeds share no long passage."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words)]
    words[::5] = rng.choices(["the", "of", "and", "to"], k=len(words[::5]))
    return " ".join(words)


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of `text` with `n_edits` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Null IDs and texts, blank texts, a duplicate row, a duplicate ID, and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, generate_prose(900, 40)),
    (903, generate_prose(903, 40)),
    (903, generate_prose(903, 40)),
    (904, generate_prose(904, 40)),
    (904, generate_prose(905, 40)),
    (-(2**63), "İ Σ ß\u00a0x\u2028y \x00 😀 e\u0301 中文 \x1c\x85 z"),
    (905, "one"),
]
LONG_DOCUMENTS = [
    (910, generate_prose(910, 120_000)),
    (911, "a" * 600_000),
    (912, "la " * 150_000),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with optional dummy columns to test name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: F.lit("clash") for name in extra_columns})


@cache
def plain_ids(text: str | None) -> list[int]:
    """Return the token IDs for `text` directly from the tokenizer, adding no special tokens."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    df.explain()
    return capsys.readouterr().out
