"""Encode texts as token IDs using a ``tokenizers`` vocabulary file."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from catalogsift.llm.arrays import (
    Batches,
    from_buffers,
    counts_to_offsets,
    split_batches,
    with_memory_release,
    to_buffers,
)
from catalogsift.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 128


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each full text into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``tokenizer`` is a file on the submitting machine and defaults to `DEFAULT_TOKENIZER` in
    ``$TOKENIZER_DIR``. No special tokens are added. Null text is treated as empty and has no
    tokens. Each input row produces one output row regardless of its ID; other columns are ignored.
    """
    path = tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text("utf-8")

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    n_tokens = (F.octet_length("ids") / TOKEN.itemsize).cast("long")
    encoded = texts.mapInArrow(
        lambda batches: with_memory_release(encode_batches(batches)),
        "doc_id long, ids binary",
    )
    return encoded.withColumn("n_tokens", n_tokens)


class Encoder:
    """A tokenizer that caches token IDs per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _supports_word_caching(self._tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed into one binary value."""
        if not self._by_word:
            return self._encode_each(texts)
        data, offsets = to_buffers(texts)
        is_split = _find_word_boundaries(data)
        is_split[offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = from_buffers(data, word_offsets).dictionary_encode()
        ids, bounds = to_buffers(self._look_up(words.dictionary).take(words.indices))
        return from_buffers(ids, bounds[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE or self._words.nbytes > 4 * _BATCH_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, which is twice as fast, then split the IDs by byte length."""
        data, offsets = to_buffers(words)
        is_split = ~_find_word_boundaries(data)[offsets]
        is_split[::_WORDS_PER_TEXT] = True
        ids = to_buffers(self._encode_each(from_buffers(data, offsets[is_split])))[
            0
        ].view(TOKEN)
        return from_buffers(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN)
            encoded.append(
                from_buffers(flat_ids, counts_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(encoded)


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(map(_is_plain, tokenizer.get_added_tokens_decoder().values()))
    )


def _is_plain(token: AddedToken) -> bool:
    uses_context = token.lstrip or token.rstrip or token.single_word
    return (
        token.content.isascii()
        and not uses_context
        and set(token.content).isdisjoint(" \n,.")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark offsets where the byte-level pre-tokenizer always splits. Missing one only costs time.

    Boundaries occur before a space or line feed that follows visible ASCII or U+00C0 to U+07FF
    (none of which is whitespace), and before a comma or full stop that follows a to z.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > ord(" ")) & (before <= ord("~"))
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(",")) | (after == ord(".")))
    return is_boundary
