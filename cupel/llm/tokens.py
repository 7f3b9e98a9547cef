"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm import batches

ID_BYTES = 4

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 500


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read the JSON text of a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def token_ids(spark: SparkSession, vocabulary: str) -> Column:
    """Encode the ``text`` column as packed little-endian uint32 token ids, without adding special tokens."""
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode_batch(texts: pa.Array) -> pa.Array:
        # Python workers cache broadcast values across tasks, so each worker builds the tokenizer only once.
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = _encoder(broadcast.value["vocabulary"])
        return broadcast.value["encode"](texts)

    return batches.map_texts(encode_batch, "binary", slice_bytes=batches.BATCH_BYTES)


def _encoder(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_at_word_boundaries(tokenizer):
        return partial(_encode_whole, tokenizer)
    return partial(
        _encode_by_words,
        tokenizer,
        _word_start_mask(tokenizer),
        _token_byte_lengths(tokenizer),
    )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, which splits at every space followed by non-whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or token.lstrip or " " in token.content
            for token in added_tokens
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


def _word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Flag the byte values that, after a space, allow splitting before that space without changing the token ids."""
    mask = np.arange(256) > 0x20
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    mask[
        [
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # Spark already runs one task per core, so disable the library's own threading.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


def _encode_by_words(
    tokenizer: Tokenizer,
    word_starts: np.ndarray,
    token_bytes: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Split the texts into words, encode each distinct word once, and reassemble each text's token ids."""
    data, offsets = batches.to_utf8_buffer(texts)
    is_boundary = _word_boundary_mask(data, offsets, word_starts)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = batches.to_binary_array(data, word_offsets).dictionary_encode()

    # Encode the distinct words in large chunks. A text's first word may lack a leading space, so it starts a new chunk.
    dict_data, dict_offsets = batches.to_utf8_buffer(words.dictionary)
    is_chunk_start = ~_word_boundary_mask(dict_data, dict_offsets, word_starts)[
        dict_offsets
    ]
    is_chunk_start[::_WORDS_PER_CALL] = True
    chunks = batches.to_binary_array(dict_data, dict_offsets[is_chunk_start]).cast(
        pa.string()
    )
    ids, _ = batches.to_utf8_buffer(_encode_whole(tokenizer, chunks))
    token_offsets = np.searchsorted(
        token_bytes[ids.view("<u4")].cumsum(), dict_offsets, side="right"
    )

    ids, id_offsets = batches.to_utf8_buffer(
        batches.to_binary_array(ids, token_offsets * ID_BYTES).take(words.indices)
    )
    return batches.to_binary_array(
        ids, id_offsets[np.searchsorted(word_offsets, offsets)]
    )


def _word_boundary_mask(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Flag the byte offsets where a space is followed by the start of a word in the same string."""
    can_start_word = np.append(word_starts[data], [False, False])
    can_start_word[offsets] = False
    return np.append(data == 0x20, False) & can_start_word[1:]
