"""Shuffle-free BPE encoding and decoding between text and token ids."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from hourvane.llm.corpus import sanitized_text
from hourvane.llm.transducers import Decoder, Encoder
from hourvane.llm.vocabulary import Vocabulary

CHUNK_SIZE = 1 << 14


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, recognising special token strings. Null gives an empty array."""

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield _encode_batch(texts, encoder)

    return bpe_encode(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""

    @arrow_udf("string")
    def bpe_decode(sequences: pa.Array) -> pa.Array:
        return _decode_batch(sequences, vocabulary)

    return bpe_decode(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the token count `n_tokens`, and the round-tripped text `decoded`.

    Null and empty texts have no tokens and decode to an empty string. Encoding and decoding share
    one UDF, since `decode(encode(...))` would need two Python workers per task.
    """

    @arrow_udf("ids array<int>, text string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids = _encode_batch(texts, encoder)
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(ids, vocabulary)], ["ids", "text"]
            )

    round_trip = col("token_ids")
    return docs.withColumn("token_ids", bpe_round_trip(sanitized_text())).withColumns(
        {
            "token_ids": round_trip["ids"],
            "n_tokens": size(round_trip["ids"]).cast("long"),
            "decoded": round_trip["text"],
        }
    )


def _encode_batch(texts: pa.Array, encoder: Encoder) -> pa.Array:
    packed = [
        b"".join(encoder.feed(*chunk) for chunk in _iter_chunks(text.as_py() or ""))
        for text in texts
    ]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _decode_batch(sequences: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    decoder = Decoder(vocabulary)

    def decode_tokens(tokens: np.ndarray) -> str:
        valid_ids = tokens[(tokens >= 0) & (tokens < len(vocabulary.spellings))]
        return "".join(
            decoder.feed(chunk.tolist(), is_last)
            for chunk, is_last in _iter_chunks(valid_ids)
        )

    end_offsets = np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
    rows = np.split(sequences.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
    return pa.array([decode_tokens(tokens) for tokens in rows], pa.string())


def _iter_chunks(items: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield `(chunk, is_last)` for consecutive slices of up to `CHUNK_SIZE` items."""
    for start in range(0, len(items), CHUNK_SIZE):
        yield items[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(items)
