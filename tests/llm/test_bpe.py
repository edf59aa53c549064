"""Test the streaming encoder and decoder against the `tokenizers` library and brute force."""

import json
import os
import random
from array import array
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hourvane.llm.bpe import decode, tokenize
from hourvane.llm.transducers import Decoder, Encoder
from hourvane.llm.vocabulary import (
    build_vocabulary,
    load_vocabulary,
    compute_lookahead_bytes,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows

FRAGMENTS = [
    *"'sltre \n\t!é7😀\x1c\x85 ꟎",
    "'ll",
    "    ",
    "<|endoftext|>",
    "<|end",
    "thinking",
]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_token_ids_match_library_for_any_chunk_size(vocabulary, library):
    encoder = Encoder(vocabulary)

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(st.sampled_from(FRAGMENTS), min_size=15).map("".join),
        st.integers(1, 9),
    )
    def assert_ids_match(text, chunk_size):
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        packed_ids = b"".join(map(encoder.feed, chunks)) + encoder.feed("", final=True)
        assert (
            array("i", packed_ids).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "0123", " \n", "=-'", "語é"])
def test_encoder_buffer_is_bounded_for_long_pretokens(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000)) + "s end"
    encoder, packed_ids = Encoder(vocabulary), b""
    for start in range(0, len(text), 777):
        packed_ids += encoder.feed(text[start : start + 777])
        assert (
            encoder.held
            < vocabulary.lookahead + max(map(len, vocabulary.spellings)) + 20
        )
    packed_ids += encoder.feed("", final=True)
    assert (
        array("i", packed_ids).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_follows_merge_chain_of_increasing_rank():
    chain = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (compute_lookahead_bytes(chain), compute_lookahead_bytes(chain[::-1])) == (
        4,
        1,
    )
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


def test_tokens_outside_lookahead_are_stable_for_random_merges():
    rng = random.Random(2)
    for _ in range(200):
        ids = {bytes([n]): n for n in range(256)}
        tokens = [b"a", b"b", b"c"]
        merges = []
        for _ in range(rng.randint(1, 12)):
            left, right = rng.choices(tokens, k=2)
            if left + right not in ids:
                ids[left + right] = len(ids)
                tokens.append(left + right)
                merges.append((left, right))
        small_vocab = build_vocabulary(ids, merges, {})
        data = b"".join(rng.choices(tokens, k=20))
        full_ids = small_vocab.merge(data)
        for prefix_len in range(len(data)):
            prefix_ids = small_vocab.merge(data[:prefix_len])
            end_offsets = accumulate(
                len(small_vocab.spellings[token]) for token in prefix_ids
            )
            num_stable = sum(
                end <= prefix_len - small_vocab.lookahead for end in end_offsets
            )
            assert prefix_ids[:num_stable] == full_ids[:num_stable]


def test_incremental_decoding_matches_library_on_invalid_utf8(vocabulary, library):
    rng = random.Random(3)
    decoder = Decoder(vocabulary)
    for _ in range(500):
        ids = rng.choices([*range(94, 256), 50256, 47249], k=8)
        text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
            [], final=True
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = make_edge_case_rows() + [(20, "a<|endoftext|> b")]
    result = tokenize(make_corpus(spark, rows), vocabulary).collect()
    for row, (_, text, *_) in zip(result, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (ids, len(ids), text or "")
    assert tokenize(make_corpus(spark, []), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(decode(col("ids"), vocabulary)).collect()
    ] == ["", "ab"]


def test_rejects_tokenizer_with_normalizer(path, tmp_path):
    modified_path = tmp_path / "other.json"
    spec = json.loads(Path(path).read_bytes())
    modified_path.write_text(json.dumps(spec | {"normalizer": {"type": "NFC"}}))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(modified_path))
