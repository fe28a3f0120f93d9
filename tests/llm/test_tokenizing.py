"""Test token IDs against tiktoken and token counts against SentencePiece."""

import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import example, given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import byte_bpe, queries
from footfall.llm.byte_bpe import SPLIT_PATTERN, Encoder
from footfall.llm.queries import BPE_RANKS, PIECE_MODEL
from footfall.llm.token_counts import count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    get_tokenizer_path,
    add_clashing_columns,
)
from tests.support import assert_same_rows, read_rows

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *"  \n\n\t\r▁ab.0é中🙂\0ﬁ",
    "the",
    "'s",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
    " " * 17,
]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def encoders(name: str = BPE_RANKS) -> tuple[Encoder, tiktoken.Encoding]:
    ranks = byte_bpe.parse_ranks(Path(get_tokenizer_path(name)).read_bytes())
    return Encoder(ranks), build_tiktoken_encoding(ranks)


@cache
def awkward_rows() -> list[tuple]:
    rng = random.Random(8)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1_500)
    ]
    long_texts = [prose("long", 100_000), "ab" * 20_000, " " * 5_000 + "\n"]
    return [*make_edge_case_rows(), *enumerate([*random_texts, *long_texts], 100)]


@pytest.mark.parametrize("name", [BPE_RANKS, "byte_bpe_50k.tiktoken"])
@given(
    st.text(st.characters(codec="utf-8", exclude_categories=["Cn"]))
    | st.text("aeinrst -=\n'")
)
def test_token_ids_match_tiktoken_for_assigned_code_points(name, text):
    encoder, reference = encoders(name)
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


@example(["aaa"], "aaaa")
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merges_match_tiktoken_for_unordered_and_unreachable_tokens(tokens, text):
    ranks = {
        token: rank for rank, token in enumerate([*BYTES, *map(str.encode, tokens)])
    }
    assert Encoder(ranks).encode(text).tolist() == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_encoding_is_correct_when_full_cache_is_cleared(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 5)
    encoder, reference = encoders()
    assert encoder.encode(prose("memo")).tolist() == reference.encode_ordinary(
        prose("memo")
    )


def test_edge_case_and_long_texts_round_trip_and_are_encoded_once(spark):
    docs = add_clashing_columns(
        documents(spark, awkward_rows()), "token_ids", "decoded"
    )
    round_trip_df = byte_bpe.decode(
        byte_bpe.encode(docs, get_tokenizer_path(BPE_RANKS)), BPE_RANKS
    )
    rows, (_, reference) = round_trip_df.collect(), encoders()
    assert_same_rows([row[:2] for row in rows], awkward_rows())
    assert all(
        row.token_ids == reference.encode_ordinary(row.text or "") for row in rows
    )
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert_clashing_columns_preserved(rows)
    single_pass_df = byte_bpe.encode_and_decode(docs, BPE_RANKS)
    assert_same_rows(single_pass_df, rows)
    assert (
        get_executed_plan(round_trip_df).count("on_batch")
        == get_executed_plan(single_pass_df).count("on_batch")
        == 1
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [
        [],
        None,
        [None],
        [-1],
        [10**6],
        encoders()[1].encode_ordinary("fine"),
    ]
    token_ids_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in sorted(byte_bpe.decode(token_ids_df, BPE_RANKS).collect())
    ]
    assert decoded == [b"", None, None, None, None, b"fine"]


def count_sentencepiece_tokens(text: str | None) -> int:
    return len(piece_model().encode(text or ""))


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize("broadcast_limit", [0, 40, 10**6])
def test_token_counts_match_sentencepiece_for_any_broadcast_limit(
    spark, broadcast_limit
):
    docs = add_clashing_columns(
        documents(spark, awkward_rows()), "n_tokens", "pre_token", "frequency"
    )
    expected = [
        (doc_id, len((text or "").encode()), count_sentencepiece_tokens(text))
        for doc_id, text in awkward_rows()
    ]
    assert_same_rows(count_tokens(docs, PIECE_MODEL, broadcast_limit), expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert byte_bpe.decode(byte_bpe.encode(docs, BPE_RANKS), BPE_RANKS).collect() == []
    assert count_tokens(docs, PIECE_MODEL).collect() == []


def test_queries_match_reference_tokenizers(spark, sample_dir):
    expected_round_trips, expected_lengths = [], []
    for row in read_rows(sample_dir, "documents"):
        text, token_ids = row["text"], encoders()[1].encode_ordinary(row["text"])
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        expected_round_trips.append((row["doc_id"], len(token_ids), *digests))
        num_tokens = count_sentencepiece_tokens(text)
        expected_lengths.append(
            (row["doc_id"], len(text.encode()), num_tokens, num_tokens > 4096)
        )
    assert_same_rows(
        queries.encoding_round_trip(spark, sample_dir), expected_round_trips
    )
    assert_same_rows(queries.document_lengths(spark, sample_dir), expected_lengths)
