"""Linear-time byte-level BPE tokenizer that matches tiktoken's output.

A token sequence is the valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes returns the same pair. The encoder greedily takes the longest token
compatible with the previous one and backtracks at dead ends. An Aho-Corasick automaton finds the
candidate tokens, with bytes represented as Latin-1 strings (one character per byte).
"""

import base64
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from footfall.llm.hashing import list_array
from footfall.llm.runtime import apply_text_udf, prepare_workers, broadcast_vocabulary
from footfall.operators.reshape import with_column_computed_once

# Pre-tokenization pattern for GPT-2 family vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker limits: entries in each cache (token pairs and pieces), and the longest cached piece.
MEMO_ENTRIES = 600_000
MAX_CACHED_PIECE_LENGTH = 64


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line has a Base64 token and its rank, which is also its token ID."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache[K, V](dict[K, V]):
    """Cache that computes values on a miss and clears itself when full. Hits run no Python code."""

    def __init__(self, compute: Callable[[K], V]):
        self._compute = compute

    def __missing__(self, key: K) -> V:
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


class Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._packed = {
            token: np.int32(rank).tobytes() for token, rank in self._ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._compatible = _BoundedCache(self._stays_apart)
        self._encoded = _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> np.ndarray:
        packed_ids = b"".join(map(self._encoded.__getitem__, self._split(text)))
        return np.frombuffer(packed_ids, np.int32)

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stays_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE encodes the pair's bytes as that pair. Its first token may be empty."""
        parts = list("".join(pair))
        while True:
            ranks = enumerate(map(self._ranks.get, map("".join, pairwise(parts))))
            merges = [(rank, index) for index, rank in ranks if rank is not None]
            if not merges:
                return parts == [token for token in pair if token]
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._packed
            else self._backtrack(latin1_piece)
        )
        return b"".join(map(self._packed.get, tokens))

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize a piece by greedy longest match with backtracking.

        Only one compatible sequence ends at any position, so each is abandoned at most once.
        """
        longest_match = [""] * len(piece)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - len(token)] = token
        longest_prefix = self._shorter
        compatible = self._compatible
        dead_ends, tokens = set(), [""]
        position, token = 0, longest_match[0]
        while True:
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif (end := position + len(token)) not in dead_ends and compatible[
                tokens[-1], token
            ]:
                tokens.append(token)
                if end == len(piece):
                    return tokens[1:]
                position, token = end, longest_match[end]
            else:
                token = longest_prefix[token]


@lru_cache(maxsize=1)
def _load_encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(parse_ranks(rank_file), pattern)


@lru_cache(maxsize=1)
def _tokens_by_id(rank_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _encode_batch(rank_file: Broadcast, pattern: str, texts: list[bytes]) -> pa.Array:
    encoder = _load_encoder(rank_file.value, pattern)
    ids = [encoder.encode(text.decode(errors="replace")) for text in texts]
    return list_array(
        [len(text_ids) for text_ids in ids], pa.array(np.concatenate(ids))
    )


def _decode_batch(rank_file: Broadcast, id_lists: pa.Array) -> pa.Array:
    vocabulary = _tokens_by_id(rank_file.value)
    ids = id_lists.values
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary)))
    tokens = vocabulary.take(pc.if_else(in_range, ids, None))
    token_lists = pa.ListArray.from_arrays(id_lists.offsets, tokens)
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null or empty text produces no tokens.

    Special tokens are not supported and are encoded as ordinary text. ``pattern`` must have no
    capturing groups. It uses the ``regex`` package's Unicode version, so pre-tokenization may
    differ from tiktoken around letters added after tiktoken's Unicode version.
    """
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)
    ids = apply_text_udf(docs, partial(_encode_batch, rank_file, pattern), "array<int>")
    return with_column_computed_once(docs.drop("token_ids"), "token_ids", ids)


def decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column without a shuffle.

    The result is null if the array is null, or contains a null or an out-of-vocabulary ID.
    """
    prepare_workers(docs.sparkSession)
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(rank_file, id_lists)

    return docs.drop("decoded").withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single Python worker per task, which halves memory usage."""
    rank_file = broadcast_vocabulary(docs.sparkSession, ranks_path)
    names = ["token_ids", "decoded"]

    def round_trip_batch(texts: list[bytes]) -> pa.Array:
        ids = _encode_batch(rank_file, pattern, texts)
        return pa.StructArray.from_arrays([ids, _decode_batch(rank_file, ids)], names)

    result_struct = apply_text_udf(
        docs, round_trip_batch, "token_ids array<int>, decoded binary"
    )
    return docs.drop(*names).select("*", inline(array(result_struct)))
