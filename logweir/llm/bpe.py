"""Linear-time, byte-level byte-pair encoding (BPE) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair in it is one
(van Antwerpen and Neubeck, 2024). The encoder therefore takes the longest token at each position
and backtracks to shorter ones until all adjacent pairs are compatible. Tokens are matched with an
Aho-Corasick automaton, with each byte represented by its Latin-1 character.

Null and empty texts encode to an empty array; null and empty arrays decode to empty bytes. Special
tokens in the input are treated as ordinary text. Texts and individual words have no length limit.
Encoding and decoding are column functions that need no shuffle, so other columns, duplicate rows
and empty DataFrames pass through.

Letter and number classes come from the installed ``regex`` package. Another tokenizer with older
Unicode tables may split text differently around newer characters.
"""

import base64
import math
from array import array
from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import islice
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from logweir.llm.arrays import to_arrow_lists, sizes_to_bounds, flatten_lists
from logweir.llm.corpus import limit_arrow_batch_size

# Pre-tokenizes into contractions, words, numbers, symbols and whitespace. Tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_ENTRIES = 500_000

_MAX_CACHED_PIECE_LENGTH = 48
_PIECES_PER_BATCH = 100_000
_NO_TOKEN = ""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache(dict):
    """Memoization cache that clears itself when full and does not store long keys."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


class Encoder:
    """In-process BPE encoder. Tokens are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._piece_ids = _BoundedCache(self._encode_piece)
        self._compatible = _BoundedCache(self._stay_apart)

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        return b"".join(
            b"".join(map(self._piece_ids.__getitem__, p)) for p in self._pieces(text)
        )

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """Pre-tokenize ``text``, yielding the pieces in batches of bounded size."""
        if len(text) <= _PIECES_PER_BATCH:
            yield self._pattern.findall(text)
            return
        matches = self._pattern.finditer(text)
        while pieces := [match[0] for match in islice(matches, _PIECES_PER_BATCH)]:
            yield pieces

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize ``piece`` by longest match with backtracking.

        Each prefix has exactly one encoding, so failed positions are never retried.
        """
        longest_match = [_NO_TOKEN] * (len(piece) + 1)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - len(token)] = token

        is_dead_end = bytearray(len(longest_match))
        tokens = [_NO_TOKEN]
        position = 0
        token = longest_match[0]
        while position < len(piece):
            end = position + len(token)
            if not token:
                is_dead_end[position] = True
                position -= len(tokens[-1])
                token = self._next_shorter(tokens.pop())
            elif not is_dead_end[end] and self._compatible[tokens[-1], token]:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = self._next_shorter(token)
        return tokens[1:]

    def _next_shorter(self, token: str) -> str:
        token = token[:-1]
        while token and token not in self._ranks:
            token = token[:-1]
        return token

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE-merging the pair's bytes, lowest rank first, reproduces the pair."""
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [token for token in pair if token]


class Tokenizer:
    """BPE encoding and decoding as column functions. The vocabulary is broadcast once."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        limit_arrow_batch_size(spark)
        self._shared = spark.sparkContext.broadcast(
            {"ranks": dict(ranks), "pattern": pattern}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""
        return self._applied(_encode_batch, "ARRAY<INT>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        return self._applied(_decode_batch, "BINARY", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` bytes, using one worker per task."""
        return self._applied(
            _round_trip_batch, "STRUCT<ids ARRAY<INT>, decoded BINARY>", text
        )

    def _applied(
        self, batch_fn: Callable, return_type: str, column: Column | str
    ) -> Column:
        broadcast_state = self._shared

        # Workers reuse broadcast values across tasks, including any state cached by batch_fn.
        def tokenizer(values: pa.Array) -> pa.Array:
            return batch_fn(broadcast_state.value, values)

        # Mark the UDF nondeterministic so the optimizer won't rerun it for each use of its result.
        return arrow_udf(tokenizer, return_type).asNondeterministic()(column)


def _encode_batch(state: dict, texts: pa.Array) -> pa.Array:
    if "encoder" not in state:
        state["encoder"] = Encoder(state["ranks"], state["pattern"])
    packed = [state["encoder"].encode(text or "") for text in texts.to_pylist()]
    ids = np.frombuffer(b"".join(packed), np.int32)
    return to_arrow_lists(
        ids, sizes_to_bounds([len(row) // ids.itemsize for row in packed])
    )


def _decode_batch(state: dict, lists: pa.Array) -> pa.Array:
    if "tokens" not in state:
        id_to_token = {rank: token for token, rank in state["ranks"].items()}
        state["tokens"] = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
    ids, list_offsets = flatten_lists(lists)
    tokens = state["tokens"].take(ids)
    if tokens.null_count:
        raise ValueError("some ids are not in the vocabulary")
    _, token_offsets, data = tokens.buffers()
    text_offsets = pa.py_buffer(np.frombuffer(token_offsets, np.int32)[list_offsets])
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, text_offsets, data])


def _round_trip_batch(state: dict, texts: pa.Array) -> pa.Array:
    ids = _encode_batch(state, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_batch(state, ids)], ["ids", "decoded"]
    )
