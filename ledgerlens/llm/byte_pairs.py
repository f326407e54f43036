"""Byte-level byte-pair encoding and decoding by a rank file.

A text is cut by the split pattern, and each piece is merged on its own: again
and again the adjacent pair of tokens with the lowest rank becomes one token, the
leftmost of equals first. A segment tree over the piece's bytes keeps the
leftmost lowest pair at its root; a merge updates the leaves of the merged token
and its live neighbours, each in logarithmic time. Short pieces are merged many at
once, one tree per row of an array; a long one has a tree of its own.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose ids a task remembers, characters of text it splits before
# merging what is new, and tree leaves it holds at once.
REMEMBERED_PIECES = 250_000
SPLIT_CHARS = 500_000
TREE_LEAVES = 1 << 18
# Texts taken from a batch at once.
TEXTS_AT_ONCE = 256
# Bytes from which a piece is merged alone.
LONG_PIECE = 1 << 11

_NONE = np.int64(1) << 62
_PLACE_BITS = 32


class Ranks(NamedTuple):
    """A vocabulary: the rank of each token, the rank that each adjacent pair of
    tokens merges into (sorted by pair), and all tokens' bytes by rank."""

    tokens: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray
    content: np.ndarray
    ends: np.ndarray


def read_ranks(path: str) -> Ranks:
    """Read a file of base64 tokens and their ranks. It must hold every single byte."""
    with open(path, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = {
        tokens[t[:i]] << 32 | tokens[t[i:]]: rank
        for t, rank in tokens.items()
        for i in range(1, len(t))
        if t[:i] in tokens and t[i:] in tokens
    }
    pairs = np.array(sorted(merges), np.int64)
    by_rank = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        by_rank[rank] = token
    return Ranks(
        tokens,
        pairs,
        np.array([merges[p] for p in pairs.tolist()], np.int64),
        np.frombuffer(b"".join(by_rank), np.uint8),
        np.cumsum([0, *map(len, by_rank)]),
    )


def _pair_ranks(ranks: Ranks, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rank and place of each pair as one number, so that the smallest is the
    leftmost of the lowest; ``_NONE`` where nothing merges."""
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(ranks.pairs, keys), len(ranks.pairs) - 1)
    return np.where((ranks.pairs[at] == keys) & (left >= 0) & (right >= 0), ranks.merged[at] << _PLACE_BITS | places, _NONE)


def merge_pieces(ranks: Ranks, pieces: list[bytes]) -> list[bytes]:
    """The packed token ids of each piece. Every tree is as wide as the longest
    piece needs, so pieces should be of similar length."""
    width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
    rows, sizes = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
    single = np.array([ranks.tokens[bytes([b])] for b in range(256)], np.int64)
    # Tokens stand at places 1 to size; the ends hold -1.
    span = width + 2
    tokens = np.full((rows, span), -1, np.int64)
    inside = np.arange(width) < sizes[:, None]
    tokens[:, 1:-1][inside] = single[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, span + 1), rows)
    before = np.tile(np.arange(-1, span - 1), rows)
    tree = np.full((rows, 2 * width), _NONE)
    tree[:, width:] = _pair_ranks(ranks, tokens[:, 1:-1], tokens[:, 2:], np.arange(width))
    for level in range(width.bit_length() - 2, -1, -1):
        children = tree[:, 2 << level : 4 << level]
        tree[:, 1 << level : 2 << level] = np.minimum(children[:, ::2], children[:, 1::2])
    tokens, tree = tokens.ravel(), tree.ravel()
    live = np.arange(rows)
    while True:
        best = tree[live * 2 * width + 1]
        live, best = live[best < _NONE], best[best < _NONE]
        if not len(live):
            break
        base = live * span
        place = (best & ((1 << _PLACE_BITS) - 1)) + 1
        gone = after[base + place]
        follower, leader = after[base + gone], before[base + place]
        tokens[base + place], tokens[base + gone] = best >> _PLACE_BITS, -1
        after[base + place], before[base + follower] = follower, place
        # The merged token's pair, its left neighbour's pair, and the pair that is gone.
        lefts = np.concatenate([place, np.where(leader > 0, leader, place), gone])
        row = np.tile(live, 3)
        right = after[row * span + lefts]
        at = row * 2 * width + width + lefts - 1
        tree[at] = _pair_ranks(ranks, tokens[row * span + lefts], tokens[row * span + right], lefts - 1)
        at = width + lefts - 1
        root = row * 2 * width
        for _ in range(width.bit_length() - 1):
            at >>= 1
            tree[root + at] = np.minimum(tree[root + 2 * at], tree[root + 2 * at + 1])
    kept = tokens.reshape(rows, span)[:, 1:-1]
    alive = kept >= 0
    packed = kept[alive].astype("<u4").tobytes()
    ends = (np.cumsum(alive.sum(1)) * 4).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def merge_long(ranks: Ranks, merges: dict[int, int], piece: bytes) -> bytes:
    """The packed token ids of one piece. ``merges`` has the rank of each pair."""
    size = len(piece)
    width = 1 << (size - 1).bit_length()
    tokens = [ranks.tokens[piece[i : i + 1]] for i in range(size)]
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    none = int(_NONE)

    def pair(place: int) -> int:
        follower = after[place]
        rank = merges.get(tokens[place] << 32 | tokens[follower]) if follower < size else None
        return none if rank is None else rank << _PLACE_BITS | place

    tree = [none] * width + [pair(i) for i in range(size)] + [none] * (width - size)
    for i in range(width - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def update(place: int, value: int) -> None:
        at = width + place
        tree[at] = value
        while at > 1:
            value = min(tree[at], tree[at ^ 1])
            at >>= 1
            if tree[at] == value:
                break
            tree[at] = value

    while tree[1] < none:
        rank, place = tree[1] >> _PLACE_BITS, tree[1] & ((1 << _PLACE_BITS) - 1)
        gone = after[place]
        tokens[place], tokens[gone] = rank, -1
        after[place] = after[gone]
        if after[gone] < size:
            before[after[gone]] = place
        update(gone, none)
        update(place, pair(place))
        if before[place] >= 0:
            update(before[place], pair(before[place]))
    return np.array([t for t in tokens if t >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts in one task, remembering the pieces it has met."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self.ranks, self.split, self.seen = ranks, regex.compile(pattern).findall, {}
        self.merges: dict[int, int] = {}

    def _learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            content = piece.encode()
            rank = self.ranks.tokens.get(content)
            if rank is None:
                by_width.setdefault((len(content) - 1).bit_length(), []).append((piece, content))
            else:
                self.seen[piece] = rank.to_bytes(4, "little")
        for bits, group in by_width.items():
            if 1 << bits > LONG_PIECE:
                self.merges = self.merges or dict(zip(self.ranks.pairs.tolist(), self.ranks.merged.tolist()))
                self.seen.update((piece, merge_long(self.ranks, self.merges, content)) for piece, content in group)
                continue
            step = max(1, TREE_LEAVES >> bits)
            for i in range(0, len(group), step):
                names, contents = zip(*group[i : i + step])
                self.seen.update(zip(names, merge_pieces(self.ranks, contents)))

    def encode(self, texts: list[str]) -> list[bytes]:
        out, first = [], 0
        while first < len(texts):
            split, chars, last = [], 0, first
            while last < len(texts) and (last == first or chars + len(texts[last]) <= SPLIT_CHARS):
                split.append(self.split(texts[last]))
                chars += len(texts[last])
                last += 1
            if len(self.seen) > REMEMBERED_PIECES:
                self.seen.clear()
            self._learn({piece for pieces in split for piece in pieces if piece not in self.seen})
            out += [b"".join(map(self.seen.__getitem__, pieces)) for pieces in split]
            first = last
        return out


def decode_ids(ranks: Ranks, packed: bytes) -> bytes:
    """The bytes that packed token ids stand for."""
    ids = np.frombuffer(packed, "<u4")
    starts, sizes = ranks.ends[ids], ranks.ends[ids + np.uint32(1)] - ranks.ends[ids]
    ends = np.cumsum(sizes)
    if not len(ids):
        return b""
    return ranks.content[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def encode(spark: SparkSession, ranks: Ranks, texts: Column | str, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column, without special tokens (null and empty
    texts: no ids)."""
    shared = spark.sparkContext.broadcast(ranks)  # as large as the rank file

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        for texts in batches:
            parts = (texts.slice(i, TEXTS_AT_ONCE).to_pylist() for i in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array([ids for part in parts for ids in encoder.encode([t or "" for t in part])], pa.binary())

    # Spark would otherwise repeat it for every use of the column.
    return F.arrow_udf(encoded, "binary").asNondeterministic()(texts)


def decode(spark: SparkSession, ranks: Ranks, ids: Column | str) -> Column:
    """The bytes of packed token ids (null: null)."""
    shared = spark.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([None if i is None else decode_ids(shared.value, i) for i in ids.to_pylist()], pa.binary())

    return F.arrow_udf(decoded, "binary")(ids)


def round_trip(spark: SparkSession, ranks: Ranks, texts: Column | str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode and decode a text column in one go, keeping no more than ``n_tokens`` and
    the SHA-256 digests (hexadecimal) of the packed ids and of the decoded bytes."""
    shared = spark.sparkContext.broadcast(ranks)  # as large as the rank file
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        digest = lambda content: hashlib.sha256(content).hexdigest()
        for texts in batches:
            rows = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                packed = encoder.encode([t or "" for t in texts.slice(i, TEXTS_AT_ONCE).to_pylist()])
                rows += [(len(ids) // 4, digest(ids), digest(decode_ids(shared.value, ids))) for ids in packed]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names)

    # Spark would otherwise repeat it for every field that is read.
    return F.arrow_udf(digests, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>").asNondeterministic()(texts)


def encoded_documents(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` (packed) and ``n_tokens``.
    Repeated rows each get a row; ids may be null."""
    ids = docs.select(F.col(id_col), encode(docs.sparkSession, ranks, F.col(text_col)).alias("token_ids"))
    return ids.select(id_col, "token_ids", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"))
