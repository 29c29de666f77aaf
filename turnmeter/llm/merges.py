"""A byte-level BPE vocabulary and the merge algorithm that encodes pre-tokenized pieces of text.

A piece that is already in the vocabulary maps to a single token. Otherwise, the adjacent pair that forms the
lowest-ranked token is merged, leftmost first, until no merges remain. A token's id is its rank.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from turnmeter.llm.ragged import RaggedArray

# Longer pieces are merged individually with a heap, because the vectorized merge is quadratic in piece length.
MAX_ARRAY_PIECE = 48
PIECE_CACHE_SIZE = 2**17

_NO_MERGE = np.iinfo(np.int32).max
_MERGED_SENTINEL = -1
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """Maps ids to tokens and token pairs to their merged token, using only flat arrays."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        by_id = {rank: token for token, rank in ranks.items()}
        # The extra row after the highest id is the fallback for unknown ids.
        self.tokens = RaggedArray.from_binary(
            pa.array([by_id.get(rank, _REPLACEMENT) for rank in range(max(by_id) + 2)])
        )
        self.ids = np.array(sorted(by_id), np.int32)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * len(self.tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = np.array(list(merges), np.int64)
        self.merged = np.array(list(merges.values()), np.int32)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary in ``.tiktoken`` format: one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def spell(self, ids: np.ndarray) -> RaggedArray:
        """Decode ids to their token bytes and byte offsets. Unknown ids decode to U+FFFD."""
        unknown_id = len(self.tokens) - 1
        return self.tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )


class PieceEncoder:
    """A per-task BPE encoder that deduplicates pieces before merging and keeps results in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary, cached_pieces: int = PIECE_CACHE_SIZE):
        self._vocabulary = vocabulary
        self._pairs = pd.Index(vocabulary.pairs)
        self._merged = np.append(vocabulary.merged, np.int32(_NO_MERGE))
        self._cached_pieces = cached_pieces
        # Seed the cache with the vocabulary tokens, which are never evicted.
        self._known = vocabulary.spell(vocabulary.ids).to_binary()
        self._known_ids = RaggedArray(
            vocabulary.ids, np.arange(len(vocabulary.ids) + 1)
        )

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token ids of each piece."""
        num_cached = len(self._known)
        # Dictionary indices are assigned in order of first appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays(
            [self._known, pieces.to_binary()]
        ).dictionary_encode()
        ids = self._known_ids.followed_by(
            self._merge(RaggedArray.from_binary(encoded.dictionary[num_cached:]))
        )
        # Frequent pieces tend to appear early, so evict the newer half when the cache is full.
        vocab_size = len(self._vocabulary.ids)
        num_retained = (
            len(ids)
            if len(ids) <= vocab_size + self._cached_pieces
            else vocab_size + self._cached_pieces // 2
        )
        self._known, self._known_ids = encoded.dictionary[:num_retained], ids.rows(
            0, num_retained
        )
        return ids.take(encoded.indices.to_numpy()[num_cached:])

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """Apply BPE merges. A piece never has more tokens than bytes, so its ids overwrite the start of its slice."""
        ids = self._vocabulary.byte_ids[pieces.values]
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        counts = lengths.copy()
        for piece in np.flatnonzero(lengths > MAX_ARRAY_PIECE):
            merged = self._merge_long(
                ids[starts[piece] : starts[piece] + lengths[piece]]
            )
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )

        # Batch equal-length pieces into a matrix. After one merge per row, they join the next shorter batch.
        max_width = lengths.max(initial=0, where=lengths <= MAX_ARRAY_PIECE)
        piece_indices = np.zeros(0, np.intp)
        rows = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.append(piece_indices, new_indices)
            rows = np.vstack([rows, ids[starts[new_indices, None] + columns]])
            ranks = np.full(rows.shape, _NO_MERGE, np.int32)
            ranks[:, :-1] = self._ranks(rows[:, :-1], rows[:, 1:])
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_positions]
            done = min_ranks == _NO_MERGE
            (
                ids[starts[piece_indices[done], None] + columns],
                counts[piece_indices[done]],
            ) = (rows[done], width)
            rows[np.arange(len(rows)), merge_positions] = min_ranks
            piece_indices = piece_indices[~done]
            rows = rows[~done]
            merge_positions = merge_positions[~done]
            rows = np.where(
                columns[:-1] <= merge_positions[:, None], rows[:, :-1], rows[:, 1:]
            )
        return RaggedArray.from_lengths(
            ids[np.arange(len(ids)) < np.repeat(starts + counts, lengths)], counts
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * np.int64(len(self._vocabulary.tokens)) + right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Merge one piece using an array-backed linked list, keeping memory low even for multi-megabyte words.

        Each heap entry packs a pair's rank and position into one integer. It is stale once that position's rank changes.
        """
        end = len(piece)
        base = len(self._vocabulary.tokens)
        get_rank = self._rank_by_pair.get
        initial_ranks = np.append(
            self._ranks(piece[:-1], piece[1:]), np.int32(_NO_MERGE)
        )
        heap = np.sort(
            (initial_ranks * np.int64(end) + np.arange(end))[initial_ranks != _NO_MERGE]
        ).tolist()
        ids = memoryview(piece.copy())
        ranks = memoryview(initial_ranks)
        next_pos, prev_pos = (
            memoryview(np.arange(step, end + 1 + step, dtype=np.int32))
            for step in (1, -1)
        )

        def push_pair(left: int, right: int) -> None:
            ranks[left] = rank = (
                get_rank(ids[left] * base + ids[right], _NO_MERGE)
                if right < end
                else _NO_MERGE
            )
            if rank != _NO_MERGE:
                heapq.heappush(heap, rank * end + left)

        while heap:
            rank, left = divmod(heapq.heappop(heap), end)
            if ranks[left] == rank:
                right = next_pos[left]
                ids[left], ids[right], ranks[right] = rank, _MERGED_SENTINEL, _NO_MERGE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(left, next_pos[left])
                if left:
                    push_pair(prev_pos[left], left)
        merged = np.asarray(ids)
        return merged[merged != _MERGED_SENTINEL]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(
            zip(self._vocabulary.pairs.tolist(), self._vocabulary.merged.tolist())
        )
