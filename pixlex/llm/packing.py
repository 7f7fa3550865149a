"""Pack token ids into training sequences with best-fit-decreasing bin packing (Ding et al., 2024).

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each task packs its own partition
in shards of bounded size, which avoids a shuffle. A few thousand segments are enough to make padding negligible.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pixlex.functions.arrays import row_chunks, to_list_array, with_columns
from pixlex.llm.batches import text_batches, text_bytes
from pixlex.llm.tables import select_id_and_text
from pixlex.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKENIZE_BATCH_BYTES,
    encode_distinct,
    read_ranks,
)
from pixlex.sources.tables import write_table

SEQUENCES_SCHEMA = (
    "shard long, sequence int, n_tokens int, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)
SEGMENTS_SCHEMA = "doc_id long, doc_offset long, token_ids array<int>"
# Delimits text chunks that are tokenized in one call. A chunk cannot contain it, as it would be split at the space.
SEPARATOR = "<| next|>"


def pack_sequences(
    docs: DataFrame,
    length: int = 2048,
    rank_file: str | None = None,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize each ``text``, append an EOS id (the largest vocabulary id + 1), and pack into one row per sequence.

    ``input_ids`` and ``position_ids`` each hold ``length`` values of NumPy type ``dtype``; ``to_matrices`` views
    them as matrices. Segment ``i`` runs from ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``, and holds the tokens of
    document ``doc_ids[i]`` starting at ``doc_offsets[i]``. Positions restart at 0 with each segment. After
    ``n_tokens``, the sequence is padded with the EOS id and position 0.

    A null or empty text becomes a segment with only the EOS id. Duplicate rows and rows with a null id are packed like
    any other, and equal-length segments are packed in row order. Empty input produces no sequences. Other columns are
    ignored.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    ranks = read_ranks(rank_file)
    eos_id = max(ranks.values()) + 1
    dtype = "<u2" if max(eos_id, length - 1) < 1 << 16 else "<u4"
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _split_into_shards(
            _tokenize(batches, broadcast_ranks.value, eos_id), shard_tokens
        )
        for shard_id, shard in enumerate(
            shards, start=TaskContext.get().partitionId() << 32
        ):
            yield from _pack_shard(shard, shard_id, length, eos_id, dtype)

    return select_id_and_text(docs).mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def write_packed(
    docs: DataFrame, path: str, mode: str = "error", **pack_kwargs
) -> DataFrame:
    """Write ``pack_sequences(docs, **pack_kwargs)`` as Parquet and return the written table."""
    return write_table(pack_sequences(docs, **pack_kwargs), path, mode)


def to_matrices(sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy matrix views of the input ids and position ids of a non-empty batch of sequences."""
    dtype = sequences["dtype"][0].as_py()
    columns = (sequences["input_ids"], sequences["position_ids"])
    ids, positions = (
        text_bytes(column)[0].view(dtype).reshape(len(sequences), -1)
        for column in columns
    )
    return ids, positions


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment. Ordered by ``doc_offset``, a document's ``token_ids`` are its tokens plus EOS."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, _ = to_matrices(batch)
            tokens = ids[
                np.arange(ids.shape[1]) < batch["n_tokens"].to_numpy()[:, None]
            ]
            offset_diffs = np.diff(batch["cu_seqlens"].flatten().to_numpy())
            segments = to_list_array(
                pa.array(tokens.astype(np.int32)), offset_diffs[offset_diffs > 0]
            )
            columns = [
                batch["doc_ids"].flatten(),
                batch["doc_offsets"].flatten(),
                segments,
            ]
            yield pa.record_batch(columns, ["doc_id", "doc_offset", "token_ids"])

    return sequences.mapInArrow(unpack_partition, SEGMENTS_SCHEMA)


class FreeSpaceIndex:
    """Index of open sequences by remaining capacity, using a segment tree for best-fit lookups."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fitting sequence for ``size`` and return its id and free space, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Return the segment indices assigned to each sequence. All ``sizes`` must be between 1 and ``length``."""
    sequences: list[list[int]] = []
    space_index = FreeSpaceIndex(length)
    for segment_id in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence_id, free_space = space_index.take(sizes[segment_id]) or (
            len(sequences),
            length,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(segment_id)
        space_index.put(sequence_id, free_space - sizes[segment_id])
    return sequences


def _tokenize(
    batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], eos_id: int
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={SEPARATOR: eos_id},
    )

    def encode(chunks: pa.Array) -> pa.ListArray:
        joined = SEPARATOR.join([*chunks.to_numpy(zero_copy_only=False), ""])
        ids = encoding.encode_to_numpy(joined, allowed_special="all").astype(np.int32)
        return to_list_array(
            pa.array(ids[ids != eos_id]),
            np.diff(np.flatnonzero(ids == eos_id), prepend=-1) - 1,
        )

    for batch in text_batches(batches, TOKENIZE_BATCH_BYTES):
        yield with_columns(
            batch, ["doc_id"], token_ids=encode_distinct(batch["text"], encode)
        )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    shard, n_tokens = [], 0
    for batch in batches:
        shard.append(batch)
        n_tokens += len(batch["token_ids"].values) + len(batch)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _pack_shard(
    shard: list[pa.RecordBatch], shard_id: int, length: int, eos_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    # The id matrix is prefilled with the EOS id, so a document's last segment only reserves one extra slot for it.
    segments = [
        (
            doc_id,
            offset,
            min(length, len(tokens) + 1 - offset),
            tokens[offset : offset + length],
        )
        for batch in shard
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(),
            batch["token_ids"].to_numpy(zero_copy_only=False),
        )
        for offset in range(0, len(tokens) + 1, length)
    ]
    doc_ids, offsets, sizes, tokens = zip(*segments)
    sequences = best_fit_decreasing(sizes, length)
    position_range = np.arange(length, dtype=dtype)
    for rows in row_chunks(len(sequences), length):
        chunk = sequences[rows]
        ids, positions = np.full((len(chunk), length), eos_id, dtype), np.zeros(
            (len(chunk), length), dtype
        )
        cu_seqlens = [[0] for _ in chunk]
        for row, segment_ids in enumerate(chunk):
            for i in segment_ids:
                start = cu_seqlens[row][-1]
                ids[row, start : start + len(tokens[i])] = tokens[i]
                positions[row, start : start + sizes[i]] = position_range[: sizes[i]]
                cu_seqlens[row].append(start + sizes[i])
        yield pa.record_batch(
            {
                "shard": np.full(len(chunk), shard_id),
                "sequence": np.arange(rows.start, rows.stop, dtype=np.int32),
                "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
                "dtype": [dtype] * len(chunk),
                "input_ids": [row.tobytes() for row in ids],
                "position_ids": [row.tobytes() for row in positions],
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "doc_ids": pa.array(
                    [[doc_ids[i] for i in segment_ids] for segment_ids in chunk],
                    pa.list_(pa.int64()),
                ),
                "doc_offsets": [
                    [offsets[i] for i in segment_ids] for segment_ids in chunk
                ],
            }
        )
