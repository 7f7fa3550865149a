"""Byte-level BPE implemented in SQL, run by an embedded DuckDB in each Spark partition. Requires no shuffle."""

import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from pixlex.functions.arrays import to_list_array, with_columns
from pixlex.llm.batches import (
    balanced_slices,
    positions_within_runs,
    text_batches,
    text_bytes,
)
from pixlex.llm.tables import select_id_and_text
from pixlex.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKENIZE_BATCH_BYTES,
    encode_distinct,
    encode_groups,
    read_ranks,
)

# Token-position rows per query, which bounds DuckDB's memory usage.
ROWS_PER_QUERY = 1 << 18
# The recursive query scans a word once per merge, so its cost is quadratic in the word's length.
LONG_WORD_BYTES = 128

# Each row is a token covering bytes `start` to `stop` of a word. `best` packs the rank and position of the word's
# leftmost minimum-rank pair. Each iteration drops the pair's left row, extends the right row into the merged token,
# and updates `next_id` on the preceding row. A word is `done` when none of its pairs is in the merge table.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM positions
    UNION ALL
    SELECT word,
           CASE WHEN start = pair_middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = pair_middle THEN merged ELSE id END,
           CASE WHEN stop = pair_start THEN merged ELSE next_id END,
           merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged, ((best >> 16) & 65535)::INT AS pair_start,
               (best & 65535)::INT AS pair_middle
        FROM (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS best
            FROM state JOIN merges ON id * 4294967296 + next_id = pair
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT word, id FROM state WHERE done ORDER BY word, start
"""
DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS decoded, count(*) AS known
FROM places JOIN tokens USING (id)
GROUP BY text
"""


def encode_texts(
    docs: DataFrame, rank_file: str | None = None, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and ``token_ids`` that match tiktoken's output.

    With ``decode``, the same task also decodes the ids into a binary ``decoded`` column. Special token strings are
    treated as ordinary text. Null or empty text produces no ids. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_vocabulary_tables(read_ranks(rank_file))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect() as conn:
            codec = Codec(conn, *vocab_broadcast.value)
            for batch in text_batches(batches, TOKENIZE_BATCH_BYTES):
                ids = codec.encode(batch["text"])
                for chunk in balanced_slices(
                    ids.value_lengths().to_numpy() + 1, 4 * ROWS_PER_QUERY
                ):
                    extra_columns = (
                        {"decoded": codec.decode(ids[chunk])} if decode else {}
                    )
                    yield with_columns(
                        batch[chunk], ["doc_id"], token_ids=ids[chunk], **extra_columns
                    )

    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id long, token_ids array<int>" + ", decoded binary" * decode
    )


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and a binary ``decoded`` column.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(
        build_vocabulary_tables(read_ranks(rank_file))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect() as conn:
            codec = Codec(conn, *vocab_broadcast.value)
            for batch in batches:
                yield with_columns(
                    batch, ["doc_id"], decoded=codec.decode(batch["token_ids"])
                )

    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode, "doc_id long, decoded binary"
    )


def build_vocabulary_tables(
    ranks: dict[bytes, int],
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Build the merge table (all pairs that concatenate to a token), the id-to-bytes table and the byte-to-id array."""
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    pairs, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T
    tokens = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "hex": [token.hex() for token in ranks],
        }
    )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return pa.table({"pair": pairs, "rank": merge_ranks}), tokens, byte_ids


class Codec:
    """A BPE encoder and decoder backed by a per-task DuckDB database loaded with the vocabulary."""

    def __init__(
        self,
        conn: duckdb.DuckDBPyConnection,
        merges: pa.Table,
        tokens: pa.Table,
        byte_ids: np.ndarray,
    ):
        conn.from_arrow(merges).create("merges")
        conn.from_arrow(tokens).create("tokens")
        self._database = conn
        self._merges = merges
        self._byte_ids = byte_ids
        self._rank_of_pair: dict[int, int] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_distinct(texts, self._encode_stretches)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = []
        for chunk in balanced_slices(
            ids.value_lengths().to_numpy() + 1, ROWS_PER_QUERY
        ):
            lengths = ids[chunk].value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            columns = {
                "text": rows,
                "place": positions_within_runs(lengths).astype(np.int32),
                "id": ids[chunk].flatten(),
            }
            self._database.register("places", pa.table(columns))
            results = {
                (row, count): data
                for row, data, count in self._database.execute(
                    DECODE_TOKENS_SQL
                ).fetchall()
            }
            decoded += [
                results.get((row, length)) if length else b""
                for row, length in enumerate(lengths.tolist())
            ]
        return pa.array(decoded, pa.binary())

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        chunks = balanced_slices(pc.binary_length(segments).to_numpy(), ROWS_PER_QUERY)
        batches = (
            [
                self._split(text)
                for text in segments[chunk].to_numpy(zero_copy_only=False)
            ]
            for chunk in chunks
        )
        list_type = pa.list_(pa.string())
        words = pa.chunked_array(
            [pa.array(batch, list_type) for batch in batches], list_type
        ).combine_chunks()
        return encode_groups(words.values, words.offsets.to_numpy(), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches of similar length, since the longest word determines a query's iteration count."""
        lengths = pc.binary_length(words).to_numpy()
        order = np.argsort(lengths, kind="stable")
        words, n_short = words.take(order), np.count_nonzero(lengths <= LONG_WORD_BYTES)
        encoded = [
            self._contract(words[chunk])
            for chunk in balanced_slices(lengths[order[:n_short]], ROWS_PER_QUERY)
        ]
        encoded.append(
            pa.array(
                map(self._contract_long, words[n_short:].to_pylist()),
                pa.list_(pa.int32()),
            )
        )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        lengths = np.diff(offsets)
        ids = self._byte_ids[data]
        starts = positions_within_runs(lengths).astype(np.int32)
        positions = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": starts,
            "id": ids,
            "next_id": pa.array(np.roll(ids, -1), mask=np.roll(starts, -1) == 0),
        }
        self._database.register("positions", pa.table(positions))
        tokens = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
        return to_list_array(
            pa.array(tokens["id"], pa.int32()), np.bincount(tokens["word"])
        )

    def _contract_long(self, word: str) -> list[int]:
        """Apply the same merges in the same order as the SQL query, using a heap to scale to words of any length."""
        if not self._rank_of_pair:
            self._rank_of_pair = dict(
                zip(*(column.to_numpy().tolist() for column in self._merges.columns))
            )
        ids: list[int | None] = [
            *self._byte_ids[np.frombuffer(word.encode(), np.uint8)].tolist(),
            None,
        ]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(left: int) -> int | None:
            if ids[left] is None or ids[next_pos[left]] is None:
                return None
            return self._rank_of_pair.get(ids[left] << 32 | ids[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(len(ids))
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            merged_id, left = heapq.heappop(heap)
            if merged_id == get_pair_rank(left):
                right = next_pos[left]
                ids[left], ids[right], next_pos[left], prev_pos[next_pos[right]] = (
                    merged_id,
                    None,
                    next_pos[right],
                    left,
                )
                for pos in (prev_pos[left], left):
                    if (rank := get_pair_rank(pos)) is not None:
                        heapq.heappush(heap, (rank, pos))
        return [token for token in ids if token is not None]


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory database, single-threaded because Spark allocates one core per task."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})
