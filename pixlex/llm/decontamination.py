"""Benchmark decontamination: run each passage of each document as a BM25 query against the test items.

Words are case-insensitive sequences of letters and digits. The index terms are word trigrams, because unigrams are
shared by nearly every passage and item and would leave WAND nothing to skip. Retrieved items are verified by the overlap
of their question and answer with the full document. The search never shuffles documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from pixlex.llm.batches import TokenizedTexts, hash_ngrams, split_words, text_batches
from pixlex.llm.bm25 import SCORE_TOLERANCE, InvertedIndex, CorpusStatistics
from pixlex.llm.tables import ROW_KEY_TYPE, row_key, text_or_empty
from pixlex.operators.bounds import join_lookup, union_all
from pixlex.workspace import materialize, materialize_with_metrics

TERM_WORDS = 3
INDEX_CHUNK_BYTES = 1 << 20
METRICS = ["bm25", "overlap", "question_overlap", "answer_overlap"]
LEAKS_SCHEMA = f"key {ROW_KEY_TYPE}, item_id long, " + ", ".join(
    f"{name} double" for name in METRICS
)
COUNTS_SCHEMA = (
    "shard long, entries long, length long, term array<long>, holding array<long>"
)
# Matches everything up to the last sentence or line boundary that is followed by a word.
BEFORE_LAST_SENTENCE = r"(?s)^.*(?:[.!?]\s|\n)(?=[^\p{L}\p{N}\n.!?]*+[\p{L}\p{N}])"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a test item.

    Passages are ``2 * stride`` words long, so any ``stride`` consecutive words fall within one passage. A passage
    retrieves an item if it reaches ``min_bm25`` times the item's self-score. Overlap is the fraction of words covered by
    shared n-grams of length ``run_words``; a shorter sequence must match in full. An item has leaked if its overlap, or
    that of a question of at least ``min_question_words``, reaches ``min_overlap``. It has also leaked if the document
    contains ``long_run_words`` consecutive words of it, or a complete answer of at least ``min_answer_words``.
    """

    stride: int = 64
    min_bm25: float = 0.25
    run_words: int = 5
    min_overlap: float = 0.5
    min_question_words: int = 13
    shard_bytes: int = 8 << 20
    min_answer_words: int = 13
    long_run_words: int = 50


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence) and a ``question`` (everything before it).

    A single-sentence item becomes a question with an empty answer.
    """
    text = text_or_empty()
    question = coalesce(
        nullif(regexp_extract(text, BEFORE_LAST_SENTENCE, 0), lit("")), text
    )
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked ``item_ids`` and the maximum of each of ``METRICS``.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null texts, questions and answers are treated as empty, and
    items under three words never match. Every input row yields one output row, including duplicates and null ids. Clean
    documents have no item ids and metrics of 0. If ``items`` is empty, all are clean. Other columns are ignored.
    """
    leaks = _find_leaks(docs, items, rule).groupBy("key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *[F.max(m).alias(m) for m in METRICS],
    )
    return join_lookup(
        docs.select(row_key().alias("key")), leaks, "key", "left"
    ).select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *[coalesce(name, lit(0.0)).alias(name) for name in METRICS],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, preserving all columns."""
    leaked_keys = (
        _find_leaks(docs, items, rule)
        .select("key", lit(True).alias("leaked"))
        .distinct()
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        join_lookup(keyed_docs, leaked_keys, "key", "left")
        .where("leaked IS NULL")
        .select("row.*")
    )


class ItemIndex:
    """BM25 index over a shard of test items, scored with the corpus ``statistics`` of all items."""

    def __init__(
        self,
        items: pa.Table,
        rule: ContaminationRule,
        statistics: CorpusStatistics | None = None,
    ):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self._parts = _parts(items)
        entries, self._item_of = _build_index_entries(self._parts, rule)
        self._index = InvertedIndex(entries, statistics=statistics)

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text's row index, the item index and the ``METRICS`` for each verified leak."""
        words, rule = split_words(texts), self.rule
        for row, item_scores in self._retrieve(words).items():
            ngrams = _DocumentNgrams(words.of_text(row), rule.run_words)
            for item_idx, score in item_scores.items():
                question, answer = self._parts[item_idx]
                item_words = np.concatenate([question, answer])
                item_overlap = ngrams.overlap(item_words)
                question_overlap = ngrams.overlap(question)
                if (
                    max(
                        item_overlap,
                        (
                            question_overlap
                            if len(question) >= rule.min_question_words
                            else 0
                        ),
                    )
                    >= rule.min_overlap
                    or ngrams.repeats(item_words, rule.long_run_words)
                    or (
                        len(answer) >= rule.min_answer_words
                        and ngrams.repeats(answer, len(answer))
                    )
                ):
                    yield row, item_idx, score, item_overlap, question_overlap, ngrams.overlap(
                        answer
                    )

    def _retrieve(self, words: TokenizedTexts) -> dict[int, dict[int, float]]:
        """Return, for each text, the best passage score of every retrieved item."""
        terms = self._index.term_numbers(hash_ngrams(words.hashes, TERM_WORDS))
        positions = np.flatnonzero(terms >= 0)
        positions = positions[
            words.rows[positions] == words.rows[positions + TERM_WORDS - 1]
        ]
        # Passages are identified by their start offset. Each term belongs to the latest passage and the previous one.
        text_starts = words.offsets[words.rows[positions]]
        passage_starts = positions - (positions - text_starts) % self.rule.stride
        passages = np.concatenate(
            [passage_starts, np.maximum(text_starts, passage_starts - self.rule.stride)]
        )
        passages, terms = np.divmod(
            np.unique(passages << 32 | np.tile(terms[positions], 2)), 1 << 32
        )
        passages, starts, counts = np.unique(
            passages, return_index=True, return_counts=True
        )
        # Vectorized check for a first WAND pivot, which rules out nearly all passages.
        has_pivot = (
            np.add.reduceat(self._index.term_max[terms], starts)
            >= self.rule.min_bm25 - SCORE_TOLERANCE
        )
        scores_by_row: dict[int, dict[int, float]] = {}
        for passage, start, count in zip(
            passages[has_pivot], starts[has_pivot], counts[has_pivot]
        ):
            for entry, score in self._index.search(
                terms[start : start + count].tolist(), self.rule.min_bm25
            ):
                item_scores = scores_by_row.setdefault(int(words.rows[passage]), {})
                item_idx = self._item_of[entry]
                item_scores[item_idx] = max(score, item_scores.get(item_idx, 0.0))
        return scores_by_row


class _DocumentNgrams:
    """Word n-gram hashes of one document, computed lazily and cached by n-gram size."""

    def __init__(self, words: np.ndarray, ngram_size: int):
        self._words, self._run_words = words, ngram_size
        self._by_size: dict[int, set[int]] = {}

    def overlap(self, item_words: np.ndarray) -> float:
        if not (size := min(self._run_words, len(item_words))):
            return 0.0
        return np.count_nonzero(
            np.convolve(self._shared(item_words, size), np.ones(size))
        ) / len(item_words)

    def repeats(self, item_words: np.ndarray, size: int) -> bool:
        """Check whether the document contains ``size`` consecutive ``item_words``, prefiltering on shorter n-grams."""
        prefilter_size = min(self._run_words, size)
        return sum(
            self._shared(item_words, prefilter_size)
        ) > size - prefilter_size and any(self._shared(item_words, size))

    def _shared(self, item_words: np.ndarray, size: int) -> list[bool]:
        if size not in self._by_size:
            self._by_size[size] = set(hash_ngrams(self._words, size).tolist())
        return [
            ngram in self._by_size[size]
            for ngram in hash_ngrams(item_words, size).tolist()
        ]


def _parts(items: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tokenize each item's question and answer."""
    questions, answers = (
        split_words(items[column].combine_chunks()) for column in ("question", "answer")
    )
    return [
        (questions.of_text(item_idx), answers.of_text(item_idx))
        for item_idx in range(len(items))
    ]


def _build_index_entries(
    tokenized_items: list[tuple[np.ndarray, np.ndarray]], rule: ContaminationRule
) -> tuple[list[np.ndarray], list[int]]:
    """Split item terms into chunks that fit in a passage, and return the chunks with their item indices."""
    entries, item_indices = [], []
    for item_idx, (question, answer) in enumerate(tokenized_items):
        standalone_parts = (
            [question]
            if len(answer) and len(question) >= rule.min_question_words
            else []
        )
        standalone_parts += (
            [answer] if len(question) and len(answer) >= rule.min_answer_words else []
        )
        for words in (np.concatenate([question, answer]), *standalone_parts):
            terms = hash_ngrams(words, TERM_WORDS)
            chunks = (
                np.array_split(terms, -(-len(terms) // rule.stride))
                if len(terms)
                else []
            )
            entries += chunks
            item_indices += [item_idx] * len(chunks)
    return entries, item_indices


def _build_shard_indexes(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Build an ``ItemIndex`` per ``shard`` on the executors, pickled into ``content`` chunks keyed by ``start`` offset."""

    def count_terms(shard: pa.Table) -> pa.Table:
        entries, _ = _build_index_entries(_parts(shard), rule)
        entry_terms = np.concatenate([np.empty(0, np.uint64), *map(np.unique, entries)])
        terms, doc_freqs = np.unique(entry_terms.view(np.int64), return_counts=True)
        totals = {
            "shard": shard["shard"][:1],
            "entries": [len(entries)],
            "length": [sum(map(len, entries))],
        }
        return pa.table({**totals, "term": [terms], "holding": [doc_freqs]})

    counts = items.groupBy("shard").applyInArrow(count_terms, COUNTS_SCHEMA)
    counts, totals = materialize_with_metrics(counts, F.sum("entries"), F.sum("length"))
    terms = counts.select("shard", inline(arrays_zip("term", "holding")))
    frequencies = terms.drop("holding").join(
        terms.groupBy("term").agg(F.sum("holding").alias("holding")), "term"
    )

    def build_index(shard: pa.Table, term_stats: pa.Table) -> pa.Table:
        doc_freqs = pd.Series(
            term_stats["holding"].to_numpy(),
            term_stats["term"].to_numpy().view(np.uint64),
        )
        serialized_index = cloudpickle.dumps(
            ItemIndex(shard, rule, CorpusStatistics(*totals, doc_freqs))
        )
        starts = np.arange(0, len(serialized_index), INDEX_CHUNK_BYTES)
        chunks = [
            serialized_index[start : start + INDEX_CHUNK_BYTES] for start in starts
        ]
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "start": starts,
                "content": chunks,
            }
        )

    shards = items.groupBy("shard").cogroup(frequencies.groupBy("shard"))
    return materialize(
        shards.applyInArrow(build_index, "shard long, start long, content binary")
    )


def _find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document and leaked item. Items are sharded by ``shard_bytes``, which does not affect scores."""
    items = items.select(
        col("item_id").cast("long"), text_or_empty("question"), text_or_empty("answer")
    )
    (total_bytes,) = items.select(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()
    num_shards = -(-(total_bytes or 0) // rule.shard_bytes)
    texts = docs.select(row_key().alias("key"), text_or_empty())
    shard_leaks = []
    indexes = _build_shard_indexes(
        items.withColumn(
            "shard", pmod(xxhash64(*items.columns), lit(max(1, num_shards)))
        ),
        rule,
    )
    for (shard,) in indexes.where("start = 0").select("shard").collect():
        index = b"".join(
            indexes.where(col("shard") == shard)
            .toArrow()
            .sort_by("start")["content"]
            .to_pylist()
        )
        shard_leaks.append(
            materialize(
                texts.mapInArrow(
                    lambda batches, index=index: _search_shard(batches, index),
                    LEAKS_SCHEMA,
                )
            )
        )
    return union_all(docs.sparkSession, shard_leaks, LEAKS_SCHEMA)


def _search_shard(
    batches: Iterator[pa.RecordBatch], serialized_index: bytes
) -> Iterator[pa.RecordBatch]:
    index: ItemIndex = cloudpickle.loads(serialized_index)
    for batch in text_batches(batches):
        if leaks := list(index.leaks(batch["text"])):
            rows, item_indices, *metrics = map(list, zip(*leaks))
            id_columns = {
                "key": batch["key"].take(rows),
                "item_id": index.item_ids.take(item_indices),
            }
            yield pa.record_batch({**id_columns, **dict(zip(METRICS, metrics))})
