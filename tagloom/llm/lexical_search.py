"""Rank a corpus against many queries with BM25, without indexing the documents.

An automaton of the query terms is broadcast. Documents are never shuffled and are scanned twice:
once for corpus statistics and once for scoring. Each task emits only its local top-k results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from tagloom.llm.columns import ensure_parallelism, to_utf8
from tagloom.llm.leaders import CANDIDATES_SCHEMA, TopKBuffer, merge_top_k
from tagloom.llm.lots import map_query_batches
from tagloom.llm.term_automaton import TermAutomaton, TermCounts
from tagloom.runtime.broadcasts import share
from tagloom.runtime.parallel import estimate_scan_tasks

N_RESULTS = 10
# An automaton uses up to about 60 times the size of its queries in worker memory.
MAX_ITEM_BYTES = 4 << 20

_BYTES_PER_ITEM = 32


class CorpusStatistics(NamedTuple):
    """Number of documents with any term, total term count, and per-term document frequencies."""

    n_documents: int
    n_terms: int
    document_frequencies: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores and ties do not depend on the machine or evaluation order.

    ``k1_tenths`` controls term frequency saturation (higher values saturate more slowly), and
    ``b_percent`` controls the strength of document length normalization.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )

    @staticmethod
    def weights(stats: CorpusStatistics) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        inverse_frequency = (2 * stats.n_documents + 2) / (
            2 * stats.document_frequencies + 1
        )
        return np.floor(1000 * np.log(inverse_frequency)).astype(np.int64)

    def saturations(self, stats: CorpusStatistics, counts: TermCounts) -> np.ndarray:
        """Return the saturated frequency of each term in a document, in millionths."""
        relative_length = (
            self.b_percent * counts.length * stats.n_documents // stats.n_terms
        )
        length_norm = self.k1_tenths * (100 - self.b_percent + relative_length)
        return (
            1_000_000_000
            * counts.frequencies
            // (1000 * counts.frequencies + length_norm)
        )


def _iter_term_counts(
    automaton: TermAutomaton, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, TermCounts]]:
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            yield doc_id, automaton.count(text.as_py())


def _count_partition_statistics(
    automaton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, followed by its document and term counts."""
    counters = np.zeros(automaton.value.n_terms + 2, np.int64)
    for _, counts in _iter_term_counts(automaton.value, batches):
        counters[counts.terms] += 1
        counters[-2] += counts.length > 0
        counters[-1] += counts.length
    nonzero_indices = np.flatnonzero(counters)
    yield pa.record_batch({"counter": nonzero_indices, "n": counters[nonzero_indices]})


def _compute_corpus_statistics(
    texts: DataFrame, automaton: Broadcast
) -> CorpusStatistics:
    partition_counts = texts.mapInArrow(
        partial(_count_partition_statistics, automaton), "counter long, n long"
    )
    totals = partition_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(automaton.value.n_terms + 2, np.int64)
    counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return CorpusStatistics(*counters[-2:].tolist(), counters[:-2])


def _select_top_documents(
    automaton: Broadcast,
    known: Broadcast,
    bm25: Bm25,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stats, item_ids = known.value
    weights = bm25.weights(stats)
    top_k = TopKBuffer(np.ones(len(item_ids)), count)
    for doc_id, counts in _iter_term_counts(automaton.value, batches):
        if doc_id is None or not len(counts.terms):
            continue
        term_scores = weights[counts.terms] * bm25.saturations(stats, counts)
        scores = automaton.value.item_sums(counts.terms, term_scores)
        if len(item_indices := np.flatnonzero(scores >= top_k.floors)):
            top_k.offer(
                item_indices, scores[item_indices], np.full(len(item_indices), doc_id)
            )
    slots, scores, ids = top_k.best()
    candidates = {
        "slot": slots,
        "score": scores,
        "id": ids,
        "item_id": item_ids.take(slots),
    }
    yield pa.record_batch(candidates)


def _search_batch(
    texts: DataFrame, schema: StructType, bm25: Bm25, count: int, lot: pa.Table
) -> DataFrame:
    spark = texts.sparkSession
    automaton = share(spark, TermAutomaton(lot["text"].to_pylist()))
    stats_and_ids = share(
        spark,
        (_compute_corpus_statistics(texts, automaton), lot["item_id"].combine_chunks()),
    )
    candidates = texts.mapInArrow(
        partial(_select_top_documents, automaton, stats_and_ids, bm25, count), schema
    )
    top_k = merge_top_k(candidates, count, estimate_scan_tasks(texts))
    return top_k.selectExpr("item_id", "rank", "id AS doc_id", "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    count: int = N_RESULTS,
    bm25: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Return the top documents per ``(item_id, text)`` query as ``(item_id, rank, doc_id, score)``.

    The score is the sum of IDF times saturated term frequency over the query's terms, including
    repeats. Each query returns its top ``count`` positive scores, ranked from 1, with ties broken
    by the smaller integer id. Queries are split into batches by ``max_item_bytes``. Each batch
    builds its own automaton and rescans the documents; batching does not affect the results.

    Null and empty texts have no terms, so such queries return no rows and such documents are not
    counted. Either table may be empty. Texts are never truncated. Queries are deduplicated.
    Duplicate documents and those with a null id count towards the statistics, but duplicates are
    returned only once and null ids are never returned. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("a search returns at least one document per item")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), to_utf8(text_col).alias("text")
    )
    queries = queries.select("item_id", to_utf8("text").alias("text"))
    schema = StructType(
        [*StructType.fromDDL(CANDIDATES_SCHEMA), queries.schema["item_id"]]
    ).toNullable()
    search_fn = partial(_search_batch, ensure_parallelism(texts), schema, bm25, count)
    return map_query_batches(
        queries, length("text") + _BYTES_PER_ITEM, max_item_bytes, search_fn
    )
