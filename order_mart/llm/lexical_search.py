"""Ranked lexical search: the documents that match each query best, by term weights.

Documents are read once into an inverted index of shards: for every term of a
shard the documents that hold it and how often. The index is written, so that
the weights, which need counts over all documents, can be applied afterwards.

In a shard, a sparse table over all posting lists answers at once which posting
of a term has the greatest impact between two documents. The sum of these
maxima over a query's terms bounds the score of every document in the interval.
Intervals are taken best first. Each is split at the document of its greatest
single impact, which is scored exactly, and the two parts get bounds of their
own; the search ends when no interval can reach the last of the best documents.
A query meets every shard, and a shard answers with its best documents only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count, documents, written
from order_mart.llm.decontaminate import words_of

BEST = 20
# Text indexed in one shard, shards searched in one task, and queries that meet a shard at a time.
SHARD_BYTES = 32 * 1024 * 1024
SHARDS_AT_ONCE = 1
QUERIES_AT_ONCE = 2000
# Intervals split between two looks at the best documents so far.
SPLITS_AT_ONCE = 256

# A row with a term holds its documents (places in the shard) and its counts in them; the one
# without a term holds the ids and numbers of terms of all documents that have any.
INDEX = "shard long, term binary, docs binary, counts binary"
FOUND = "item_id string, doc_id long, score long"


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that hold the numbers from each start to the next."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _rows(number: int, terms: pa.Array, docs: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(terms), number, np.int64)), terms, docs, counts]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in INDEX.split(", ")])


class _Writer:
    """Collects the documents of one shard; its terms are numbered as they come."""

    def __init__(self):
        self.numbers, self.size = defaultdict(count().__next__), 0
        self.ids: list[int] = []
        self.terms: list[np.ndarray] = []

    def add(self, doc_id: int, text: str | None) -> None:
        if terms := words_of(text):
            self.ids.append(doc_id)
            self.terms.append(np.fromiter(map(self.numbers.__getitem__, terms), np.int32, len(terms)))
            self.size += len(text)

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The index rows: the documents, then the terms."""
        n, all_docs = len(self.ids), np.array([0, len(self.ids)])
        lengths = np.array([len(t) for t in self.terms], np.int64)
        yield _rows(shard, pa.nulls(1, pa.binary()), _packed(np.array(self.ids, np.int64), all_docs), _packed(lengths, all_docs))
        places = np.concatenate(self.terms).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        held, times = np.unique(places, return_counts=True)
        starts = np.searchsorted(held, np.arange(len(self.numbers) + 1) * n)
        postings = [_packed(x.astype(np.int32), starts) for x in (held % n, times)]
        yield _rows(shard, pa.array(list(self.numbers), pa.binary()), *postings)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), one pass without a shuffle, written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, writer = TaskContext.get().partitionId() << 32, _Writer()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                writer.add(doc_id, text)
                if writer.size >= shard_bytes:
                    yield from writer.rows(number)
                    number, writer = number + 1, _Writer()
        if writer.ids:
            yield from writer.rows(number)

    return written(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, INDEX), "search_index")


class Shard:
    """Posting lists of one shard with the impact of every posting and a sparse table over all of them."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, rows: list[tuple[bytes, int, bytes, bytes]]):
        # Documents of similar length stand together: their impacts are alike, so bounds are tighter.
        order = np.argsort(norms, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, self.size = ids[order], len(ids)
        self.terms = {term: i for i, (term, *_) in enumerate(rows)}
        docs = [np.frombuffer(d, np.int32) for _, _, d, _ in rows]
        term = np.repeat(np.arange(len(rows)), [len(d) for d in docs])
        doc = np.concatenate([np.zeros(0, np.int32), *docs])
        times = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(c, np.int32) for *_, c in rows)]).astype(np.int64)
        weight = np.array([w for _, w, _, _ in rows], np.int64)[term]
        impact = weight * ((1_000_000_000 * times) // (1000 * times + 12 * norms[doc]))
        keys = term * self.size + place[doc]
        sort = np.argsort(keys)
        self.keys = np.r_[keys[sort], np.iinfo(np.int64).max]  # ends beyond every posting
        self.impact = np.r_[impact[sort], 0]
        self.first = np.searchsorted(keys[sort], np.arange(len(rows) + 1) * self.size)
        self.greatest = [np.arange(len(keys), dtype=np.int32)]
        longest = int(np.diff(self.first).max(initial=0))
        while 2 << len(self.greatest) - 1 <= longest:
            half, last = 1 << len(self.greatest) - 1, self.greatest[-1]
            left, right = last[:-half], last[half:]
            self.greatest.append(np.where(self.impact[left] >= self.impact[right], left, right))
        starts = np.cumsum([0, *(len(level) for level in self.greatest[:-1])])
        self.table, self.level = np.concatenate(self.greatest), starts

    def _maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of the greatest impact in each range; the one beyond all postings for empty ranges."""
        filled = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        left = self.table[np.where(filled, self.level[level] + start, 0)]
        right = self.table[np.where(filled, self.level[level] + end - (1 << level), 0)]
        return np.where(filled, np.where(self.impact[left] >= self.impact[right], left, right), len(self.keys) - 1)

    def search(self, terms: np.ndarray, times: np.ndarray, least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``best`` documents with a score of ``least`` or more, all that tie with the last included."""
        start, end = self.first[terms][None], self.first[terms + 1][None]
        top = self._maxima(start, end)
        gain = self.impact[top] * times
        bound, docs, scores = gain.sum(axis=1), [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        while True:
            alive = np.flatnonzero(bound >= least)
            if not len(alive):
                break
            if len(alive) > SPLITS_AT_ONCE:
                alive = alive[np.argsort(-bound[alive])]
            now, later = alive[:SPLITS_AT_ONCE], alive[SPLITS_AT_ONCE:]
            widest = gain[now].argmax(axis=1)
            doc = self.keys[top[now, widest]] % self.size
            wanted = terms * self.size + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[at] == wanted
            score = (self.impact[at] * times * held).sum(axis=1)
            docs.append(doc)
            scores = np.r_[scores, score]
            if len(scores) >= best:
                least = max(least, int(np.partition(scores, -best)[-best]))
            new_start, new_end = np.concatenate([start[now], at + held]), np.concatenate([at, end[now]])
            new_top = self._maxima(new_start, new_end)
            new_gain = self.impact[new_top] * times
            new_bound = new_gain.sum(axis=1)
            stay = new_bound >= least
            start, end, top, gain, bound = (
                np.concatenate([old[later], new[stay]])
                for old, new in ((start, new_start), (end, new_end), (top, new_top), (gain, new_gain), (bound, new_bound))
            )
        found = scores >= least
        return self.ids[np.concatenate(docs)[found]], scores[found]


def _search(totals: tuple[int, int], best: int):
    n_docs, n_terms = totals

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries.column("item_id").to_pylist()}
        asked = [
            (q, terms, np.array(times, np.int64))
            for q, terms, times in zip(*(queries.column(c).to_pylist() for c in ("item_id", "terms", "times")))
        ]
        rows = defaultdict(list)
        for shard, *row in zip(*(index.column(c).to_pylist() for c in ("shard", "term", "weight", "docs", "counts"))):
            rows[shard].append(tuple(row))
        for number in sorted(rows) if asked else []:
            own = rows.pop(number)
            _, _, ids, lengths = next(r for r in own if r[0] is None)
            norms = 75 + 25 * np.frombuffer(lengths, np.int64) * n_docs // n_terms
            shard = Shard(np.frombuffer(ids, np.int64), norms, [r for r in own if r[0] is not None])
            for query, terms, times in asked:
                places = np.array([shard.terms.get(t, -1) for t in terms], np.int64)
                known = places >= 0
                if not known.any():
                    continue
                ids, scores = found[query]
                least = max(1, int(scores[-1])) if len(scores) >= best else 1
                more = shard.search(places[known], times[known], least, best)
                ids, scores = np.r_[ids, more[0]], np.r_[scores, more[1]]
                first = np.lexsort((ids, -scores))[:best]
                found[query] = ids[first], scores[first]
        columns = [
            pa.array([q for q, (ids, _) in found.items() for _ in ids], pa.string()),
            *(np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found.values())]) for k in (0, 1)),
        ]
        return pa.table(columns, names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term, times: how often each term occurs in the different texts of a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(q, t, n) for q, text in zip(*(c.to_pylist() for c in batch.columns)) for t, n in Counter(words_of(text)).items()]
            kinds = (pa.string(), pa.binary(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "term", "times"])

    texts = queries.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    terms = texts.mapInArrow(run, "item_id string, term binary, times long")
    return terms.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def search_documents(
    docs: DataFrame, queries: DataFrame, best: int = BEST, shard_bytes: int = SHARD_BYTES, queries_at_once: int = QUERIES_AT_ONCE
) -> DataFrame:
    """The ``best`` documents for each query: item_id (as string), rank (from 1), doc_id and score.

    ``docs``: doc_id, text; ``queries``: item_id, text. A term counts by how
    rare it is among documents, how often a document has it and how long the
    document is, and once for each time the query repeats it. Only scores above 0
    are returned; equal ones rank by doc_id. Missing and empty texts have no
    terms. Rows without an id are left out; several texts of one item_id are one
    query, but a repeated row counts once; repeated rows of ``docs`` are documents
    of their own. Other columns are ignored.
    """
    index = build_index(docs, shard_bytes)
    whole = index.where("term IS NULL")
    terms = written(_query_terms(queries), "query_terms")
    totals = _totals(whole)
    if not totals["terms"]:
        return docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    wanted = index.join(terms.select("term").distinct(), "term")
    frequency = wanted.groupBy("term").agg(F.sum(F.octet_length("docs") / 4).cast("long").alias("df"))
    n = F.lit(totals["docs"])
    weight = F.floor(1000 * F.ln((2 * n + 2).cast("double") / (2 * F.col("df") + 1)))
    weights = written(frequency.select("term", weight.cast("long").alias("weight")).where("weight > 0"), "term_weights")

    parts = chunk_count(totals["shards"], SHARDS_AT_ONCE)
    lists = terms.join(weights, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "times")).alias("t"))
    lists = written(lists.select("item_id", F.col("t.term").alias("terms"), F.col("t.times").alias("times")), "queries")
    slices = chunk_count(lists.count(), queries_at_once)
    part, own_slice = (F.pmod(F.xxhash64(c), F.lit(k)).cast("int") for c, k in (("shard", parts), ("item_id", slices)))
    every_part, every_slice = (F.explode(F.sequence(F.lit(0), F.lit(k - 1))) for k in (parts, slices))
    postings = index.join(weights, "term").select("shard", "term", "weight", "docs", "counts")
    shards = postings.unionByName(whole.withColumn("weight", F.lit(None).cast("long")))
    dealt = shards.select("*", part.alias("part"), every_slice.alias("slice")).groupBy("part", "slice")
    asked = lists.select("*", own_slice.alias("slice"), every_part.alias("part")).groupBy("part", "slice")
    found = dealt.cogroup(asked).applyInArrow(_search((totals["docs"], totals["terms"]), best), FOUND)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _totals(whole: DataFrame) -> dict[str, int]:
    """Documents with a term, all their terms, and shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(c, np.int64) for c in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [len(x) for x in lengths], "terms": [int(x.sum()) for x in lengths]})

    sums = whole.select("counts").mapInArrow(run, "docs long, terms long")
    row = sums.agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"), F.count("*").alias("shards")).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = search_documents(documents(spark, folder), benchmark)
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))
