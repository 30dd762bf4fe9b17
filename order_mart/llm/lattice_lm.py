"""Text likelihood under a unigram model over subwords, summed over all segmentations.

The pieces and their first weights come from an existing vocabulary; rounds of
expectation maximisation over the words of the training texts turn them into
probabilities. A text's probability is the sum over every way to build it from
pieces. No piece reaches over the start of a word, so it is the product of its
words' sums, each by a forward recursion in log space over the word's lattice,
and of the end's probability. Pieces and end add up to one. A sum is computed
once per distinct word of the corpus. Documents meet the words of their chunk,
not of the corpus, so nothing that grows with the vocabulary is broadcast.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count, documents, text_bytes, written
from order_mart.llm.encoding import tokenizer_file
from order_mart.llm.rolling import RangeHash, by_chunk, in_order

WORD_START = "▁".encode()
SMOOTHING = 0.1
# Rounds of expectation maximisation.
ROUNDS = 2
# Text of the words of one length whose lattices are computed together.
TOGETHER_BYTES = 1 << 16
_FILTER_BITS = 20

CHUNK_WORDS = "chunk int, word string, trained long"
KNOWN_WORDS = "word string, c long, marginal double"


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece model as bytes, and their weights from its scores.

    Scores fall by one from piece to piece, the frequent ones first, so their
    negatives are ranks, and a piece weighs one over its rank. The 256 byte
    pieces weigh as much as the last piece; with them every text has a lattice.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in ids])
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).encode() for i in ids]
    weights = 1 / (2 - np.where([model.is_byte(i) for i in ids], scores.min(), scores))
    total: dict[bytes, float] = dict.fromkeys((bytes([b]) for b in range(256)), float(weights.min()))
    for piece, weight in zip(pieces, weights):
        total[piece] = total.get(piece, 0.0) + float(weight)
    names = sorted(total)
    return names, np.array([total[p] for p in names])


class Lattice:
    """Lattices of many words at once; ``weights`` are the log probabilities of the pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.hashes = RangeHash()
        self.longest = max(map(len, pieces))
        # The whole prefix sum of a piece is its key.
        keys = np.array([self.hashes.sums(np.frombuffer(p, np.uint8))[-1] for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.weights = keys[self.order], weights
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Indexes of words of one length, and the prefix sums of each as a column."""
        marked = [WORD_START + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            size = int(lengths[same[0]]) if len(same) else 1
            together = max(1, TOGETHER_BYTES // size)
            for k in range(0, len(same), together):
                own = same[k : k + together]
                sums = self.hashes.sums(np.frombuffer(b"".join(marked[i] for i in own), np.uint8))
                starts = np.arange(len(own)) * size
                yield own, (sums[starts + np.arange(size + 1)[:, None]] - sums[starts]) * self.hashes.inverses[starts]

    def edges(self, sums: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By start: the ends of the pieces found there, the words that have them, and the pieces."""
        out = []
        for i in range(len(sums) - 1):
            keys = (sums[i + 1 : i + 1 + self.longest] - sums[i]) * self.hashes.inverses[i]
            length, rows = np.nonzero(self.filter[keys >> np.uint64(64 - _FILTER_BITS)])
            keys = keys[length, rows]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            out.append((length[hit] + i + 1, rows[hit], self.order[at[hit]]))
        return out

    def forward(self, sums: np.ndarray, edges: list) -> np.ndarray:
        """Log probability of every prefix, summed over its segmentations."""
        alpha = np.full(sums.shape, -np.inf)
        alpha[0] = 0
        for i, (ends, rows, pieces) in enumerate(edges):
            alpha[ends, rows] = np.logaddexp(alpha[ends, rows], alpha[i, rows] + self.weights[pieces])
        return alpha

    def marginals(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability."""
        out = np.zeros(len(words))
        for own, sums in self.groups(words):
            out[own] = self.forward(sums, self.edges(sums))[-1]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` occurrences of the words."""
        total = np.zeros(len(self.weights))
        for own, sums in self.groups(words):
            edges = self.edges(sums)
            alpha = self.forward(sums, edges)
            # How many of the occurrences have a piece that ends here.
            passing = np.zeros(sums.shape)
            passing[-1] = counts[own]
            shares = []
            for i in range(len(edges) - 1, -1, -1):
                ends, rows, pieces = edges[i]
                share = np.exp(alpha[i, rows] + self.weights[pieces] - alpha[ends, rows]) * passing[ends, rows]
                shares.append(share)
                passing[i] = np.bincount(rows, share, len(own))
            found = np.concatenate([pieces for _, _, pieces in reversed(edges)])
            total += np.bincount(found, np.concatenate(shares), len(total))
        return total


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def _chunk_words(table: pa.Table) -> pa.Table:
    """Distinct words of a chunk with their count in its training documents."""
    seen: Counter[bytes] = Counter()
    trained: Counter[bytes] = Counter()
    table = table.combine_chunks()
    for part, learned in ((trained, True), (seen, False)):
        own = table.filter(pc.equal(table.column("learned"), learned))
        for text in own.column("text").cast(pa.binary()).to_pylist():
            part.update(words_of(text or b""))
    words = [*trained, *(w for w in seen if w not in trained)]
    chunk = table.column("chunk")[0].as_py()
    return pa.table(
        {
            "chunk": pa.array(np.full(len(words), chunk), pa.int32()),
            "word": pa.array(words, pa.binary()).cast(pa.string()),
            "trained": pa.array([trained[w] for w in words], pa.int64()),
        }
    )


def _piece_counts(path: str, logs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = vocabulary(path)
        lattice = Lattice(pieces, logs.value)
        total = np.zeros(len(pieces))
        for batch in batches:
            total += lattice.expected(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["piece", "expected"])

    return run


def fit_pieces(words: DataFrame, ends: int, vocabulary_file: str, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Natural logs of the probabilities of all pieces and of the end of a text.

    ``words``: word and c, its count in the training texts; ``ends``: how many
    texts these are. The vocabulary's own weights stand for one more token, so
    that no piece is impossible.
    """
    _, weights = vocabulary(vocabulary_file)
    start = weights / weights.sum()
    chances, end = start, 0.0
    for _ in range(rounds):
        logs = words.sparkSession.sparkContext.broadcast(np.log(chances))
        expected = start.copy()
        sums = words.where("c > 0").select("word", "c").mapInArrow(_piece_counts(vocabulary_file, logs), "piece long, expected double")
        for row in sums.groupBy("piece").agg(F.sum("expected")).collect():  # one row per piece of the vocabulary
            expected[row[0]] += row[1]
        total = expected.sum() + ends + 0.5
        chances, end = expected / total, float(np.log((ends + 0.5) / total))
    return np.log(chances), end


def _score_words(path: str, logs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary(path)[0], logs.value)
        for batch in batches:
            marginal = lattice.marginals(batch.column(0).cast(pa.binary()).to_pylist()) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marginal)], names=["word", "c", "marginal"])

    return run


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _score_documents(end_count: int, end_log: float, total: int, distinct: int):
    unit = np.log10(total + SMOOTHING * (distinct + 1))

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        if table.num_rows:
            ids, texts = in_order(table)
            index = {w: k for k, w in enumerate(known.column("word").cast(pa.binary()).to_pylist())}
            counts, marginal = known.column("c").to_numpy(), known.column("marginal").to_numpy()
            logs = np.log10(counts + SMOOTHING)
            end = np.log10(end_count + SMOOTHING)
            for doc_id, text in zip(ids, texts):
                words = words_of(text)
                at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
                n = len(words) + 1
                seen = int((counts[at] > 0).sum()) + (end_count > 0)
                out.append((doc_id, n, seen, logs[at].sum() + end - n * unit, marginal[at].sum() + end_log))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = [c.split()[0] for c in SCORES.split(", ")]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=names)

    return run


def score_texts(docs: DataFrame, learned, vocabulary_file: str) -> DataFrame:
    """log10 probability of every document, learned from those where ``learned`` (a Column of doc_id) is true.

    ``docs``: doc_id, text. A document is its words and one end. Returns
    doc_id, n_tokens, n_known (tokens that training texts have), train_tokens,
    base_score (smoothed word frequencies) and score (the lattice model).
    Missing texts are empty, rows without an id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    chunked = by_chunk(docs, chunk_count(text_bytes(docs))).withColumn("learned", learned)
    grouped = chunked.groupBy("chunk")
    chunk_words = written(grouped.applyInArrow(_chunk_words, CHUNK_WORDS), "chunk_words")
    words = written(chunk_words.groupBy("word").agg(F.sum("trained").alias("c")), "words")
    ends = docs.where(learned).count()
    tokens, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total = tokens + ends

    chances, end = fit_pieces(words, ends, vocabulary_file)
    logs = spark.sparkContext.broadcast(chances)
    scored = words.mapInArrow(_score_words(vocabulary_file, logs), KNOWN_WORDS)
    known = chunk_words.select("chunk", "word").join(scored, "word")
    run = _score_documents(ends, end / float(np.log(10)), total, distinct + (ends > 0))
    result = grouped.cogroup(known.groupBy("chunk")).applyInArrow(run, SCORES)
    return result.withColumn("train_tokens", F.lit(total).cast("long"))


def held_out(id_col: str = "doc_id"):
    """True for the tenth of documents that is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 10 == 0


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from nine tenths of them."""
    scores = score_texts(documents(spark, folder), ~held_out(), tokenizer_file("piece_bpe_32k.model"))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out().alias("held_out"), *columns)
