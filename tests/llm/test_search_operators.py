"""Hard negatives, lexical search and license scan against brute force on small rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from order_mart.llm import hard_negatives, lexical_search, license_scan

RNG = np.random.default_rng(7)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def brute_force_negatives(rows, is_anchor) -> set[tuple]:
    found = set()
    for anchor, vector, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-int(np.dot(v, vector)), i, own) for i, v, own in rows if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            window = [(s, i) for s, i, own in scored if own != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            found |= {(anchor, p, k + 1, i, -positive, -s) for k, (s, i) in enumerate(window[:10])}
    return found


def test_hard_negatives_equal_brute_force(spark):
    base = RNG.standard_normal((12, 9))
    vectors = np.repeat(base, 12, axis=0) + 0.5 * RNG.standard_normal((144, 9))
    vectors[50:80] = vectors[50]  # equal vectors tie
    rows = [(i, [float(x) for x in v], int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (204, rows[0][1], None), (208, [math.nan] * 9, 1), (212, [math.inf] * 9, 1), (216, [], 1)]
    odd += [(220, [None, *rows[0][1][1:]], 1), (None, rows[0][1], 1), (224, [1.0, 2.0], 1), rows[4]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("block", F.lit("x"))
    whole = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    want = brute_force_negatives(whole, lambda i: i % 4 == 0)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 4 == 0, block_rows=40, anchor_rows=20).collect()
    assert len(found) == len(want) > 500
    assert {tuple(r) for r in found} == want


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0


def brute_force_search(docs, queries, best) -> set[tuple]:
    known = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_terms = sum(c.total() for _, c in known)
    df = Counter(t for _, c in known for t in c)
    found = set()
    for query, asked in queries.items():
        scored = []
        for i, held in known:
            norm = 75 + 25 * held.total() * len(known) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * len(known) + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * norm))
                for t in asked
                if t in held
            )
            scored.append((-score, i))
        found |= {(query, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scored if x[0])[:best])}
    return found


@pytest.mark.parametrize("splits", [3, 256])
def test_search_equals_brute_force(spark, monkeypatch, splits):
    monkeypatch.setattr(lexical_search, "SPLITS_AT_ONCE", splits)
    names = np.array([f"W{i}é" for i in range(60)])
    docs = [(i, " ".join(names[(60 * RNG.random(RNG.integers(1, 80)) ** 2).astype(int)])) for i in range(150)]
    docs += [(i, docs[3][1]) for i in range(150, 190)]  # copies tie
    docs += [(190, None), (191, ""), (192, " .;"), (193, "w1é " * 3000), (194, "the, K"), (195, "The k")]
    queries = {"1": docs[3][1], "2": "w1é W1é w5é nowhere", "3": "THE", "4": None, "5": "...", "6": docs[9][1]}
    rows = [*queries.items(), ("1", queries["1"]), (None, "w1é")]
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("term", F.lit(1)).repartition(3),
        spark.createDataFrame(rows, "item_id string, text string"),
        best=7,
        shard_bytes=4000,
        queries_at_once=2,
    )
    assert {tuple(r) for r in found.collect()} == brute_force_search(docs, {q: words(t) for q, t in queries.items()}, 7)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search_documents(docs.where("false"), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.where("false")).count() == 0


def test_licenses(spark):
    notice = license_scan.NOTICES[-2][0]
    edited = notice.replace("software for", "fine software for")
    texts = [
        "Released under the MIT License. mit-license; MIT\nLicense",
        "the Apache License and the GNU General Public License, general public",
        f"some words {edited} and more",
        " ".join(notice.split()[:6]),
        "licensed under CC BY-NC 4.0",
        "Mıt License, mit licenseé, a mit licenKe, permit license",
        "mit",
        None,
        "",
        "..",
        "of the " * 3000 + "MIT LICENSE",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "mit license"), (None, "x mit license")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit(1)).withColumn("at", F.lit(2))
    phrases = [(p.split(), label) for p, label in license_scan.PHRASES]
    want = Counter()
    for i, text in rows:
        w = words(text)
        want[i, len(w), tuple(sorted((k, label) for p, label in phrases for k in range(len(w)) if w[k : k + len(p)] == p))] += 1
    found = license_scan.find_licenses(frame).collect()
    assert Counter((r.doc_id, r.n_words, tuple((s.first, s.label) for s in r.spans if s.base)) for r in found) == want
    own = {r.doc_id: [(s.first, s.last, s.label) for s in r.spans if not s.base] for r in found if r.doc_id}
    assert own[2] == [(2, 2 + len(words(edited)) - 1, "isc")] and own[4] == [(2, 4, "cc-by-nc")]
    assert not any(own[i] for i in own if i not in (2, 4))
    assert license_scan.find_licenses(frame.where("false")).count() == 0
