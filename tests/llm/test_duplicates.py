import hashlib
import os
import re
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from ferrysync.llm import embedding_links, simhash_links
from ferrysync.llm.embedding_links import linked_vectors
from ferrysync.llm.exact_copies import exact_copies, without_exact_copies
from ferrysync.llm.shared import components, smallest_ids
from ferrysync.llm.simhash_links import linked_fingerprints, simhash_groups
from reference import groups_of

DOCS = "doc_id long, text string"


def test_components_find_the_smallest_reachable_id(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 7), (7, 101), (5, 5), (200, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 7: 7, 100: 7, 101: 7, 200: 7}


def vector_rows():
    rng = np.random.default_rng(3)
    rows = []
    for i in range(150):
        if i % 3 and rows:
            base = np.array(rows[rng.integers(len(rows))][1])
            v = base + rng.normal(size=8) * rng.choice([0, 0.02, 0.15])
        else:
            v = rng.normal(size=8)
        rows.append((1000 - i, [float(x) for x in v], int(rng.integers(3))))
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0] * 5]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(3000, rows[0][1], None), (3001, rows[0][1], None)]


@pytest.mark.parametrize("interval,piece", [(4096, 512), (16, 4)])
def test_linked_vectors_match_brute_force(spark, monkeypatch, interval, piece):
    monkeypatch.setattr(embedding_links, "INTERVAL_ROWS", interval)
    monkeypatch.setattr(embedding_links, "PIECE_ROWS", piece)
    rows = vector_rows()

    def linked(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if x is None or x != y or not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        a, b = np.array(a), np.array(b)
        if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
            return False
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    ids = [r[0] for r in rows]
    groups = groups_of(ids, linked)
    expected = {(x, sum(linked(i, j) for j in range(len(rows)) if j != i), g, x == g)
                for i, (x, g) in enumerate(zip(ids, groups))}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit("x"))
    got = linked_vectors(df).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected


def test_linked_vectors_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert linked_vectors(df).collect() == []


def simhash(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"W{i}é" for i in range(50)]
    texts = []
    for i in range(120):
        if i % 2 and texts:
            w = texts[rng.integers(len(texts))].split()
            w[rng.integers(len(w))] = "changed"
            texts.append(" \t".join(w))
        else:
            texts.append(" ".join(rng.choice(words, 200)))
    texts += [None, "", " \n", "one", "One", "one two three", "a\x0bb\x1cc d e", " ", texts[0], texts[0]]
    rows = [(500 - i, t) for i, t in enumerate(texts)]
    prints = [simhash(t) for _, t in rows]
    groups = groups_of([r[0] for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash_groups(spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit(1))).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], f"{p:016x}", g) for r, p, g in zip(rows, prints, groups))


def test_fingerprints_at_every_distance_are_found(spark, monkeypatch):
    monkeypatch.setattr(simhash_links, "CELL_ROWS", 4)
    rng = np.random.default_rng(6)
    prints = {int(x) for x in rng.integers(-2**63, 2**63, 40)}
    for x in list(prints):
        for n in range(1, 8):
            y = (x & (2**64 - 1)) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            prints.add(y - 2**64 if y >= 2**63 else y)
    rows = [(x, i) for i, x in enumerate(sorted(prints))]
    groups = groups_of([r[1] for r in rows], lambda i, j: ((rows[i][0] ^ rows[j][0]) & (2**64 - 1)).bit_count() <= 4)
    nodes = spark.createDataFrame(rows, "node long, id long")
    found = smallest_ids(nodes, linked_fingerprints(nodes.withColumnRenamed("node", "fp"), 4))
    got = {r.node: r.component_id for r in found.collect()}
    assert [got[x] for x, _ in rows] == groups


def test_exact_copies(spark):
    texts = ["a b c", "abc", "a  b  c", "a bc", None, "", " \n", "x", "x", "ABC", "long " * 5000, "long" * 5000]
    rows = [(50 - i, t) for i, t in enumerate(texts)] + [(7, "x"), (7, "x"), (None, "x")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    expected = []
    for i, t in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[bare])[2]
        expected.append((i, keep, len(groups[bare]), i == keep, hashlib.sha256(bare.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, DOCS).withColumn("lane", F.lit("own")).repartition(5)
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(map(tuple, exact_copies(docs).collect()), key=order) == sorted(expected, key=order)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({e[1] for e in expected})
    assert exact_copies(docs.limit(0)).collect() == []
