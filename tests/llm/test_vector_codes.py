import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrysync.llm.vector_codes import PARTS, coded_vectors, codebooks_digest, embedding_codes, nearest, pivots_of, _distances

ROWS = "vec_id long, embedding array<double>, label int"


def plain_codes(vectors):
    """Codes, errors and codebooks by comparing every part with every entry; ``vectors`` sorted by id."""
    width = PARTS * max(1, math.ceil(max(map(len, vectors), default=0) / PARTS))
    whole = [[math.floor(4096 * v) for v in vector] + [0] * (width - len(vector)) for vector in vectors]
    size = width // PARTS
    codes, errors, books = [""] * len(whole), [0] * len(whole), []
    for part in range(PARTS):
        xs = [v[part * size:(part + 1) * size] for v in whole]
        book = xs[:16]
        find = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
        for _ in range(6):
            own = [find(x)[1] for x in xs]
            for k in set(own):
                members = [x for x, o in zip(xs, own) if o == k]
                book[k] = [sum(c) // len(members) for c in zip(*members)]
        for i, x in enumerate(xs):
            distance, k = find(x)
            codes[i] += f"{k:02x}"
            errors[i] += distance
        books += [str(v) for e in book for v in e]
    return codes, errors, hashlib.sha256(",".join(books).encode()).hexdigest()


def test_nearest_matches_plain_search():
    rng = np.random.default_rng(1)
    for kind in ("int64", object):
        for spread in (2, 50):
            x, entries = rng.integers(-spread, spread, (300, 3)).astype(kind), rng.integers(-spread, spread, (16, 3)).astype(kind)
            pivots = pivots_of(rng.integers(-spread, spread, (16, 3)).astype(kind))
            index, best = nearest(x, _distances(x, pivots), entries, pivots)
            apart = ((x[:, None] - entries) ** 2).sum(axis=2).astype("int64")
            assert index.tolist() == apart.argmin(axis=1).tolist() and best.tolist() == apart.min(axis=1).tolist()


def test_embeddings_match_plain_search(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").collect()
    codes, errors, digest = plain_codes([r.embedding for r in rows])
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r.label] = by_label.get(r.label, 0) + e
    got = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, tables).collect()}
    assert got == {r.vec_id: (c, e, by_label[r.label], digest) for r, c, e in zip(rows, codes, errors)}


@pytest.mark.parametrize("size,width,n", [(1.0, 16, 200), (1.0, 11, 60), (1e-3, 8, 80), (1e9, 8, 40), (1e14, 8, 20), (1.0, 4, 5)])
def test_odd_rows(spark, size, width, n):
    rng = np.random.default_rng(width)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(n, width)), 1) * size]
    vectors[3:5] = [vectors[2], vectors[2][:3]]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(-9, None, 1), (-8, [None] * width, None), (-7, [float("nan")] * width, 1), (-6, [float("inf")], 2)]
    docs = spark.createDataFrame(rows + odd, ROWS).withColumn("code", F.lit("own")).repartition(3)
    coded, books = coded_vectors(docs)
    codes, errors, digest = plain_codes(vectors)
    assert codebooks_digest(books) == digest
    errors = [e if e < 2**63 else None for e in errors]
    assert {r.vec_id: (r.label, r.code, r.error) for r in coded.collect()} == {
        i: (label, c, e) for (i, _, label), c, e in zip(rows, codes, errors)}


def test_empty_table(spark):
    for rows in ([], [(1, None, 2)]):
        coded, books = coded_vectors(spark.createDataFrame(rows, ROWS))
        assert coded.collect() == [] and books.size == 0
