"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other, in the full space and in every projection. Vectors are projected onto
their leading principal axes, sorted by the grid cells of that projection and
cut into sequence intervals. Two intervals are joined only if their bounding
boxes come that close; the join halves them again and again, skips halves that
are provably too far apart and compares what remains exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import local_roots, smallest_ids, staged, table

#: Rows of one sequence interval, and of a piece that is compared at once.
INTERVAL_ROWS, PIECE_ROWS = 4096, 512
#: Leading principal axes of the grid, and the vectors that the axes are fitted on. Any axes give the same links.
AXES, AXES_SAMPLE = 6, 2048


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _principal_axes(vectors: list[list[float]]) -> np.ndarray:
    """Leading principal axes (rows) of vectors, shorter ones padded with zeros."""
    width = max((len(v) for v in vectors), default=1)
    unit = np.zeros((len(vectors), width))
    for row, v in zip(unit, vectors):
        row[: len(v)] = np.asarray(v, float) / np.linalg.norm(np.asarray(v, float))
    return np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:AXES]


def _close_pairs(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, same: bool, axes: int,
                 reach: float, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked rows: ``a`` and ``b`` hold each row's grid coordinates, then its unit vector."""
    gap = np.maximum(a[:, :axes].min(axis=0) - b[:, :axes].max(axis=0), b[:, :axes].min(axis=0) - a[:, :axes].max(axis=0))
    if np.square(np.maximum(gap, 0)).sum() > reach * reach:
        return
    if max(len(a), len(b)) <= PIECE_ROWS:
        i, j = np.nonzero(a[:, axes:] @ b[:, axes:].T >= min_cosine)
        if same:
            i, j = i[i < j], j[i < j]
        yield at_a[i], at_b[j]
        return
    if same:
        half = len(a) // 2
        parts = [(slice(0, half), slice(0, half), True), (slice(0, half), slice(half, None), False),
                 (slice(half, None), slice(half, None), True)]
    elif len(a) >= len(b):
        parts = [(slice(0, len(a) // 2), slice(None), False), (slice(len(a) // 2, None), slice(None), False)]
    else:
        parts = [(slice(None), slice(0, len(b) // 2), False), (slice(None), slice(len(b) // 2, None), False)]
    for x, y, again in parts:
        yield from _close_pairs(a[x], b[y], at_a[x], at_b[y], again, axes, reach, min_cosine)


def _intervals(points: DataFrame, axes: np.ndarray) -> DataFrame:
    """Sequence intervals of the points sorted by grid cell: bounds, ids, weights and vectors of each."""
    k = len(axes)

    def project(batches):
        for rows in batches:
            unit = np.zeros((len(rows), axes.shape[1]))
            for row, v in zip(unit, rows["vector"]):
                v = np.asarray(v, float)
                row[: len(v)] = v / np.linalg.norm(v)
            at = unit @ axes.T
            yield pd.DataFrame({"point": rows["point"], "copies": rows["copies"],
                                "label": rows["label"], "size": rows["size"],
                                "cell": list(np.floor(at / rows["reach"].to_numpy()[:, None]).astype("int32")),
                                "data": [np.concatenate([p, u[:n]]).tobytes()
                                         for p, u, n in zip(at, unit, rows["size"])]})

    def cut(batches):
        def interval(rows):
            data = np.frombuffer(b"".join(rows["data"]), float).reshape(len(rows), -1)
            return pd.DataFrame({"label": rows["label"].iloc[:1], "size": rows["size"].iloc[:1],
                                 "first": [int(rows["cell"].iloc[0][0])], "last": [int(rows["cell"].iloc[-1][0])],
                                 "low": [data[:, :k].min(axis=0)], "high": [data[:, :k].max(axis=0)],
                                 "points": [rows["point"].to_numpy("int64").tobytes()],
                                 "copies": [rows["copies"].to_numpy("int64").tobytes()], "data": [data.tobytes()]})

        held = None
        for rows in batches:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            while held is not None and len(held):
                key = held[["label", "size"]].to_numpy()
                same = int((key == key[0]).all(axis=1).argmin()) or len(held)  # rows before the next label begins
                if same == len(held) and same < INTERVAL_ROWS:
                    break
                same = min(same, INTERVAL_ROWS)
                yield interval(held.iloc[:same])
                held = held.iloc[same:].reset_index(drop=True)
        if held is not None and len(held):
            yield interval(held)

    rows = points.mapInPandas(project, "point long, copies long, label long, size int, "
                                       "cell array<int>, data binary")
    cells = [F.col("cell")[i] for i in range(k)]
    ordered = (rows.repartitionByRange(points.sparkSession.sparkContext.defaultParallelism, "label", "size", *cells)
               .sortWithinPartitions("label", "size", *cells))
    return ordered.mapInPandas(cut, "label long, size int, first int, last int, low array<double>, high array<double>, "
                                    "points binary, copies binary, data binary")


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links of each vector with others of its label whose cosine is ``min_cosine`` (above 0) or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable through links, its own included)
    and ``kept`` (whether it is that id), one row per input row; other columns
    are ignored. Rows with the same vector and label are compared once, with
    their number as weight. A vector that is null, empty, all zero or holds a
    null or non-finite component, and one without a label, links with nothing;
    neither do vectors of different lengths. A null id stays null. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = _usable("vector") & F.col("label").isNotNull()
    points = staged(rows.where(usable).groupBy("label", "vector")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                    .withColumn("point", F.monotonically_increasing_id()), "points")
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    sample = [r.vector for r in points.orderBy(F.xxhash64("point")).limit(AXES_SAMPLE).select("vector").collect()]
    width = points.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = _principal_axes(sample or [[1.0]])
    axes = np.pad(axes, ((0, 0), (0, max(0, width - axes.shape[1]))))

    blocks = staged(_intervals(points.withColumn("size", F.size("vector")).withColumn("reach", F.lit(reach)), axes)
                    .withColumn("block", F.monotonically_increasing_id()), "intervals")
    # Two intervals meet in the first grid column that both reach, the left one's by one column more to either side.
    bounds = blocks.select("block", "label", "size", "first", "last", "low", "high")
    left = bounds.selectExpr("block AS a", "label", "size", "first - 1 AS from_a", "low AS low_a", "high AS high_a",
                             "explode(sequence(first - 1, last + 1)) AS column")
    right = bounds.selectExpr("block AS b", "label", "size", "first AS from_b", "low AS low_b", "high AS high_b",
                              "explode(sequence(first, last)) AS column")
    apart = F.aggregate(F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y),
                                   F.zip_with("low_b", "high_a", lambda x, y: x - y),
                                   lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x * x)
    pairs = (left.join(right, ["label", "size", "column"])
             .where((F.col("a") <= F.col("b")) & (F.col("column") == F.greatest("from_a", "from_b"))
                    & (apart <= reach * reach)).select("a", "b"))
    held = ["points", "copies", "data"]
    side = lambda s: blocks.select(F.col("block").alias(s), "size", *[F.col(c).alias(f"{c}_{s}") for c in held])
    work = pairs.join(side("a"), "a").join(side("b").drop("size"), "b")
    k = len(axes)

    def join(batches):
        for batch in batches:
            for r in batch.itertuples():
                a, b = (np.frombuffer(x, float).reshape(-1, k + r.size) for x in (r.data_a, r.data_b))
                pa, ca, pb, cb = (np.frombuffer(x, "int64") for x in (r.points_a, r.copies_a, r.points_b, r.copies_b))
                same = r.a == r.b
                links_a = np.zeros(len(a), "int64")
                links_b = links_a if same else np.zeros(len(b), "int64")
                x = y = np.zeros(0, "int64")
                for i, j in _close_pairs(a, b, np.arange(len(a)), np.arange(len(b)), same, k, reach, min_cosine):
                    np.add.at(links_a, i, cb[j])
                    np.add.at(links_b, j, ca[i])
                    x, y = local_roots(np.concatenate([x, pa[i]]), np.concatenate([y, pb[j]]))
                roots = dict(zip(x.tolist(), y.tolist()))
                for p, n in ((pa, links_a), *([] if same else [(pb, links_b)])):
                    hit = np.flatnonzero(n)
                    if len(hit):
                        yield pd.DataFrame({"point": p[hit], "links": n[hit], "root": [roots[v] for v in p[hit].tolist()]})

    found = staged(work.mapInPandas(join, "point long, links long, root long"), "vector-links")
    groups = smallest_ids(points.selectExpr("point AS node", "id"), found.selectExpr("point AS a", "root AS b"))
    judged = (points.join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
              .join(groups.withColumnRenamed("node", "point"), "point")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      "component_id"))
    linked = rows.where(usable).join(judged, ["label", "vector"], "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors of ``embeddings`` are near-duplicates of others with the same label (cosine 0.93 or more)."""
    return linked_vectors(table(spark, tables_dir, "embeddings"))
