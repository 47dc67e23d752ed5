"""Helpers the corpus operators share."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.session import new_work_dir


#: Bytes of texts that a task hands to Python at once.
BATCH_BYTES = 4 << 20


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts Python functions get in batches of bounded size, however long they are.

    The bound is a setting of the session, since Spark reads it when a job starts.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    This cuts lineage: a lost executor costs a reread of the written files, not
    a new run of everything before them, and generated row numbers stay fixed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks_for(rows: int, rows_per_task: int) -> int:
    """How many tasks hold ``rows`` at a bounded number each."""
    return max(1, math.ceil(rows / rows_per_task))


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id that the links ``left[i]``-``right[i]`` touch, and the smallest id it reaches through them."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left):]
    low = np.arange(len(nodes))
    while True:
        new, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, low):
            return nodes, nodes[low]
        low = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)`` as ``(node, component)``.

    ``component`` is the smallest id that ``node`` reaches; ids without a link
    to another id do not appear. Every round attaches the neighbours of each
    node to the smallest of them, first the larger neighbours and then the
    smaller ones, until all components are stars around their smallest id. A
    round is two joins or aggregates over the links, whose number never grows,
    and its result is written to the shared folder.
    """
    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = staged(df.where("hi > lo").distinct(), "links")
        state = df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        return df, tuple(state)

    links, state = written(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")))
    while state[0]:
        both = links.selectExpr("hi AS u", "lo AS v").union(links.selectExpr("lo AS u", "hi AS v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.join(least, "u").where("v > u").selectExpr("v AS hi", "m AS lo").distinct()
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = (links.join(least, "hi").where("lo > m").selectExpr("lo AS hi", "m AS lo")
                 .union(least.selectExpr("hi", "m AS lo")))
        links, after = written(links)
        if after == state:
            break
        state = after
    return (links.selectExpr("hi AS node", "lo AS component")
            .union(links.selectExpr("lo AS node", "lo AS component").distinct()))


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For every ``node`` the smallest ``id`` borne by a node that it reaches through ``links``, as ``component_id``."""
    at = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = at.groupBy("component").agg(F.min("id").alias("component_id"))
    return at.join(least, "component").select("node", "component_id")
