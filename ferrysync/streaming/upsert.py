"""Keep a file target current from a stream of rows, upserting by key.

Each micro-batch is reduced to one row per key (the latest by the order
columns), then merged into the target: target rows with an arriving key are
replaced, new keys are added, and the result is committed as the target's
next version. A NULL in a key counts as a value. The target is kept in hash
buckets of the key, so a batch rewrites only the buckets its keys fall in.

Progress lives in the stream's checkpoint. A micro-batch that is replayed
after a stop changes nothing, since the upsert is idempotent, so a stop at any
point neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.keyed import last_per_key
from ..sinks.files import FileTarget


def upsert_batches(target: FileTarget, key_cols: list[str], order_cols: list[str], buckets: int = 64):
    """A ``foreachBatch`` function that upserts each micro-batch into ``target``."""

    def apply(batch: DataFrame, epoch: int) -> None:
        latest = last_per_key(batch.select(*target.spec.columns), key_cols, order_cols, nulls_distinct=False)
        target.upsert_by_key(latest, key_cols, buckets)

    return apply


def run_stream_upsert(spark: SparkSession, stream: DataFrame, target: FileTarget, key_cols: list[str],
                      order_cols: list[str], checkpoint: str):
    """Upsert everything the stream has now, then stop; restartable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(upsert_batches(target, key_cols, order_cols))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
