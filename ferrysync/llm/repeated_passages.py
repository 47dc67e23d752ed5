"""Removal of long passages that repeat, found with a logarithmic family of suffix arrays.

Every string of ``MATCH`` bytes owns one anchor: the place of its smallest
hashed 8-byte word. Equal strings have equal anchors, so only text around
anchors that occur more than once can repeat, and all its occurrences meet in
one task. Consecutive strings with the same anchor form a run. Runs with equal
bytes are counted and compared once; the others get suffix arrays, batch by
batch. Arrays of equal size are merged, and each merge scans neighbouring
suffixes for matches of ``MATCH`` bytes, so every suffix takes part in a number
of merges that grows with the logarithm of the batches only.

An anchor with very many differing runs, as at the edges of a notice that many
texts hold, is dealt over several tasks. Each of them matches its own runs and
passes on one place and a hash of every distinct string, by which the strings
meet those of the other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferrysync.llm.shared import in_short_batches, staged, table, tasks_for

MATCH = 400
#: Bytes at an anchor that tell it from others; each matching string holds them whole.
ANCHOR = 200
#: Suffixes that one task sorts, and runs of one batch.
TASK_SUFFIXES, BATCH_RUNS = 300_000, 256
#: An anchor with more than this share of a task's suffixes is dealt over several tasks.
PART = 0.25
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def digest(raw: bytes) -> int:
    """A 64-bit hash as a signed number."""
    x = xxh64_intdigest(raw)
    return x - (1 << 64) if x >> 63 else x


def anchor_runs(raw: bytes) -> list[tuple[int, int, int, int]]:
    """Runs of ``MATCH``-byte strings with one anchor: ``(anchor, content, start, strings)``, the first two hashed."""
    strings = len(raw) - MATCH + 1
    if strings < 1:
        return []
    places = len(raw) - ANCHOR + 1
    words = np.ndarray(places, "<u8", raw, strides=(1,))
    least = (words * MIX & HIGH) | np.arange(places, dtype="uint64")
    width, reach = 1, MATCH - ANCHOR + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = np.minimum(least[:strings], least[reach - width: reach - width + strings]) & LOW
    starts = np.flatnonzero(np.diff(anchors, prepend=LOW))
    return [(digest(raw[p: p + ANCHOR]), digest(raw[s: e + MATCH - 1]), s, e - s)
            for p, s, e in zip(anchors[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), strings])]


class SuffixFamily:
    """Suffix arrays of batches of runs; arrays of about equal size are merged and scanned for matches."""

    def __init__(self):
        self.runs: list[bytes] = []
        self.repeated: list[np.ndarray] = []  # which strings of each run start elsewhere, too
        self.levels: list[list[tuple[int, int]]] = []

    def add(self, runs: list[bytes]) -> None:
        first = len(self.runs)
        self.runs += runs
        self.repeated += [np.zeros(len(r) - MATCH + 1, bool) for r in runs]
        self.levels.append(self._merged([(i, at) for i in range(first, len(self.runs))
                                         for at in range(len(self.repeated[i]))]))
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(self._merged(self.levels.pop(-2) + self.levels.pop()))

    def finish(self) -> None:
        """Merge what is left, smallest first, so that every suffix has met all others."""
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(-2) + self.levels.pop()))

    def distinct(self) -> Iterator[tuple[int, int, bytes]]:
        """One place of every distinct string, as run and start, once all arrays are merged."""
        last = None
        for i, at in self.levels[0] if self.levels else ():
            text = self.runs[i][at: at + MATCH]
            if text != last:
                yield i, at, text
            last = text

    def _merged(self, suffixes: list[tuple[int, int]]) -> list[tuple[int, int]]:
        texts = [self.runs[i][at: at + MATCH] for i, at in suffixes]
        order = sorted(range(len(suffixes)), key=texts.__getitem__)  # finds sorted stretches and merges them
        for a, b in zip(order, order[1:]):
            if texts[a] == texts[b]:
                for i, at in (suffixes[a], suffixes[b]):
                    self.repeated[i][at] = True
        return [suffixes[k] for k in order]


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype("int8"), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _match_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which strings of differing runs repeat, as stretches ``[from, to)`` within each run.

    Runs of anchors that are dealt over several tasks also get ``open``: places
    and hashes of strings that may repeat in another task.
    """
    family, keys = SuffixFamily(), []
    for rows in batches:
        keys.append(rows[["anchor", "content", "strings", "part"]])
        for at in range(0, len(rows), BATCH_RUNS):
            family.add(rows["bytes"].iloc[at: at + BATCH_RUNS].tolist())
    family.finish()
    if keys:
        found = pd.concat(keys, ignore_index=True)
        found["stretches"] = [[{"from": a, "to": b} for a, b in _stretches(f)] for f in family.repeated]
        dealt, open_ = found.pop("part").to_numpy() > 0, [[] for _ in family.runs]
        for i, at, text in family.distinct() if dealt.any() else ():
            if dealt[i]:
                open_[i].append({"at": at, "string": digest(text)})
        found["open"] = open_
        yield found


def differing_runs(classes: DataFrame) -> DataFrame:
    """Runs of anchors that have several kinds of them, with the ``part`` of the anchor that each belongs to.

    ``part`` is 0 where one task takes the whole anchor, else it counts from 1.
    """
    several = (classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("strings").alias("all")).where("kinds > 1")
               .select("anchor", F.ceil(F.col("all") / (PART * TASK_SUFFIXES)).alias("parts")))
    return classes.join(several, "anchor").select("anchor", "content", "strings", "at.*", F.expr(
        "CAST(IF(parts > 1, 1 + pmod(xxhash64(content), parts), 0) AS int) AS part"))


def repeats_between_parts(matched: DataFrame) -> DataFrame:
    """Strings that several parts of one anchor hold; each part names a string once, however often it has it."""
    return (matched.select("anchor", "content", "strings", F.inline("open")).groupBy("anchor", "string")
            .agg(F.collect_list(F.struct("content", "strings", "at")).alias("places")).where(F.size("places") > 1)
            .select("anchor", F.inline("places")).groupBy("anchor", "content", "strings")
            .agg(F.collect_list(F.expr("named_struct('from', at, 'to', at + 1)")).alias("stretches")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``MATCH``-byte string which starts at two places or more.

    Texts are taken as UTF-8 bytes; the places may lie in one text or in two,
    and strings are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (cut stretches as ``start`` and ``end``) and
    ``kept`` (the bytes that stay), one row per input row; other columns are
    ignored. A null text counts as empty; texts under ``MATCH`` bytes stay as
    they are. An empty table gives an empty result.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = in_short_batches(docs).select(F.col(id_col).alias("doc_id"), raw.alias("raw"), F.unhex(F.md5(raw)).alias("text_key"))

    @F.pandas_udf("array<struct<anchor long, content long, start int, strings int>>")
    def runs_of(texts: pd.Series) -> pd.Series:
        names = ("anchor", "content", "start", "strings")
        return pd.Series([[dict(zip(names, run)) for run in anchor_runs(t)] for t in texts])

    long_ = rows.where(F.length("raw") >= MATCH)
    runs = staged(long_.select("text_key", runs_of("raw").alias("runs")), "runs").select("text_key", F.inline("runs"))
    classes = (runs.groupBy("anchor", "content", "strings")
               .agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "start")).alias("at")))
    differing = staged(differing_runs(classes), "differing")

    # The bytes of one run of each kind, cut from a text that holds it.
    @F.pandas_udf("array<binary>")
    def cut_out(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[t[p["start"]: p["start"] + p["strings"] + MATCH - 1] for p in ps]
                          for t, ps in zip(texts, places)])

    wanted = differing.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "content", "start", "strings", "part")).alias("places"))
    texts = (long_.select("text_key", "raw").join(wanted, "text_key").dropDuplicates(["text_key"])
             .select("places", cut_out("raw", "places").alias("cuts"))
             .select(F.explode(F.arrays_zip("places", "cuts")).alias("r"))
             .select("r.places.anchor", "r.places.content", "r.places.strings", "r.places.part", F.col("r.cuts").alias("bytes")))
    tasks = tasks_for(differing.agg(F.sum("strings")).first()[0] or 0, TASK_SUFFIXES)
    matched = staged(texts.repartition(tasks, "anchor", "part")
                     .mapInPandas(_match_runs, "anchor long, content long, strings int, stretches array<struct<from: int, to: int>>, "
                                               "open array<struct<at: int, string: long>>")
                     .where("size(stretches) > 0 OR size(open) > 0"), "matches")
    copied = classes.where("copies > 1").select("anchor", "content", "strings", F.expr(
        "array(named_struct('from', 0, 'to', strings)) AS stretches"))
    found = staged(copied.union(matched.where("size(stretches) > 0").drop("open")).union(repeats_between_parts(matched)), "repeats")
    spans = (runs.join(found, ["anchor", "content", "strings"])
             .select("text_key", F.explode(F.expr(
                 f"transform(stretches, s -> named_struct('start', start + s.from, 'end', start + s.to + {MATCH - 1}))")).alias("span"))
             .groupBy("text_key").agg(F.collect_set("span").alias("spans")))

    @F.pandas_udf("removed array<struct<start int, end int>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for text, found in zip(texts, spans):
            joined, rest, end = [], [], 0
            for s in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if joined and s[0] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], s[1])
                else:
                    joined.append({"start": s[0], "end": s[1]})
            for s in joined:
                rest.append(text[end: s["start"]])
                end = s["end"]
            removed.append(joined)
            kept.append(b"".join([*rest, text[end:]]))
        return pd.DataFrame({"removed": removed, "kept": kept})

    return (rows.join(spans, "text_key", "left").withColumn("cut", cut("raw", "spans"))
            .select("doc_id", F.length("raw").cast("long").alias("n_bytes"), "cut.removed", "cut.kept"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of ``documents`` once passages of 400 bytes or more that repeat are cut: counts, a digest and the text.

    A character that is cut in part is replaced in ``text``, while the digest is taken of the bytes.
    """
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
