"""Best-fit packing of tokenized documents into fixed-length sequences by bin completion.

The packing problem depends only on how many pieces there are of each length,
and at most ``capacity`` lengths exist. The search runs on these counts: it
takes the largest piece left and enumerates all fillings of the room beside it
that no other filling dominates, starting from what best-fit packing finds.
Branches whose waste already rules out fewer sequences are cut. Spark then
numbers the pieces of every length and looks their places up in the plan.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, staged, table, tasks_for

CAPACITY = 2048
#: Words whose ids a task remembers.
WORD_MEMO = 600_000
#: Western letters and the signs after them: each of the two is a word of its own to the tokenizer, and case does not count.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Words that the tokenizer gets as one line.
LINE_WORDS = 256
#: Steps that each search may take, fillings of a sequence that the first one tries, and lengths up to which the pieces
#: that were left before are remembered.
STEPS, FIRST_FILLINGS, REMEMBERED_LENGTHS = 3_000_000, 4, 64
#: Sequences, counted from the last one, whose search for further fillings is kept in memory.
OPEN_SEARCHES = 100
#: Pieces of one length that one task numbers.
NUMBERED_ROWS = 200_000

Pattern = tuple[int, ...]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of piece lengths and how often each is used: every piece goes where it leaves the least room."""
    open_: dict[int, list[tuple[Pattern, int]]] = {}  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                each = min(capacity // length, left)
                pattern, times, room = (length,) * each, left // each, capacity
            else:
                each, (pattern, have) = 1, open_[room].pop()
                times = min(have, left)
                if have > times:
                    open_[room].append((pattern, have - times))
                if not open_[room]:
                    del open_[room]
                pattern += (length,)
            open_.setdefault(room - each * length, []).append((pattern, times))
            left -= each * times
    return [entry for entries in open_.values() for entry in entries]


class OutOfEffort(Exception):
    """The search has taken all the steps it may."""


class Effort:
    """Steps that a search may still take."""

    def __init__(self, steps: int):
        self.steps = steps

    def spend(self, steps: int) -> None:
        self.steps -= steps
        if self.steps < 0:
            raise OutOfEffort


def _sums(pattern: Pattern) -> set[int]:
    """What each part of the pattern, also none of it, adds up to."""
    sums = {0}
    for length in pattern:
        sums |= {s + length for s in sums}
    return sums


def fillings(counts: Counter, room: int, effort: Effort) -> Iterator[Pattern]:
    """All undominated ways to fill ``room`` from the pieces left, least waste first.

    A filling is dominated if a free piece is longer than a part of it, or as
    long as several of its pieces together, and still fits in their place: the
    pieces that it frees fit where it would have gone.
    """
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    effort.spend(1 + len(lengths) // 16)
    if not lengths or lengths[-1] == room:
        yield tuple(lengths[-1:])
        return
    reach, most = [1], (1 << room + 1) - 1  # bits: the sums that the shortest lengths can make
    for length in lengths:
        sums, left, take = reach[-1], min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            sums |= sums << take * length & most
            left, take = left - take, 2 * take
        reach.append(sums)

    def extend(chosen: Pattern, sums: frozenset[int], rest: int, top: int) -> Iterator[Pattern]:
        """Fillings of exactly ``rest`` more, with pieces no longer than the last."""
        if not rest:
            yield chosen
            return
        for i in range(bisect_right(lengths, rest, 0, top) - 1, -1, -1):
            if not reach[i + 1] >> rest & 1:
                return
            length = lengths[i]
            effort.spend(1 + len(sums))
            together = {s + length for s in sums}
            if counts[length] > chosen.count(length) and not any(counts.get(s, 0) > chosen.count(s) for s in together):
                yield from extend((*chosen, length), sums | together | {length}, rest - length, i + 1)

    def widens(pattern: Pattern, waste: int) -> bool:
        """Whether a free piece is longer than a part of the pattern by no more than the waste."""
        sums = _sums(pattern)
        effort.spend(len(sums))
        return any(counts[x] > pattern.count(x) for s in sums
                   for x in lengths[bisect_right(lengths, s): bisect_right(lengths, s + waste)])

    for waste in range(room + 1):
        if reach[-1] >> room - waste & 1:
            for pattern in extend((), frozenset(), room - waste, len(lengths)):
                if not waste or not widens(pattern, waste):
                    yield pattern


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of piece lengths and how often each is used, in as few sequences as the search finds.

    The search first uses the best few fillings of each sequence, as often as
    the pieces allow, then all fillings, on further branches once only.
    """
    best = best_fit_decreasing(counts, capacity)
    for width in (FIRST_FILLINGS, None):
        best = _fewer_bins(counts, capacity, best, width)
    return best


def _fewer_bins(counts: dict[int, int], capacity: int, best: list[tuple[Pattern, int]], width: int | None) -> list[tuple[Pattern, int]]:
    """A plan with fewer sequences than ``best``, or ``best``; of each sequence only ``width`` fillings are tried if that is given."""
    fewest, rest = sum(n for _, n in best), sum(x * n for x, n in counts.items())
    bound = max(math.ceil(rest / capacity), sum(n for x, n in counts.items() if 2 * x > capacity))
    left, path, used = Counter({x: n for x, n in counts.items() if n}), [], 0
    effort, reached = Effort(STEPS), {}  # sequences used before with the same pieces left

    def options() -> Iterator[tuple[Pattern, int]]:
        largest = max(left)
        others = left.copy()
        others[largest] -= 1
        several = []
        for way in islice(fillings(others, capacity - largest, effort), width):
            pattern = (largest, *way)
            times = min(left[x] // n for x, n in Counter(pattern).items())
            yield pattern, times
            if times > 1 and not width:
                several.append(pattern)
        yield from ((pattern, 1) for pattern in several)

    def change(pattern: Pattern, by: int) -> None:
        nonlocal rest, used
        for x in pattern:
            left[x] += by
            if not left[x]:
                del left[x]
        rest, used = rest + by * sum(pattern), used - by

    def worth_a_branch() -> bool:
        if not left or used + math.ceil(rest / capacity) >= fewest:
            return False
        if len(left) > REMEMBERED_LENGTHS:
            return True
        pieces = frozenset(left.items())
        if reached.get(pieces, fewest) <= used:
            return False
        reached[pieces] = used
        return True

    # The search for fillings of each sequence on the path and how many it has found. It holds all lengths left,
    # so those of sequences far back are dropped, and repeated at no effort when the search returns to them.
    frames = [[options(), 0]] if left else []

    def next_option() -> tuple[Pattern, int] | None:
        frame = frames[-1]
        if frame[0] is None:
            frame[0], steps, effort.steps = options(), effort.steps, math.inf
            deque(islice(frame[0], frame[1]), maxlen=0)
            effort.steps = steps
        frame[1] += 1
        return next(frame[0], None)

    try:
        while frames and fewest > bound:
            step = next_option()
            if step is None:
                frames.pop()
                if path:
                    change(*path.pop())
                continue
            change(step[0], -step[1])
            path.append(step)
            if worth_a_branch():
                frames.append([options(), 0])
                if len(frames) > OPEN_SEARCHES:
                    frames[-1 - OPEN_SEARCHES][0] = None
                continue
            if not left and used < fewest:
                best, fewest = list(path), used
            change(*path.pop())
    except OutOfEffort:
        pass
    return best


class WordTokenizer:
    """A byte-pair tokenizer with word ends that remembers the ids of words; no token of it spans white space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        known = self.known
        plain = {m[0]: (m[1].lower(), m[2]) for m in map(PLAIN_WORD.fullmatch, words) if m}
        parts = list({p for of in plain.values() for p in of}.difference(known))
        lines = [" ".join(parts[i: i + LINE_WORDS]) for i in range(0, len(parts), LINE_WORDS)]
        ids = array("I")
        for found in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids.extend(found.ids)
        ends = (4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "uint32")]) + 1)).tolist()
        data = ids.tobytes()
        known |= {p: data[start: end] for p, start, end in zip(parts, [0, *ends], ends)}
        known |= {w: known[letters] + known[signs] for w, (letters, signs) in plain.items()}
        others = list(words.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        words = set().union(*split)
        if len(self.known) > WORD_MEMO:  # only words in use stay
            self.known = {"": b""} | {w: self.known[w] for w in words.intersection(self.known)}
        self.learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, text)) for text in split]


@cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut at ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null text counts as empty and gives one piece
    that holds only ``end_id``.
    """
    @F.pandas_udf("array<binary>")
    def encode(texts: pd.Series) -> pd.Series:
        end = array("I", [end_id]).tobytes()
        return pd.Series([[ids[i: i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                          for ids in (found + end for found in word_tokenizer(tokenizer_file).encode(texts))])

    return (in_short_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(encode(text_col)).alias("piece", "ids"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.length("ids") / 4).cast("long").alias("length"), "ids"))


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places without gaps in sequences of ``capacity``.

    ``pieces`` has ``length`` from 1 to ``capacity``; its rows must be the same
    whenever they are read. Which of several pieces of one length takes which
    place follows from the other columns. An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    slots = defaultdict(list)
    taken, sequences = Counter(), 0
    for pattern, times in complete_bins(counts, capacity):
        offset = 0
        for length in pattern:
            slots[length].append((taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    flat = np.array([(length << 40 | first, first, sequence, offset) for length in sorted(slots)
                     for first, sequence, offset in slots[length]], "int64").reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy("int64")
        at = np.searchsorted(flat[:, 0], length.to_numpy("int64") << 40 | rank, side="right") - 1
        return pd.DataFrame({"sequence_id": flat[at, 2] + rank - flat[at, 1], "offset": flat[at, 3]})

    # Common lengths are numbered in parts, each part from where the one before it ends.
    parts = tasks_for(max(counts.values(), default=0), NUMBERED_ROWS)
    rows = pieces.withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)).cast("int"))
    starts = (rows.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
              .drop("count"))
    order = Window.partitionBy("length", "part").orderBy(*pieces.columns)
    return (rows.withColumn("nth", F.row_number().over(order) - 1).join(starts, ["length", "part"])
            .withColumn("at", place("length", F.col("before") + F.col("nth")))
            .select(*pieces.columns, "at.sequence_id", "at.offset"))


def pack_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Places of all pieces of ``docs`` in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = token_pieces(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return packed(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all of ``documents`` into training sequences of 2048 tokens."""
    return pack_texts(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
