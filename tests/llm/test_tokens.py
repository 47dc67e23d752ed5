import base64
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrysync.llm import packing
from ferrysync.llm.byte_bpe import PATTERN, decoded, encoded, vocabulary
from ferrysync.llm.packing import complete_bins, pack_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "\n\n a  b\t", "Hello world, it's 2024!", "naïve Ünïcode 日本語 emoji 🙂🙂 ́x", "a" * 3000,
         "<|endoftext|> x<|startoftext|>y", "word " * 3000, "\x1c\x85\xa0 odd  blanks", "ΑΣ ΑΣ. İi", "xyzzy" * 150,
         "one\r\ntwo\x0bthree"]


@pytest.fixture(scope="module")
def expected_bpe():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_words_encode_as_tiktoken_does(expected_bpe, text):
    bpe = vocabulary(RANKS)
    words = bpe.split(text)
    ids = bpe.encode_words(list(set(words)))
    assert np.frombuffer(b"".join(ids[w] for w in words), "<u4").tolist() == expected_bpe(text)


def test_texts_encode_and_decode(spark, tables, expected_bpe):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit(1))
    docs = docs.unionByName(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), True)
    rows = docs.select("text", encoded("text", RANKS).alias("i")).withColumn("back", decoded("i", RANKS)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(bytes(r.i), "<u4").tolist() == expected_bpe(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aÉß'., <|>_5\t\u0301İ"), st.characters(exclude_categories=["Cs"])),
                        max_size=40), max_size=4))
def test_remembered_words_encode_as_whole_texts_do(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.word_tokenizer(file).tokenizer.encode_batch(texts, add_special_tokens=False)
    ids = packing.word_tokenizer(file).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [e.ids for e in whole]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=20))
def test_complete_bins_use_every_piece_once(counts):
    plan = complete_bins(counts, 50)
    used = defaultdict(int)
    for pattern, times in plan:
        assert sum(pattern) <= 50
        for length in pattern:
            used[length] += times
    assert dict(used) == counts


def test_complete_bins_beat_best_fit_where_it_falls_short():
    counts = {6: 2, 5: 1, 4: 1, 3: 1, 2: 3}  # 30 tokens; best fit decreasing needs a fourth sequence
    assert sum(n for _, n in packing.best_fit_decreasing(counts, 10)) == 4
    assert sum(n for _, n in complete_bins(counts, 10)) == 3


def test_complete_bins_search_long_enough_for_the_bound():
    counts = {63: 5, 60: 3, 57: 1, 56: 2, 48: 3, 47: 3, 45: 9, 44: 9, 41: 5, 34: 5, 32: 1, 29: 9, 28: 1, 26: 9, 23: 1, 21: 3,
              17: 1, 16: 9, 14: 2, 12: 1, 11: 2, 10: 9}
    assert sum(n for _, n in complete_bins(counts, 100)) == math.ceil(sum(x * n for x, n in counts.items()) / 100) == 31


def fewest_sequences(pieces, capacity):
    """The optimum, by trying every place for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - pieces[i]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    pieces = sorted(pieces, reverse=True)
    place(0, [])
    return best


def test_fillings_are_all_but_the_dominated():
    ways = lambda pieces, room: set(packing.fillings(Counter(pieces), room, packing.Effort(10_000)))
    assert ways([5, 4, 3, 2], 7) == {(5, 2), (4, 3)}
    assert ways([7, 4, 3], 7) == {(7,)} and ways([4, 3, 8], 2) == {()} and ways([2, 2, 3], 5) == {(3, 2)}


def test_complete_bins_find_the_optimum_of_small_cases():
    rng = random.Random(1)
    cases = [[18, 19, 22, 23, 27, 33, 49, 50, 59]]
    for n in range(300):
        cut = [rng.randrange(1, 70) for _ in range(rng.randrange(1, 14))]
        while n % 2 and sum(cut) % 100:  # cut from full sequences
            a = rng.randrange(5, 60)
            b = rng.randrange(5, 95 - a)
            cut = [a, b, 100 - a - b] + (cut if sum(cut) % 100 == 0 else [])
        cases.append((cut * 4)[:12] if n % 6 == 1 else cut[:13])
    for pieces in cases:
        assert sum(n for _, n in complete_bins(Counter(pieces), 100)) == fewest_sequences(pieces, 100), pieces


def test_complete_bins_fill_forty_sequences_again():
    rng = random.Random(2)
    for _ in range(6):
        pieces = []
        for _ in range(40):
            a = rng.randrange(10, 70)
            b = rng.randrange(5, 95 - a)
            pieces += [a, b, 100 - a - b]
        assert sum(n for _, n in complete_bins(Counter(pieces), 100)) == 40


def test_searches_far_back_take_no_memory(monkeypatch):
    monkeypatch.setattr(packing, "STEPS", 100_000)
    rng = random.Random(0)
    counts = {length: rng.randint(1, 2) for length in rng.sample(range(400, 1400), 900)}
    tracemalloc.start()
    complete_bins(counts, 2048)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 18_000_000


def test_a_repeated_search_goes_on_where_it_was(monkeypatch):
    monkeypatch.setattr(packing, "STEPS", 20_000)
    for seed in range(20):
        rng = random.Random(seed)
        counts = Counter(rng.randint(15, 70) for _ in range(40))
        plans = []
        for kept in (1, 10 ** 6):
            monkeypatch.setattr(packing, "OPEN_SEARCHES", kept)
            plans.append(complete_bins(counts, 100))
        assert plans[0] == plans[1]


def test_packed_texts(spark, tables, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 20)
    docs = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(TEXTS)] + [(9, "twice"), (9, "twice")],
                                 "doc_id long, text string").withColumn("offset", F.lit("own"))
    docs = docs.unionByName(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), True)
    rows = pack_texts(docs, os.environ["TOKENIZER_DIR"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, total = [], 0
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        expected += [(r.doc_id, i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(np.array(ids[i:i + 2048], "<u4").tobytes()))
                     for i in range(0, len(ids), 2048)]
    assert sorted((r.doc_id, r.piece, r.start, r["length"], r.ids_crc32) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == math.ceil(total / 2048)
    assert pack_texts(docs.limit(0), os.environ["TOKENIZER_DIR"]).collect() == []
