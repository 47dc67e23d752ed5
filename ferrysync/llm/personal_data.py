"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers as
they are usually written. The random field adds those written another way: it
scores whole candidate spans by their features and chooses boundaries and
kinds together, with dynamic programming over spans of bounded length. It is
trained on what the patterns find in a bounded sample, partly rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrysync.llm.shared import in_short_batches, table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number begins where no digit stands before it, so each run of digits is tried once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

#: Texts with a match that the random field learns from, tokens of a candidate span, and characters around a digit or @ that are looked at.
SAMPLE_TEXTS, SPAN_TOKENS, REACH = 600, 16, 64
EPOCHS, RATE, DECAY = 4, 0.2, 0.002
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
#: A span is added only if it is more likely than none by this factor, as a logarithm.
MARGIN = 2.0

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        reach, start = REACH, at
        while start > end and start == max(end, at - reach // 2 if reach > REACH else at):
            before = text[max(end, at - reach): at]
            start, reach = at - len(before) + len(before.rstrip(LOCAL)), reach * 2
        found = start < at and DOMAIN.match(text, at + 1)
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start."""
    if not TRIGGER.search(text):
        return []
    digits = lambda s: re.sub("[^0-9]", "", s)
    octet = lambda s: len(s := s.lstrip("0")) < 4 and int(s or 0) < 256
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(octet, m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ signs, cut at white space or after ``REACH`` characters without either."""
    start = end = -1
    for m in re.finditer(r"[0-9@]+", text):
        if m.start() - end > REACH // 8 or start < 0:
            if start >= 0:
                yield start, end
            before = text[max(0, end, m.start() - REACH): m.start()]
            start = m.start() - len(re.search(r"\S*$", before)[0])
        end = re.compile(r"\S{0,%d}" % REACH).match(text, m.end()).end()
    if start >= 0:
        yield start, end


def features(text: str, start: int, end: int) -> list[str]:
    """What tells a whole span: its numbers, separators, check digit, edges and neighbours."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    parts = re.findall("[0-9]+", span)
    letters = any(c.isalpha() for c in span)
    signs = "".join(sorted(set(re.sub(r"[^\W_]", "", span))))[:6]
    n = len(digits)
    out = [f"signs {signs}", f"digits {min(n, 20)} {letters}", f"parts {min(len(parts), 6)} {letters}",
           f"lengths {'-'.join(str(len(p)) for p in parts[:5])} {letters}",
           f"edges {span[0].isalnum()} {span[-1].isalnum()}",
           f"joined {text[start - 1: start].isalnum()} {text[end: end + 1].isalnum()}"]
    if "@" in span:
        host = span.rpartition("@")[2]
        out.append(f"address {span.count('@')} {bool(DOMAIN.fullmatch(host.replace(' ', '')))}")
    if not letters and 16 <= n <= 19:
        out.append(f"check {luhn(digits)}")
    if len(parts) == 4 and not letters:
        out.append(f"octets {all(len(p) < 4 and int(p) < 256 for p in parts)}")
    return out


class Lattice(NamedTuple):
    """Candidate spans of a region, by the token after their last one."""
    size: int
    spans: list[tuple[int, int, int, int, list[str]]]  # first token, token after, start, end, features


def lattice(text: str, start: int, end: int) -> Lattice:
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    spans = []
    for j in range(1, len(tokens) + 1):
        for i in range(max(0, j - SPAN_TOKENS), j):
            a, b = tokens[i][0], tokens[j - 1][1]
            span = text[a:b]
            if "@" in span or 7 <= sum(map(str.isdigit, span)) <= 20:
                spans.append((i, j, a, b, features(text, a, b)))
    return Lattice(len(tokens), spans)


def _scores(grid: Lattice, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Score of every span for every kind; a token outside spans scores 0."""
    none = np.zeros(len(KINDS))
    return np.array([sum((weights.get(f, none) for f in s[4]), none - MARGIN) for s in grid.spans]).reshape(-1, len(KINDS))


def _gradient(grid: Lattice, truth: dict[tuple[int, int], int], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For every span: whether it is true less how probable it is, by kind."""
    scores = _scores(grid, weights)
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(grid.size + 1, -np.inf), np.full(grid.size + 1, -np.inf)
    ahead[0] = behind[-1] = 0
    at = 0
    for j in range(1, grid.size + 1):
        ahead[j] = ahead[j - 1]
        while at < len(grid.spans) and grid.spans[at][1] == j:
            ahead[j] = np.logaddexp(ahead[j], ahead[grid.spans[at][0]] + total[at])
            at += 1
    for j in range(grid.size, 0, -1):
        behind[j - 1] = np.logaddexp(behind[j - 1], behind[j])
        while at and grid.spans[at - 1][1] == j:
            at -= 1
            i = grid.spans[at][0]
            behind[i] = np.logaddexp(behind[i], behind[j] + total[at])
    out = []
    for (i, j, a, b, _), score in zip(grid.spans, scores):
        error = -np.exp(ahead[i] + behind[j] + score - ahead[-1])
        if (a, b) in truth:
            error[truth[a, b]] += 1
        out.append(error)
    return out


def rewritten(kind: int, value: str) -> str | None:
    """The same data in a form that the patterns miss."""
    if kind == 2:
        digits = re.sub("[^0-9]", "", value)
        return ".".join(digits[i: i + 4] for i in range(0, len(digits), 4))
    if kind == 3 and "(" in value:
        return value[value.index("("):]
    return None


def train(texts: list[str]) -> dict[str, np.ndarray]:
    """Weights of the span features, learned from what the patterns find in ``texts`` and from rewritten copies."""
    examples = []
    for text in texts:
        base = base_spans(text)
        for start, end in regions(text):
            inside = [s for s in base if start <= s[1] and s[2] <= end]
            if end - start > 4 * REACH:
                continue
            examples.append((lattice(text, start, end), {(a, b): k for k, a, b in inside}))
            for k, a, b in inside:
                if other := rewritten(k, text[a:b]):
                    changed = text[max(0, a - 8): a] + other + text[b: b + 8]
                    a = a - max(0, a - 8)
                    examples.append((lattice(changed, a, a + len(other)), {(a, a + len(other)): k}))
    rng, weights = np.random.default_rng(0), {}
    for epoch in range(EPOCHS):
        for n in rng.permutation(len(examples)):
            grid, truth = examples[n]
            for span, error in zip(grid.spans, _gradient(grid, truth, weights) if grid.spans else ()):
                if np.abs(error).max() > 1e-4:
                    for f in span[4]:
                        old = weights.get(f, np.zeros(len(KINDS)))
                        weights[f] = old + RATE / (1 + epoch) * (error - DECAY * old)
    return weights


def added_spans(text: str, base: list[Span], weights: dict[str, np.ndarray]) -> list[Span]:
    """The best set of further spans that touch none of ``base``."""
    found, taken = [], sorted((a, b) for _, a, b in base)
    for start, end in regions(text):
        gaps, at = [], start
        for a, b in taken:
            if b > start and a < end:
                gaps.append((at, a))
                at = max(at, b)
        for a, b in [*gaps, (at, end)]:
            if b - a < 7:
                continue
            grid = lattice(text, a, b)
            if not grid.spans:
                continue
            scores = _scores(grid, weights)
            best, back, n = [0.0] * (grid.size + 1), [None] * (grid.size + 1), 0
            for j in range(1, grid.size + 1):
                best[j] = best[j - 1]
                while n < len(grid.spans) and grid.spans[n][1] == j:
                    kind = int(scores[n].argmax())
                    if (value := best[grid.spans[n][0]] + scores[n][kind]) > best[j]:
                        best[j], back[j] = value, (n, kind)
                    n += 1
            j = grid.size
            while j:
                if back[j] is None:
                    j -= 1
                else:
                    n, kind = back[j]
                    j, _, a, b, _ = grid.spans[n]
                    found.append((kind, a, b))
    return found


def fit_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, np.ndarray]:
    """Train on at most ``SAMPLE_TEXTS`` texts that hold a number of seven digits or an @ sign, drawn by a hash of their ids."""
    rows = in_short_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("text").contains("@") | F.col("text").rlike("[0-9][0-9 ().-]{5,}[0-9]"))
    # Only hashes are sorted; texts reach the driver once the last hash that counts is known.
    last = rows.select(F.xxhash64("id").alias("draw")).orderBy("draw").limit(SAMPLE_TEXTS).agg(F.max("draw")).first()[0]
    return train([r.text for r in rows.where(F.xxhash64("id") <= F.lit(last)).limit(SAMPLE_TEXTS).collect()])


def personal_spans(text: str, weights: dict[str, np.ndarray]) -> Column:
    """Spans of personal data in column ``text`` as ``kind:start:end``, by kind and start: ``base`` and ``all``.

    Positions count characters, the end excluded. A null text counts as empty.
    """
    @F.pandas_udf("base array<string>, all array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            base = base_spans(text or "")
            more = sorted(base + added_spans(text or "", base, weights))
            out.append([[f"{KINDS[k]}:{a}:{b}" for k, a, b in spans] for spans in (base, more)])
        return pd.DataFrame(out, columns=["base", "all"])

    return find(text)


def redacted(text: str, weights: dict[str, np.ndarray]) -> Column:
    """The texts in column ``text`` with every span of personal data replaced by its kind in angle brackets."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, end = [], 0
            base = base_spans(text or "")
            for a, b, k in sorted((a, b, k) for k, a, b in base + added_spans(text or "", base, weights)):
                if b > end:
                    parts += [text[end:a], f"<{KINDS[k]}>"] if a >= end else []
                    end = b
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pd.Series(out)

    return redact(text)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts and a digest of what the patterns find, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_spans("text", fit_spans(docs)).alias("s")).select("doc_id", "s.*")
    return found.select("doc_id", *[F.expr(f"size(filter(base, s -> startswith(s, '{k}:')))").cast("long").alias(f"n_{k}")
                                    for k in KINDS],
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("all", ",").alias("spans"))
