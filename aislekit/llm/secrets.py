"""Find credentials in texts with a linear-chain conditional random field.

Fixed patterns find the plain cases: a value assigned to a name such as
``password``, cloud access ids and long hexadecimal strings. A conditional
random field (CRF) learns from those cases what secrets look like and tags
further tokens as begin, inside or outside of a secret, from the shape of the
token, the words before it and features of the whole text. Viterbi decoding
picks the best tags of a chain.

Tokens are whole runs of the characters that keys are made of, so a slash or a
plus doesn't cut one. The CRF decides where a secret begins. It reads the text
around hint words, quoted values and all tokens that don't look like a plain
word or number; ordinary prose between them is skipped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.spans import Find, Span, find_spans
from aislekit.sources.staging import materialize

KINDS = ["assign", "access", "hex", "learned"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: A key in base64 with its padding, a run of key characters (dots only inside, = never), or a single mark.
TOKEN = re.compile(r"""(?:[A-Za-z0-9+/_-]{4}){2,}(?:[A-Za-z0-9+/_-]{2}==|[A-Za-z0-9+/_-]{3}=)(?!["'`]?[A-Za-z0-9=])|[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*|[^\sA-Za-z0-9]""")
#: Where a secret may be near: letters next to digits, capitals after small letters, joined or very long runs, hint words and quoted values.
#: Three patterns, since each of them alone is searched much faster than all in one.
PLACES = [re.compile(r"""[A-Z0-9+/_"'`](?:(?<=[a-z][A-Z])|(?<=[A-Za-z][0-9])|(?<=[0-9])(?:[A-Za-z]|[0-9]{19})|(?<=[A-Za-z0-9][+/_])[A-Za-z0-9]|(?<=["'`])[A-Za-z0-9+/_.=-]{6,}["'`])"""),
          re.compile(r"[A-Za-z]{20}"),
          re.compile(r"\b[PpSsTtKkAaBbCc](?:(?<=[Pp])(?i:assw|wd|rivate)|(?<=[Ss])(?i:ecret)|(?<=[Tt])(?i:oken)|(?<=[Kk])(?i:ey)|(?<=[Aa])(?i:pi_?key|uth|ccess)|(?<=[Bb])(?i:earer)|(?<=[Cc])(?i:redential))")]
KEY_CHARS = frozenset(ascii_letters + digits + "+/_.=-")
AROUND = 60
#: Texts in which the fixed patterns are likely to find something.
LIKELY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
HINTS = frozenset(["password", "passwd", "pwd", "secret", "token", "key", "apikey", "auth", "bearer", "credential", "private", "access"])

#: Documents and chains that the CRF is fitted on at most.
TRAIN_DOCS = 1000
TRAIN_CHAINS = 4000

FEATURES = ["bias", "letters", "digits", "mixed", "hex", "inner capitals", "length 8+", "length 12+", "length 20+", "length 32+", "mark", "separator", "quote",
            "after quote", "after sign", "after hint", "near hint", "before quote", "many digits", "joined", "many changes", "address", "hint", "hints in text", "code-like text"]


def base_secrets(text: str) -> list[Span]:
    """What the fixed patterns find, per pattern leftmost and without overlap."""
    low = text.lower()
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(n in low for n in NAMES) else []
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def chains(text: str) -> list[list[re.Match]]:
    """Runs of tokens around every place where a secret may be; runs that meet are joined."""
    ranges: list[list[int]] = []
    for first, last in sorted(m.span() for place in PLACES for m in place.finditer(text)):
        start, end = max(0, first - AROUND), min(len(text), last + AROUND)
        done = ranges[-1][1] if ranges else 0
        if end <= done:
            continue
        while done < start and text[start - 1] in KEY_CHARS:
            start -= 1
        while end < len(text) and text[end] in KEY_CHARS:
            end += 1
        if ranges and start <= done:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return [list(TOKEN.finditer(text, a, b)) for a, b in ranges]


@lru_cache(maxsize=50_000)
def shape(word: str) -> tuple[list[float], bool]:
    """The features of a token that depend on nothing else, and whether it names a secret."""
    low, mark = word.lower(), not any(c.isalnum() for c in word)
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" for c in word if c.isalnum()]
    hint = len(word) < 40 and any(part in HINTS for part in re.split("[^a-z]+", low))
    return [1, word.isalpha(), word.isdigit(), any(c.isdigit() for c in word) and any(c.isalpha() for c in word), len(word) >= 12 and set(low) <= set("0123456789abcdef"),
            any(a == "a" and b == "A" for a, b in zip(kinds, kinds[1:])), len(word) >= 8, len(word) >= 12, len(word) >= 20, len(word) >= 32, mark, word in (":", "="),
            word in ("\"", "'", "`"), kinds.count("0") * 4 > len(word), any(c in "+/_" for c in word[1:-1]), sum(a != b for a, b in zip(kinds[1:], kinds[2:])) >= 4, word.startswith("//"), hint], hint


def features(tokens: list[re.Match], text: str) -> np.ndarray:
    """One row of zeros and ones per token, in the order of ``FEATURES``."""
    words = [m[0] for m in tokens]
    shapes = [shape(w) for w in words]
    in_text = any(n in text or n.upper() in text for n in NAMES)
    code_like = text.count("=") + text.count(";") + text.count("{") > len(text) / 100
    rows, last = [], -9
    for i, (own, hint) in enumerate(shapes):
        before, after = (words[i - 1] if i else ""), (words[i + 1] if i + 1 < len(words) else "")
        rows.append([*own[:13], before in ("\"", "'", "`"), before in (":", "="), last == i - 1, i - last <= 5, after in ("\"", "'", "`"), *own[13:], in_text, code_like])
        last = i if hint else last
    return np.array(rows, float).reshape(-1, len(FEATURES))


@dataclass
class ChainModel:
    """Weights of a linear-chain CRF: per feature and tag, and per pair of neighbouring tags."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The best tags of one chain (Viterbi)."""
        local = rows @ self.emit
        best, back = local[0].copy(), np.zeros((len(rows), 3), int)
        best[INSIDE] = -np.inf
        for i in range(1, len(rows)):
            paths = best[:, None] + self.move
            back[i] = paths.argmax(0)
            best = paths.max(0) + local[i]
        tags = np.zeros(len(rows), int)
        tags[-1] = best.argmax()
        for i in range(len(rows) - 1, 0, -1):
            tags[i - 1] = back[i, tags[i]]
        return tags


#: Chains of more tokens than this are left out of the fit, not of the search.
LONGEST = 48

BANNED = np.zeros((3, 3))
BANNED[OUTSIDE, INSIDE] = -1e4  # nothing continues a secret that hasn't begun


def fit_chains(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 100, rate: float = 0.2, decay: float = 1e-3) -> ChainModel:
    """Fit a CRF to (features, tags) chains by gradient ascent on the conditional likelihood.

    All chains advance together, one position at a time, padded to the longest.
    """
    longest = max(len(tags) for _, tags in examples)
    x = np.zeros((len(examples), longest, len(FEATURES)))
    y = np.zeros((len(examples), longest), int)
    real = np.zeros((len(examples), longest), bool)
    for n, (rows, tags) in enumerate(examples):
        x[n, :len(tags)], y[n, :len(tags)], real[n, :len(tags)] = rows, tags, True
    gold = np.eye(3)[y] * real[..., None]
    gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    emit, move, total = np.zeros((len(FEATURES), 3)), np.zeros((3, 3)), real.sum()
    speed = [np.zeros_like(emit), np.zeros_like(move)]
    exp_sum = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
    for _ in range(steps):
        local, step = x @ emit, move + BANNED
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0] + [0, 0, -1e4]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], exp_sum(ahead[:, t - 1, :, None] + step, 1) + local[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None], exp_sum(step + (local[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        norm = exp_sum(ahead[:, -1], 1)
        share = np.exp(ahead + behind - norm[:, None, None]) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + step + (local + behind)[:, 1:, None, :] - norm[:, None, None, None]) * real[:, 1:, None, None]
        for k, (weights, slope) in enumerate(((emit, np.einsum("ntf,nta->fa", x, gold - share)), (move, gold_moves - pairs.sum((0, 1))))):
            speed[k] = 0.9 * speed[k] + slope / total - decay * weights
            weights += rate * speed[k]
    return ChainModel(emit, move + BANNED)


def example(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Chains of a text, tagged by what the fixed patterns find."""
    spans = [(text.find(m[2], m.start(2)), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(a, b) for kind, a, b in base_secrets(text) if kind != "assign"]
    found = []
    for tokens in chains(text):
        tags = np.zeros(len(tokens), int)
        for i, m in enumerate(tokens):
            if any(a <= m.start() < b for a, b in spans):
                tags[i] = INSIDE if i and tags[i - 1] and tokens[i - 1].end() == m.start() else BEGIN
        found.append((features(tokens, text), tags))
    return found


def fit_secrets(docs: DataFrame, most: int = TRAIN_DOCS) -> ChainModel | None:
    """Fit the CRF on at most ``most`` texts (of up to 100,000 characters).

    Half of them are likely to hold what the fixed patterns find, the others
    show what else looks alike. Which texts are taken depends only on their
    content. None if no secret is among them.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.length("text") <= 100_000)
    some = lambda rows: rows.orderBy(F.xxhash64("text"), "text").limit(most // 2)
    sample = materialize(some(texts.where(F.col("text").rlike(LIKELY))).union(some(texts.where(~F.col("text").rlike(LIKELY) & F.col("text").rlike("|".join(place.pattern for place in PLACES))))))
    examples = [pair for row in sample.orderBy(F.xxhash64("text"), "text").collect() for pair in example(row.text) if len(pair[1]) <= LONGEST][:TRAIN_CHAINS]
    return fit_chains(examples) if any((tags == BEGIN).any() for _, tags in examples) else None


def secret_finder(crf: ChainModel | None) -> Find:
    """A function from a text to its base spans and those that the CRF adds, which never overlap them."""
    def find(text: str) -> tuple[list[Span], list[Span]]:
        base, added = base_secrets(text), []
        for tokens in chains(text) if crf else ():
            tags = crf.decode(features(tokens, text))
            for i in np.flatnonzero(tags == BEGIN):
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                start, end = tokens[i].start(), tokens[last].end()
                if not any(a < end and start < b for _, a, b in base):
                    added.append(("learned", start, end))
        return base, added

    return find


def find_secrets(docs: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Spans of secrets in every text: ``doc_id``, ``base`` and ``spans`` (all, by start).

    Without a ``model`` one is fitted on a bounded sample of ``docs``. Columns
    other than ``doc_id`` and ``text`` are ignored. NULL and empty texts have
    no spans; repeated rows give repeated results; an empty table gives an
    empty one.
    """
    return find_spans(docs, secret_finder(model or fit_secrets(docs)), KINDS, by_start=True)


def redact_secrets(docs: DataFrame, model: ChainModel | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all rows and other columns stay as they are."""
    find = secret_finder(model or fit_secrets(docs))

    def clean(text: str) -> str:
        base, added = find(text)
        parts, end = [], 0
        for _, a, b in sorted(base + added, key=lambda span: span[1:]):
            if a >= end:
                parts += [text[end:a], mark]
            end = max(end, b)
        return "".join(parts) + text[end:]

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", redact("text"))
