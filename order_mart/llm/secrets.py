"""Secrets in text: fixed patterns, and values that would be costly to guess.

Three patterns find assigned credentials, cloud access keys and long
hexadecimal strings. Beyond them, whatever stands as the value in a credential
context (``pwd: ...``, ``passphrase = "..."``) is judged by the number of
guesses an informed attacker would need: the cheapest way to cut the value
into ranked words, dates, repeats, keyboard walks and stretches tried by brute
force. A costly value is a secret; ``password = required`` is not.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from order_mart.llm.common import append_columns, documents

#: Kinds in their order, with their patterns and the least length of what must be long.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 8, 16
# Every match of ASSIGN or CONTEXT holds one of these, in some case.
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_\x20-]?key|credentials?)"""
    r"""["']?\x20*[:=]\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
    re.IGNORECASE | re.ASCII,
)
#: Guesses (as a power of ten) from which a value in a credential context counts as secret.
SECRET_GUESSES = 10.0
PLACEHOLDER = "[SECRET]"

KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LONGEST_WORD = 24
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")


@functools.lru_cache(maxsize=2)
def ranked_words(vocabulary: str) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary (ending in ``</w>``) with their rank, frequent ones first."""
    with open(vocabulary, encoding="utf-8") as f:
        ids = json.load(f)["model"]["vocab"]
    words = (t[:-4] for t, _ in sorted(ids.items(), key=lambda x: x[1]) if t.endswith("</w>"))
    return {w: rank for rank, w in enumerate((w for w in words if len(w) > 2 and w.isalpha()), start=1)}


def guess_cost(value: str, words: dict[str, int]) -> float:
    """log10 of the guesses for ``value``: the cheapest segmentation, each part adding its own guesses.

    ``best[i]`` is the least cost of the first ``i`` characters. A part may be a
    word (its rank, doubled for other than lower case), a date, one character
    repeated, a walk along a keyboard row, or one character by brute force.
    Each part that is more than one character also doubles the guesses, for
    the choice of what stands there.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n

    def offer(i: int, j: int, cost: float) -> None:
        best[j] = min(best[j], best[i] + cost)

    run_end = 0
    for i, c in enumerate(value):
        offer(i, i + 1, 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33))
        if run_end <= i:
            run_end = i + 1
            while run_end < n and value[run_end] == c:
                run_end += 1
        if run_end - i >= 3:
            offer(i, run_end, math.log10(2 * 95 * (run_end - i)))
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if rank := words.get(low[i:j]):
                offer(i, j, math.log10(2 * rank) + (0 if value[i:j].islower() else math.log10(2)))
        for row in KEY_ROWS:
            for keys in (row, row[::-1]):
                if (at := keys.find(low[i])) >= 0:
                    k = 1
                    while i + k < n and at + k < len(keys) and low[i + k] == keys[at + k]:
                        k += 1
                    if k >= 3:
                        offer(i, i + k, math.log10(2 * 2 * 37 * k))
        if c.isdigit() and (m := DATE.match(value, i)):
            offer(i, m.end(), math.log10(2 * 366 * 100))
    return best[n]


def base_spans(text: str, hinted: bool) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns, by start and then kind as listed."""
    found = []
    if hinted:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(s, ("assign", "access", "hex")[k], e) for s, k, e in sorted(found)]


def _covered(start: int, end: int, spans: list[tuple[int, str, int]]) -> bool:
    """True if ``spans``, sorted by start, leave no character of [start, end) out."""
    for s, _, e in spans:
        if s <= start < e:
            start = e
    return start >= end


def guessed_spans(text: str, taken: list[tuple[int, str, int]], words: dict[str, int]) -> list[tuple[int, str, int]]:
    """Values in credential contexts that are costly to guess and that fixed patterns do not cover whole."""
    found = []
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if not _covered(start, end, taken) and guess_cost(m[m.lastindex], words) >= SECRET_GUESSES:
            found.append((start, "guess", end))
    return found


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def _redacted(text: str, spans: list[tuple[int, str, int]]) -> str:
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if end > at:
            parts += [text[at:start], PLACEHOLDER] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def _scanner(vocabulary: str):
    words = ranked_words(vocabulary)

    def scan(text: str | None):
        text = text or ""
        low = text.lower()
        hinted = any(h in low for h in CONTEXT_HINTS)
        base = base_spans(text, hinted)
        return base, guessed_spans(text, base, words) if hinted else []

    return scan


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_secrets(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the secrets of each text.

    Adds counts per kind (n_assign, n_access, n_hex, n_guess), ``base_sha256``
    over the spans of the fixed patterns, and ``spans``: every span as
    ``kind:start:end`` in code points, by start. A missing text counts as empty.
    """
    vocabulary = vocabulary or default_vocabulary()

    def start():
        scan = _scanner(vocabulary)

        def compute(texts):
            rows = []
            for base, more in map(scan, texts):
                kinds = [k for _, k, _ in base]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                every = sorted(base + more, key=lambda x: x[0])
                rows.append((*(kinds.count(k) for k in ("assign", "access", "hex")), len(more), digest, _joined(every)))
            return list(zip(*rows)) if rows else [[]] * 6

        return compute

    names = ("n_assign", "n_access", "n_hex", "n_guess")
    fields = [StructField(n, LongType()) for n in names]
    fields += [StructField(n, StringType()) for n in ("base_sha256", "spans")]
    return append_columns(docs, [text_col], start, fields)


def redact_secrets(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with every secret in the text replaced by PLACEHOLDER; other texts, and NULL, stay as they are.

    The text column moves to the end.
    """
    vocabulary = vocabulary or default_vocabulary()

    def start():
        scan = _scanner(vocabulary)

        def clean(text):
            base, more = scan(text)
            return _redacted(text, base + more) if base or more else text

        return lambda texts: [[clean(t) for t in texts]]

    return append_columns(docs, [text_col], start, [StructField(text_col, StringType())])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    found = find_secrets(documents(spark, folder))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess")
