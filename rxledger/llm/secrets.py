"""Secrets in texts, found through a trigram index.

Each block of texts gets an inverted index from trigrams (three bytes, A-Z
folded) to the texts that have them. A rule's regular expression says which
trigrams any match must contain, as a formula of ands and ors. Intersecting
and uniting the postings gives the candidate texts, which the expression then
searches. A rule that demands no trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.common import map_batches
from rxledger.llm.words import pieces, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of each match must have ``least`` characters. The secret is group ``span``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    span: int = 0


# Assignments to telling names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
# Published formats of private keys, access tokens and credentials in addresses.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    # These read each long word once: they start only where it does, and their repeats never give back.
    Rule("jwt", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)", span=1),
    Rule("address", r"(?<![a-z])[a-z]++://[^\s/:@]++:[^\s/@]++@"),
)
_MOST_STRINGS = 64  # alternatives that a part of a pattern is written out to

# A formula is None (anything), a trigram, or ("and" | "or", formulas).


def _combine(kind: str, parts: list):
    """Join formulas, leaving out what says nothing."""
    if kind == "or" and (not parts or None in parts):
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else (kind, tuple(parts)) if parts else None


def _demand(strings: set[str]):
    """Formula for a text with one of ``strings``."""
    folded = [bytes(b + 32 if 65 <= b <= 90 else b for b in s.encode()) for s in sorted(strings)]
    return _combine("or", [_combine("and", [int.from_bytes(s[i : i + 3]) for i in range(len(s) - 2)]) for s in folded])


def _strings(node, argument) -> set[str] | None:
    """All strings that a part of a pattern matches, in one case; None if there are too many to list."""
    if node is op.LITERAL:
        return {chr(argument)}
    if node is op.SUBPATTERN:
        return _sequence(argument[3])[0]
    if node is op.BRANCH:
        found = [_sequence(branch)[0] for branch in argument[1]]
        return None if None in found else set().union(*found)
    if node is op.MAX_REPEAT and argument[1] == 1:
        inner = _sequence(argument[2])[0]
        return None if inner is None else inner | ({""} if argument[0] == 0 else set())
    if node is op.IN and all(kind is op.LITERAL for kind, _ in argument):
        return {chr(value) for _, value in argument}
    return None


def _sequence(nodes) -> tuple[set[str] | None, object]:
    """Strings a sequence matches, if they can be listed, and the formula it demands."""
    demands, run, whole = [], {""}, True
    for node, argument in nodes:
        strings = _strings(node, argument)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        whole = False
        demands.append(_demand(run))
        run = {""}
        if node is op.SUBPATTERN:
            demands.append(_sequence(argument[3])[1])
        elif node is op.BRANCH:
            demands.append(_combine("or", [_sequence(branch)[1] for branch in argument[1]]))
        elif node in (op.MAX_REPEAT, op.MIN_REPEAT) and argument[0] > 0:
            demands.append(_sequence(argument[2])[1])
    demands.append(_demand(run))
    return (run if whole else None), _combine("and", demands)


def trigram_formula(pattern: str):
    """What trigrams every text that matches ``pattern`` has; None if there are none it must have.

    Patterns must not ignore the case of letters outside A-Z.
    """
    return _sequence(parser.parse(pattern, re.ASCII))[1]


def _trigrams(formula) -> set[int]:
    if isinstance(formula, tuple):
        return set().union(*map(_trigrams, formula[1]))
    return set() if formula is None else {formula}


def index_texts(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Postings of the ``wanted`` trigrams (sorted): for each, the numbers of the texts that have it."""
    data, starts = text_bytes(texts)
    if len(data) < 3 or not len(wanted):
        return {}
    folded = (data + (((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.uint8)).astype(np.int32)
    codes = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    asked = np.zeros(1 << 24, bool)
    asked[wanted] = True
    at = np.flatnonzero(asked[codes])
    text = np.searchsorted(starts, at, "right") - 1
    inside = at + 3 <= starts[text + 1]
    found = np.unique(codes[at[inside]].astype(np.int64) << 32 | text[inside])
    trigrams, first = np.unique(found >> 32, return_index=True)
    return dict(zip(trigrams.tolist(), np.split(found & 0xFFFFFFFF, first[1:])))


def matching(formula, postings: dict[int, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that satisfy ``formula``."""
    if formula is None:
        return np.arange(n_texts)
    if isinstance(formula, int):
        return postings.get(formula, np.zeros(0, np.int64))
    kind, parts = formula
    found = [matching(part, postings, n_texts) for part in parts]
    join: Callable = np.intersect1d if kind == "and" else np.union1d
    out = found[0]
    for other in found[1:]:
        out = join(out, other)
    return out


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of secrets; one row per document: ``doc_id`` and ``spans``.

    A span has ``kind``, ``start`` and ``end`` (characters, end exclusive).
    Matches of one rule do not overlap; those of different rules may. Spans are
    ordered by start, then by the order of ``rules``. A null text counts as
    empty. Other columns are ignored, and an empty table gives an empty result.
    """
    formulas = [trigram_formula(rule.pattern) for rule in rules]
    wanted = np.array(sorted(set().union(*map(_trigrams, formulas))), np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = part.column(1).to_pylist()
                spans: list[list[tuple]] = [[] for _ in texts]
                postings = index_texts(part.column(1), wanted)
                for order, (rule, pattern, formula) in enumerate(zip(rules, patterns, formulas)):
                    for i in matching(formula, postings, len(texts)).tolist():
                        for match in pattern.finditer(texts[i] or ""):
                            a, b = match.span(rule.group)
                            if b - a >= rule.least:
                                spans[i].append((match.start(rule.span), order, match.end(rule.span)))
                found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, _SPANS)], names=["doc_id", "spans"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, search, "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
