"""Secrets in text: credential patterns, and literals assigned to sensitive names.

Besides fixed patterns, source and configuration lines are lexed into name-literal
pairs: ``NAME = "literal"``, ``name: literal``, ``"name": "literal"``, ``export NAME=literal``.
A right-hand side that is itself a name takes that name's literal (constants propagate,
also from further down), and the literal is what is reported. Adjacent quoted pieces
joined by ``+`` count as one literal. A pair is a secret when the words of its target
name are sensitive and the literal looks random enough; the more telling the name, the
less randomness is asked for.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base patterns, each with the least length of the named part. Keywords match ASCII letters in either case.
BASE_PATTERNS = {
    "assign": (re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

# How strongly each word of a target name suggests a credential.
NAME_WEIGHTS = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 3.0, "secret": 3.0, "credential": 3.0, "credentials": 3.0,
    "token": 2.5, "apikey": 2.5, "bearer": 2.0, "private": 1.5, "auth": 1.5, "access": 1.0, "api": 1.0, "key": 1.5,
    "signing": 1.0, "encryption": 1.0, "client": 0.5,
}
# Words that turn a sensitive name into a harmless one, such as token_count or key_path.
HARMLESS_WORDS = {"count", "length", "size", "name", "path", "file", "url", "type", "id", "field", "label", "limit", "hint"}
NEEDED_SCORE = 5.0

_ASSIGNMENT = re.compile(
    r"""(?P<quote>["']?)(?P<name>[A-Za-z_][A-Za-z0-9_.\-]{0,127})(?P=quote)[\x20\t]*(?::=|=>|[:=])(?!=)[\x20\t]*
        (?P<value>"(?:[^"\\\n]|\\.)*"(?:[\x20\t]*\+[\x20\t]*"(?:[^"\\\n]|\\.)*")*
                |'(?:[^'\\\n]|\\.)*'(?:[\x20\t]*\+[\x20\t]*'(?:[^'\\\n]|\\.)*')*
                |[^\s"',;(){}\[\]]+)""", re.VERBOSE)
_PIECES = re.compile(r"\"((?:[^\"\\\n]|\\.)*)\"|'((?:[^'\\\n]|\\.)*)'")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How sensitive a target name is, by its snake_case or camelCase words."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    if not words or words[-1] in HARMLESS_WORDS:
        return 0.0
    return sum(NAME_WEIGHTS.get(w, 0.0) for w in set(words))


def literal_score(literal: str) -> float:
    """Bits of entropy per character, plus one point for mixing letters and digits."""
    if len(literal) < 8 or re.search(r"\s|\$\{|<|>", literal):
        return 0.0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    return entropy + (any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal))


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that sensitive names are given, directly or through constants."""
    pairs: list[tuple[str, bool, int, int]] = []  # literal, whether it is a bare word, start, end
    targets: list[str] = []
    given: dict[str, list[int]] = {}              # the pairs that set each name, in order
    for pair in _ASSIGNMENT.finditer(text):
        raw = pair["value"]
        start, end = pair.span("value")
        if raw[0] in "\"'":
            pairs.append(("".join(a or b for a, b in _PIECES.findall(raw)), False, start + 1, end - 1))
        else:
            pairs.append((raw, True, start, end))
        given.setdefault(pair["name"], []).append(len(targets))
        targets.append(pair["name"])

    def source(at: int) -> int | None:
        """The pair that holds the literal: names lead to where they were last set, or else are set next."""
        seen = {at}
        while pairs[at][1] and pairs[at][0] in given:
            places = given[pairs[at][0]]
            at = places[max(bisect_left(places, at) - 1, 0)]
            if at in seen:
                return None  # names that only name each other
            seen.add(at)
        return at

    found = set()
    for number, name in enumerate(targets):
        target = name_score(name)
        if target >= 1.5 and (held := source(number)) is not None:
            literal, bare, start, end = pairs[held]
            if end > start and target + literal_score(literal) >= NEEDED_SCORE + 1.5 * (bare and literal.isalpha()):
                found.add((start, end))
    return sorted(found)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, pattern index, end)`` of the fixed patterns, leftmost and non-overlapping per kind."""
    spans = []
    for index, (pattern, group, least) in enumerate(BASE_PATTERNS.values()):
        if index == 0 and ":" not in text and "=" not in text or index == 1 and "AKIA" not in text:
            continue
        spans += [(m.start(), index, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def all_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The base spans, and those together with assigned literals that no base span covers."""
    base = base_spans(text)
    if ":" not in text and "=" not in text:
        return base, base
    extra = [(a, len(BASE_PATTERNS), b) for a, b in assigned_secrets(text)
             if not any(start <= a and b <= end for start, _, end in base)]
    return base, sorted(base + extra)


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret replaced by ``mark``; overlapping spans become one mark."""
    out, at = [], 0
    for start, _, end in all_spans(text)[1]:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    kinds = [*BASE_PATTERNS, "literal"]
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of every text; one row per input row.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and ``n_literal``,
    ``base_sha256`` (digest of the base spans) and ``spans`` (all spans as kind:start:end by
    start, in code points, end exclusive). A null text counts as empty and has no spans;
    repeated rows are reported each; other columns are ignored.
    """
    schema = ("doc_id long, n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                base, every = all_spans(value.as_py() or "")
                kinds = Counter(kind for _, kind, _ in every)
                rows.append((*(kinds[k] for k in range(4)), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             [part.split()[0] for part in schema.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mark``; null stays null."""
    names, place = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (text := value.as_py()) is None else redact(text, mark) for value in batch.column(place)]
            columns = [*batch.columns]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)
