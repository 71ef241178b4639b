"""Suffix arrays against plain sorting, and removed bytes against a table of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from cardrisk.llm import repeated_bytes, tiles
from cardrisk.llm.suffix_array import suffix_array


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        symbols = rng.integers(-1, rng.integers(0, 5), rng.integers(0, 40))
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def slow_rows(rows):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        out.append((str(doc_id), len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_match_all_strings(documents, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "dealt", lambda *a: tiles.dealt(*a, tile_rows=4))
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared, exact, short = text(900), text(395), text(300)
    rows = [(0, None), (1, ""), (2, "x" * 399), (3, "y" * 401), (4, "y" * 400), (5, "ab" * 900)]
    for i in range(6, 40):
        a = rng.randrange(300)
        middle = (shared[a:a + rng.choice([330, 400, 600])], exact, short, "")[i % 4]
        rows.append((i, text(rng.choice([0, 3, 500])) + middle + text(rng.choice([0, 5, 700]))))
    rows += [(40, rows[6][1]), (6, rows[6][1]), (None, shared), (41, rows[9][1] + "z" + rows[9][1])]
    docs = documents(rows).selectExpr("*", "doc_id AS text_key", "text AS content")
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == slow_rows(rows)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)
    assert repeated_bytes.remove_repeated_bytes(documents([])).count() == 0
