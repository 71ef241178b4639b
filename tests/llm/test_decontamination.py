"""Benchmark leaks against a comparison of every alignment."""

from __future__ import annotations

import itertools
import math
import random
import re

from cardrisk.llm.decontamination import MASKS, contaminated_documents, drop_contaminated


def slow_leak(text, item):
    a, b = (re.findall(r"[^\W_]+", t.lower()) for t in (text or "", item))
    width = min(20, len(b))
    if len(b) < 12:
        return bool(b) and any(a[i:i + len(b)] == b for i in range(len(a)))
    for shift in range(-len(b), len(a)):
        equal = [0 <= i + shift < len(a) and a[i + shift] == w for i, w in enumerate(b)]
        if any(sum(equal[i:i + width]) >= 0.8 * width for i in range(len(b) - width + 1)):
            return True
    return False


def test_leaks_with_substituted_words_are_found(spark, documents):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(4000)}é"
    items = [[word() for _ in range(n)] for n in (14, 25, 60, 40)]
    rows = [(0, None), (1, ""), (2, "w1 w2")]
    for i in range(3, 80):
        words = [word() for _ in range(rng.choice([0, 30, 200]))]
        if i % 2:
            passage = list(rng.choice(items))
            for _ in range(rng.choice([0, 1, 2, 9])):
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((i, ", ".join(words).replace("w", "W")))
    rows += [rows[5], (None, rows[5][1])]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (9, None), (10, "too short")], "item_id long, text string")
    docs = documents(rows).selectExpr("*", "doc_id AS seed", "text AS items")
    found = contaminated_documents(docs, benchmark).collect()
    assert len(found) == len(rows)
    expected = {i: {n for n, item in enumerate(items) if slow_leak(text, " ".join(item))} for i, text in rows}
    for row in found:
        assert set(row["items"] or []) <= expected[row.doc_id] and row.contaminated == bool(row["items"])
    assert all(set(r["items"] or []) == expected[r.doc_id] for r in found)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found)
    assert contaminated_documents(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_every_accepted_substitution_leaves_a_seed():
    for width in range(12, 21):
        for changed in itertools.combinations(range(width), width - math.ceil(0.8 * width)):
            assert any(all(mask[i - start] == "0" for i in changed if 0 <= i - start < len(mask))
                       for mask in MASKS for start in range(width - len(mask) + 1)), (width, changed)


def test_short_items_and_many_repeats_in_one_text(spark, documents):
    rng = random.Random(5)
    long_item = " ".join(f"v{rng.randrange(10**6)}" for _ in range(40))
    items = [(0, long_item), (1, "only Five words, in order"), (2, "unique"), (3, "... !"), (4, "")]
    filler = [f"f{i % 700}" for i in range(3000)]
    texts = [None, "", f"{long_item} pad " * 1500, "said: only five WORDS in order!", "only five words out of order", "a unique word",
             " ".join([*filler, *long_item.split()[7:30], *filler]), " ".join([*filler[:250], *long_item.split()[:20], "end"])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_documents(documents(list(enumerate(texts))), benchmark).collect()
    assert {r.doc_id: r["items"] for r in found} == {
        i: [n for n, item in items if slow_leak(text[:40000] if text else text, item)] or None for i, text in enumerate(texts)}
