"""Source mixing against a plain recomputation of targets, and its promises."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from cardrisk.llm.mixing import MixSettings, mix_documents, mix_plan, split_quotas


def plain_targets(sizes):
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, rest = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-6 and rest:
        whole = sum(weight[s] for s in rest)
        for s in rest:
            target[s] += left * weight[s] / whole
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in rest)
        for s in list(rest):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2 * sizes[s]
                rest.remove(s)
    return target


@pytest.fixture(scope="module")
def docs(documents):
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 7, 30, 90])), rng.choice(["b", "b", "b", "b", "a", "é", "c", None, "Z"]))
            for i in range(1500)]
    return documents([*rows, (1500, None, "empty"), (1501, "\n\x1c x", "a"), (1502, "repeated row", "c"), (1502, "repeated row", "c")])


SETTINGS = MixSettings(block_words=2_000, shard_words=8_000)


def test_each_source_comes_near_its_target(docs):
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    expected, source = plain_targets(sizes), {r.doc_id: r.source for r in rows}
    plan = mix_plan(docs, SETTINGS).collect()
    assert len(plan) == len(rows)
    taken = Counter()
    for r in plan:
        assert r.source_size == sizes[source[r.doc_id]] and len(r.shards) <= 2
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        taken[source[r.doc_id]] += r.size * len(r.shards)
    assert all(abs(taken[s] - expected[s]) <= 90 for s in sizes)
    again = mix_plan(docs.repartition(5), SETTINGS).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))


def test_the_mix_has_the_planned_copies(docs):
    wanted = Counter()
    for r in mix_plan(docs, SETTINGS).collect():
        wanted[r.doc_id] += len(r.shards)
    mixed = mix_documents(docs.withColumn("row", docs.n_chars).withColumn("order", docs.text), SETTINGS)
    assert mixed.columns[-1] == "order"
    assert Counter(r.doc_id for r in mixed.collect()) == +wanted
    assert mix_documents(docs.limit(0)).count() == 0 and mix_plan(docs.limit(0)).count() == 0


def test_quotas_split_exactly():
    quotas = pd.DataFrame({"place": [0, 1, 2], "blocks": [700, 1, 80]})
    dealt = split_quotas(quotas, 0, 13, 1, 4)
    assert dealt.groupby("place")["blocks"].sum().tolist() == [700, 1, 80]
    per_shard = dealt.groupby("first")["blocks"].sum()
    assert len(per_shard) == 13 and per_shard.max() - per_shard.min() <= 4
