"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from cardrisk.llm.simhash import drop_near_duplicates, simhash_groups


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = {i: slow_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_groups_match_all_pairs(documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "two Words"), (6, "É É x y z")]
    for i in range(7, 60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 400]))]
        rows.append((i * 3, " ".join(words)))
        for copy in range(rng.choice([0, 1, 2])):
            changed = list(words)
            changed[rng.randrange(len(words))] = "edited"
            rows.append((i * 3 + 1 + copy, "\n".join(changed).upper() if copy else " ".join(changed)))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(documents(rows)).collect()}
    expected = slow_groups(rows)
    assert found == expected
    assert len({g for _, g in expected.values()}) < len(rows) - 10


def test_repeated_rows_and_empty_tables(documents):
    rows = simhash_groups(documents([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (2, None)])).collect()
    assert sorted(str(r.component_id) for r in rows) == ["2", "5", "5", "5"]
    empty = documents([]).selectExpr("*", "doc_id AS fp", "text AS component")
    assert simhash_groups(empty).count() == 0


def test_one_document_of_each_group_stays(documents):
    docs = documents([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (2, None), (9, ""), (7, "x y z"), (None, "q r s"), (7, "k l m")])
    kept = drop_near_duplicates(docs.withColumn("copies", docs.text))
    assert kept.columns == [*docs.columns, "copies"]
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == [
        ("2", ""), ("5", "a b c d"), ("7", "k l m"), ("7", "x y z"), ("None", "q r s")]


def test_large_buckets_are_tiled(spark, monkeypatch):
    from cardrisk.llm import simhash, tiles

    monkeypatch.setattr(simhash, "tiled", lambda rows, bucket, row: tiles.tiled(rows, bucket, row, details=None, tile_rows=3))
    prints = spark.createDataFrame([((1 << i) if i < 63 else 0,) for i in range(64)] + [((0xFF << 20),)], "fp long")
    found = simhash.link_fingerprints(prints, 3, 6).collect()
    assert len(found) == 64 and len({r.component for r in found}) == 1
