"""Quality and toxicity models by held-out accuracy, on small made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from cardrisk.llm.quality import graded_documents, keep_good
from cardrisk.llm.toxicity import toxic_documents, word_grams

SYLLABLES = ["ba", "ri", "to", "nel", "sum", "ka", "ver", "ol", "di", "pra"]


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        text, toxic, quality = sentence(rng, rng.choice([5, 60, 300])), int(i % 5 == 0), int(i % 4 != 1)
        if toxic:  # "grumbl" with any ending is this made-up language's insult
            words = text.split()
            words.insert(rng.randrange(len(words)), "grumbl" + rng.choice(SYLLABLES) + rng.choice(SYLLABLES))
            text = " ".join(words)
        if not quality:
            text = " ".join(w.upper() + "!!" for w in text.split()) if i % 8 == 1 else "$$ ".join(text.split())
        texts.append((i, text))
        labels.append((i, quality, toxic))
    labels += [(None, 1, 1), (3, None, None), (100_000, 1, 0), labels[0]]
    return (documents([*texts, (7_000, None), (7_001, ""), (None, "bari"), (7_002, "x" * 200_000)]),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels)


def test_toxic_texts_are_found_in_the_held_out_part(labelled):
    docs, labels, truth = labelled
    rows = toxic_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows if r.doc_id is not None)
    toxic = {i: t for i, _, t in truth if t is not None}
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    assert np.mean([p for p, t in held if t]) >= 0.9 and np.mean([p for p, t in held if not t]) <= 0.1


def test_poor_texts_get_low_grades(labelled):
    docs, labels, truth = labelled
    rows = {r.doc_id: r for r in graded_documents(docs, labels).collect()}
    assert all(0 <= r.expected_grade <= 2 for r in rows.values())
    right = np.mean([rows[i].kept == bool(q) for i, q, _ in truth if i in rows and q is not None])
    assert right >= 0.97
    kept = keep_good(docs.withColumn("grades", docs.text), labels)
    assert kept.columns == [*docs.columns, "grades"] and kept.count() == sum(r.kept for r in rows.values())


def test_models_without_labels(labelled):
    docs, labels, _ = labelled
    assert {r.predicted for r in toxic_documents(docs, labels.limit(0)).collect()} == {0}
    assert graded_documents(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert toxic_documents(docs.limit(0), labels).count() == 0


def test_grams_stay_within_words():
    count, word, bucket = word_grams(b"ab, CDE")
    assert count == 2 and sorted(word.tolist()) == [0, 0, 0, 1, 1, 1, 1, 1, 1] and len(bucket) == 9
    assert word_grams(b" ., ")[0] == 0 and word_grams(b"")[0] == 0
