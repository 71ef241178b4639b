"""Bounded samples of labelled texts for fitting the small classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import bounded_broadcast


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, per_label: int, classes: int,
                   seed: int = 23) -> pd.DataFrame:
    """Up to ``per_label`` whole texts of each label, as ``text`` (bytes) and ``label``.

    The rows are those with the smallest hashes of their ids, so reruns draw the same ones.
    Null labels and null ids are left out. At most ``classes * per_label`` rows reach the driver.
    """
    rated = (labels.select("doc_id", label.cast("int").alias("label")).dropna()
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    order = F.xxhash64(F.lit(seed), "doc_id")
    parts = [rated.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_label) for c in range(classes)]
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.union(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = texts.join(bounded_broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    return rows.sort_values("doc_id", ignore_index=True)
