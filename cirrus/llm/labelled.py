"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int | None = None) -> DataFrame:
    """Text, label and weight of up to ``rows`` documents of each class.

    ``labels`` has doc_id and a 0/1 column ``label``; rows without a label are skipped and a
    document labelled twice counts as 1 if any row says so. The choice follows a hash of the
    id, so it is the same in every run and at every size. The weight is the number of
    labelled rows of its class that a sampled one stands for. ``longest`` leaves out longer
    texts, which bounds what the sample can hold.

    Only the chosen ids, at most twice ``rows`` of them, are sent to all executors; the
    documents are not shuffled.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    total = known.groupBy("label").agg(F.count(F.lit(1)).alias("_all"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.filter(F.col("label") == value).orderBy(*order).limit(rows) for value in (0, 1)]
    weight = (F.col("_all") / F.least("_all", F.lit(rows))).alias("weight")
    sample = chosen[0].unionAll(chosen[1]).join(F.broadcast(total), "label").select("doc_id", "label", weight)
    texts = documents.select("doc_id", "text")
    if longest is not None:
        texts = texts.filter(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    return texts.join(F.broadcast(sample), "doc_id").select("text", "label", "weight")
