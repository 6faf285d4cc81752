"""A bounded sample of labelled documents, the same on every run, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 16_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, id: str = "doc_id", text: str = "text", limit: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``limit`` documents with a label, as (label, text).

    The rows are those with the smallest hashes of their ids. Labels that are null, have no document
    or disagree about a document are left out.
    """
    graded = labels.select(F.col(id).alias("id"), label.cast("int").alias("label")).filter("id is not null and label is not null")
    agreed = graded.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most")).filter("label = most")
    chosen = agreed.orderBy(F.xxhash64("id"), "id").limit(limit).select("id", "label")
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("label", "text")
