"""Labelled documents for training and evaluating classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from logweir.llm.corpus import limit_arrow_batch_size, stored
from logweir.llm.expressions import null_to_empty

FOLDS = 5

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_SHARE = 0.1


class Sample(NamedTuple):
    """Full texts and their labels, in a deterministic pseudorandom order."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held out for evaluation. False for null ids."""
    return (crc32(col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Sample:
    """Collect a uniform sample of labelled documents to the driver, within both size limits.

    Null ids and labels other than 0 and 1 are skipped. For duplicate ids, the maximum label and
    maximum text are used. Sampling depends only on the ids, except that texts larger than a tenth
    of ``max_bytes`` are excluded.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.where(col(label_col).isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        doc_labels.withColumn("lot", xxhash64("doc_id")).orderBy("lot").limit(max_rows)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    eligible_texts = texts.where(octet_length("text") <= max_bytes * _MAX_SHARE)
    rows = stored(
        eligible_texts.groupBy("lot", "label").agg(F.max("text").alias("text"))
    )

    sizes = (
        rows.select("lot", octet_length("text").alias("bytes")).toArrow().sort_by("lot")
    )
    over_budget_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    if len(over_budget_keys):
        rows = rows.where(col("lot") < int(over_budget_keys[0]))
    sample = rows.toArrow().sort_by("lot")
    return Sample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def logistic(margin: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
