"""A bounded, balanced sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.llm.text import slices


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows_per_class: int,
                    read: Callable[[pa.Array], pa.Array], kind: str, key: str = "doc_id", text: str = "text") -> tuple[pa.Array, np.ndarray, float]:
    """What ``read`` finds in at most ``rows_per_class`` texts of each class, and their labels.

    Texts are chosen by a hash of the key and read whole, in Spark tasks. ``read`` returns one value of
    the Spark type ``kind`` for each text; only these reach the driver.

    The third value is what to add to a logit learnt from this balanced sample, so that it fits the
    shares that the classes have among all learnable rows.

    ``learnable`` is a condition on the key; rows outside it are never read as examples.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_y")).withColumnRenamed("_key", key).filter(learnable).dropDuplicates([key])
    order = F.xxhash64(F.lit("sample"), F.col(key))
    chosen = known.filter("_y = 0").orderBy(order).limit(rows_per_class).unionByName(known.filter("_y = 1").orderBy(order).limit(rows_per_class))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([batch["_order"], batch["_y"], read(batch["_text"])], ["_order", "_y", "_found"])

    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(F.broadcast(chosen), key).dropDuplicates([key])
    found = texts.select(order.alias("_order"), "_y", "_text").mapInArrow(run, f"_order long, _y int, _found {kind}")
    sample = found.toArrow().sort_by("_order")
    y = sample["_y"].to_numpy().astype(np.int64)
    if not len(y):
        return sample["_found"].combine_chunks(), y, 0.0
    shares = {row["_y"]: row["count"] for row in known.groupBy("_y").count().collect()}
    shift = math.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1)) - math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    return sample["_found"].combine_chunks(), y, shift
