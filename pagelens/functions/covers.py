"""The first span over each point, found in one backward pass over sorted rows.

A span ends at its row's ``at`` and reaches back to ``reach``; it covers the points strictly between. Going
backwards, a span that starts no earlier than a newly met one can never be the first again, so a stack of open
spans answers each point at its top and every span enters and leaves it once. The covered points are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def _sweep(group: list[str], values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, spans = None, []
        for batch in batches:
            first = []
            columns = [batch.column(c).to_pylist() for c in group]
            carried = zip(*[batch.column(c).to_pylist() for c in values])
            ends = (batch.column(c).to_pylist() for c in ("at", "reach", "point"))
            for key, value, at, reach, point in zip(zip(*columns), carried, *ends):
                if key != current:
                    current, spans = key, []
                if point:
                    while spans and spans[-1][0] >= at:
                        spans.pop()
                    first.append(spans[-1][1] if spans else (None,) * len(values))
                if reach is not None:
                    while spans and spans[-1][0] >= reach:
                        spans.pop()
                    spans.append((reach, value))
            points = batch.filter(batch.column("point"))
            found = list(zip(*first)) or [()] * len(values)
            yield pa.RecordBatch.from_arrays(
                [points.column(c) for c in [*group, "at", "reach", *values]] + [pa.array(v, pa.int64()) for v in found],
                [*group, "at", "reach", *values, *[f"first_{v}" for v in values]])
    return sweep


def first_cover(rows: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Each point of ``rows`` with the values of the span over it that ends first, as ``first_<value>``.

    ``rows`` has the columns ``group``, ``at``, ``reach`` (NULL: no span), ``point`` (whether the row asks for
    its span) and ``values``, all of them bigint. Of spans that end at the same place, the one with the smaller
    first value counts as earlier. A task holds the open spans of one group at a time.
    """
    rows = rows.select(*group, "at", "reach", "point", *values)
    kept = rows.drop("point").schema
    for v in values:
        kept = kept.add(f"first_{v}", LongType())
    return (rows.repartition(*group)
            .sortWithinPartitions(*group, F.desc("at"), F.desc("point"), F.desc(values[0]))
            .mapInArrow(_sweep(group, values), kept))
