"""Exact top-k search by inner product, score at a time over an impact-ordered index.

A block's index holds its vectors' components as postings: which vector has which value in which
component. Postings are stored in segments of descending quantised impact; the first segment has the
largest values, each next one those of half that size. Queries read segment after segment and add every
posting to its vector's score. What the unread segments can still add to a score is at most the product
of the lengths of query and unread components. Reading stops only when this bound proves that few
vectors can be among the first k; those are scored again exactly, in whole numbers. If the proof never
comes, all segments are read.

Queries and vectors meet block by block. Each block pair returns its k best rows for each query, and
Spark keeps the best k of those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries in a block, and queries that read the index together.
BLOCK, QUERIES, TOGETHER = 4096, 8192, 64
#: A posting list with one vector in so many, or more, is kept as a whole column.
WHOLE = 16


class ImpactIndex:
    """Postings of a block of integer vectors, by descending impact.

    A segment has one list for each component: the vectors with such a value there, and the values. Lists
    that hold at least one vector in ``WHOLE`` are kept as whole columns, because many queries add those faster
    in one product than posting by posting.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        vector, component = np.nonzero(vectors)
        value = vectors[vector, component].astype(np.float64)
        impact = np.frexp(np.abs(value))[1]
        order = np.lexsort((vector, component, -impact))
        vector, component, value, impact = vector[order], component[order], value[order], impact[order]
        begins = np.flatnonzero((np.diff(component, prepend=-1) != 0) | (np.diff(impact, prepend=1 << 20) != 0))
        ends = np.append(begins[1:], len(order))
        whole = (ends - begins) * WHOLE >= len(vectors)
        self.segments, left = [], np.zeros(len(vectors))
        for level in np.unique(impact):
            here = impact[begins] == level
            lists = [(component[b], vector[b:e], value[b:e, None]) for b, e in zip(begins[here & ~whole], ends[here & ~whole])]
            columns = np.zeros((len(vectors), np.count_nonzero(here & whole)))
            for i, (b, e) in enumerate(zip(begins[here & whole], ends[here & whole])):
                columns[vector[b:e], i] = value[b:e]
            self.segments.append((lists, component[begins[here & whole]], columns, np.sqrt(left)[:, None]))
            left = left + np.bincount(vector[impact == level], value[impact == level] ** 2, len(vectors))
        self.segments.reverse()
        #: What rounding can change in a score, for a query of length 1.
        self.rounding = np.sqrt(left)[:, None] * 1e-15 * (vectors.shape[1] + 8)

    def search(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector number and exact score of all vectors that may be among the best k.

        ``excluded`` marks pairs that take no part.
        """
        asked = np.ascontiguousarray(queries.T, np.float64)
        length = np.sqrt((asked * asked).sum(0))
        possible = ~excluded.T
        scores = np.where(possible, 0.0, -np.inf)
        for lists, whole, columns, left in self.segments:
            for component, vector, value in lists:
                scores[vector] += value * asked[component]
            if len(whole):
                scores += columns @ asked[whole]
            if len(self.vectors) <= k:
                continue
            unread = (left + self.rounding) * length
            # The best of k or more groups of vectors: the k-th of them is reached by k vectors.
            best = np.stack([group.max(0) for group in np.array_split(scores - unread, min(16 * k, len(scores)))])
            unread += scores
            possible = (unread >= np.partition(best, -k, 0)[-k]) & ~excluded.T
            if np.count_nonzero(possible) <= 8 * k * len(queries):
                break
        vector, query = np.nonzero(possible)
        return query, vector, np.einsum("ij,ij->i", queries[query], self.vectors[vector])


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    sizes = column.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return matrix


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Vectors are arrays of 64-bit integers; a shorter one counts as if it went on with zeros, so an empty
    one scores 0 with every other. Scores must fit 64 bits. Returns ``query_id, rank, key, score``; a query's
    own key is not among its answers, ties go to the smaller key, and fewer rows are returned where
    there are fewer. Rows whose key or vector is null, or holds a null, take no part. Repeated query
    rows give one answer, repeated vectors an answer each. Other columns are ignored.
    """
    usable = lambda df: df.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    rows = usable(vectors).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
    asked = usable(queries).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<bigint>").alias("vector")).dropDuplicates(["key"])
    across, down = max(1, math.ceil(rows.count() / BLOCK)), max(1, math.ceil(asked.count() / QUERIES))
    # Row numbers inside partitions spread rows evenly, whatever their keys are.
    spread = lambda n: F.pmod(F.xxhash64("key", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    grid = (rows.withColumns({"column": spread(across), "row": F.explode(F.sequence(F.lit(0), F.lit(down - 1))), "asks": F.lit(False)})
            .unionByName(asked.withColumns({"row": spread(down), "column": F.explode(F.sequence(F.lit(0), F.lit(across - 1))), "asks": F.lit(True)})))

    def search(table: pa.Table) -> pa.Table:
        keys, asks = table["key"].to_numpy(), table["asks"].to_numpy()
        matrix = as_matrix(table["vector"].combine_chunks())
        index, own = ImpactIndex(matrix[~asks]), keys[~asks]
        found = []
        where = np.flatnonzero(asks)
        for begin in range(0, len(where) if len(own) else 0, TOGETHER):
            chosen = where[begin:begin + TOGETHER]
            query, row, score = index.search(matrix[chosen], own == keys[chosen][:, None], k)
            order = np.lexsort((own[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k
            found.append((keys[chosen][query[best]], own[row[best]], score[best]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "key", "score"), map(pa.array, columns))))

    best = grid.groupBy("column", "row").applyInArrow(search, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")
