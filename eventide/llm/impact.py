"""Exact top-k search over an impact-ordered index, score at a time.

A component's impact is its magnitude. Postings are processed segment by segment, those of
the highest impacts in all dimensions first, and add to every vector's score so far. What
the unread segments can still add or take is at most |query| times the length of the vector's
unread part, which the index keeps. Reading stops only when this proves that few vectors can
be in the result; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.vectors import finite_vectors, search_blocks

SCALE = 256
TOP = 5
#: Segments hold the components whose magnitude is at least this share of the block's largest.
SEGMENTS = (0.4, 0.25, 0.15, 0.08, 0.0)
#: Reading goes on while more vectors than this, for each result, are possible.
POSSIBLE = 40


class ImpactIndex:
    """One block of integer vectors as segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size, most = np.abs(vectors), max(1.0, np.abs(vectors).max(initial=0))
        self.segments, read = [], np.zeros(vectors.shape, bool)
        for share in SEGMENTS:
            now = (size >= share * most) & ~read
            read |= now
            unread = np.sqrt((np.where(read, 0.0, vectors) ** 2).sum(1))
            self.segments.append((np.where(now, vectors, 0.0), unread))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        own = np.flatnonzero(np.isin(query_ids, self.ids))
        place = {i: np.flatnonzero(self.ids == query_ids[i]) for i in own}
        length = np.sqrt((queries**2).sum(1))
        score = np.zeros((len(queries), len(self.ids)))
        waiting = np.arange(len(queries))
        for step, (segment, unread) in enumerate(self.segments):
            score[waiting] += queries[waiting] @ segment.T
            later = []
            for q in waiting:
                rest = length[q] * unread + 1e-6
                least = score[q] - rest
                if q in place:
                    least[place[q]] = -np.inf
                k = min(top, len(least))
                possible = np.flatnonzero(score[q] + rest >= np.partition(least, len(least) - k)[len(least) - k])
                if len(possible) > POSSIBLE * top and step + 1 < len(self.segments):
                    later.append(q)
                    continue
                possible = possible[self.ids[possible] != query_ids[q]]
                exact = self.vectors[possible] @ queries[q]
                best = np.lexsort((self.ids[possible], -exact))[:top]
                yield query_ids[q], self.ids[possible][best], exact[best]
            waiting = np.array(later, np.int64)
            if not later:
                return


def top_by_product(rows: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's ``top`` rows, but for itself, by integer inner product.

    Both sides are (vec_id, v) rows of whole numbers, small enough that sums stay exact in
    double precision. Ties go to the smaller vec_id; a query with fewer candidates gets all.
    """
    return search_blocks(rows, queries, top, lambda ids, vectors, query_ids, asked: ImpactIndex(ids, vectors).search(query_ids, asked, top))


def embedding_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five rows of highest inner product for every fiftieth embedding, components as floor(256 x)."""
    rows = finite_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    whole = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")))
    return top_by_product(whole, whole.where("vec_id % 50 = 0")).withColumn("score", F.col("score").cast("long"))
