"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of nearness. Each pivot has an
inverted file of the vectors that list it, with its position in their order. A query reads
the files of its own nearest pivots, which gives the footrule distance between its order and
each vector's; the closest by that distance are ranked again by cosine. Equal vectors are
indexed once, so copies take no places from other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.vectors import finite_vectors, search_blocks

#: Pivots are this many rows, the first in hashed order; every row is indexed.
PIVOTS = 128
NEAREST = 64
#: The share of a block's vectors that are ranked again by cosine, and the least number.
RERANKED = 0.15
LEAST_RERANKED = 200
TOP = 5


class PermutationIndex:
    """One block of vectors as inverted files of pivots.

    Distinct vectors are numbered by their smallest id; ``ids`` has the ids of each in turn, from ``starts``.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST):
        by_id = np.argsort(ids, kind="stable")
        # Adding 0.0 makes negative zeros positive.
        _, first, group = np.unique(vectors[by_id] + 0.0, axis=0, return_index=True, return_inverse=True)
        group = np.argsort(np.argsort(first))[group.ravel()]
        self.ids, self.starts = ids[by_id][np.argsort(group, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(group))])
        self.vectors, self.pivots = (vectors := vectors[by_id][np.sort(first)]), pivots
        self.lengths, self.nearest = np.sqrt((vectors**2).sum(1)), min(nearest, len(pivots))
        order = self.order(vectors)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.files = np.split(by_pivot // self.nearest, np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots))))
        self.places = np.split((by_pivot % self.nearest).astype(np.int32), np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots))))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        unit = self.pivots / np.sqrt((self.pivots**2).sum(1))[:, None]
        return np.argsort(-(vectors @ unit.T), axis=1, kind="stable")[:, : self.nearest]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        number = np.arange(len(self.vectors))
        count = min(len(number), max(LEAST_RERANKED, int(RERANKED * len(self.ids))) + 1)
        for query_id, query, order in zip(query_ids, queries, self.order(queries), strict=True):
            # A pivot that only one side lists counts as if it stood next after the other's last.
            distance = np.zeros(len(number), np.int64)
            for place, pivot in enumerate(order):
                there = self.places[pivot]
                distance[self.files[pivot]] += np.abs(there - place) - (self.nearest - there) - (self.nearest - place)
            # Vectors at the same distance are taken by their smallest id.
            near = np.argpartition(distance * len(number) + number, count - 1)[:count]
            # Summed row by row, equal vectors of different blocks get the same cosine to the last bit.
            cosine = (self.vectors[near] * query).sum(1) / (self.lengths[near] * np.sqrt((query**2).sum()))
            # One vector and one id more than asked for, as the query itself may be among them.
            best = np.lexsort((near, -cosine))[: top + 1]
            ids = [self.ids[self.starts[k] : self.starts[k + 1]][: top + 1] for k in near[best]]
            found, scores = np.concatenate(ids), np.repeat(cosine[best], [len(x) for x in ids])
            found, scores = found[found != query_id], scores[found != query_id]
            best = np.lexsort((found, -scores))[:top]
            yield query_id, found[best], scores[best]


def nearest_by_cosine(rows: DataFrame, queries: DataFrame, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """Each query's ``top`` nearest rows found, but for itself, by cosine.

    Both sides are (vec_id, v) rows of non-zero vectors. Ties go to the smaller vec_id; a
    query with fewer candidates gets all. The pivots are a bounded sample of the rows.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row["v"]), []).append(row["v"])

    def search(ids, vectors, query_ids, asked):
        own = np.array(by_size.get(vectors.shape[1]) or vectors[:pivots])
        return PermutationIndex(ids, vectors, own).search(query_ids, asked, top)

    return search_blocks(rows, queries, top, search)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows by cosine for every fiftieth embedding."""
    rows = finite_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).where(F.exists("v", lambda x: x != 0))
    return nearest_by_cosine(rows, rows.where("vec_id % 50 = 0"))
