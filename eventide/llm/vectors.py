"""Blocks of vectors: how a set of queries meets every row of a table without a cross join of rows.

Rows are packed into blocks of a bounded size, each one binary matrix. Every block of the
index meets every block of queries once, in a task of its own; each returns only its best
rows, from which the best of all blocks are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
HIT = "query_id long, vec_id long, score double"


def finite_vectors(df: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, v) rows as double arrays, without vectors that are null, or hold null or non-finite values.

    Columns named in ``keep`` stay.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.select("vec_id", v.alias("v"), *keep).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & (F.size("v") > 0))


def packed(rows: DataFrame, count: int, size: int) -> DataFrame:
    """Pack (vec_id, v) rows of equal length into (block, ids, data) rows of about ``size`` vectors."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy().astype(np.int64)
        data = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return pa.table({"block": table["block"][:1], "ids": [ids.tobytes()], "data": [data.tobytes()]})

    blocks = max(1, -(-count // size))
    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInArrow(pack, "block int, ids binary, data binary"))


def search_blocks(rows: DataFrame, queries: DataFrame, top: int, search: Callable[..., Iterator]) -> DataFrame:
    """Each query's ``top`` rows by falling score, ties to the smaller vec_id.

    ``search(ids, vectors, query_ids, queries)`` yields (query_id, vec_ids, scores) for one
    block of the index and one of queries. Queries of fewer dimensions than a row, or more, never
    meet it. Returns query_id, rank (from 1), vec_id, score.
    """
    rows, queries = rows.withColumn("n", F.size("v")), queries.withColumn("n", F.size("v"))
    found = None
    counts = {r["n"]: r["count"] for r in rows.groupBy("n").count().collect()}
    asked = {r["n"]: r["count"] for r in queries.groupBy("n").count().collect()}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, asked_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["query_ids"], np.int64)
                vectors = np.frombuffer(pair["data"]).reshape(len(ids), -1)
                for query, best, scores in search(ids, vectors, asked_ids, np.frombuffer(pair["query_data"]).reshape(len(asked_ids), -1)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query)), pa.array(best), pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])

    for n in sorted(set(counts) & set(asked)):
        index = packed(rows.where(F.col("n") == n).drop("n"), counts[n], BLOCK_ROWS)
        blocks = packed(queries.where(F.col("n") == n).drop("n"), asked[n], QUERY_ROWS).select(
            F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
        every = F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-asked[n] // QUERY_ROWS)) - 1))).alias("query_block")
        pairs = index.select("block", "ids", "data", every).join(blocks, "query_block")
        part = pairs.repartition(F.col("block"), F.col("query_block")).mapInArrow(hits, HIT)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.sparkSession.createDataFrame([], HIT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
