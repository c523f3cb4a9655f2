"""Approximate nearest neighbours by a small-world graph per shard.

Equal vectors are indexed once, whatever their number.  The distinct vectors are
dealt into shards of bounded size, and each shard becomes a hierarchical navigable
small-world graph, stored as flat neighbour arrays.  Queries visit every shard in
blocks; each shard returns its nearest, and the nearest of these are the answer.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, saved

_LINKS = 12


class Graph:
    """A navigable small world over the rows of ``vectors``.

    ``links[level]`` holds each row's neighbours on that level, -1 where free.  A row
    stands on level l and all below with probability ``links ** -l``.

    The search runs in single precision on vectors about their own mean, scaled to their
    spread, so it finds the same neighbours wherever the vectors lie."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0):
        self.size = np.abs(vectors).max(initial=0) or 1.0
        self.centre = (vectors / self.size).mean(axis=0) if len(vectors) else 0.0
        self.reach = np.abs(vectors / self.size - self.centre).max(initial=0) or 1.0
        self.vectors = ((vectors / self.size - self.centre) / self.reach).astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.links, self.entry = links or [], entry

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 48, seed: int = 1) -> Graph:
        graph = cls(vectors)
        count = len(vectors)
        draws = np.random.default_rng(seed).random(count)
        tops = np.minimum(8, -np.log(np.maximum(draws, 1e-12)) / math.log(_LINKS)).astype(int)
        graph.links = [np.full((count, _LINKS * (2 if level == 0 else 1)), -1, dtype=np.int32) for level in range(tops.max(initial=0) + 1)]
        highest = int(tops[0]) if count else 0
        for row in range(1, count):
            top, start = int(tops[row]), [graph.entry]
            for level in range(highest, top, -1):
                start = [graph.search(graph.vectors[row], start, 1, level)[0][1]]
            for level in range(min(top, highest), -1, -1):
                found = graph.search(graph.vectors[row], start, width, level)
                start = [i for _, i in found]
                chosen = graph.spread(row, np.array(start), _LINKS)
                graph.links[level][row, : len(chosen)] = chosen
                for other in chosen.tolist():
                    graph.connect(other, row, level)
            if top > highest:
                highest, graph.entry = top, row
        return graph

    def connect(self, row: int, new: int, level: int) -> None:
        own = self.links[level][row]
        free = np.flatnonzero(own < 0)
        if len(free):
            own[free[0]] = new
        else:
            chosen = self.spread(row, np.append(own, new), len(own))
            own[:] = -1
            own[: len(chosen)] = chosen

    def spread(self, row: int, others: np.ndarray, most: int) -> np.ndarray:
        """The nearest of ``others`` that are not nearer to one chosen before; then,
        while there is room, the nearest of the rest."""
        points = self.vectors[others]
        away = self.squares[others] - 2 * (points @ self.vectors[row]) + self.squares[row]
        order = np.argsort(away, kind="stable")
        others, away, points = others[order], away[order], points[order]
        squares = self.squares[others]
        hidden = squares[:, None] + squares[None, :] - 2 * (points @ points.T) < away[None, :]
        chosen, covered = [], np.zeros(len(others), dtype=bool)
        for i in range(len(others)):
            if not covered[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                covered |= hidden[i]
        picked = np.zeros(len(others), dtype=bool)
        picked[chosen] = True
        return np.r_[others[chosen], others[~picked]][:most]

    def search(self, query: np.ndarray, start: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows found from ``start``, nearest first."""
        links, seen = self.links[level], np.zeros(len(self.vectors), dtype=bool)
        first = np.array(start)
        seen[first] = True
        queue = list(zip((self.squares[first] - 2 * (self.vectors[first] @ query)).tolist(), start))
        heapq.heapify(queue)
        best = [(-d, i) for d, i in queue]
        heapq.heapify(best)
        while len(best) > width:
            heapq.heappop(best)
        while queue:
            away, row = heapq.heappop(queue)
            if len(best) == width and away > -best[0][0]:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, i in zip((self.squares[near] - 2 * (self.vectors[near] @ query)).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, i))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, i))
                else:
                    continue
                heapq.heappush(queue, (d, i))
        return sorted((-d, i) for d, i in best)

    def placed(self, query: np.ndarray) -> np.ndarray:
        """A query among the scaled vectors.  Of one very far away only the direction counts."""
        query = (query / self.size - self.centre) / self.reach
        return (query * min(1.0, 1e6 / max(1.0, np.abs(query).max()))).astype(np.float32)

    def nearest(self, query: np.ndarray, width: int) -> list[int]:
        start = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            start = [self.search(query, start, 1, level)[0][1]]
        return [i for _, i in self.search(query, start, width, 0)]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a non-zero vector of finite numbers, each once."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.where("vec_id is not null").where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")).distinct()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, width: int = 128, shard_rows: int = 4000, block: int = 2000) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; a row with the query's own id is no
    candidate.  Null vectors, zero vectors and those holding null or non-finite
    numbers take no part, and vectors are compared with those of equal length only.
    Repeated rows count once.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the distance in double precision; ties go to the smaller ``vec_id``.
    ``width`` is the number of rows kept during a search: more find more.
    """
    # No answer needs more than k + 1 copies of one vector: those with the smallest ids.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    points = rows.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = saved(points.withColumn("size", F.size("vector")), "vectors")
    shards = {r["size"]: -(-r["count"] // shard_rows) for r in points.groupBy("size").count().collect()}
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shard_count = F.element_at(F.create_map(*[F.lit(x) for pair in shards.items() for x in pair]), F.col("size"))
    shard = F.struct("size", F.pmod(F.xxhash64("vector"), shard_count).cast("int").alias("part")).alias("shard")

    def index(table: pa.Table) -> pa.Table:
        matrix = _matrix(table["vector"])
        graph = Graph.build(matrix)
        flat = [level.tobytes() for level in graph.links]
        return pa.table(
            {
                "shard": table["shard"][:1],
                "entry": pa.array([graph.entry], pa.int64()),
                "links": pa.array([flat], pa.list_(pa.binary())),
                "vectors": pa.array([matrix.astype("<f8").tobytes()], pa.binary()),
                "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    kind = "shard struct<size: int, part: int>"
    graphs = points.select(shard, "vector", "ids").groupBy("shard").applyInArrow(index, f"{kind}, entry long, links array<binary>, vectors binary, ids array<array<long>>")
    graphs = saved(graphs, "vector-graphs")

    asked = usable(queries)
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("query")).withColumn("size", F.size("vector"))
    distinct = saved(distinct.where(F.col("size").isin(list(shards))), "vector-queries")
    blocks = -(-distinct.count() // block) or 1
    sent = distinct.select("query", "vector", "size", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), (shard_count - 1).cast("int"))).alias("part"))
    sent = sent.select(F.struct("size", "part").alias("shard"), "block", "query", "vector")
    served = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asking: pa.Table, serving: pa.Table) -> pa.Table:
        out = {"query": [], "ids": [], "score": []}
        if len(asking) and len(serving):
            matrix, row = _matrix(asking["vector"]), serving.slice(0, 1).to_pylist()[0]
            exact = np.frombuffer(row["vectors"], dtype="<f8").reshape(len(row["ids"]), -1)
            links = [np.frombuffer(level, dtype=np.int32).reshape(len(exact), -1) for level in row["links"]]
            graph = Graph(exact, links, row["entry"])
            smallest = np.array([ids[0] for ids in row["ids"]])
            for query, vector in zip(asking["query"].to_pylist(), matrix):
                near = np.array(graph.nearest(graph.placed(vector), width))
                away = np.sqrt(((exact[near] - vector) ** 2).sum(axis=1))
                for i in np.lexsort((smallest[near], away))[: k + 1]:
                    out["query"].append(query)
                    out["ids"].append(row["ids"][near[i]])
                    out["score"].append(float(away[i]))
        return pa.table(out, schema=pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    found = sent.groupBy("shard", "block").cogroup(served.groupBy("shard", "block")).applyInArrow(search, "query long, ids array<long>, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.select("query", F.explode("ids").alias("vec_id"), "score").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = asked.join(distinct.select("vector", "query"), "vector").select(F.col("vec_id").alias("query_id"), "query")
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    answers = named.join(found, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
