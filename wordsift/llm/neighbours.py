"""Nearest vectors by cosine: a hierarchical navigable small-world graph for each shard.

The vectors are spread over shards of bounded size.  Each shard's graph has
levels: all vectors on the lowest, and about one in ``LINKS`` of each level on the
next.  A level's vectors link to near ones in different directions, kept as rows of
one flat array.  As a shard is bounded, the candidates for links come from matrix
products over the whole level instead of one insertion after the other.  Further
links go to the nearest of a random part of the level, so that they also lead out of
a tight group that holds all of a vector's nearest.

A search goes down from the top level.  On each it follows the links of the best
vectors found until none gets nearer, and starts the next level from several of them.
All queries of a block take their steps together.  Queries go to all shards in
blocks of bounded size; each shard returns its nearest, and these are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, record_batch

SHARD_ROWS = 8192
LINKS = 16
CANDIDATES = 64
# Links to the nearest of so many vectors drawn at random.
FAR_LINKS, DRAWN = 8, 512
# Vectors from which a search starts on a level.
STARTS = 16
# Vectors that a search keeps in view.
BEAM = 96
QUERY_ROWS = 20_000
# Queries that take their steps together.
STEP_ROWS = 512


class Graph:
    """Levels from the lowest up: the numbers of a level's vectors, and for each a row of links (-1: none)."""

    def __init__(self, vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 17) -> Graph:
        """``vectors`` have length one."""
        height = np.random.default_rng(seed).exponential(1 / math.log(LINKS), len(vectors)).astype(int)
        levels, members = [], np.arange(len(vectors))
        while len(members):
            links = link(vectors[members], 2 * LINKS if not levels else LINKS)
            levels.append((members, np.where(links >= 0, members[links], -1)))
            members = np.flatnonzero(height >= len(levels))
        return cls(vectors, levels)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Numbers of the vectors found for each query, nearest first; -1 where fewer are there."""
        top = self.levels[-1][0][:SHARD_ROWS // LINKS]
        best = top[np.argsort(-(queries @ self.vectors[top].T), axis=1)[:, :STARTS]]
        for level in range(len(self.levels) - 1, 0, -1):
            best = self.spread(queries, best, STARTS, level)
        return self.spread(queries, best[:, :beam], beam, 0)

    def scores(self, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(at >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[at]), -np.inf)

    def spread(self, queries: np.ndarray, start: np.ndarray, beam: int, level: int) -> np.ndarray:
        """Best-first search on one level from some vectors for each query (-1: none)."""
        (members, links), rows = self.levels[level], np.arange(len(queries))
        place = np.zeros(len(self.vectors), int)
        place[members] = np.arange(len(members))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for -1
        seen[rows[:, None], start] = seen[:, -1:] = True
        found = np.full((len(queries), beam), -1)
        found[:, :start.shape[1]] = start
        near = np.full(found.shape, -np.inf)
        near[:, :start.shape[1]] = self.scores(queries, start)
        opened = np.zeros(found.shape, bool)
        live = rows
        while len(live):
            waiting = np.where(opened[live], -np.inf, near[live])
            k = waiting.argmax(axis=1)
            more = waiting[np.arange(len(live)), k] > -np.inf
            live, k = live[more], k[more]
            if not len(live):
                break
            opened[live, k] = True
            around = links[place[found[live, k]]]
            around = np.where(seen[live[:, None], around], -1, around)
            seen[live[:, None], around] = True
            all_at = np.concatenate([found[live], around], axis=1)
            all_near = np.concatenate([near[live], self.scores(queries[live], around)], axis=1)
            all_opened = np.concatenate([opened[live], np.zeros(around.shape, bool)], axis=1)
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            found[live], near[live], opened[live] = (np.take_along_axis(x, keep, 1) for x in (all_at, all_near, all_opened))
        order = np.argsort(-near, axis=1, kind="stable")
        return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1)


def link(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links of each vector.

    Half of them go to near vectors of which none is nearer to another chosen one
    than to the vector itself, so they lead into different directions; the rest to
    vectors that chose this one, and then to the nearest left.  ``FAR_LINKS`` more
    are chosen like the first half, from vectors drawn at random.
    """
    n, width = len(vectors), min(CANDIDATES, len(vectors) - 1)
    links, far = np.full((n, most), -1), np.full((n, FAR_LINKS), -1)
    rng = np.random.default_rng(n)
    if width < 1:
        return links
    chosen = np.zeros((n, width), bool)
    near = np.empty((n, width), int)
    for at in range(0, n, 512):
        block = vectors[at:at + 512]
        scores = block @ vectors.T
        scores[np.arange(len(block)), np.arange(at, at + len(block))] = -np.inf
        near[at:at + 512], chosen[at:at + 512] = apart(vectors, scores, np.arange(n), width, most // 2)
        drawn = rng.choice(n, min(n, DRAWN), replace=False)
        part, picked = apart(vectors, scores[:, drawn], drawn, min(width, len(drawn) - 1), FAR_LINKS)
        row, k = np.nonzero(picked)
        far[at + row, (picked.cumsum(axis=1) - 1)[row, k]] = part[row, k]
    source, k = np.nonzero(chosen)
    target = near[source, k]
    rest_source, rest_k = np.nonzero(~chosen)
    rest = near[rest_source, rest_k]
    # Own choice first, then who chose it, then others by nearness; the first of a repeated pair counts.
    a = np.concatenate([source, target, rest_source])
    b = np.concatenate([target, source, rest])
    rank = np.concatenate([k, width + k, 2 * width + rest_k])
    order = np.lexsort([rank, a])
    a, b = a[order], b[order]
    first = np.unique(a * n + b, return_index=True)[1]
    first.sort()
    a, b = a[first], b[first]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < most
    links[a[fits], place[fits]] = b[fits]
    known = np.stack([(links == far[:, k, None]).any(axis=1) for k in range(FAR_LINKS)], axis=1)
    return np.concatenate([links, np.where(known, -1, far)], axis=1)


def apart(vectors: np.ndarray, scores: np.ndarray, names: np.ndarray, width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best of the named vectors for each row of scores, and which up to ``most`` of them lie in different directions."""
    part = np.argpartition(-scores, width - 1, axis=1)[:, :width]
    own = np.take_along_axis(scores, part, 1)
    order = np.argsort(-own, axis=1)
    part, own = names[np.take_along_axis(part, order, 1)], np.take_along_axis(own, order, 1)
    between = np.einsum("qad,qbd->qab", vectors[part], vectors[part])
    picked = np.zeros(part.shape, bool)
    for k in range(width):
        hidden = (picked & (between[:, k] > own[:, k, None])).any(axis=1)
        picked[:, k] = ~hidden & (picked.sum(axis=1) < most)
    return part, picked


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined part, and not all zeros."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def build_graphs(rows: DataFrame, k: int) -> DataFrame:
    """The graph of each shard, with its vectors and the ids of each.

    Equal vectors are one point of the graph.  It keeps their ``k`` + 1 smallest
    ids: a query wants ``k`` besides its own, and smaller ids win ties.
    """
    ranked = rows.withColumn("nth", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    points = ranked.groupBy("vector").agg(F.collect_set("vec_id").alias("ids")).withColumn("size", F.size("vector"))
    points = points.checkpoint()
    shards = math.ceil(points.count() / SHARD_ROWS)
    schema = "size int, ids array<array<bigint>>, vectors binary, members array<binary>, links array<binary>"
    to = arrow_schema(schema)

    def build(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        vectors = matrix(table["vector"], size)
        graph = Graph.build(unit(vectors))
        row = (size, table["ids"].to_pylist(), vectors.tobytes(), [m.astype(np.int32).tobytes() for m, _ in graph.levels],
               [x.astype(np.int32).tobytes() for _, x in graph.levels])
        return pa.Table.from_batches([record_batch([row], to)])

    sharded = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(1, shards))))
    return sharded.groupBy("size", "shard").applyInArrow(build, schema).checkpoint()


def nearest(queries: DataFrame, rows: DataFrame, k: int = 5, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, their cosine.

    Both tables have ``vec_id`` and ``embedding``.  A row with the query's own id
    is none of its neighbours; ties go to the smaller id.  Vectors without a
    direction (``usable``) and rows without an id take no part, repeated rows
    count once, and vectors of different sizes are never compared.
    """
    def clean(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return table.where(F.col("vec_id").isNotNull() & usable(vector)).select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))

    graphs = build_graphs(clean(rows), k)
    asked = clean(queries).distinct().checkpoint()
    blocks = math.ceil(asked.count() / query_rows)
    schema = "query_id bigint, vec_id bigint, score double"
    to = arrow_schema(schema)
    found = queries.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow()
        shared = queries.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(v) for v in shared.value["vector"]])
            for batch in batches:
                for size, ids, data, members, links in zip(*(c.to_pylist() for c in batch.columns)):
                    own = shared.value.filter(pa.array(sizes == size))
                    if own.num_rows:
                        vectors = np.frombuffer(data).reshape(-1, size)
                        levels = [(np.frombuffer(m, np.int32), np.frombuffer(x, np.int32).reshape(len(m) // 4, -1)) for m, x in zip(members, links)]
                        yield from answers(Graph(unit(vectors), levels), vectors, ids, own["vec_id"].to_numpy(), matrix(own["vector"], size))

        def answers(graph: Graph, vectors: np.ndarray, ids: list[list[int]], query_ids: np.ndarray, asked: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(asked), STEP_ROWS):
                some = asked[at:at + STEP_ROWS]
                out = []
                for query_id, query, near in zip(query_ids[at:at + STEP_ROWS].tolist(), some, graph.search(unit(some))):
                    near = near[near >= 0]
                    scores = cosine(query, vectors[near])
                    best = sorted((-score, i) for score, n in zip(scores.tolist(), near) for i in ids[n] if i != query_id)
                    out += [(query_id, i, -score) for score, i in best[:k]]
                yield record_batch(out, to)

        found = found.unionByName(graphs.mapInArrow(search, schema))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """In double precision, each vector by itself, so that equal vectors score alike."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))
