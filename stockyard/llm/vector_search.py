"""Nearest neighbours by inner product, searched in pruned proximity graphs.

Vectors are dealt into shards of bounded size, and each shard into groups of similar length. Each
group gets a directed graph: greedy searches propose neighbours for every vector, and pruning drops
a neighbour when one already kept is closer to it, so that the edges lead in different directions.
Graphs are built once and stored; every query walks every graph, and the best of all win. Equal vectors
are indexed once and unfolded at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import settled

DEGREE = 32
#: How much closer to a kept neighbour a candidate must be to be dropped.
RELAX = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 96
#: Candidates whose edges are followed at once.
WIDTH = 4
SHARD_VECTORS = 8192
QUERY_BLOCK = 20_000
#: How many times longer than the shortest the longest vector of a graph may be.
LENGTHS = 8
_BATCH = 512


def _distances(points: np.ndarray, squares: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances, less the query's own square, of each query to the points named in its row of ``ids``."""
    return squares[ids] - 2 * np.einsum("qnd,qd->qn", points[ids], queries)


def beam_search(
    points: np.ndarray, edges: np.ndarray, start: np.ndarray, queries: np.ndarray, beam: int, by_product: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the nearest points found for each query, nearest first; with ``by_product``
    those with the largest inner product are the nearest."""
    squares = np.zeros(len(points), points.dtype) if by_product else np.einsum("nd,nd->n", points, points)
    ids = np.tile(start, (len(queries), 1))
    near = _distances(points, squares, queries, ids)
    followed = np.zeros(ids.shape, bool)
    rows = np.arange(len(queries))[:, None]
    while True:
        waiting = np.where(followed, np.inf, near)
        if not np.isfinite(waiting).any():
            break
        picked = np.argsort(waiting, axis=1)[:, :WIDTH]
        fresh = np.isfinite(waiting[rows, picked])
        followed[rows, picked] = True
        new = np.where(fresh[:, :, None], edges[ids[rows, picked]], -1).reshape(len(queries), -1)
        new.sort(axis=1)
        again = (new == -1) | np.concatenate([np.zeros((len(new), 1), bool), new[:, 1:] == new[:, :-1]], axis=1)
        gap = np.where(again, np.inf, _distances(points, squares, queries, np.maximum(new, 0)))
        ids, near = np.concatenate([ids, new], axis=1), np.concatenate([near, gap], axis=1)
        followed = np.concatenate([followed, again], axis=1)
        # A point met twice has the same distance twice; the copy followed already comes first.
        order = np.lexsort((~followed, ids, near), axis=1)
        ids, near, followed = ids[rows, order], near[rows, order], followed[rows, order]
        twice = np.concatenate([np.zeros((len(ids), 1), bool), ids[:, 1:] == ids[:, :-1]], axis=1)
        near[twice], followed[twice] = np.inf, True
        order = np.argsort(near, axis=1, kind="stable")[:, :beam]
        ids, near, followed = ids[rows, order], near[rows, order], followed[rows, order] | np.isinf(near[rows, order])
    return np.where(np.isfinite(near), ids, -1), near


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours, -1 where there are fewer, for each point of ``own`` from its row of candidates."""
    usable = (candidates >= 0) & (candidates != own[:, None])
    vectors = points[np.maximum(candidates, 0)]
    gap = np.where(usable, ((vectors - points[own][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(gap, axis=1, kind="stable")
    rows = np.arange(len(own))[:, None]
    candidates, gap, vectors = candidates[rows, order], gap[rows, order], vectors[rows, order]
    squares = np.einsum("qnd,qnd->qn", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    alive, count = np.isfinite(gap), np.zeros(len(own), np.int64)
    kept = np.full((len(own), degree), -1, np.int64)
    for i in range(candidates.shape[1]):
        take = np.flatnonzero(alive[:, i] & (count < degree))
        kept[take, count[take]] = candidates[take, i]
        count[take] += 1
        alive[take] &= RELAX * between[take, i] > gap[take]
    return kept


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(edges, starts): the neighbours of every point, padded by repetition, and the points where searches begin."""
    rng, count = np.random.default_rng(seed), len(points)
    degree = min(DEGREE, max(count - 1, 1))
    starts = np.unique(np.append(rng.integers(0, count, 16), ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin()))
    edges = rng.integers(0, count, (count, degree))
    for own in np.array_split(rng.permutation(count), -(-count // _BATCH)):
        found, _ = beam_search(points, edges, starts, points[own], BUILD_BEAM)
        kept = robust_prune(points, own, np.concatenate([found, edges[own]], axis=1), degree)
        edges[own] = np.where(kept >= 0, kept, own[:, None])
        # The way back: each neighbour considers the new point beside those it has.
        source, target = np.repeat(own, degree), kept.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        named, first, many = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(named), int(min(many.max(initial=0), 4 * degree))), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, many)
        fits = place < wide.shape[1]
        wide[np.repeat(np.arange(len(named)), many)[fits], place[fits]] = source[fits]
        for part in np.array_split(np.arange(len(named)), -(-len(named) // _BATCH) or 1):
            kept = robust_prune(points, named[part], _distinct(np.concatenate([wide[part], edges[named[part]]], axis=1)), degree)
            edges[named[part]] = np.where(kept >= 0, kept, named[part][:, None])
    return edges, starts


def _distinct(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in the same directions, and the logarithms of the lengths they had."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return vectors / length, (np.log(largest) + np.log(length))[:, 0]


def length_groups(lengths: np.ndarray) -> list[np.ndarray]:
    """Places of the vectors of each group, longest first, given the logarithms of their lengths."""
    order = np.argsort(-lengths, kind="stable")
    groups, at = [], 0
    while at < len(order):
        end = at + int(np.searchsorted(-lengths[order[at:]], np.log(LENGTHS) - lengths[order[at]], side="right"))
        groups.append(order[at:end])
        at = end
    return groups


def _groups(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places, points, lengths) of each group; only ratios of lengths matter in it, so its longest vector gets length 1."""
    directions, lengths = _scaled(vectors)
    for own in length_groups(lengths):
        share = np.exp(lengths[own] - lengths[own[0]])[:, None]
        yield own, (directions[own] * share).astype(np.float32), share


def product_graphs(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(edges, starts) of each group's graph, both empty for a group small enough to be compared whole."""
    graphs = []
    for own, points, share in _groups(vectors):
        if len(own) <= SEARCH_BEAM:
            graphs.append((np.zeros((0, 0), np.int64), np.zeros(0, np.int64)))
        else:
            # One more dimension gives all points the same length: near points then have large products with the same queries.
            graphs.append(build_graph(np.column_stack([points, np.sqrt(np.maximum(1 - share**2, 0))]).astype(np.float32)))
    return graphs


def product_search(vectors: np.ndarray, graphs: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first query, places of vectors with the largest inner products found, -1 where
    there are fewer) for each batch of queries and each group of vectors."""
    asked = _scaled(queries)[0].astype(np.float32)
    for (own, points, _), (edges, starts) in zip(_groups(vectors), graphs, strict=True):
        for at in range(0, len(asked), _BATCH):
            part = asked[at : at + _BATCH]
            if len(starts):
                found, _ = beam_search(points, edges, starts, part, SEARCH_BEAM, by_product=True)
                yield at, np.where(found >= 0, own[found], -1)
            else:
                yield at, np.tile(own, (len(part), 1))


INDEX = "shard int, points binary, vectors binary, graphs array<struct<edges: binary, starts: binary>>"


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors of a shard and their graphs."""
    vectors = np.stack(rows["v"].tolist()).astype(np.float64)
    graphs = [{"edges": e.astype(np.int32).tobytes(), "starts": s.astype(np.int32).tobytes()} for e, s in product_graphs(vectors)]
    points = rows["point"].to_numpy(np.int64).tobytes()
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "points": [points], "vectors": [vectors.tobytes()], "graphs": [graphs]})


def _read_shard(row: pd.Series) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(ids, vectors, graphs) of an indexed shard."""
    points = np.frombuffer(row["points"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(points), -1)
    groups = zip(row["graphs"], _groups(vectors), strict=True)
    graphs = [(np.frombuffer(g["edges"], np.int32).reshape(len(own) if g["edges"] else 0, -1 if g["edges"] else 0), np.frombuffer(g["starts"], np.int32)) for g, (own, *_) in groups]
    return points, vectors, graphs


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v): rows with a key and a vector of finite numbers, not all zero, of the commonest length; one for each key."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common["n"] if common else 0)).groupBy("id").agg(F.min("v").alias("v"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries``, the ``count`` rows of ``vectors``
    with the largest inner product that the search finds, the query's own row excepted.

    Scores are exact, in double precision; ties go to the smaller id. ``queries`` is a subset of
    ``vectors``. Rows without a key, and vectors that are NULL, zero, of another length or hold NULL
    or non-finite numbers, take no part. Rows that share a key count as one, with the smallest of their
    vectors. With fewer candidates than ``count`` all are returned.
    """
    rows = _usable(vectors, key, vector)
    first = Window.partitionBy("v").orderBy("id")
    copies = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= count + 1)
    distinct = settled(copies.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    asked = settled(_usable(queries, key, vector).join(distinct, "v").select(F.col("id").alias("query_id"), "point", "v"))
    points = asked.groupBy("point").agg(F.first("v").alias("v"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if index.empty or block.empty:
            return pd.DataFrame({"point": [], "near": [], "score": []})
        ids, exact, graphs = _read_shard(index.iloc[0])
        wanted = np.stack(block["v"].tolist()).astype(np.float64)
        out = []
        for at, found in product_search(exact, graphs, wanted):
            part = wanted[at : at + _BATCH]
            score = np.where(found >= 0, np.einsum("qnd,qd->qn", exact[found], part), -np.inf)
            best = np.argsort(-score, axis=1, kind="stable")[:, : count + 1]
            query, place = np.nonzero(np.isfinite(np.take_along_axis(score, best, axis=1)))
            near = found[query, best[query, place]]
            out.append(pd.DataFrame({"point": block["point"].to_numpy()[at + query], "near": ids[near], "score": score[query, best[query, place]]}))
        return pd.concat(out)

    shard = F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int")
    built = settled(distinct.select("point", "v", shard.alias("shard")).repartition(shards, "shard").groupBy("shard").applyInPandas(_index_shard, INDEX))
    index = built.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = points.select("point", "v", F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    near = index.repartition(shards * blocks, "shard", "block").groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(search, "point long, near long, score double")
    best = Window.partitionBy("point").orderBy(F.desc("score"), "near")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= count + 1).drop("n")
    unfolded = near.join(distinct.select(F.col("point").alias("near"), "ids"), "near").select("point", "score", F.explode("ids").alias("vec_id"))
    # Copies of a query share its neighbours, so only the nearest few are kept before they are handed out.
    shared = unfolded.withColumn("n", F.row_number().over(Window.partitionBy("point").orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= count + 1)
    own = asked.select("query_id", "point").join(shared.drop("n"), "point").where("query_id != vec_id")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
