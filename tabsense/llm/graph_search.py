"""Approximate nearest neighbours with a navigable small-world graph per shard.

Rows are dealt to shards of bounded size. Each shard's graph has layers: all
vectors at the bottom, a random part of each layer in the next one. It is kept as
flat arrays of neighbour numbers. A search descends from the top layer, then
widens at the bottom; the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import saved
from .vectors import beside, best, block_count, blocks, by_hash, fit, unpack, usable

GRAPH_SCHEMA = "block long, ids binary, vectors binary, width int, firsts binary, layers array<struct<nodes: binary, neighbours: binary>>"
FOUND_SCHEMA = "query_id long, vec_id long, score double"
ROWS_AT_ONCE = 1024


def neighbours(points: np.ndarray, degree: int) -> np.ndarray:
    """Flat neighbour lists (rows x 2 * ``degree``, padded with the row itself) of one layer.

    Of each point's nearest, one is chosen unless an earlier choice is nearer
    to it than the point: so links lead in all directions, out of dense groups
    too. Links are then returned, nearest first, as far as there is room.
    """
    count = len(points)
    wide = min(count - 1, 3 * degree)
    own = np.arange(count)
    if wide < 1:
        return np.repeat(own[:, None], 2 * degree, axis=1).astype(np.int32)
    squares = (points ** 2).sum(1)
    chosen = np.full((count, degree), -1)
    for at in range(0, count, ROWS_AT_ONCE):
        rows = own[at:at + ROWS_AT_ONCE]
        apart = squares[rows, None] + squares - 2 * points[rows] @ points.T
        apart[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(apart, wide - 1, axis=1)[:, :wide]
        order = np.take_along_axis(apart, near, 1).argsort(axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        far = np.take_along_axis(apart, near, 1)
        group = points[near]
        between = squares[near][:, :, None] + squares[near][:, None, :] - 2 * group @ group.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for i in range(wide):
            hidden = (taken & (between[:, i] < far[:, i, None])).any(1)
            taken[:, i] = ~hidden & (taken.sum(1) < degree)
        for i in range(wide):  # nearest of the others, where there is room
            taken[:, i] |= taken.sum(1) < degree // 2
        row, column = np.nonzero(taken)
        place = (np.cumsum(taken, axis=1) - 1)[row, column]
        fits = place < degree
        chosen[rows[row[fits]], place[fits]] = near[row[fits], column[fits]]
    start, slot = np.nonzero(chosen >= 0)
    end = chosen[start, slot]
    links = np.unique(np.concatenate([start * count + end, end * count + start]))
    start, end = links // count, links % count
    returned = ~(chosen[start] == end[:, None]).any(1)
    length = squares[start] + squares[end] - 2 * np.einsum("ij,ij->i", points[start], points[end])
    order = np.lexsort((length, returned, start))
    start, end = start[order], end[order]
    place = np.arange(len(start)) - np.searchsorted(start, start)
    fits = place < 2 * degree
    flat = np.repeat(own[:, None], 2 * degree, axis=1)
    flat[start[fits], place[fits]] = end[fits]
    return flat.astype(np.int32)


def build_layers(vectors: np.ndarray, degree: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(nodes, neighbours as node numbers) from the top layer down.

    A further component makes all vectors equally long. Then the nearest by
    distance is also the one with the largest inner product with any query.
    """
    lengths = (vectors ** 2).sum(1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(degree)).astype(int)
    layers = []
    for i in range(level.max(), -1, -1):
        nodes = np.flatnonzero(level >= i)
        layers.append((nodes.astype(np.int32), nodes[neighbours(points[nodes], degree)].astype(np.int32)))
    return layers


def search_layer(queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, flat: np.ndarray, entry: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes found for each query from its entries, best first, and their inner products.

    All queries step together: each visits the neighbours of its best node not
    yet visited, until its best ``width`` nodes have all been.
    """
    row_of = np.zeros(len(vectors), np.int64)
    row_of[nodes] = np.arange(len(nodes))
    count = len(queries)
    every = np.arange(count)
    seen = np.zeros((count, len(vectors)), bool)
    beam = np.full((count, width), -1, np.int64)
    score = np.full((count, width), -np.inf)
    done = np.ones((count, width), bool)
    first = entry[:, :width]
    beam[:, :first.shape[1]], done[:, :first.shape[1]] = first, first < 0
    score[:, :first.shape[1]] = np.where(first >= 0, np.einsum("qd,qnd->qn", queries, vectors[first]), -np.inf)
    np.put_along_axis(seen, np.maximum(first, 0), True, 1)
    active = every
    while len(active):
        next_at = np.where(done[active], -np.inf, score[active]).argmax(1)
        active, next_at = active[~done[active, next_at]], next_at[~done[active, next_at]]
        if not len(active):
            break
        done[active, next_at] = True
        around = np.sort(flat[row_of[beam[active, next_at]]], axis=1).astype(np.int64)
        new = ~seen[active[:, None], around]
        new[:, 1:] &= around[:, 1:] != around[:, :-1]
        seen[active[:, None], around] = True
        products = np.where(new, np.einsum("qd,qnd->qn", queries[active], vectors[around]), -np.inf)
        all_scores = np.concatenate([score[active], products], 1)
        keep = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
        score[active] = np.take_along_axis(all_scores, keep, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], around], 1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], 1), keep, 1)
    beam[score == -np.inf] = -1
    return beam, score


def search(queries: np.ndarray, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    entry = np.repeat(layers[0][0][:1].astype(np.int64)[None], len(queries), axis=0)
    for nodes, flat in layers[:-1]:
        entry, _ = search_layer(queries, vectors, nodes, flat, entry, 4)
    return search_layer(queries, vectors, *layers[-1], entry, width)


def build_index(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", degree: int = 16,
                shard_rows: int = 8192, seed: int = 7) -> tuple[DataFrame, int]:
    """A table with one graph per shard, and how many shards there are.

    Every row with a usable vector is indexed. Equal vectors of a shard are one
    node; ``firsts`` says where each node's ids begin.
    """
    rows = rows.where(usable(F.col(vector_column)))
    shards = block_count(rows, shard_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, *parts = (batch.column(c)[i] for c in ("block", "ids", "vectors", "width"))
                ids, vectors = unpack(*parts)
                distinct, node = np.unique(vectors + 0.0, axis=0, return_inverse=True)
                order = np.lexsort((ids, node.ravel()))
                firsts = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
                layers = [{"nodes": n.tobytes(), "neighbours": f.tobytes()} for n, f in build_layers(distinct, degree, seed)]
                yield pa.record_batch({
                    "block": pa.array([block.as_py()], pa.int64()), "ids": pa.array([ids[order].tobytes()], pa.binary()),
                    "vectors": pa.array([distinct.tobytes()], pa.binary()), "width": pa.array([distinct.shape[1]], pa.int32()),
                    "firsts": pa.array([firsts.astype(np.int64).tobytes()], pa.binary()),
                    "layers": pa.array([layers], pa.list_(pa.struct([("nodes", pa.binary()), ("neighbours", pa.binary())])))})

    return blocks(by_hash(rows, id_column, shards), id_column, vector_column).mapInArrow(run, GRAPH_SCHEMA), shards


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            width: int = 160, query_rows: int = 2048, **how) -> DataFrame:
    """For each query the ``k`` nearest of ``rows`` that the graphs find: largest inner product, in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to smaller ids, and a row is no result of a query with its own id.
    A larger ``width`` finds more at more cost. Vectors that are null, empty, zero
    or hold null or non-finite components take no part; shorter vectors count as
    continued with zeros; repeated rows are one row. Other columns are ignored; without
    queries or rows there are no results.
    """
    def prepared(table: DataFrame) -> DataFrame:
        some = F.exists(vector_column, lambda x: x != 0)
        return table.where(usable(F.col(vector_column)) & some).select(id_column, vector_column).dropDuplicates([id_column])

    queries = prepared(queries)
    index, shards = build_index(prepared(rows), id_column, vector_column, **how)
    query_blocks = blocks(by_hash(queries, id_column, block_count(queries, query_rows)), id_column, vector_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, asked = unpack(*(batch.column(c)[i] for c in ("q_ids", "q_vectors", "q_width")))
                width_ = batch.column("width")[i].as_py()
                vectors = np.frombuffer(batch.column("vectors")[i].as_py(), np.float64).reshape(-1, width_)
                ids, firsts = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("ids", "firsts"))
                layers = []
                for layer in batch.column("layers")[i].as_py():
                    nodes = np.frombuffer(layer["nodes"], np.int32)
                    layers.append((nodes, np.frombuffer(layer["neighbours"], np.int32).reshape(len(nodes), -1)))
                nodes, scores = search(fit(asked, width_), vectors, layers, max(width, k + 1))
                nodes, scores = nodes[:, :k + 1], scores[:, :k + 1]
                query, place = np.nonzero(nodes >= 0)
                node, score = nodes[query, place], scores[query, place]
                copies = np.minimum(firsts[node + 1] - firsts[node], k + 1)  # smallest ids first; more can't be among the best
                nth = np.arange(copies.sum()) - np.repeat(copies.cumsum() - copies, copies)
                found = ids[np.repeat(firsts[node], copies) + nth]
                asking, score = query_ids[np.repeat(query, copies)], np.repeat(score, copies)
                other = found != asking
                yield pa.record_batch({"query_id": asking[other], "vec_id": found[other], "score": score[other]})

    return best(beside(query_blocks, saved(index), shards).mapInArrow(run, FOUND_SCHEMA), k)
