"""Approximate nearest neighbours by cosine, with learned partitions.

On a bounded sample of vectors, a graph links each vector with its nearest ones, and the
graph is cut into parts of about equal size that keep neighbours together. A small
classifier learns to tell a vector's part. It places every vector in its most probable
part and sends each query to several probable parts, where all vectors are compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Distinct vectors that the parts are learnt from at most.
SAMPLE_ROWS = 8_192
GRAPH_NEIGHBOURS = 10
#: Vectors aimed at per part, and the most parts that the sample can teach.
PART_ROWS, MAX_PARTS = 2_000, 128
#: Share of near neighbours that the parts a query is sent to should hold.
RECALL = 0.95
#: Vectors, and queries, that one task compares at a time.
CELL_ROWS = 8_192
QUERY_BLOCK = 256
#: Cosines nearer to each other than this are computed anew before they are ranked.
ROUNDING = 1e-12


class Router(NamedTuple):
    """Softmax regression from a unit vector to its part."""

    weights: np.ndarray
    bias: np.ndarray

    def probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def neighbour_graph(vectors: np.ndarray, neighbours: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Row numbers of each vector's nearest others by cosine, nearest first."""
    unit, found = _unit(vectors), []
    neighbours = min(neighbours, len(unit) - 1)
    for start in range(0, len(unit), QUERY_BLOCK):
        near = unit[start : start + QUERY_BLOCK] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        some = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
        found.append(np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, axis=1), axis=1), axis=1))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Part of each vector: few graph links between parts, none over 10 % larger than the mean.

    Starts from halves along the direction of greatest spread, halved again until there are
    enough, and then moves vectors to where most of their neighbours are while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    unit = _unit(vectors)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        group = groups.pop()
        centred = unit[group] - unit[group].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(along, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for i, group in enumerate(groups):
        part[group] = i
    room = int(np.ceil(1.1 * len(vectors) / parts))
    sizes = np.bincount(part, minlength=parts)
    rows = np.arange(len(vectors))
    for _ in range(rounds):
        links = np.zeros((len(vectors), parts), np.int64)
        np.add.at(links, (rows[:, None], part[graph]), 1)
        np.add.at(links, (graph, part[:, None]), 1)
        best = links.argmax(axis=1)
        gain = links[rows, best] - links[rows, part]
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def learn_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300, rate: float = 20.0) -> Router:
    unit, wanted = _unit(vectors), np.eye(parts)[part]
    weights, bias = np.zeros((unit.shape[1], parts)), np.zeros(parts)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        score = unit @ weights + bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        error = (score / score.sum(axis=1, keepdims=True) - wanted) / len(unit)
        speed = 0.9 * speed - rate * (unit.T @ error)
        bias_speed = 0.9 * bias_speed - rate * error.sum(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    return Router(weights, bias)


def probes_needed(router: Router, vectors: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """Parts that a query must be sent to so that they hold ``recall`` of its neighbours.

    Measured on the sample, whose vectors are sparser and so have farther neighbours than
    the whole table's.
    """
    order = router.probable(vectors, len(router.bias))
    places = np.argsort(order, axis=1)
    needed = places[np.arange(len(vectors))[:, None], order[graph, 0]]
    return int(np.quantile(needed, recall, method="higher")) + 1


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all are zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` nearest ``vectors`` of each query.

    ``queries`` has the same two columns; a row isn't its own neighbour, which is told by
    its id. About ``recall`` of the true neighbours are found. Nearest first, ties by the smaller id; ``score`` is the cosine in double
    precision. Vectors that are null, all zero, or hold a null or non-finite component take
    no part; all others must have the same length. Ids are unique and not null.
    """
    columns = [F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    queries = queries.where(usable(vector_col)).select(*columns)
    # Of equal vectors, only the k + 1 with the smallest ids can be among a query's nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    table = vectors.where(usable(vector_col)).select(*columns).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = table.where("copy = 1")
    rows = distinct.count()
    if not rows:
        return _ranked(queries.where("false").select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")), k, id_col)
    sample = _matrix(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    parts = max(1, min(MAX_PARTS, rows // PART_ROWS, len(sample) // 64))
    if parts > 1:
        graph = neighbour_graph(sample)
        router = learn_router(sample, balanced_parts(sample, graph, parts), parts)
        probes = probes_needed(router, sample, graph[:, :k], recall)
    else:
        router, probes = Router(np.zeros((sample.shape[1], 1)), np.zeros(1)), 1

    def parts_of(count: int) -> Column:
        @F.arrow_udf("array<int>")
        def route(batch: pa.Array) -> pa.Array:
            found = router.probable(_matrix(batch), count) if len(batch) else []
            return pa.array(list(found), pa.list_(pa.int32()))

        return F.explode(route("vector")).alias("part")

    placed = table.select("id", "vector", parts_of(1))
    sent = queries.select("id", "vector", parts_of(probes))
    return _ranked(_compare(placed, sent, k), k, id_col)


def _compare(placed: DataFrame, sent: DataFrame, k: int) -> DataFrame:
    """Nearest vectors of each query in each part; large parts are cut into a grid of cells."""
    blocks = [
        rows.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name)) for rows, name in ((placed, "rows"), (sent, "columns"))
    ]
    grid = F.broadcast(blocks[0].join(blocks[1], "part"))  # one row per part
    own = F.xxhash64("id")
    rows = placed.join(grid, "part").select("part", F.pmod(own, "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "id", "vector")
    columns = sent.join(grid, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(own, "columns").cast("int").alias("column"), "id", "vector")
    cell = ["part", "row", "column"]

    def search(table: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if table.num_rows and queries.num_rows:
            ids, asked = table["id"].to_numpy(), queries["id"].to_numpy()
            vectors, wanted = _matrix(table["vector"]), _matrix(queries["vector"])
            unit, norms = _unit(vectors), np.linalg.norm(vectors, axis=1)
            for start in range(0, len(asked), QUERY_BLOCK):
                names, own = asked[start : start + QUERY_BLOCK], wanted[start : start + QUERY_BLOCK]
                near = _unit(own) @ unit.T
                near[names[:, None] == ids] = -np.inf
                least = -np.partition(-near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                query, other = np.nonzero((near >= least[:, None] - ROUNDING) & (near > -np.inf))
                dots = np.einsum("ij,ij->i", own[query], vectors[other])
                found["query_id"].append(names[query])
                found["id"].append(ids[other])
                found["score"].append(dots / (np.linalg.norm(own, axis=1)[query] * norms[other]))
        return pa.table({name: np.concatenate(x) if x else np.zeros(0, np.float64 if name == "score" else np.int64) for name, x in found.items()})

    return rows.groupBy(*cell).cogroup(columns.groupBy(*cell)).applyInArrow(search, "query_id long, id long, score double")


def _ranked(found: DataFrame, k: int, id_col: str) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
