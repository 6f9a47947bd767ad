"""Approximate nearest neighbours by cosine over balanced posting lists.

A sample of the vectors is halved again and again, always evenly, until lists have the
size asked for; the means of the parts are the centroids. Every vector goes to the list of
its nearest centroid and, near a boundary, to further lists whose distance is within a
ratio of the nearest. A query finds its centroids through a neighbour graph held in memory
and keeps those within a distance ratio. How many it needs depends on the table, so that is
measured first: some queries are compared with all rows, and the limits are set to reach
the lists that hold their true neighbours. Lists and queries then meet by shuffle, long lists
in parts, and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.workers import received, send
from portolan.session import shared_dir

_PART_ROWS = 8192


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Unit centroids of ``lists`` (or up to twice as many) equally large parts of unit vectors."""
    draw, parts = np.random.default_rng(seed), [sample]
    while len(parts) < lists:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a, b = part[draw.choice(len(part), 2, replace=False)]
            for _ in range(6):
                nearer = np.argsort(part @ (a - b), kind="stable")
                low, high = part[nearer[: len(part) // 2]], part[nearer[len(part) // 2 :]]
                a, b = high.mean(0), low.mean(0)
            halves += [low, high]
        if len(halves) == len(parts):
            break
        parts = halves
    means = np.array([p.mean(0) for p in parts if len(p)])
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Finds the centroids nearest to a unit vector by best-first search over a neighbour graph."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        near = min(degree, len(centroids) - 1)
        self.edges = np.zeros((len(centroids), near), np.int32)
        for start in range(0, len(centroids), 1024):
            block = centroids[start : start + 1024] @ centroids.T
            block[np.arange(len(block)), np.arange(start, start + len(block))] = -2
            self.edges[start : start + 1024] = np.argsort(-block, axis=1)[:, :near]
        # Entries spread over all centroids, so that every region of the graph is reached.
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, min(len(centroids), 64)).astype(int))

    def nearest(self, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``count`` centroids, nearest first, and their distances."""
        seen = np.zeros(len(self.centroids), bool)
        seen[self.entries] = True
        first = self.centroids[self.entries] @ vector
        ahead = [(-s, int(i)) for s, i in sorted(zip(first, self.entries), reverse=True)[:8]]
        best: list[tuple[float, int]] = []
        for s, i in zip(first, self.entries):
            heappush(best, (s, int(i)))
            if len(best) > count:
                heappop(best)
        while ahead:
            score, node = heappop(ahead)
            if len(best) == count and -score < best[0][0]:
                break
            new = self.edges[node][~seen[self.edges[node]]]
            seen[new] = True
            for s, i in zip(self.centroids[new] @ vector, new):
                if len(best) < count or s > best[0][0]:
                    heappush(ahead, (-s, int(i)))
                    heappush(best, (s, int(i)))
                    if len(best) > count:
                        heappop(best)
        found = sorted(best, key=lambda x: (-x[0], x[1]))
        return np.array([i for _, i in found]), _distance(np.array([s for s, _ in found]))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _unit(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best of ``vectors`` for each query but itself: query id, id and cosine; ties to the smaller id."""
    found = []
    lengths = np.sqrt((vectors * vectors).sum(1))
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        rough = some @ (vectors / lengths[:, None]).T / np.linalg.norm(some, axis=1)[:, None]
        rough[query_ids[start : start + 256][:, None] == ids] = -9
        edge = np.partition(rough, -count, axis=1)[:, -count] if count < len(ids) else np.full(len(some), -8)
        for row, (query, least) in enumerate(zip(some, edge)):
            near = np.flatnonzero(rough[row] >= max(least - 1e-9, -8))
            exact = (vectors[near] * query).sum(1) / (lengths[near] * np.sqrt((query * query).sum()))
            order = np.lexsort((ids[near], -exact))[:count]
            found.append((np.full(len(order), query_ids[start + row]), ids[near][order], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def search_limits(
    graph: CentroidGraph, queries: np.ndarray, neighbours: list[np.ndarray], copies: int, boundary_ratio: float, recall: float
) -> tuple[int, float]:
    """How many lists, and up to which distance ratio, unit ``queries`` must search to meet ``recall`` of their ``neighbours``.

    ``neighbours`` holds the unit vectors of the true neighbours of each query."""
    places, ratios = [], []
    for query, near in zip(queries, neighbours):
        distance = _distance(graph.centroids @ query)
        place = np.empty(len(distance), int)
        place[np.argsort(distance, kind="stable")] = np.arange(1, len(distance) + 1)
        for vector in near:
            held, apart = graph.nearest(vector, copies)
            held = held[apart <= boundary_ratio * apart[0] + 1e-9]
            first = held[np.argmin(place[held])]
            places.append(place[first])
            ratios.append(distance[first] / max(distance.min(), 1e-9))
    if not places:
        return 1, 1.0
    # Each limit may lose half of what may be missed.
    at = (1 + recall) / 2
    return int(np.quantile(places, at, method="higher")), float(np.quantile(ratios, at, method="higher"))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = 5,
    list_rows: int = 256,
    max_lists: int = 16_384,
    sample_rows: int = 50_000,
    copies: int = 6,
    boundary_ratio: float = 1.15,
    probes: int = 96,
    probe_ratio: float = 2.0,
    recall: float = 0.95,
    measured_queries: int = 200,
) -> DataFrame:
    """The ``count`` nearest other rows found for each row that ``is_query`` picks, among all rows.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Null and zero vectors, those with null or
    non-finite components and those of another length than most take no part. Rows that
    share an id count once in a result. ``sample_rows`` bounds the rows that centroids are
    fitted on; every row is indexed and every list searched whole. ``probes`` and
    ``probe_ratio`` are the least limits of the search; they rise until about
    ``measured_queries`` queries find ``recall`` of their neighbours among all rows."""
    spark = vectors.sparkSession
    shared_dir(spark)
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(finite & F.exists(value, lambda x: x != 0)).select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("query"))
    sizes = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = f"query_id long, rank int, `{id_col}` long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("v") == sizes.width)
    rows = sizes["count"]
    drawn = usable.select("v").sample(min(1.0, sample_rows / rows), seed=1).toArrow().column("v").combine_chunks()
    sample = _unit(drawn) if len(drawn) else np.eye(1, sizes.width)
    lists = min(max_lists, max(1, rows // list_rows), max(1, len(sample) // 4))
    centroids = CentroidGraph(balanced_centroids(np.unique(sample, axis=0), lists))
    graph = send(spark, centroids)
    needed = search_limits(centroids, *_true_neighbours(usable, count, measured_queries), copies, boundary_ratio, recall)
    probes, probe_ratio = max(probes, needed[0]), max(probe_ratio, needed[1])

    def placed(limit: int, ratio: float, filled: np.ndarray | None = None):
        """Rows by list. With ``filled``, the rows that each list has, the nearest lists are kept
        beyond the ratio too until they are sure to hold ``count`` other rows."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                chosen = []
                for vector in _unit(batch.column(1)):
                    near, distance = received(graph).nearest(vector, limit)
                    within = distance <= ratio * distance[0] + 1e-9
                    if filled is not None:
                        # A row is in up to ``copies`` lists.
                        within |= np.cumsum(filled[near]) - filled[near] < copies * (count + 1)
                    chosen.append(near[within])
                lengths = np.array([len(c) for c in chosen])
                rows = pa.array(np.repeat(np.arange(batch.num_rows), lengths))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen), pa.int32()), batch.column(0).take(rows), batch.column(1).take(rows)], ["list", "id", "v"])

        return place

    kept = "list int, id long, v array<double>"
    postings = usable.select("id", "v").mapInArrow(placed(copies, boundary_ratio), kept).checkpoint()
    filled = np.zeros(len(centroids.centroids), np.int64)
    for row in postings.groupBy("list").count().collect():
        filled[row.list] = row["count"]
    asked = usable.where("query").select("id", "v").mapInArrow(placed(probes, probe_ratio, filled), kept).checkpoint()

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / _PART_ROWS).cast("int").alias(name))

    split = parts(postings, "list_parts").join(parts(asked, "query_parts"), "list").checkpoint()
    own = {"list_part": F.pmod(F.xxhash64("id"), F.col("list_parts")).cast("int"), "query_part": F.pmod(F.xxhash64("id"), F.col("query_parts")).cast("int")}
    every = {side: F.explode(F.sequence(F.lit(0), F.col(f"{side}s") - 1)) for side in own}
    held = postings.join(split, "list").withColumn("list_part", own["list_part"]).withColumn("query_part", every["query_part"])
    posed = asked.join(split, "list").withColumn("query_part", own["query_part"]).withColumn("list_part", every["list_part"])

    def matched(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = []
        for table in (left.combine_chunks(), right.combine_chunks()):
            flat = [c.flatten().to_numpy() for c in table.column("v").chunks]
            sides += [np.concatenate(flat).reshape(table.num_rows, -1) if flat else np.zeros((0, 1)), table.column("id").to_numpy()]
        empty = not len(sides[1]) or not len(sides[3])
        found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0)) if empty else best_matches(*sides, count)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    keys = ("list", "list_part", "query_part")
    columns = [*keys, "id", "v"]
    found = posed.select(*columns).groupBy(*keys).cogroup(held.select(*columns).groupBy(*keys)).applyInArrow(matched, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _true_neighbours(usable: DataFrame, count: int, measured: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """About ``measured`` queries and their ``count`` nearest rows among all, as unit vectors."""
    asked = usable.where("query").select("id", "v")
    drawn = asked.orderBy(F.xxhash64("id"), "id").limit(measured).collect()
    if not drawn:
        return np.zeros((0, 1)), []
    queries, query_ids = np.array([r.v for r in drawn]), np.array([r.id for r in drawn])
    sent = send(usable.sparkSession, (queries, query_ids))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = best_matches(*received(sent), _unit(batch.column(1)), batch.column(0).to_numpy(), count)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "id", "score"])

    found = usable.select("id", "v").mapInArrow(compared, "query long, id long, score double").groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= count).select("query", "id")
    near: dict[int, list] = {}
    for row in usable.select("id", "v").join(F.broadcast(best), "id").collect():
        near.setdefault(row.query, []).append(np.array(row.v) / np.linalg.norm(row.v))
    return queries / np.linalg.norm(queries, axis=1, keepdims=True), [np.array(near.get(i, [])) for i in query_ids.tolist()]
