"""Nearest vectors by inner product, found with a forest of random-projection trees.

Every tree halves the vectors again and again by planes between two random vectors of a
sample. A query walks all trees at once: a shared priority queue always opens the branch whose
planes the query is farthest inside of, or least far outside of, whatever tree it is in. The
vectors in the leaves that it reaches are compared exactly.

How many leaves a query opens isn't guessed: the true neighbours of some queries are found by
comparing those with all rows, and the number is the smallest with which the trees would have
found the wanted share. Vectors without any structure need about half of all leaves; clustered
ones need few.

Vectors of a leaf and queries that open it travel in packs of about a megabyte, and a leaf of
any size is several packs. Equal vectors are one entry with the ids that can come up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barline.llm import arrow
from barline.session import run_path, write_table

TREES = 4
LEAF_ROWS = 2048        # vectors aimed at in a leaf
SAMPLE_ROWS = 32_768    # vectors that the planes are fitted on, at most
SAMPLE_IN_LEAF = 16     # so many of them stay in a leaf at least
TEST_QUERIES = 256      # queries that say how many leaves to open, at most
RECALL = 0.95           # share of their true neighbours to find
PACK_BYTES = 1 << 20
PAIRS_AT_ONCE = 1 << 14


@dataclass
class Forest:
    """Planes and cuts of all trees, breadth first; the leaves follow the inner nodes."""

    planes: np.ndarray   # trees x inner nodes x dimensions
    cuts: np.ndarray     # trees x inner nodes
    length: float        # of the longest vector
    sizes: np.ndarray | None = None  # vectors in each tree's leaves
    opened: int = 0      # leaves that a query opens

    @property
    def inner(self) -> int:
        return self.cuts.shape[1]

    def _sides(self, points: np.ndarray) -> np.ndarray:
        """How far each point lies above the cut of every plane: points x trees x nodes."""
        flat = self.planes.reshape(-1, self.planes.shape[2])
        return (points @ flat.T).reshape(len(points), *self.cuts.shape) - self.cuts

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in every tree."""
        sides = self._sides(_raised(vectors, self.length))
        node = np.zeros(sides.shape[:2], np.int64)
        while len(node) and node.flat[0] < self.inner:
            above = np.take_along_axis(sides, node[:, :, None], 2)[:, :, 0] > 0
            node = 2 * node + 1 + above
        return node - self.inner

    def search(self, vectors: np.ndarray) -> Iterator[Iterator[tuple[int, int]]]:
        """For each query the leaves (tree, leaf), best first."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        flat = np.hstack([vectors / lengths, np.zeros((len(vectors), 1))])
        for sides in self._sides(flat):
            yield self._walk(sides)

    def _walk(self, sides: np.ndarray) -> Iterator[tuple[int, int]]:
        queue = [(-np.inf, tree, 0) for tree in range(len(sides))]
        while queue:
            outside, tree, node = heapq.heappop(queue)
            if node >= self.inner:
                yield tree, node - self.inner
                continue
            above = sides[tree, node]
            heapq.heappush(queue, (max(outside, above), tree, 2 * node + 1))
            heapq.heappush(queue, (max(outside, -above), tree, 2 * node + 2))


def _raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that gives all of them length 1.

    The nearest ones to a query by angle are then those with the largest inner product.
    """
    x = vectors / length
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True)))])


def grow_forest(sample: np.ndarray, length: float, rows: int, trees: int = TREES, seed: int = 7) -> Forest:
    """Trees for a table of ``rows`` vectors, fitted on some of them."""
    depth = 0
    while rows > LEAF_ROWS << depth and len(sample) >= SAMPLE_IN_LEAF << depth + 1:
        depth += 1
    points, rng = _raised(sample, length), np.random.default_rng(seed)
    planes = np.zeros((trees, (1 << depth) - 1, points.shape[1]))
    cuts = np.zeros(planes.shape[:2])
    for tree in range(trees):
        members = {0: np.arange(len(points))}
        for node in range(planes.shape[1]):
            here = members.pop(node)
            if len(here) > 1:
                a, b = points[rng.choice(here, 2, replace=False)]
                planes[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1)
            heights = points[here] @ planes[tree, node]
            cuts[tree, node] = np.median(heights) if len(here) else 0
            above = heights > cuts[tree, node]
            members[2 * node + 1], members[2 * node + 2] = here[~above], here[above]
    return Forest(planes, cuts, length)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return arrow.flat(column)[0].reshape(-1, dimensions).astype(np.float64)


def _best(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query and all that tie with the last: rows, columns, scores.

    The scores are summed anew in one order, so that a pair has the same wherever it meets.
    """
    rough = queries @ vectors.T
    if k < len(vectors):
        last = -np.partition(-rough, k - 1, axis=1)[:, k - 1:k]
        rows, columns = np.nonzero(rough >= last - 1e-9 * np.abs(rough).max(1, keepdims=True))
    else:
        rows, columns = (i.ravel() for i in np.indices(rough.shape))
    scores = np.empty(len(rows))
    for lo in range(0, len(rows), PAIRS_AT_ONCE):
        part = slice(lo, lo + PAIRS_AT_ONCE)
        scores[part] = (vectors[columns[part]] * queries[rows[part]]).sum(1)
    return rows, columns, scores


def _true_neighbours(points: DataFrame, queries: np.ndarray, forest: Forest, k: int) -> DataFrame:
    """``query, score, leaves`` of the k vectors nearest to each of a few queries."""
    schema = pa.schema([("query", pa.int32()), ("score", pa.float64()), ("leaves", pa.list_(pa.int32()))])

    def run(batches):
        for b in batches:
            vectors = _matrix(b.column(0), queries.shape[1])
            if not len(vectors):
                continue
            rows, found, scores = _best(queries, vectors, k + 1)
            others = (vectors[found] != queries[rows]).any(1)
            rows, found, scores = rows[others], found[others], scores[others]
            leaves = forest.leaves_of(vectors)[found]
            yield arrow.batch(schema, rows.astype(np.int32), scores, arrow.lists(
                leaves.ravel().astype(np.int32), np.arange(len(leaves) + 1) * leaves.shape[1], pa.int32()))
    near = points.select("vector").mapInArrow(run, "query int, score double, leaves array<int>")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score")))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def _leaves_to_open(points: DataFrame, queries: np.ndarray, forest: Forest, k: int, recall: float) -> int:
    """The fewest leaves with which the queries find a share ``recall`` of their neighbours."""
    turns = []
    for leaves in forest.search(queries):
        turn = np.empty((len(forest.cuts), forest.inner + 1), np.int64)
        for i, at in enumerate(leaves):
            turn[at] = i + 1
        turns.append(turn)
    rows = _true_neighbours(points, queries, forest, k).select("query", "leaves").collect()
    reached = np.sort([min(turns[r.query][t, leaf] for t, leaf in enumerate(r.leaves)) for r in rows])
    return int(reached[min(len(reached) - 1, int(np.ceil(recall * len(reached))))]) if len(reached) else 1


def _packed_queries(forest: Forest, dimensions: int, k: int):
    """Batches (query, vector) -> the queries that open a leaf, in packs."""
    schema = pa.schema([("tree", pa.int32()), ("leaf", pa.int32()), ("queries", pa.list_(pa.int64())),
                        ("directions", pa.list_(pa.float64()))])
    most = max(1, PACK_BYTES // (8 * dimensions))

    def run(batches):
        for b in batches:
            ids, vectors = b.column(0).to_numpy(), _matrix(b.column(1), dimensions)
            for lo in range(0, len(ids), most):
                visitors: dict[tuple[int, int], list[int]] = {}
                for i, leaves in enumerate(forest.search(vectors[lo:lo + most]), lo):
                    seen = np.zeros(len(forest.cuts), np.int64)
                    for n, (tree, leaf) in enumerate(leaves):
                        if n >= forest.opened and seen.max() > k:
                            break
                        seen[tree] += forest.sizes[tree, leaf]
                        visitors.setdefault((tree, leaf), []).append(i)
                for (tree, leaf), who in visitors.items():
                    yield arrow.batch(schema, [tree], [leaf], [ids[who]], [vectors[who].ravel()])
    return run


def _compare(dimensions: int, k: int):
    """Pairs of packs -> for each query the ids of its best vectors there, nearest first."""
    entry = pa.struct([("distance", pa.float64()), ("id", pa.int64())])
    schema = pa.schema([("query", pa.int64()), ("found", pa.list_(entry))])

    def run(batches):
        for b in batches:
            for i in range(len(b)):
                queries, directions, ids, vectors = (b.column(c)[i].values for c in range(4))
                vectors = vectors.to_numpy().reshape(-1, dimensions).astype(np.float64)
                directions = directions.to_numpy().reshape(-1, dimensions)
                row, found, scores = _best(directions, vectors, k)
                members, bounds = arrow.flat(ids)
                many = np.diff(bounds)[found]
                at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                ids_found = members[np.repeat(bounds[found], many) + at]
                row, distance = np.repeat(row, many), -np.repeat(scores, many)
                order = np.lexsort((ids_found, distance, row))
                row, ids_found, distance = row[order], ids_found[order], distance[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                pairs = pa.StructArray.from_arrays([pa.array(distance[keep]), pa.array(ids_found[keep])], fields=list(entry))
                cuts = np.searchsorted(row[keep], np.arange(len(directions) + 1))
                yield arrow.batch(schema, queries, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pairs))
    return run


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(rows: DataFrame, is_query: Column, id_column: str = "vec_id",
                    vector_column: str = "embedding", k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, id, score``: the k rows nearest to every row for which ``is_query`` holds.

    Near means a large inner product, taken in double precision; of equally near rows the one
    with the smaller id comes first. A row isn't its own neighbour, and neither are rows with its
    id. If there are no k others, all are returned. The search misses a few neighbours: about
    1 - ``recall`` of them, as measured on up to ``TEST_QUERIES`` queries.

    Null vectors and ids, and vectors that are zero or have null, infinite or NaN components, take
    no part; a shorter vector counts as if filled up with zeros. Rows that repeat an id and its
    vector count once. An empty table gives an empty result; other columns aren't read.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        _usable(F.col("vector")) & F.col("id").isNotNull())
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    shortest, dimensions, length = usable.agg(
        F.min(F.size("vector")), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    result = "query_id long, rank int, id long, score double"
    if dimensions is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_column)
    if shortest < dimensions:
        kind = usable.schema["vector"].dataType.elementType
        usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(
            F.lit(0).cast(kind), F.lit(dimensions) - F.size("vector"))))

    # of equal vectors, the k + 1 smallest ids are all that can come up
    by_id = F.dense_rank().over(W.partitionBy("vector").orderBy("id"))
    points = write_table(usable.withColumn("rank", by_id).where(F.col("rank") <= k + 1).groupBy("vector")
                         .agg(F.sort_array(F.collect_set("id")).alias("ids")), run_path(spark, "vectors"))
    queries = write_table(usable.where("asks").dropDuplicates(["id", "vector"]).select(
        F.monotonically_increasing_id().alias("query"), "id", "vector"), run_path(spark, "queries"))

    def some(table: DataFrame, most: int) -> np.ndarray:
        share = min(1.0, most / max(1, table.count()))
        picked = table.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= share * (1 << 30))
        return _matrix(picked.select("vector").limit(2 * most).toArrow().column(0), dimensions)

    forest = grow_forest(some(points, SAMPLE_ROWS), length, points.count())

    def leaves_of(batches):
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("vector", b_type), ("leaves", pa.list_(pa.int32()))])
        for b in batches:
            leaves = forest.leaves_of(_matrix(b.column(1), dimensions))
            yield arrow.batch(schema, b.column(0), b.column(1).cast(b_type), arrow.lists(
                leaves.ravel().astype(np.int32), np.arange(len(leaves) + 1) * leaves.shape[1], pa.int32()))

    element = usable.schema["vector"].dataType.elementType.simpleString()
    b_type = pa.list_({"float": pa.float32(), "double": pa.float64()}[element])
    placed = (points.select("ids", "vector").mapInArrow(leaves_of, f"ids array<long>, vector array<{element}>, leaves array<int>")
              .select("ids", "vector", F.posexplode("leaves").alias("tree", "leaf")))
    sizes = placed.groupBy("tree", "leaf").count().collect()  # at most SAMPLE_ROWS / SAMPLE_IN_LEAF a tree
    forest.sizes = np.zeros((len(forest.cuts), forest.inner + 1), np.int64)
    for r in sizes:
        forest.sizes[r.tree, r.leaf] = r["count"]
    forest.opened = _leaves_to_open(points, some(queries, TEST_QUERIES), forest, k, recall)

    packs = max(1, -(-int(forest.sizes.max()) * dimensions * 8 // PACK_BYTES))
    stored = (placed.repartition("tree", "leaf").groupBy("tree", "leaf", F.pmod(F.xxhash64("vector"), F.lit(packs)).alias("pack"))
              .agg(F.collect_list(F.struct("ids", "vector")).alias("points"))
              .select("tree", "leaf", F.col("points.ids").alias("ids"), F.flatten("points.vector").alias("vectors")))
    asked = queries.select("query", "vector").mapInArrow(
        _packed_queries(forest, dimensions, k), "tree int, leaf int, queries array<long>, directions array<double>")
    # a query opens many leaves, so neither side may be broadcast, whatever size the queries' table has
    found = (asked.hint("merge").join(stored, ["tree", "leaf"]).select("queries", "directions", "ids", "vectors")
             .mapInArrow(_compare(dimensions, k + 1), "query long, found array<struct<distance:double,id:long>>"))
    # a vector comes up once a tree at most
    first = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, (k + 1) * len(forest.cuts))
    nearest = found.groupBy("query").agg(F.array_distinct(first).alias("found"))
    return (nearest.join(queries.select("query", F.col("id").alias("query_id")), "query")
            .withColumn("found", F.slice(F.filter("found", lambda x: x.id != F.col("query_id")), 1, k))
            .select("query_id", F.posexplode("found").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id_column),
                    (-F.col("near.distance")).alias("score")))
