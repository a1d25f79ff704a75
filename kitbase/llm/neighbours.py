"""Nearest neighbours by inner product with a tree of k-means clusters.

The top of the tree is fitted on a bounded sample. Leaves that hold too many vectors are split by trees of their own,
each fitted in a task on a bounded sample of its leaf, until all leaves are small: so the tree grows with the table,
and no task or driver holds more than one part of it. A query visits leaves best-bin-first from a priority queue. The
number of visits is widened until sample queries reach their true neighbours among all vectors. Leaves are compared
with their queries in blocks of bounded size.

With one more coordinate that gives all vectors the same norm, the largest inner product is the least distance.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitbase.llm.work import written

MOST_SAMPLED = 50_000
SAMPLE_QUERIES = 256
BRANCHES = 8
LEAF_ROWS = 512
# A leaf with more rows is split by a tree of its own; a leaf stands for this many sampled rows at least.
FULL_LEAF_ROWS = 2 * LEAF_ROWS
FEWEST_SAMPLED = 64
LLOYD_STEPS = 8
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
TREE_BLOCK_ROWS = 65_536
RECALL = 0.97


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(LLOYD_STEPS):
        owner = _nearest(points, centres)
        centres = np.array([points[owner == c].mean(axis=0) if (owner == c).any() else centres[c] for c in range(len(centres))])
    return centres, _nearest(points, centres)


@dataclass
class ClusterTree:
    """Nodes by number with their centres and children; a node without children is a leaf.

    `norm` is the common norm. `rows_of` counts the fitted vectors of each leaf, and `packs` puts neighbouring leaves
    together that a query then reads as one.
    """

    norm: float
    centres: np.ndarray
    children: list[list[int]]
    rows_of: dict[int, int] = field(default_factory=dict)
    packs: dict[int, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, vectors: np.ndarray, norm: float, share: float = 1.0) -> ClusterTree:
        """A tree over `vectors`, which are `share` of all that will go to its leaves."""
        points, rng = lifted(vectors, norm), np.random.default_rng(0)
        most = max(FEWEST_SAMPLED, LEAF_ROWS * share)
        centres, children, todo, rows_of = [points.mean(axis=0)], [[]], [(0, points)], {}
        while todo:
            node, members = todo.pop()
            parts, owner = _k_means(members, rng) if len(members) > most else ((), None)
            filled = [c for c in range(len(parts)) if (owner == c).any()]
            if len(filled) < 2:
                rows_of[node] = len(members)
                continue
            for c in filled:
                children[node].append(len(centres))
                todo.append((len(centres), members[owner == c]))
                centres.append(parts[c])
                children.append([])
        tree = cls(norm, np.array(centres), children, rows_of)
        tree.packs = tree._packed(share)
        return tree

    def _packed(self, share: float) -> dict[int, int]:
        """Neighbouring leaves that together get about BLOCK_ROWS rows at most."""
        packs, size, stack = {}, 0.0, [0]
        while stack:
            node = stack.pop()
            stack.extend(self.children[node])
            if not self.children[node]:
                rows = self.rows_of[node] / share
                if not packs or size + rows > BLOCK_ROWS:
                    pack, size = node, 0.0
                packs[node] = pack
                size += rows
        return packs

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from the root down."""
        points = lifted(vectors, self.norm)
        at, moving = np.zeros(len(points), np.int64), bool(self.children[0])
        while moving:
            moving = False
            for node in np.unique(at):
                if below := self.children[node]:
                    rows = np.flatnonzero(at == node)
                    at[rows] = np.array(below)[_nearest(points[rows], self.centres[below])]
                    moving = True
        return at

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves best-bin-first: the node whose centre is nearest comes first."""
        far = ((self.centres ** 2).sum(axis=1) - 2 * self.centres[:, :-1] @ query).tolist()
        queue = [(far[0], 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))
            if not self.children[node]:
                yield node

    def chosen(self, query: np.ndarray, visits: float, least: int) -> Iterator[int]:
        """The first `visits` leaves, and on until they hold `least` rows."""
        seen = 0
        for n, leaf in enumerate(self.visits(query)):
            if n >= visits and seen >= least:
                break
            seen += self.rows_of[leaf]
            yield leaf


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    return np.column_stack((vectors, np.sqrt(np.maximum(0, norm ** 2 - (vectors ** 2).sum(axis=1)))))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _truths(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The `k` nearest others of each query among a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        vectors = np.zeros((len(queries), k, queries.shape[1]))
        for batch in batches:
            if not batch.num_rows:
                continue
            new_ids, new = batch.column(0).to_numpy(), _matrix(batch.column(1))
            both = np.hstack((scores, np.where(new_ids == query_ids[:, None], -np.inf, queries @ new.T)))
            best = np.argpartition(-both, k - 1)[:, :k]
            kept, added = np.minimum(best, k - 1), np.maximum(best - k, 0)
            scores, old = np.take_along_axis(both, best, 1), best < k
            ids = np.where(old, np.take_along_axis(ids, kept, 1), new_ids[added])
            vectors = np.where(old[:, :, None], np.take_along_axis(vectors, kept[:, :, None], 1), new[added])
        query, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[query, place]), pa.array(list(vectors[query, place]), pa.list_(pa.float64())),
                                          pa.array(scores[query, place])], ["query", "id", "vector", "score"])
    return run


def _placed(tree: ClusterTree, name: str, ids: pa.Array, vectors: pa.Array) -> pa.Table:
    """Rows with the names of their leaf and pack, which start with the name of the tree."""
    nodes = tree.leaves_of(_matrix(vectors)).tolist()
    return pa.table({"pack": pa.array([f"{name}/{tree.packs[n]}" for n in nodes], pa.string()),
                     "leaf": pa.array([f"{name}/{n}" for n in nodes], pa.string()), "id": ids, "vector": vectors})


def _visited(tree: ClusterTree, name: str, queries: pa.Table, visits: float, k: int) -> pa.Table:
    """A row for each query and pack that it visits, with the leaves to read there."""
    rows, packs, leaves = [], [], []
    for i, query in enumerate(_matrix(queries.column("vector"))):
        by_pack: dict[int, list[str]] = {}
        for leaf in tree.chosen(query, visits, k + 1):
            by_pack.setdefault(tree.packs[leaf], []).append(f"{name}/{leaf}")
        rows.extend([i] * len(by_pack))
        packs.extend(f"{name}/{pack}" for pack in by_pack)
        leaves.extend(by_pack.values())
    taken = queries.select(["id", "vector"]).take(pa.array(rows, pa.int64()))
    return pa.table({"pack": pa.array(packs, pa.string()), "leaves": pa.array(leaves, pa.list_(pa.string())),
                     "id": taken.column("id"), "vector": taken.column("vector")})


def _reached(tree: ClusterTree, name: str, truths: pa.Table) -> pa.Table:
    """How many leaves a sample query must visit to get to that of its true neighbour."""
    leaves, places, visits = tree.leaves_of(_matrix(truths.column("vector"))).tolist(), {}, []
    for leaf, number, query in zip(leaves, truths.column("query").to_pylist(), _matrix(truths.column("query_vector"))):
        if number not in places:
            places[number] = {leaf: n for n, leaf in enumerate(tree.visits(query), 1)}
        visits.append(places[number][leaf])
    return truths.drop_columns(["leaf"]).append_column("leaf", pa.array([f"{name}/{n}" for n in leaves], pa.string())).append_column(
        "visits", pa.array(visits, pa.int64()))


ROWS = "pack string, leaf string, id long, vector array<double>"
VISITS = "pack string, leaves array<string>, id long, vector array<double>"
TRUTHS = "query long, id long, vector array<double>, query_vector array<double>, leaf string"


def _in_batches(step: Callable[[pa.Table], pa.Table]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from step(pa.Table.from_batches([batch])).combine_chunks().to_batches()
    return run


def _per_tree(rows: DataFrame, trees: DataFrame, step: Callable[[ClusterTree, str, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`step` over the rows of each leaf that has a tree of its own, dealt to blocks of bounded size."""
    rows = rows.join(trees.select("leaf"), "leaf")
    blocks = rows.groupBy("leaf").agg(F.ceil(F.count("*") / TREE_BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    copies = trees.join(blocks, "leaf").select("leaf", "tree", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(members: pa.Table, tree: pa.Table) -> pa.Table:
        if not members.num_rows:
            return pa.table({name: [] for name in names})
        return step(pickle.loads(tree.column("tree")[0].as_py()), tree.column("leaf")[0].as_py(), members).select(names)
    return dealt.groupBy("leaf", "block").cogroup(copies.groupBy("leaf", "block")).applyInArrow(run, schema)


def _split(leaves: DataFrame, full: DataFrame, norm: float, most_sampled: int) -> DataFrame:
    """(leaf, tree): a tree for each full leaf, fitted on a bounded sample of its rows. Leaves that can't be split get none."""
    share = F.least(F.lit(1.0), most_sampled / F.col("n"))
    sample = leaves.join(full, "leaf").where(F.pmod(F.xxhash64("id", "leaf"), F.lit(1_000_000)) < share * 1_000_000)

    def fit(members: pa.Table) -> pa.Table:
        part = min(1.0, most_sampled / members.column("n")[0].as_py())
        tree = ClusterTree.fit(_matrix(members.column("vector")), norm, part)
        found = [pickle.dumps(tree)] if tree.children[0] else []
        return pa.table({"leaf": members.column("leaf").slice(0, len(found)), "tree": pa.array(found, pa.binary())})
    return sample.select("leaf", "n", "vector").groupBy("leaf").applyInArrow(fit, "leaf string, tree binary")


def _compare(k: int):
    """The `k` best rows of each query in a block, among the leaves that the query visits."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("leaf")
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
            names, starts = np.unique(rows.column("leaf").to_numpy(), return_index=True)
            spans = dict(zip(names, zip(starts, [*starts[1:], len(ids)])))
            query_ids, wanted, leaves = queries.column("id").to_numpy(), _matrix(queries.column("vector")), queries.column("leaves").to_pylist()
            for low in range(0, len(wanted), 256):
                readers: dict[str, list[int]] = {}
                for i, own in enumerate(leaves[low:low + 256]):
                    for leaf in own:
                        readers.setdefault(leaf, []).append(i)
                some, scores = wanted[low:low + 256], np.full((min(256, len(wanted) - low), len(ids)), -np.inf)
                for leaf, own in readers.items():
                    if leaf in spans:
                        start, end = spans[leaf]
                        scores[own, start:end] = some[own] @ vectors[start:end].T
                for query_id, query, near in zip(query_ids[low:low + 256], some, scores):
                    # One more, as the query may be among them, and all that rounding may have put behind.
                    least = np.partition(near, -k - 1)[-k - 1] if len(near) > k + 1 else -np.inf
                    best = np.flatnonzero(near >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else np.isfinite(near))
                    best = best[ids[best] != query_id]
                    exact = (vectors[best] * query).sum(axis=1)
                    first = np.lexsort((ids[best], -exact))[:k]
                    found.append((np.full(len(first), query_id), ids[best][first], exact[first]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))
    return run


def _in_blocks(rows: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """`rows` dealt to the blocks of their pack, once for each block of the other side. Most packs have one block."""
    count = lambda side: F.coalesce(F.col(f"{side}_blocks"), F.lit(1))
    return rows.join(blocks, "pack", "left").withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), count(own)).cast("int")).withColumn(
        f"{other}_block", F.explode(F.sequence(F.lit(0), count(other) - 1))).drop("row_blocks", "query_blocks")


def search_plan(rows: DataFrame, n_rows: int, norm: float, k: int, recall: float, most_sampled: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their leaves, and the leaves that each query visits.

    Takes (id, vector, is_query) of `n_rows` rows with norms up to `norm`. Each level of trees keeps `recall` of the true neighbours
    of sample queries.
    """
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(most_sampled).select("id", "vector").toArrow()
    vectors = _matrix(sample.column("vector"))
    tree = ClusterTree.fit(vectors, norm, len(vectors) / n_rows)
    same = Window.partitionBy("vector").orderBy("id")
    fewest = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).select("id", "vector")
    leaves = written(fewest.mapInArrow(_in_batches(lambda t: _placed(tree, "", t.column("id"), t.column("vector"))), ROWS), "neighbours")

    tried = np.arange(0, len(vectors), max(1, -(-len(vectors) // SAMPLE_QUERIES)))
    queries = vectors[tried]
    near = leaves.select("id", "vector").mapInArrow(_truths(sample.column("id").to_numpy()[tried], queries, k),
                                                    "query long, id long, vector array<double>, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    truths = near.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k).select("query", "id", "vector").toArrow()
    number, enough = truths.column("query").to_numpy(), math.inf
    if len(number):
        truths = truths.append_column("query_vector", pa.array(list(queries[number]), pa.list_(pa.float64()))).append_column(
            "leaf", pa.nulls(len(number), pa.string()))
        truths = _reached(tree, "", truths)
        enough = float(np.quantile(truths.column("visits").to_numpy(), recall, method="higher"))
    visits = written(rows.where("is_query").select("id", "vector").mapInArrow(
        _in_batches(lambda t: _visited(tree, "", t, enough, k)), VISITS), "neighbours")
    if not len(number):
        return leaves, visits

    known = spark.createDataFrame(truths.select([part.split()[0] for part in TRUTHS.split(", ")]), TRUTHS)
    newest_rows, newest_visits, done_rows, done_visits = leaves, visits, [], []
    while True:
        full = newest_rows.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > FULL_LEAF_ROWS)
        trees = written(_split(newest_rows, full, norm, most_sampled), "neighbours")
        done_visits.append(newest_visits)
        if trees.isEmpty():
            done_rows.append(newest_rows)
            break
        done_rows.append(newest_rows.join(trees, "leaf", "left_anti").select(newest_rows.columns))
        known = written(_per_tree(known, trees, _reached, TRUTHS + ", visits long"), "neighbours")
        reach = known.agg(F.percentile("visits", recall)).first()[0]
        known, enough = known.drop("visits"), math.inf if reach is None else reach
        newest_rows = written(_per_tree(newest_rows, trees, lambda t, name, rows: _placed(t, name, rows.column("id"), rows.column("vector")), ROWS), "neighbours")
        visitors = newest_visits.select(F.explode("leaves").alias("leaf"), "id", "vector")
        newest_visits = written(_per_tree(visitors, trees, lambda t, name, rows, n=enough: _visited(t, name, rows, n, k), VISITS), "neighbours")
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    return union(done_rows), union(done_visits)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", recall: float = RECALL, most_sampled: int = MOST_SAMPLED) -> DataFrame:
    """(query_id, rank, id, score): for each query row the k rows with the largest inner product, nearest first.

    All rows but those with the query's own id are candidates; ties go to the smaller id. Rows without an id, and
    vectors that are null, zero, or have null or non-finite components or an unusual length take no part. Rows repeated
    with their id count once. Of equal vectors only the k + 1 smallest ids can be among any results, so others are left
    out early, which keeps a very common vector small.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    rows = written(rows.dropDuplicates(["id", "vector"]), "neighbours")
    norms = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    usual = norms.orderBy(F.desc("n"), "size").first()
    result = "query_id long, id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])
    leaves, visits = search_plan(rows, usual["n"], math.sqrt(usual["square"]), k, recall, most_sampled)

    count = lambda side, most: side.groupBy("pack").agg(F.ceil(F.count("*") / most).cast("int").alias("n"))
    blocks = written(count(leaves, BLOCK_ROWS).withColumnRenamed("n", "row_blocks").join(
        count(visits, BLOCK_QUERIES).withColumnRenamed("n", "query_blocks"), "pack").where("row_blocks > 1 or query_blocks > 1"), "neighbours")
    key = ("pack", "row_block", "query_block")
    compared = _in_blocks(leaves, blocks, "row", "query").groupBy(*key).cogroup(
        _in_blocks(visits, blocks, "query", "row").groupBy(*key)).applyInArrow(_compare(k), result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
