"""Approximate nearest neighbour search with an inverted multi-index.

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell.
A query probes cells in order of summed centroid distance, using a heap, and the entries in those
cells are reranked by exact Euclidean distance (Babenko and Lempitsky, "The inverted multi-index",
CVPR 2012).

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A row is excluded if its
id is null, or if its vector is null, is all zero, contains a null or non-finite component, or does
not have the most common dimension. Identical rows are deduplicated.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exists,
    expr,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
)

from tillbook.llm import arrays
from tillbook.llm.frames import sample_by_hash, choose_num_groups
from tillbook.settings import get_shuffle_partitions
from tillbook.sources.workspace import materialize

# Limits the cell size table, which is collected and broadcast, to 65,536 rows.
MAX_CENTROIDS = 256
# Approximate maximum number of vector components per shard. Each task holds one shard in memory.
SHARD_COMPONENTS = 4 << 20
_MIN_SHARD_ROWS = 1_000
_KMEANS_ITERATIONS = 12
_NUM_CALIBRATION_QUERIES = 300


@dataclass(frozen=True)
class ProductQuantiser:
    """Centroid codebooks for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the vectors to each of its centroids."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(left, self.first), _squared_distances(
            right, self.second
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell (centroid pair) for each vector."""
        left, right = self.distances(vectors)
        return (left.argmin(axis=1) * len(self.second) + right.argmin(axis=1)).astype(
            np.int32
        )

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds only the frontier of the sorted grid."""
        left, right = (
            sorted(zip(half[0].tolist(), range(half.size)))
            for half in self.distances(vector[None])
        )
        frontier = [(left[0][0] + right[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield left[row][1] * len(right) + right[column][1]
            if column == 0 and row + 1 < len(left):
                heapq.heappush(frontier, (left[row + 1][0] + right[0][0], row + 1, 0))
            if column + 1 < len(right):
                heapq.heappush(
                    frontier, (left[row][0] + right[column + 1][0], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """Indexed vectors with their ``cell``, the cell sizes, and the number of cells to probe."""

    quantiser: ProductQuantiser
    entries: DataFrame
    cell_sizes: np.ndarray
    visits: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select the id and vector of rows with a non-null id and a null-free, finite, nonzero vector."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    return vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def build_index(
    vectors: DataFrame,
    recall: float = 0.97,
    neighbours: int = 10,
    sample_rows: int = 20_000,
) -> MultiIndex:
    """Build an inverted multi-index over all valid vectors.

    Centroids are fitted on a hash-based sample of at most ``sample_rows`` vectors. A brute-force
    search of the same sample determines how many cells to probe to reach the target ``recall`` for
    a query's nearest ``neighbours``: a few on clustered data, and up to half on unstructured data.
    """
    valid_df = filter_valid_vectors(vectors).distinct()
    length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dimension, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(size("embedding") == dimension)
    sampled = (
        sample_by_hash(valid_df, num_rows, sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = (
        np.unique(_as_matrix(sampled), axis=0) if num_rows else np.zeros((1, dimension))
    )
    num_centroids = min(math.ceil(math.sqrt(num_rows + 1) / 2), MAX_CENTROIDS)
    halves = np.hsplit(sample, [dimension // 2])
    quantiser = ProductQuantiser(
        *(_fit_centroids(half, num_centroids) for half in halves)
    )

    @arrow_udf("int")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells_of(_as_matrix(batch)))

    entries = materialize(valid_df.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantiser.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    nprobe = _calibrate_nprobe(quantiser, sample, recall, neighbours)
    return MultiIndex(quantiser, entries, cell_sizes, nprobe)


def search(index: MultiIndex, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` for the nearest matches.

    Entries with the query's own id are excluded, and ties are broken by the smaller id. A query
    returns fewer than ``neighbours`` rows only if there are fewer candidates. If several queries
    share an id, only the lexicographically smallest vector is searched.

    The cells are concatenated and split into equal shards, so an oversized cell is spread over
    several tasks. Each query is routed only to the shards containing the cells it probes, and each
    shard returns its local top-k.
    """
    if neighbours < 1:
        raise ValueError(f"cannot search for {neighbours} neighbours")
    spark = queries.sparkSession
    dimension = index.quantiser.dimension
    offsets = arrays.sizes_to_offsets(index.cell_sizes)
    num_rows = int(offsets[-1])
    num_shards = choose_num_groups(
        spark, num_rows, _MIN_SHARD_ROWS, max(1, SHARD_COMPONENTS // dimension)
    )
    shard_rows = max(1, math.ceil(num_rows / num_shards))

    cells = {
        "cell": np.arange(len(index.cell_sizes)),
        "first": offsets[:-1],
        "n": index.cell_sizes,
    }
    position = expr("first + pmod(xxhash64(vec_id, embedding), n)")
    cell_layout = broadcast(spark.createDataFrame(pa.table(cells)))
    entries = index.entries.join(cell_layout, "cell").select(
        floor(position / shard_rows).cast("int").alias("shard"),
        lit(False).alias("is_query"),
        "vec_id",
        "embedding",
        array("cell").alias("cells"),
    )
    router = _QueryRouter(
        index.quantiser, offsets, shard_rows, index.visits, neighbours
    )
    probes = _route_queries(queries, router)
    cell_count = index.quantiser.cell_count
    candidates = (
        entries.unionByName(probes)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_query")
        .mapInArrow(
            lambda batches: _rerank_shard(batches, cell_count, neighbours),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= neighbours)


def measure_recall(
    index: MultiIndex, queries: DataFrame, neighbours: int = 10
) -> float:
    """Return the fraction of true nearest neighbours that ``search`` finds, or 1 if none exist."""
    exhaustive_index = replace(index, visits=index.quantiser.cell_count)
    approx_df = search(index, queries, neighbours).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    exact_df = search(exhaustive_index, queries, neighbours)
    joined_df = exact_df.join(approx_df.distinct(), ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined_df.agg(count("hit"), count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


@dataclass(frozen=True)
class _QueryRouter:
    """Selects the cells to probe for each query and maps them to shards."""

    quantiser: ProductQuantiser
    cell_bounds: np.ndarray
    shard_rows: int
    visits: int
    neighbours: int

    def route(self, queries: pa.Array) -> pa.Array:
        """Return a list of target shards for each query, with the cells to probe in each."""
        sizes = np.diff(self.cell_bounds).tolist()
        routes = [
            self._by_shard(self._visit(vector, sizes)) for vector in _as_matrix(queries)
        ]
        offsets = arrays.sizes_to_offsets([len(route) for route in routes])
        return arrays.to_list_array(pa.concat_arrays(routes), offsets)

    def _visit(self, vector: np.ndarray, cell_sizes: list[int]) -> np.ndarray:
        cells, num_candidates = [], 0
        for num_probed, cell in enumerate(self.quantiser.cells_by_distance(vector)):
            if num_probed >= self.visits and num_candidates > self.neighbours:
                break
            if cell_sizes[cell]:
                cells.append(cell)
                num_candidates += cell_sizes[cell]
        return np.array(sorted(cells), np.int32)

    def _by_shard(self, cells: np.ndarray) -> pa.StructArray:
        first_shards = self.cell_bounds[cells] // self.shard_rows
        shard_counts = (
            (self.cell_bounds[cells + 1] - 1) // self.shard_rows - first_shards + 1
        )
        shards = arrays.concat_ranges(first_shards, shard_counts).astype(np.int32)
        offsets = arrays.find_run_offsets(shards)
        cells_per_shard = arrays.to_list_array(np.repeat(cells, shard_counts), offsets)
        return arrays.to_struct_array(shard=shards[offsets[:-1]], cells=cells_per_shard)


def _route_queries(queries: DataFrame, router: _QueryRouter) -> DataFrame:
    @arrow_udf("array<struct<shard: int, cells: array<int>>>")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                yield router.route(batch[start : start + 64])

    valid_df = filter_valid_vectors(queries).filter(
        size("embedding") == router.quantiser.dimension
    )
    # Routing is expensive relative to the input size, so fix the partition count to avoid coalescing.
    partitioned_df = valid_df.distinct().repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    deduped_df = partitioned_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduped_df.select(
        "*", lit(True).alias("is_query"), inline(route("embedding"))
    )


def _rerank_shard(
    batches: Iterator[pa.RecordBatch], cell_count: int, neighbours: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one shard's entries, which are sorted first, then stream the queries against them."""
    entry_batches, shard = [], None
    for batch in batches:
        num_entries = batch["is_query"].false_count
        if shard is None:
            entry_batches.append(batch[:num_entries])
        if num_entries < len(batch) and len(entry_batches[0]):
            shard = shard or _Shard(pa.concat_batches(entry_batches), cell_count)
            yield shard.answer(batch[num_entries:], neighbours)


class _Shard:
    """One shard's entries, sorted by id so that a stable sort by distance breaks ties by id."""

    def __init__(self, entries: pa.RecordBatch, cell_count: int) -> None:
        entries = entries.sort_by("vec_id")
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cells"].flatten().to_numpy()
        self._vectors = _as_matrix(entries["embedding"])
        self._cell_count = cell_count

    def answer(self, probes: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
        """Return the nearest entries in each query's probed cells."""
        results = []
        query_ids = probes["vec_id"].to_numpy()
        vectors = _as_matrix(probes["embedding"])
        for query_id, vector, cells in zip(query_ids, vectors, probes["cells"]):
            is_probed = np.zeros(self._cell_count, bool)
            is_probed[cells.values.to_numpy()] = True
            rows = np.flatnonzero(is_probed[self._cells] & (self._ids != query_id))
            scores = np.sqrt(np.square(self._vectors[rows] - vector).sum(axis=1))
            top_k = np.argsort(scores, kind="stable")[:neighbours]
            results.append(
                (np.full(len(top_k), query_id), self._ids[rows[top_k]], scores[top_k])
            )
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(targets).sum(
        axis=1
    )
    return squared_norms - 2 * points @ targets.T


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def _calibrate_nprobe(
    quantiser: ProductQuantiser, sample: np.ndarray, recall: float, neighbours: int
) -> int:
    """Estimate from the sample how many cells a query must probe to reach the target recall.

    Neighbours are closer in the full table than in a sample, so the estimate is conservative.
    """
    cells = quantiser.cells_of(sample)
    probe_depths = [1]
    for query in np.random.default_rng(0).permutation(sample)[
        :_NUM_CALIBRATION_QUERIES, None
    ]:
        nearest = np.argsort(_squared_distances(query, sample)[0])[1 : neighbours + 1]
        left, right = quantiser.distances(query)
        distances = (left.T + right).ravel()
        probe_depths += [
            np.count_nonzero(distances <= distances[cell]) for cell in cells[nearest]
        ]
    return math.ceil(np.quantile(probe_depths, recall))
