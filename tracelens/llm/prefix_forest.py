"""Approximate nearest neighbours by a forest of sorted hash strings.

In every tree a vector has a long string of bits, each telling on which side of a random plane it
lies, and the tree is the sorted array of these strings. A query descends in all trees at once to the
places that share its longest prefix, then ascends level by level, in all trees together, until
enough vectors have been met. Those are compared by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.tables import read_table

#: Trees, and bits of the string that a vector has in each.
TREES, BITS = 64, 32
#: A query ascends until it has met this share of a block's different vectors.
SHARE = 0.45
#: Vectors indexed together; each block is searched by itself and the results are merged.
BLOCK = 16_384
#: Vectors that the planes are laid between, picked by the hash of their id.
SAMPLED = 2_048
SEED = 5
#: Of the vectors met, so many are measured exactly for each one wanted.
MEASURED = 8


def planes(sample: np.ndarray, trees: int = TREES, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Normals and offsets of planes halfway between random pairs of the sampled vectors."""
    rng = np.random.default_rng(SEED)
    a, b = (sample[rng.integers(0, len(sample), trees * bits)] for _ in range(2))
    normal = np.where((a != b).any(axis=1)[:, None], a - b, rng.normal(size=a.shape))
    return normal.T, ((a + b) / 2 * normal).sum(axis=1)


def hash_strings(vectors: np.ndarray, normals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per tree: each vector's bits as a number, the first bit highest."""
    sides = (vectors @ normals > offsets).reshape(len(vectors), -1, BITS)
    return np.ascontiguousarray((sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])).T)


def first_of_each_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per id; of an id's different vectors, the smallest by its parts from the first on."""
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.r_[True, ids[order][1:] != ids[order][:-1]][:len(ids)]]
    return ids[order], vectors[order]


class Forest:
    """The sorted hash strings of one block; equal vectors are one entry with their smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, normals: np.ndarray, offsets: np.ndarray, wanted: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)][:len(ids)]
        self.vectors, first = vectors[new], np.flatnonzero(new)
        # one id more than wanted, since the query itself may be among them
        self.ids = [ids[i:min(j, i + wanted + 1)] for i, j in zip(first, np.r_[first[1:], len(ids)])]
        self.planes, self.wanted = (normals, offsets), wanted
        strings = hash_strings(self.vectors, normals, offsets)
        self.order = np.argsort(strings, axis=1)
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.squares = (self.vectors ** 2).sum(axis=1)

    def near(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, the entries met: those with its longest prefixes, and then shorter ones."""
        enough = min(len(self.vectors), max(SHARE * len(self.vectors), self.wanted + 1))
        strings = hash_strings(vectors, *self.planes)
        levels = np.arange(BITS + 1)  # bits dropped from the end
        low = strings[:, :, None] >> levels << levels
        begin = np.stack([np.searchsorted(own, x) for own, x in zip(self.strings, low)])
        end = np.stack([np.searchsorted(own, x) for own, x in zip(self.strings, low + (1 << levels))])
        sizes = (end - begin).sum(axis=0)
        for i in range(len(vectors)):
            met = np.zeros(len(self.vectors), bool)
            for level in range(int(np.argmax(sizes[i] >= enough)), BITS + 1):
                for own, j, k in zip(self.order, begin[:, i, level].tolist(), end[:, i, level].tolist()):
                    met[own[j:k]] = True
                if met.sum() >= enough:
                    break
            yield np.flatnonzero(met)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(query, neighbour, distance) for the nearest ``wanted`` of each query, itself left out."""
        for query, vector, met in zip(ids.tolist(), vectors, self.near(vectors)):
            rough = self.squares[met] - 2 * (self.vectors[met] @ vector)
            if len(met) > MEASURED * self.wanted:
                met = met[np.argpartition(rough, MEASURED * self.wanted)[:MEASURED * self.wanted]]
            distances = np.sqrt(((self.vectors[met] - vector) ** 2).sum(axis=1))
            found = sorted((distance, other) for distance, entry in zip(distances.tolist(), met)
                           for other in self.ids[entry].tolist() if other != query)
            yield from ((query, other, distance) for distance, other in found[:self.wanted])


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(``id``, ``vector``) of the rows whose vector is whole, finite and not zero."""
    value = F.col(vector).cast("array<double>")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector"), broken.alias("broken"))
            .where("id IS NOT NULL AND vector IS NOT NULL AND NOT broken")
            .where(F.exists("vector", lambda x: x != 0)).select("id", "vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, *, wanted: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): each query's nearest by Euclidean distance.

    ``queries`` has the columns of ``vectors``; a query's own id is no neighbour. Ties go to the smaller
    id. Null and zero vectors and those with null, NaN or infinite parts take no part, nor do vectors of
    another length than the most common one. Rows that repeat an id count once, with the smallest of their vectors. Queries are sent to
    every block of the index and are read there a batch at a time.
    """
    index = usable(vectors, key, vector)
    lengths = index.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return empty
    length, blocks = lengths["length"], lengths["count"] // BLOCK + 1
    index = index.where(F.size("vector") == length)
    # about twice as many as are kept, so that few are sent to the driver
    picked = index.where(F.pmod(F.xxhash64("id"), F.lit(lengths["count"] // (2 * SAMPLED) + 1)) == 0)
    sample = np.array([row["vector"] for row in (picked if picked.count() else index).orderBy(F.xxhash64("id"), "id")
                       .limit(SAMPLED).select("vector").collect()])
    normals, offsets = planes(sample)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        forest, current = None, None
        for batch in batches:
            block, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            parts = _matrix(batch.column(3))
            edges = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])][:len(ids)])
            for i, j in zip(edges, np.r_[edges[1:], len(ids)]):
                if block[i] != current:
                    held, forest, current = [], None, block[i]
                if not asks[i]:
                    held.append((ids[i:j], parts[i:j]))
                    continue
                if forest is None and held:
                    forest = Forest(*first_of_each_id(*map(np.concatenate, zip(*held))), normals, offsets, wanted)
                found = list(forest.search(ids[i:j], parts[i:j])) if forest else []
                columns = list(zip(*found)) if found else [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])

    asked = usable(queries, key, vector).where(F.size("vector") == length).dropDuplicates(["id"])
    rows = index.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                        "id", "vector").unionByName(
        asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<int>")).alias("block"),
                     F.lit(True).alias("asks"), "id", "vector"))
    found = (rows.repartition(blocks, "block").sortWithinPartitions("block", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
