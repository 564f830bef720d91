"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so codes do not depend on how Spark deals
the rows out. Each part keeps its distances to a few fixed pivots. In every
round, the entries' own distances to the pivots then give a lower bound for
each distance between part and entry. Entries are tried by growing bound, and
exact distances are only worked out while a bound can still win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsrelay.llm.batches import bounded_slices
from newsrelay.session import staged

SCALE = 4096
#: Larger components count as this, so that sums of squares fit into 64 bits.
LARGEST = 8192
PIVOTS = 4
#: Distances to pivots are kept in 32 bits; bounds give way by more than that rounding.
SLACK = 1e-6


def whole_vectors(embeddings: DataFrame, parts: int) -> DataFrame:
    """(vec_id, label, whole): floor(4096 * x) of each component, for the vectors that have all components."""
    kept = embeddings.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-width // parts) * parts
    limited = F.transform("embedding", lambda x: F.greatest(F.least(x.cast("double"), F.lit(float(LARGEST))),
                                                            F.lit(-float(LARGEST))))
    whole = F.transform(limited, lambda x: F.floor(x * SCALE).cast("int"))
    return kept.select("vec_id", "label", F.concat(whole, F.array_repeat(F.lit(0), width - F.size("embedding")))
                       .alias("whole"))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from one another: each next one is the farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(np.min([squared(entries, entries[k]) for k in chosen], axis=0).argmax()))
    return entries[chosen]


def nearest(part: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and its squared distance."""
    own = np.sqrt(squared(entries[:, None], pivots[None]).astype(float))
    bounds = np.zeros((len(part), len(entries)))
    for pivot in range(len(pivots)):
        mine, theirs = to_pivots[:, pivot, None], own[None, :, pivot]
        np.maximum(bounds, np.abs(mine - theirs) - SLACK * (mine + theirs), out=bounds)
    order = bounds.argsort(axis=1, kind="stable")
    place = np.zeros(len(part), dtype=np.int64)
    best = np.full(len(part), np.iinfo(np.int64).max)
    rows = np.arange(len(part))
    for k in range(len(entries)):
        entry = order[rows, k]
        open_ = bounds[rows, entry] ** 2 <= best[rows]
        rows, entry = rows[open_], entry[open_]
        exact = squared(part[rows], entries[entry])
        better = (exact < best[rows]) | ((exact == best[rows]) & (entry < place[rows]))
        best[rows[better]], place[rows[better]] = exact[better], entry[better]
    return place, best


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


class Codebooks:
    """The entries of each part, and the pivots that stay the same in all rounds."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.pivots = np.array([choose_pivots(part) for part in entries])

    def pivot_distances(self, whole: np.ndarray) -> np.ndarray:
        return np.sqrt(squared(whole[:, :, None], self.pivots[None]).astype(float)).astype(np.float32)

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(parts, their entries, their squared distances) of a batch with the columns whole and to_pivots."""
        whole = _matrix(batch["whole"], self.entries.shape[0], self.entries.shape[2]).astype(np.int64)
        far = _matrix(batch["to_pivots"], *self.pivots.shape[:2]).astype(float)
        found = [nearest(whole[:, part], far[:, part], self.entries[part], self.pivots[part])
                 for part in range(len(self.entries))]
        return whole, np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)

    def text(self) -> str:
        """All components by part, entry and place, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def _with_pivot_distances(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            whole = _matrix(batch["whole"], books.entries.shape[0], books.entries.shape[2]).astype(np.int64)
            far = books.pivot_distances(whole).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), type=pa.list_(pa.float32()))],
                                             names=[*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(run, "vec_id bigint, label string, whole array<int>, to_pivots array<float>")


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries after one round: the floor of the mean of their parts; entries without a part stay."""
    count, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size, width + 1), dtype=np.int64)
        for batch in bounded_slices(batches):
            whole, places, _ = books.assign(batch)
            for part in range(count):
                np.add.at(totals[part, :, :width], places[:, part], whole[:, part])
                totals[part, :, width] += np.bincount(places[:, part], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())],
                                         names=["cell", "total"])

    sums = np.zeros(count * size * (width + 1), dtype=np.int64)
    for row in vectors.select("whole", "to_pivots").mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(
            F.sum("total").alias("total")).collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(count, size, width + 1)
    members = sums[:, :, width:]
    return np.where(members > 0, sums[:, :, :width] // np.maximum(members, 1), books.entries)


def _coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            _, places, errors = books.assign(batch)
            codes = [row.tobytes().hex() for row in places.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, type=pa.string()), pa.array(errors.sum(axis=1))],
                names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(run, "vec_id bigint, label string, code string, error bigint")


def compress(embeddings: DataFrame, parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) of every vector, and the codebooks that the codes refer to.

    Vectors that are null or hold a null, NaN or infinite component are left
    out. Codebooks start as the vectors with the smallest vec_ids (nulls
    last), and have fewer entries if there are fewer vectors; at most 256 fit
    the code's two hex digits a part. Shorter vectors count as ending in
    zeros. Equal vectors get equal codes; repeated rows each get their row.
    ``label`` is returned as text. Without any vector there are no codebooks.

    Each round reads the written vectors once and brings one sum for each
    component of the codebooks to the driver, however many vectors there are.
    """
    whole = whole_vectors(embeddings, parts).withColumn("label", F.col("label").cast("string"))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not first:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), None
    start = np.array([row["whole"] for row in first], dtype=np.int64).reshape(len(first), parts, -1)
    books = Codebooks(start.transpose(1, 0, 2))
    vectors = staged(_with_pivot_distances(whole, books), "vectors")
    for _ in range(rounds):
        books.entries = _moved(vectors, books)
    return _coded(vectors, books), books
