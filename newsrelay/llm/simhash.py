"""Near duplicates by SimHash: fingerprints that differ in a few bits belong to similar texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from newsrelay.llm.batches import map_columns
from newsrelay.llm.components import smallest_reachable
from newsrelay.session import staged

SEED = 42
BLOCK = 1 << 15
#: Rows of one comparison task's tile; larger groups are cut into pairs of tiles.
TILE = 1 << 14


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a whole text as a signed number; 0 without a word.

    Words are parted by ASCII blanks, A-Z are lower-cased. A bit is set when
    more than half of the word shingles' hashes have it, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    last = max(1, len(words) - shingle_words + 1)
    ends = starts[shingle_words:] or starts[-1:]
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, last, BLOCK):
        parts = (joined[a:b - 1] for a, b in zip(starts[k:k + BLOCK], ends[k:k + BLOCK]))
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document; null and empty texts have fingerprint 0."""
    return map_columns(documents.select("doc_id", "text"),
                       lambda ids, texts: [ids, [fingerprint(text, shingle_words) for text in texts]],
                       "doc_id bigint, fingerprint bigint")


def _masks(distance: int, agreeing: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` agree on one at least.

    The bits are cut into distance + agreeing blocks. As many blocks as
    differing bits can differ, so ``agreeing`` blocks are equal.
    """
    edges = np.linspace(0, 64, distance + agreeing + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, agreeing)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _connect(groups: np.ndarray, prints: np.ndarray, counts: np.ndarray, distance: int) -> np.ndarray:
    """Row number of the first row each row is linked to, directly or not, within its group.

    Rows are sorted by group and number of set bits. Each pass compares the
    tile with itself, shifted by one row more; a row leaves once the row it
    would meet is of another group or has too many more set bits.
    """
    roots = np.arange(len(prints))
    left, shift = np.arange(len(prints)), 0
    while len(left):
        shift += 1
        left = left[left + shift < len(prints)]
        right = left + shift
        near = (groups[left] == groups[right]) & (counts[right] - counts[left] <= distance)
        left, right = left[near], right[near]
        linked = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        a, b = roots[left[linked]], roots[right[linked]]
        while (a != b).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]
    return roots


def _tile_links(distance: int):
    """Partitions of (tile, fingerprint, ones, node), sorted, to links between nodes: one row of a tree each."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        group, prints, ones, node = (column.to_numpy() for column in table.columns)
        roots = _connect(group, prints.view(np.uint64), ones, distance)
        linked = roots != np.arange(len(roots))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[roots[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            group = waiting.column(0).to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield compare(waiting.slice(0, whole).combine_chunks())
                waiting = waiting.slice(whole)
        if waiting is not None:
            yield compare(waiting.combine_chunks())

    return run


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row (fingerprint, node) for each distinct fingerprint.
    Only fingerprints that agree on one of the block masks meet in a tile.
    A tile returns a spanning tree and not all its pairs. A group larger
    than a tile is dealt into parts, and each pair of parts is a tile.
    """
    count, agreeing = prints.count(), 1
    while agreeing < 4 and count >> (64 * agreeing // (distance + agreeing)) > 64:
        agreeing += 1
    masks = F.array(*(F.lit(mask) for mask in _masks(distance, agreeing)))
    keyed = (prints.select("fingerprint", "node", F.posexplode(masks).alias("mask", "bits"))
             .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("bits"))))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.hash("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    tiles = (keyed.join(sizes, ["mask", "key"]).withColumn("own", own).withColumn("other", other)
             .select(F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                     "fingerprint", F.bit_count("fingerprint").alias("ones"), "node"))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "ones", "fingerprint")
            .mapInArrow(_tile_links(distance), "a bigint, b bigint"))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints of at most ``distance`` differing bits. Texts
    without words have fingerprint 0 and are linked like any other. Repeated
    rows each get their row; a row without doc_id gets its group's id, or
    null if the group has none. Other columns are not read.
    """
    prints = staged(fingerprints(documents, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    joined = smallest_reachable(links(distinct.where("node is not null"), distance))
    groups = distinct.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"),
                                                     "component_id")
