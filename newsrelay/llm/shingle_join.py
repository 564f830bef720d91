"""Documents whose sets of word shingles overlap enough, found exactly by a join over prefix trees.

1. Each text becomes a set of hashed shingles; equal sets are one class from here on.
2. Two sets that are similar enough share several of their smallest shingles. Documents that
   share too few of those with other classes have no partner and leave.
3. Shingles of the documents left are put in one order, rare ones first. Partners share one of the
   first of them. Documents that are connected by such shingles form a block.
4. The sets of a block are stored in a prefix tree, common shingles first. A set is compared with all
   sets below a branch at once, and branches that cannot reach the overlap any more are skipped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from newsrelay.llm.batches import map_columns
from newsrelay.llm.components import smallest_reachable
from newsrelay.llm.prefilter import mark_possible
from newsrelay.session import staged

#: An odd number that keeps the order of words within a shingle.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Sets and shingles of one task's tree; larger blocks are cut into parts, and each pair of parts is a tree.
TREE_SETS, TREE_SHINGLES = 8192, 1 << 20


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; with fewer words the whole text is one."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    count = max(1, len(found) - words + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(min(words, len(found))):
        total = total * FACTOR + hashes[k:k + count]
    return np.unique(total)


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any partner at least; also the least size of a partner."""
    return -(-percent * size // 100)


def spare(size: int) -> int:
    """How many of their smallest shingles two partners of at least this size have in common."""
    return max(1, size // 10)


def _first_look(texts: list, words: int, percent: int) -> list[list]:
    """Size, two halves of a digest, and the smallest shingles of each text's set."""
    sizes, halves, others, keys = [], [], [], []
    for text in texts:
        found = shingle_set(text, words)
        data, size = found.tobytes(), len(found)
        sizes.append(size)
        halves.append(xxh3_64_intdigest(data) - (1 << 63))
        others.append(xxh64_intdigest(data) - (1 << 63))
        keys.append(found[:size - least_overlap(size, percent) + spare(size) if size else 0].view(np.int64))
    return [sizes, halves, others, keys]


class Branch:
    """A stretch of shingles that all sets below share."""

    __slots__ = ("run", "members", "children", "ends", "least", "longest", "joined")

    def __init__(self, run: list[int], least: int, longest: int, joined: int | None):
        self.run, self.members = run, frozenset(run)
        self.children: dict[int, Branch] = {}
        self.ends: list[int] = []
        self.least, self.longest, self.joined = least, longest, joined

    def split(self, place: int) -> None:
        """Cut the stretch in two; what was below is below the second half."""
        lower = Branch(self.run[place:], self.least, self.longest, self.joined)
        lower.children, lower.ends = self.children, self.ends
        self.children, self.ends = {lower.run[0]: lower}, []
        self.longest += len(lower.run)
        self.run = self.run[:place]
        self.members = frozenset(self.run)


class PrefixTree:
    """Links sets of ordered shingles to earlier ones; sets already joined are not compared again.

    ``least`` of a branch is the smallest size of the sets below it, ``longest``
    the most shingles any of them has after the branch. ``joined`` is one set
    below if all of them are joined to one another, as far as known.
    """

    def __init__(self, sizes: list[int], percent: int):
        self.sizes, self.percent, self.root = sizes, percent, Branch([], 0, 0, None)
        self.roots = list(range(len(sizes)))

    def find(self, k: int) -> int:
        while self.roots[k] != k:
            self.roots[k] = k = self.roots[self.roots[k]]
        return k

    def link(self, k: int, shingles: list[int]) -> None:
        """Join set ``k`` to every set in the tree that is similar enough."""
        own, size, percent = set(shingles), self.sizes[k], self.percent
        waiting = [(child, 0) for child in self.root.children.values()]
        while waiting:
            branch, shared = waiting.pop()
            if branch.joined is not None and self.find(branch.joined) == self.find(k):
                continue
            shared += len(branch.members & own)
            left = len(shingles) - bisect_right(shingles, branch.run[-1])
            if (100 + percent) * (shared + min(left, branch.longest)) < percent * (size + branch.least):
                continue
            for other in branch.ends:
                if (100 + percent) * shared >= percent * (size + self.sizes[other]):
                    a, b = self.find(k), self.find(other)
                    self.roots[max(a, b)] = min(a, b)
            waiting += [(child, shared) for child in branch.children.values()]

    def add(self, k: int, shingles: list[int]) -> None:
        branch, place = self.root, 0
        while place < len(shingles):
            child = branch.children.get(shingles[place])
            if child is None:
                child = branch.children[shingles[place]] = Branch(shingles[place:], self.sizes[k], 0, k)
                branch, place = child, len(shingles)
                break
            same, end = 1, min(len(child.run), len(shingles) - place)
            while same < end and child.run[same] == shingles[place + same]:
                same += 1
            if same < len(child.run):
                child.split(same)
            place += same
            child.least = min(child.least, self.sizes[k])
            child.longest = max(child.longest, len(shingles) - place)
            if child.joined is not None and self.find(child.joined) != self.find(k):
                child.joined = None
            branch = child
        branch.ends.append(k)


def join_sets(sizes: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the place of the first set that it is linked to, directly or not.

    ``sizes`` are the sizes of the whole sets; ``sets`` may lack shingles that no other set has.
    """
    lengths = [len(found) for found in sets]
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    tree, end = PrefixTree(sizes, percent), 0
    for k, length in enumerate(lengths):
        places = inverse[end:end + length]
        end += length
        shingles = np.sort(rank[places[counts[places] > 1]]).tolist()
        if shingles:
            tree.link(k, shingles)
            tree.add(k, shingles)
    return [tree.find(k) for k in range(len(sets))]


def _tree_links(percent: int):
    """Partitions of (tree, node, size, shingles), sorted by tree, to links (a, b) between nodes."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        roots = join_sets([row[1] for row in rows], [row[2] for row in rows], percent)
        pairs = [(rows[k][0], rows[root][0]) for k, root in enumerate(roots) if k != root]
        return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in pairs], type=pa.int64())
                                           for side in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows = None, []
        for batch in batches:
            shingles, starts = batch["shingles"].flatten().to_numpy(), 0
            for key, node, size, length in zip(batch["tree"].to_pylist(), batch["node"].to_pylist(),
                                               batch["size"].to_pylist(),
                                               batch["shingles"].value_lengths().to_pylist()):
                if key != tree and rows:
                    yield links(rows)
                    rows = []
                tree = key
                rows.append((node, size, shingles[starts:starts + length]))
                starts += length
        if rows:
            yield links(rows)

    return run


def _likely(sets: DataFrame, percent: int) -> DataFrame:
    """(node, half, other): classes that share enough of their smallest shingles with other classes."""
    rows = sets.where("doc_id is not null").select("doc_id", F.hash("half").alias("one"), F.explode("keys").alias("key"))
    holders = Window.partitionBy("key")
    # Each key is shuffled once, and only those that several classes have are counted.
    shared = (rows.select("doc_id", "one", F.min("one").over(holders).alias("a"), F.max("one").over(holders).alias("b"))
              .where("a <> b").groupBy("doc_id", "one").count())
    partner = F.ceil(F.col("size") * percent / 100)
    enough = F.greatest(F.lit(1), F.floor(partner / 10))
    counted = (sets.select("doc_id", "size", "half", "other", F.hash("half").alias("one"))
               .join(shared, ["doc_id", "one"]).where(F.col("count") >= enough))
    return counted.groupBy("half", "other").agg(F.min("doc_id").alias("node"))


def _ordered(whole: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sets without shingles that only one class has, and the first shingles of each, rare ones first."""
    rows = whole.select("node", "half", "size", F.explode("shingles").alias("shingle"))
    counted = rows.withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).where("holders > 1")
    lists = staged(counted.groupBy("node", "half", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("found")), "shared-shingles")
    # Shingles of one holder come first in this order, and none of them leads to a partner.
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("found"))
    firsts = lists.where(first > 0).select("node", F.explode(F.slice("found", F.lit(1), first.cast("int")))
                                           .alias("first")).select("node", "first.shingle")
    return lists.select("node", "size", F.col("found.shingle").alias("shingles")), firsts


def _trees(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every set with the trees it belongs to: one for a small block, one for each pair of parts of a large one."""
    members = sets.join(blocks, "node")
    parts = F.ceil(F.greatest(F.count("*") / (TREE_SETS // 2), F.sum(F.size("shingles")) / (TREE_SHINGLES // 2)))
    whole = (F.count("*") <= TREE_SETS) & (F.sum(F.size("shingles")) <= TREE_SHINGLES)
    counts = members.groupBy("block").agg(F.when(whole, 1).otherwise(parts).cast("int").alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    dealt = members.join(counts, "block").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("tree"),
                        "node", "size", "shingles")


def links(documents: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that connect all documents with similar sets; copies are represented by their smallest id."""
    likely = staged(_likely(sets, percent), "likely-partners")
    repeated = (sets.where("doc_id is not null").groupBy(F.col("doc_id").alias("node")).count()
                .where("count > 1").select("node"))
    texts = documents.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))
    # Texts without a likely partner are left where they are instead of being shuffled for the join.
    texts = mark_possible(texts, "node", likely, "wanted").where("wanted").join(likely, "node")

    def run(nodes: list, wanted: list, texts: list) -> list:
        found = [shingle_set(text, words) for text in texts]
        # An id that stands for several texts: only the set that was asked for counts.
        same = [xxh3_64_intdigest(x.tobytes()) - (1 << 63) == half for x, half in zip(found, wanted)]
        return [nodes, wanted, [len(x) if ok else None for x, ok in zip(found, same)], [x.view(np.int64) for x in found]]

    whole = staged(map_columns(texts.select("node", "half", "text"), run,
                               "node bigint, half bigint, size int, shingles array<bigint>")
                   .where("size is not null"), "likely-sets")
    # Only an id with several rows can have the same set twice; all other sets stay where they are.
    whole = mark_possible(whole, "node", repeated, "again")
    whole = whole.where("not again").union(whole.where("again").dropDuplicates(["node", "half"]))
    shared, firsts = _ordered(whole, percent)
    leaders = firsts.groupBy("shingle").agg(F.min("node").alias("leader"))
    near = firsts.join(leaders, "shingle").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    blocks = smallest_reachable(near).select("node", F.col("component").alias("block")).distinct()
    return (_trees(shared, blocks).repartition("tree").sortWithinPartitions("tree", "node")
            .mapInArrow(_tree_links(percent), "a bigint, b bigint"))


def similar_sets(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked when their sets of distinct shingles of
    ``words`` words share at least ``percent`` percent of their union; A-Z
    are lower-cased, words are parted by ASCII blanks. ``component_id`` is
    the smallest doc_id that can be reached over links, itself included. A
    text with fewer words is one shingle. Null texts and texts without a word
    have an empty set and no link. Repeated rows each get their row, and
    rows with the same doc_id are one document, linked to whatever one of
    them is linked to. Rows without doc_id have no component and link
    nothing. Other columns are not read.
    """
    sets = staged(map_columns(documents.select("doc_id", F.col("text").cast("binary")),
                              lambda ids, texts: [ids, *_first_look(texts, words, percent)],
                              "doc_id bigint, size int, half bigint, other bigint, keys array<bigint>"), "shingle-sets")
    narrow = sets.where("size > 0 and doc_id is not null").select("doc_id", "half", "other")
    classes = narrow.groupBy("half", "other").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    copies = narrow.join(classes.where("node <> last"), ["half", "other"]).select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = smallest_reachable(links(documents, sets, words, percent).union(copies))
    return (sets.select(F.col("doc_id"), F.col("size").cast("bigint").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
