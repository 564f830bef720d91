"""Removal of lines that an earlier document already has, by pairwise alignment.

Rare lines of at least five words tell which documents overlap: each is
paired with the first document that has it. A pair is aligned line by line,
short and common lines included, and the common blocks go from the later
document. Common lines that no such pair has covered are then aligned with
the first document that has them. Each line makes at most one pair for each
document, so one that very many documents share never makes a pair for every
two of them. Copies of a whole text go without being compared line by line.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import islice, pairwise

from pyspark.sql import DataFrame, functions as F

from newsrelay.llm.batches import map_columns, with_columns
from newsrelay.session import staged

WORD = re.compile(r"\S+", re.ASCII)
#: Lines with more than this share of all shared lines are joined by broadcast; there are at most 1 / HOT of them.
HOT = 1e-4


def aligned(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs that keeps the order of both documents.

    ``pairs`` has (line, line in the earlier document), in order of the
    first. Patience sorting: each pair goes on the leftmost pile whose top
    it cannot follow, and remembers the top of the pile before.
    """
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, other) in enumerate(pairs):
        pile = bisect_right(tops, other)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [other], [k]
    series, k = [], piles[-1] if piles else -1
    while k >= 0:
        series.append(pairs[k])
        k = before[k]
    return series[::-1]


def equal_lines(own: list[int], lines: Iterable[int], other: list[int], other_lines: range) -> list[tuple[int, int]]:
    """Pairs of equal lines.

    Of a repeated line, the first is paired with the first, the second with
    the second, and any that ``other`` has no more of with its last.
    """
    places = defaultdict(list)
    for k in reversed(other_lines):
        places[other[k]].append(k)
    return [(k, found.pop() if len(found) > 1 else found[0]) for k in lines if (found := places.get(own[k]))]


def add_moved_blocks(own: list[int], shared: list[int], other: list[int], gone: set[int]) -> None:
    """Add to ``gone`` the lines ``shared`` that are not in it yet, each with the equal lines around it.

    They stand elsewhere in ``other``, so an alignment of the whole documents passes them by.
    """
    places = {line: k for k, line in reversed(list(enumerate(other)))}
    for k in shared:
        if k not in gone:
            for step in (1, -1):
                a, b = k, places[own[k]]
                while 0 <= a < len(own) and 0 <= b < len(other) and own[a] == other[b] and (a == k or a not in gone):
                    gone.add(a)
                    a, b = a + step, b + step


def common_lines(own: list[int], words: list[int], shared: list[int], other: list[int], min_words: int) -> list[int]:
    """Lines of ``own`` in blocks of at least ``min_words`` words that ``other`` has too.

    The lines ``shared`` that brought the two together are aligned first, then what lies between them, and
    blocks that have moved come last.
    """
    fixed = aligned(equal_lines(own, sorted(shared), other, range(len(other))))
    series = []
    for (a, b), (c, d) in pairwise([(-1, -1), *fixed, (len(own), len(other))]):
        series.append((a, b))
        a, b, tail = a + 1, b + 1, []
        while a < c and b < d and own[a] == other[b]:
            series.append((a, b))
            a, b = a + 1, b + 1
        while a < c and b < d and own[c - 1] == other[d - 1]:
            c, d = c - 1, d - 1
            tail.append((c, d))
        series += aligned(equal_lines(own, range(a, c), other, range(b, d))) + tail[::-1]
    gone, block = [], []
    for (a, b), (c, d) in pairwise([*series, (len(own) + 1, -1)]):
        if a >= 0:
            block.append(a)
        if (c, d) != (a + 1, b + 1) or a < 0:
            gone += block if sum(words[k] for k in block) >= min_words else []
            block = []
    found = set(gone)
    add_moved_blocks(own, shared, other, found)
    return sorted(found)


def _earlier_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """(row, line, other, holders) of each line of ``min_words`` words whose first holder ``other`` is an earlier text."""
    lines = texts.select("row", "own", F.posexplode("hashes").alias("line", "hash"), "words").where(
        F.col("words")[F.col("line")] >= min_words).drop("words")
    first = staged(lines.groupBy("hash").agg(F.min("own").alias("first"), F.max("own").alias("last"),
                                             F.count(F.lit(1)).alias("holders")).where("first < last").drop("last"), "holders")
    most = HOT * (first.agg(F.sum("holders")).first()[0] or 0)
    hot = F.broadcast(first.where(F.col("holders") > most))
    found = lines.join(hot, "hash").unionByName(
        lines.join(hot, "hash", "left_anti").join(first.where(F.col("holders") <= most), "hash"))
    return found.where("own > first").select("row", "line", F.col("first.row").alias("other"), "holders")


def _aligned_lines(shared: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """(row, line) of the common blocks of each pair of texts that ``shared`` (row, line, other) brings together."""
    def align(rows: list, shared: list, own: list, words: list, other: list) -> list:
        return [rows, [common_lines(a, n, sorted(lines), b, min_words) for lines, a, n, b in zip(shared, own, words, other)]]

    both = (shared.groupBy("row", "other").agg(F.collect_list("line").alias("shared"))
            .join(texts.select("row", "hashes", "words"), "row")
            .join(texts.select(F.col("row").alias("other"), F.col("hashes").alias("other_hashes")), "other")
            .select("row", "shared", "hashes", "words", "other_hashes"))
    return map_columns(both, align, "row bigint, lines array<int>").select("row", F.explode("lines").alias("line"))


def remove_lines(documents: DataFrame, min_words: int = 5, rare: int = 100) -> DataFrame:
    """The documents with shortened ``text`` and ``removed_lines``.

    Documents are in order of doc_id, null last; of equal ids, the smaller
    hash of the text comes first. Every line of ``min_words`` words that an
    earlier document has goes, wherever it stands there. Shorter lines go
    with the common block that they stand in, so what a document loses
    depends only on documents that share lines with it. Lines that occur at
    most ``rare`` times choose the documents to align with; for others this
    is done only where no such document has covered them. A copy of a whole
    text of ``min_words`` words is left empty. Rows that agree in doc_id and
    text count as one document. Null text stays null. An earlier column
    ``removed_lines`` is replaced.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place")
    lines = F.split("text", "\n")
    texts = documents.where("text is not null").select(
        F.struct(place, row).alias("own"), F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform(lines, lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words"))
    # The first of all equal texts stands for them.
    texts = staged(texts.groupBy(F.xxhash64("hashes").alias("key"), F.hash("hashes").alias("key_2")).agg(
        F.min("own").alias("own"), F.min_by(F.struct("hashes", "words"), "own").alias("lines"))
        .select("own.row", "own", "lines.*"), "lines")
    shared = staged(_earlier_lines(texts, min_words), "shared-lines")
    found = staged(_aligned_lines(shared.where(F.col("holders") <= rare), texts, min_words), "common-lines")
    left = shared.where(F.col("holders") > rare).join(found, ["row", "line"], "left_anti")
    gone = (texts.select("row", F.lit(None).cast("int").alias("line")).union(found)
            .union(_aligned_lines(left, texts, min_words)).groupBy("row").agg(F.collect_set("line").alias("gone")))

    def cut(texts: list, found: list) -> list:
        out, counts = [], []
        for text, own in zip(texts, found):
            gone = len(own or ())
            if own:
                lines = set(own)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in lines)
            elif own is None and text is not None and len(list(islice(WORD.finditer(text), min_words))) == min_words:
                # Not the first of its equals.
                text, gone = "", text.count("\n") + 1
            out.append(text)
            counts.append(gone)
        return [out, counts]

    rows = documents.select(F.struct("*").alias("document"), row)
    joined = rows.join(gone, "row", "left").select("document.*", F.col("gone").alias("common_lines"))
    order = [name for name in documents.columns if name.lower() != "removed_lines"]
    return with_columns(joined, ["text", "common_lines"], cut, "text string, removed_lines int").select(
        *order, "removed_lines")
