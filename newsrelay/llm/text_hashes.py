"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text answers whether any two spans are equal in
constant time, so the longest common extension of two positions takes a
binary search. A fingerprint keeps, in each of 64 bins, the smallest hash
of the text's 24-character spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from newsrelay.llm.batches import bounded_slices

PRIME = np.uint64((1 << 31) - 1)
BASE = 1_103_515_245
SPAN, BINS = 24, 64
EMPTY = 0xFFFF


def _reduce(values: np.ndarray) -> np.ndarray:
    """Remainder by the Mersenne prime 2**31 - 1, without a division."""
    values = (values & PRIME) + (values >> np.uint64(31))
    values = (values & PRIME) + (values >> np.uint64(31))
    return np.where(values >= PRIME, values - PRIME, values)


class _Powers:
    """Growing table of the powers of a number."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), int(PRIME)))
            self.table = np.concatenate([self.table, _reduce(self.table * step)])
        return self.table[:n]


POWERS, INVERSES = _Powers(BASE), _Powers(pow(BASE, -1, int(PRIME)))


class PrefixHashes:
    """Prefix array of one text; positions count code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        self.length = len(codes)
        terms = _reduce((codes + np.uint64(1)) * POWERS.upto(self.length))
        self.prefix = np.concatenate([np.zeros(1, np.uint64), _reduce(np.cumsum(terms, dtype=np.uint64))])

    def span(self, start: int, end: int) -> int:
        """Hash of text[start:end]; equal spans of any two texts have equal hashes."""
        total = (int(self.prefix[end]) - int(self.prefix[start])) % int(PRIME)
        return total * int(INVERSES.upto(start + 1)[start]) % int(PRIME)

    def spans(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` code points."""
        total = self.prefix[width:] + PRIME - self.prefix[:-width]
        return _reduce(_reduce(total) * INVERSES.upto(len(total)))

    def common_extension(self, other: "PrefixHashes", start: int = 0, other_start: int = 0) -> int:
        """How many code points agree from the two positions on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashes: PrefixHashes) -> str:
    """256 hexadecimal digits: four for each bin, ffff for a bin without a span.

    A text shorter than a span counts as one span; an empty one has none.
    """
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    if hashes.length:
        mixed = hashes.spans(min(SPAN, hashes.length)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        np.minimum.at(bins, (mixed & np.uint64(BINS - 1)).astype(np.intp), mixed >> np.uint64(6))
    short = np.where(bins == np.iinfo(np.uint64).max, EMPTY, bins % np.uint64(EMPTY))
    return short.astype(">u2").tobytes().hex()


def likeness(first: str, second: str) -> float:
    """Share of the bins filled in either fingerprint that agree; 1 for two empty texts."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=">u2") for x in (first, second))
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def with_next(documents: DataFrame) -> DataFrame:
    """(part, follows, place, doc_id, text): documents dealt into ranges of ascending doc_id, in order.

    Each range ends with a copy, marked ``follows``, of the first document
    of the next range (after the last range: of the first), so that every
    document has its successor beside it. Null doc_ids come last.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The cut at 0 is there for tables too small for another.
    cuts = sorted({0.0, *rows.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.2 / ranges)})
    splits = [-float("inf"), *cuts, float("inf")]
    number = Bucketizer(splits=splits, inputCol="place", outputCol="part")
    rows = number.transform(rows)
    # One row for each range: their number is set by the session's partitions, not by the data.
    firsts = (number.transform(documents.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place")))
              .groupBy("part").agg(F.min("place").alias("place")))
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))
    copies = firsts.select("place", before.alias("before"))
    own = F.array(F.struct(F.col("part"), F.lit(False).alias("follows")))
    copy = F.when(F.col("before").isNotNull(), F.array(F.struct(F.col("before").alias("part"),
                                                                F.lit(True).alias("follows")))).otherwise(F.array())
    return (rows.join(F.broadcast(copies), "place", "left")
            .select(F.inline(F.concat(own, copy)), "place", "doc_id", "text")
            .repartition("part").sortWithinPartitions("part", "follows", "place", F.xxhash64("text")))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The edited text has its last quarter replaced by the start of the next
    document in ascending doc_id. ``common_prefix`` is the number of code
    points up to the edit or further, by binary search on the prefix arrays.
    Null text counts as empty. Rows with one doc_id follow each other in a
    fixed order. A lone document is its own successor.
    """
    from hashlib import sha256

    def row(doc_id: int | None, text: str, following: str) -> tuple:
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        own, changed, after = PrefixHashes(text), PrefixHashes(edited), PrefixHashes(following)
        prints = [fingerprint(x) for x in (own, changed, after)]
        return (doc_id, own.length, sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), *prints[:2],
                likeness(prints[0], prints[1]), likeness(prints[0], prints[2]), own.common_extension(changed))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "common_prefix"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in bounded_slices(batches):
            found = []
            for part, follows, _, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if waiting and waiting[0] == part:
                    found.append(row(*waiting[1:], text))
                waiting = None if follows else (part, doc_id, text)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) if k else pa.array(x, pa.int64())
                                                  for k, x in enumerate(zip(*found))], names=names)

    return with_next(documents).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, common_prefix bigint")
