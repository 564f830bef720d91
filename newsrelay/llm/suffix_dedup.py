"""Removal of long repeated byte strings, by suffix arrays over the places where repeats can be.

Every string of the minimum length is assigned to one anchor inside it: the
32-byte gram with the smallest hash. Equal strings have equal anchors, so
all strings of one anchor form a window of the text, and equal strings lie
in windows of equal anchors. Windows that occur more than once as a whole
are repeats already. Of the others, those whose anchor occurs elsewhere go
through a Burrows-Wheeler transform with all windows of that anchor.
Breadth-first backward extension then finds common prefixes by increasing
length and stops at the minimum length.

The transform's alphabet is blocks of bytes, one starting at each byte, so
the eight blocks of a 200-byte string take eight levels of extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from newsrelay.llm.batches import bounded_slices, map_columns, with_columns
from newsrelay.llm.prefilter import mark_possible
from newsrelay.session import staged

GRAM, LEVELS = 32, 8
#: Bytes of windows that one transform takes, unless a single anchor has more.
TRANSFORM_BYTES = 1 << 20
#: Anchors with more different windows than this have their strings counted by digest instead.
ANCHOR_WINDOWS = 50_000
BLOCK = 1 << 20
PLACE = ["row", "first", "last"]


def _rolling(codes: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Polynomial hash of every ``width`` codes in a row, by joining hashes of powers of two."""
    modulus = 1 << (8 * codes.itemsize)
    out, done, power, size = None, 0, codes, 1
    while True:
        if width & size:
            part = power[done:]
            out = part if out is None else out[:len(part)] * part.dtype.type(pow(factor, size, modulus)) + part
            done += size
        if done == width:
            return out[:max(0, len(codes) - width + 1)]
        power = power[:-size] * power.dtype.type(pow(factor, size, modulus)) + power[size:]
        size *= 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def windows(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): position of each anchor and of the strings that are assigned to it."""
    found = []
    reach = length - GRAM + 1
    for begin in range(0, len(data) - length + 1, BLOCK):
        codes = np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - begin), begin)
        hashes = _rolling(codes.astype(np.uint32) + np.uint32(1), GRAM, 2_654_435_761)
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        order = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_sliding_minimum(order, reach) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        turn = np.flatnonzero(anchor[1:] != anchor[:-1])
        found.append((anchor[np.append(turn, len(anchor) - 1)] + begin, np.append(0, turn + 1) + begin,
                      np.append(turn, len(anchor) - 1) + begin))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranked = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
    return ranks


def repeated_starts(texts: list[bytes], weights: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each start occurs at another start too; starts of all texts, one after another.

    A text of n bytes has n - length + 1 starts. A text of weight 2 stands
    for several equal ones.
    """
    step = length // LEVELS
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes) - 1
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.uint64)
    place = np.arange(len(codes))
    left = np.repeat(ends, sizes) - place
    # Suffixes by their first block, then by twice as many, up to the whole string. A suffix that ends is unlike any.
    symbols = np.zeros(len(codes), dtype=np.uint64)
    symbols[:len(codes) - step + 1] = _rolling(codes + np.uint64(1), step, 0x9E3779B97F4A7C15)
    symbols[left < step] = place[left < step]
    first = ranks = _ranks(symbols)
    width = step
    while width < length:
        after = np.where(left >= width + step, ranks[np.minimum(place + width, len(codes) - 1)], place) + 1
        keys = ranks * (len(codes) + 1) + after
        width *= 2
        if width < length:
            ranks = _ranks(keys)
    suffixes = np.argsort(keys)
    row_of = np.empty(len(codes), dtype=np.int64)
    row_of[suffixes] = place
    # Level 0: neighbours in the suffix array that differ in their first block, or end before it.
    starts = first[suffixes]
    ended = left[suffixes] < step
    common = np.full(len(codes), LEVELS, dtype=np.int8)
    common[np.append(True, (starts[1:] != starts[:-1]) | ended[1:] | ended[:-1])] = 0
    # Neighbours with the same first block are two rows in a row that have this block in the transform. Going back
    # over it, they agree on one block more than the rows between those two do.
    open_rows = np.flatnonzero(common)
    above, below = row_of[suffixes[open_rows - 1] + step], row_of[suffixes[open_rows] + step]
    for level in range(LEVELS - 1):
        passed = np.cumsum(common == level)
        split = passed[below] > passed[above]
        common[open_rows[split]] = level + 1
        open_rows, above, below = open_rows[~split], above[~split], below[~split]
    group = np.cumsum(common < LEVELS)
    weight = np.where(left >= length, np.repeat(weights, sizes), 0)
    total = np.bincount(group, weight[suffixes])
    repeated = np.empty(len(codes), dtype=bool)
    repeated[suffixes] = total[group] > 1
    return repeated[left >= length]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring whole numbers."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


def _cut_windows(length: int):
    def cut(rows: list, texts: list) -> list:
        out: list[list] = [[], [], [], [], []]
        for row, text in zip(rows, texts):
            data = text.encode("utf-8", "surrogatepass")
            anchor, first, last = (column.tolist() for column in windows(data, length))
            out[0] += [row] * len(anchor)
            out[1] += [xxh64_digest(data[a:a + GRAM]) for a in anchor]
            out[2] += [xxh64_digest(data[a:b + length]) for a, b in zip(first, last)]
            out[3] += first
            out[4] += last
        for k in (1, 2):
            out[k] = np.frombuffer(b"".join(out[k]), dtype="<i8")
        return out

    return cut


def _read_windows(length: int):
    """Texts with the places of their windows to the bytes of those windows."""
    def read(rows: list, texts: list, places: list) -> list:
        out = []
        for row, text, own in zip(rows, texts, places):
            data = text.encode("utf-8", "surrogatepass")
            out += [(x["anchor"], row, x["first"], x["weight"], data[x["first"]:x["last"] + length]) for x in own]
        return [list(column) for column in zip(*out)] or [[]] * 5

    return read


def _transform(length: int):
    """Partitions of windows sorted by anchor to runs of repeated starts."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        _, rows, first, weights, texts = (column.to_pylist() for column in table.columns)
        repeated = repeated_starts(texts, np.array(weights), length)
        counts = np.array([len(text) - length + 1 for text in texts])
        offset = np.cumsum(counts) - counts
        out: list[list] = [[], [], []]
        # Windows that stand for several are known to be repeats.
        for k in np.flatnonzero((np.add.reduceat(repeated, offset) > 0) & (np.array(weights) == 1)):
            low, high = _runs(np.flatnonzero(repeated[offset[k]:offset[k] + counts[k]]) + first[k])
            out[0] += [rows[k]] * len(low)
            out[1] += low.tolist()
            out[2] += high.tolist()
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), *(pa.array(x, pa.int32()) for x in out[1:])],
                                          names=["row", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for part in bounded_slices(batches):
            for start in range(0, part.num_rows, 4_096):
                waiting.append(pa.Table.from_batches([part.slice(start, 4_096)]))
                if sum(x.nbytes for x in waiting) < TRANSFORM_BYTES:
                    continue
                table = pa.concat_tables(waiting)
                anchor = table.column(0).to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield solve(table.slice(0, whole))
                waiting = [table.slice(whole)]
        if waiting:
            yield solve(pa.concat_tables(waiting))

    return run


def _by_digest(windows_read: DataFrame, length: int) -> DataFrame:
    """Repeated starts of anchors with very many windows: digests are counted before the shuffle, wherever they are."""
    def digests(anchors: list, rows: list, first: list, weights: list, texts: list) -> list:
        out = [(row, start + k, weight, xxh64_intdigest(text[k:k + length]) - (1 << 63))
               for row, start, weight, text in zip(rows, first, weights, texts) for k in range(len(text) - length + 1)]
        return [list(column) for column in zip(*out)] or [[]] * 4

    strings = map_columns(windows_read, digests, "row bigint, start int, weight int, digest bigint")
    repeated = strings.groupBy("digest").agg(F.sum("weight").alias("n")).where("n > 1").select("digest")
    return (strings.where("weight = 1").join(repeated, "digest")
            .select("row", F.col("start").alias("first"), F.col("start").alias("last")))


def repeats(documents: DataFrame, length: int) -> DataFrame:
    """(row, first, last): runs of byte positions at which a repeated string starts.

    ``documents`` has (row, text); ``row`` tells rows apart.
    """
    found = staged(map_columns(documents.where(F.octet_length("text") >= length), _cut_windows(length),
                               "row bigint, anchor bigint, window bigint, first int, last int"), "windows")
    per_anchor = Window.partitionBy("anchor")
    several = F.count("*").over(per_anchor)
    # The three parts of a place come from the same row.
    known = staged(
        found.groupBy("anchor", "window").agg(F.count("*").alias("n"), *(F.first(x).alias(x) for x in PLACE))
        .withColumn("different", several).where("n > 1 or different > 1"), "repeated-windows")
    whole = found.select("window", *PLACE).join(known.where("n > 1").select("window"), "window").select(*PLACE)

    def read(windows_known: DataFrame) -> DataFrame:
        at = F.struct("anchor", "first", "last", F.least("n", F.lit(2)).cast("int").alias("weight"))
        places = windows_known.select("row", at.alias("at")).groupBy("row").agg(F.collect_list("at").alias("places"))
        texts = mark_possible(documents.select("row", "text"), "row", windows_known.select("row"), "possible")
        return map_columns(texts.where("possible").select("row", "text").join(places, "row"), _read_windows(length),
                           "anchor bigint, row bigint, first int, weight int, bytes binary")

    solved = (read(known.where(F.col("different").between(2, ANCHOR_WINDOWS))).repartition("anchor")
              .sortWithinPartitions("anchor").mapInArrow(_transform(length), "row bigint, first int, last int"))
    crowded = known.where(F.col("different") > ANCHOR_WINDOWS)
    if not crowded.isEmpty():
        solved = solved.union(_by_digest(read(crowded), length))
    return whole.union(solved)


def _remove(data: bytes, spans: list, length: int) -> tuple[bytes, int]:
    """The bytes outside all strings that start in the given runs, and the number of maximal gaps."""
    kept, gaps, end = [], 0, 0
    reach = -1
    for first, last in sorted((x["first"], x["last"]) for x in spans or ()):
        if first > reach:
            kept.append(data[end:first])
            gaps += 1
        reach = max(reach, last + length)
        end = reach
    kept.append(data[end:])
    return b"".join(kept), gaps


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """The documents with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the text in UTF-8 without any byte of a string of ``length``
    bytes that also starts anywhere else, in this document or another. All
    places of such a string lose it, strings may overlap, and none crosses
    from one document to the next. ``n_spans`` counts the gaps. Null text
    counts as empty. Rows that agree in doc_id and text are repeats of each
    other. Earlier columns of the new names are replaced.
    """
    if length % LEVELS or length < 2 * GRAM:
        raise ValueError(f"the length must be a multiple of {LEVELS} and at least {2 * GRAM}")
    number = F.xxhash64("doc_id", "text").alias("row")
    spans = staged(repeats(documents.select(number, "text"), length)
                   .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "spans")

    def cut(texts: list, found: list) -> list:
        out = []
        for text, own in zip(texts, found):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, gaps = _remove(data, own, length)
            out.append((kept, len(data), len(data) - len(kept), gaps))
        return [list(column) for column in zip(*out)]

    rows = mark_possible(documents.select(F.struct("*").alias("document"), number), "row", spans, "possible")
    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("repeated_spans")
    joined = (rows.where("possible").join(spans, "row", "left").select("document.*", F.col("spans").alias("repeated_spans"))
              .union(rows.where("not possible").select("document.*", none)))
    return with_columns(joined, ["text", "repeated_spans"], cut,
                        "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").drop("repeated_spans")
