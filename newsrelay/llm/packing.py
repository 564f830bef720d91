"""Best-fit packing of documents into training sequences of fixed length.

A bin never holds two documents of one source or of one duplicate cluster,
so no sequence is dominated by a source or repeats itself.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Documents packed together; a bin never holds documents of two shards.
SHARD_DOCUMENTS = 8_192


class Bins:
    """Open bins by free room, each with one bitmap of its sources and one of its clusters."""

    def __init__(self, capacity: int):
        self.capacity, self.used = capacity, 0
        self.rooms: list[dict[int, tuple[int, int]]] = [{} for _ in range(capacity + 1)]
        self.open = 0

    def _store(self, number: int, room: int, sources: int, clusters: int) -> None:
        if room:
            self.rooms[room][number] = (sources, clusters)
            self.open |= 1 << room

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """(bin, offset) of an item, in the tightest bin with room that has neither bit; else in a new one."""
        left = self.open >> length
        room = length - 1
        while left:
            skip = (left & -left).bit_length()
            room, left = room + skip, left >> skip
            for number, (sources, clusters) in self.rooms[room].items():
                if not (sources & source or clusters & cluster):
                    del self.rooms[room][number]
                    if not self.rooms[room]:
                        self.open &= ~(1 << room)
                    self._store(number, room - length, sources | source, clusters | cluster)
                    return number, self.capacity - room
        self.used += 1
        self._store(self.used - 1, self.capacity - length, source, cluster)
        return self.used - 1, 0


def pack_items(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(item, start, length, bin, offset) for every piece, longest first.

    An item longer than a bin is cut into full bins and a rest; all other
    items stay whole. Items without length get no piece.
    """
    bits = [{value: 1 << k for k, value in enumerate(dict.fromkeys(column))} for column in (sources, clusters)]
    bins, found = Bins(capacity), []
    pieces = [(min(capacity, length - start), k, start) for k, length in enumerate(lengths)
              for start in range(0, length, capacity)]
    for length, k, start in sorted(pieces, key=lambda piece: (-piece[0], piece[1:])):
        place = bins.place(length, bits[0][sources[k]], bits[1][clusters[k]])
        found.append((k, start, length, *place))
    return found


def pack(documents: DataFrame, capacity: int = 2_048) -> DataFrame:
    """(bin_id, bin_offset, doc_id, start_word, words, source): every word of every document, in sequences.

    ``documents`` has doc_id, text and source. Words are parted by blanks;
    documents of equal text form a duplicate cluster. Null sources count as
    one source. Null, empty and blank texts give one row without a bin, so
    that no document vanishes. Repeated rows are packed each. Documents are
    dealt into shards evenly, whatever their source, so a source or cluster
    with a third of all rows fills no task.
    """
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    items = documents.select("doc_id", "source", F.xxhash64("text").alias("cluster"),
                             F.when(text == "", 0).otherwise(F.size(F.split(text, " "))).alias("words"))
    shards = max(1, -(-documents.count() // SHARD_DOCUMENTS))
    dealt = items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)).cast("int"))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("words", "descending"), ("doc_id", "ascending"), ("cluster", "ascending")])
        ids, sources, clusters, words, shard = (column.to_pylist() for column in rows.columns)
        found = pack_items(words, sources, clusters, capacity)
        found += [(k, 0, 0, None, None) for k, n in enumerate(words) if not n]
        item, start, length, number, offset = zip(*found)
        return pa.table({
            "bin_id": pa.array([None if n is None else (shard[0] << 32) | n for n in number], pa.int64()),
            "bin_offset": pa.array(offset, pa.int32()),
            "doc_id": pa.array([ids[k] for k in item], pa.int64()),
            "start_word": pa.array(start, pa.int32()), "words": pa.array(length, pa.int32()),
            "source": pa.array([sources[k] for k in item], pa.string())})

    return dealt.groupBy("shard").applyInArrow(
        run, "bin_id bigint, bin_offset int, doc_id bigint, start_word int, words int, source string")
