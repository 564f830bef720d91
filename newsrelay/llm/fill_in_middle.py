"""Fill-in-the-middle texts: a text is cut at two line ends and its middle goes to the end.

All line ends of a text are kept as a learned index: straight pieces over the
line numbers, each within a fixed error, and 16 bits for what an end is off
its piece. A cut is predicted from its piece and put right by those bits, so
it is exact.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from newsrelay.llm.batches import map_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: How far an offset may be off its piece: what a residual of 16 bits holds.
ERROR = np.iinfo(np.int16).max


def line_ends(text: bytes) -> np.ndarray:
    """Offsets of 0, 1, 2, ... whole lines; a last line without a line break counts as one."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == ord("\n")) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


class RankIndex:
    """Growing offsets by their rank, as straight pieces and small residuals."""

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        pieces, waiting = [], [(0, len(offsets) - 1)]
        self.residuals = np.zeros(len(offsets), dtype=np.int16)
        while waiting:
            first, last = waiting.pop()
            piece = (first, int(offsets[first]), int(offsets[last] - offsets[first]), max(1, last - first))
            off = offsets[first:last + 1] - self._line(piece, np.arange(first, last + 1))
            worst = int(np.abs(off).argmax())
            if abs(off[worst]) <= error:
                pieces.append(piece)
                self.residuals[first:last + 1] = off
            else:  # both ends lie on the line, so the worst offset is between them
                waiting += [(first + worst, last), (first, first + worst)]
        self.pieces, self.starts = pieces, np.array([piece[0] for piece in pieces])

    @staticmethod
    def _line(piece: tuple[int, int, int, int], rank):
        first, offset, rise, run = piece
        return offset + (rank - first) * rise // run

    def __getitem__(self, rank: int) -> int:
        piece = self.pieces[int(np.searchsorted(self.starts, rank, side="right")) - 1]
        return self._line(piece, rank) + int(self.residuals[rank])


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that go on with a character."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def rearrange_text(doc_id: int | None, text: bytes | None, seed: int = 7, rate: int = 100,
                   suffix_first: int = 50) -> tuple[int, str, int | None, int | None, bytes]:
    """(lines, form, code points of the prefix, code points of the middle, new text)."""
    text = text or b""
    index = RankIndex(line_ends(text))
    lines = len(index.residuals) - 1
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or h3 % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return lines, "plain", None, None, text
    start, end = (index[rank] for rank in sorted((h1 % (lines + 1), h2 % (lines + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return lines, form, characters(prefix), characters(middle), b"".join(parts)


def rearrange(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every whole text.

    ``n`` is the number of lines, ``output`` the new text. ``rate`` percent of
    the texts are rearranged, and of these ``suffix_first`` percent have
    their suffix first (``spm``), the others their prefix (``psm``). Seed and
    doc_id decide on the cuts, so repeated rows have equal results. Null and
    empty texts and texts that hold one of the marks stay as they are
    (``plain``). A null doc_id counts as empty text. Other columns are not read.
    """
    def run(ids: list, texts: list) -> list:
        made = [rearrange_text(doc_id, text, seed, rate, suffix_first) for doc_id, text in zip(ids, texts)]
        return [ids, *([row[k] for row in made] for k in range(5))]

    rows = map_columns(documents.select("doc_id", F.col("text").cast("binary")), run,
                       "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return rows.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that a rearranged text was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
