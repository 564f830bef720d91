"""Byte-pair encoding through a minimal acyclic transducer of whole words.

The words of a tokenizer's vocabulary are compiled into an automaton that
shares common beginnings and endings. The number of words a path skips is a
word's place in the table of ids. The automaton is one flat file that every
Python worker maps into memory, so the workers of a machine share it. Words
it does not hold are merged exactly, pair by pair.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
import uuid
from hashlib import sha256
from pathlib import Path

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsrelay.llm.batches import map_columns
from newsrelay.session import shared_dir
from newsrelay.sinks.paths import write_bytes

CACHE_WORDS = 300_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Merger:
    """Exact merging of one word: the pair learned earliest goes first, the leftmost of equals."""

    def __init__(self, model: dict):
        self.ids, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank
                      for rank, pair in enumerate(model["merges"])}
        self.letters = _byte_letters()

    def merge(self, word: str) -> list[str]:
        parts = [self.letters[byte] for byte in word.encode("utf-8", "surrogatepass")]
        parts[-1] += self.suffix
        ranks, never = self.ranks, len(self.ranks)
        order = [ranks.get(pair, never) for pair in zip(parts, parts[1:])]
        while order and (best := min(order)) < never:
            k = order.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del order[k]
            if k:
                order[k - 1] = ranks.get((parts[k - 1], parts[k]), never)
            if k < len(order):
                order[k] = ranks.get((parts[k], parts[k + 1]), never)
        return [part for part in parts if part in self.ids]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Automaton and id table of the given words as one block of 32-bit numbers.

    Words are added in order, and the states of a finished ending are merged
    with equal ones at once. A state is whether a word ends there, its lowest
    edge byte and how many bytes its edges span. Then each byte of that span has
    two numbers, so that an edge is found by its place: the target state (0 for
    none), and how many words come before those of the edge.
    """
    known: dict[tuple, int] = {}
    counts: list[int] = []
    cells: list[int] = [0]

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in known:
            known[key] = state = len(cells)
            low = edges[0][0] if edges else 0
            span = edges[-1][0] - low + 1 if edges else 0
            cells.extend((int(final), low, span, *[0] * (2 * span)))
            before = int(final)
            for byte, target in edges:
                place = state + 3 + 2 * (byte - low)
                cells[place:place + 2] = target, before
                before += sizes[target]
            sizes[known[key]] = before
        return known[key]

    sizes: dict[int, int] = {}
    path: list[list] = [[False, []]]
    previous = b""
    words = sorted(entries)
    for word in [*words, None]:
        shared = 0
        if word is not None:
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
        while len(path) > shared + 1:
            final, edges = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(final, edges)))
        if word is not None:
            path += [[False, []] for _ in range(len(word) - shared)]
            path[-1][0] = True
            previous = word
    root = freeze(*path[0])
    for word in words:
        counts.append(len(entries[word]))
    starts, flat = [0], [x for word in words for x in entries[word]]
    for n in counts:
        starts.append(starts[-1] + n)
    numbers = [root, len(cells), len(words), *cells, *starts, *flat]
    return struct.pack(f"<{len(numbers)}I", *numbers)


class Lexicon:
    """Look-up in a compiled lexicon, straight from the mapped file."""

    def __init__(self, data):
        view = memoryview(data).cast("I")
        self.root, cells, words = view[0], view[1], view[2]
        self.cells, self.starts = view[3:3 + cells], view[3 + cells:4 + cells + words]
        self.ids = view[4 + cells + words:]

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def get(self, word: bytes) -> list[int] | None:
        cells, state, place = self.cells, self.root, 0
        for byte in word:
            edge = byte - cells[state + 1]
            if not 0 <= edge < cells[state + 2]:
                return None
            edge = state + 3 + 2 * edge
            state = cells[edge]
            if not state:
                return None
            place += cells[edge + 1]
        return self.ids[self.starts[place]:self.starts[place + 1]].tolist() if cells[state] else None


class Recent(dict):
    """What was used lately: once it is full, only what is used again is kept any longer."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.before = size, {}

    def __missing__(self, key):
        value = self.before.get(key)
        return None if value is None else self.put(key, value)

    def put(self, key, value):
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes whole texts as the tokenizer file says, without adding special tokens."""

    def __init__(self, definition: str, lexicon: Lexicon):
        parsed = json.loads(definition)
        self.merger, self.lexicon = Merger(parsed["model"]), lexicon
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.words = regex.compile(word_pattern(parsed))
        self.names = {number: token for token, number in parsed["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.names |= {number: token for token, number in special.items()}
        self.special = special
        self.parts = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # What stands between blanks, and the words in it, which are fewer: case and punctuation are gone.
        self.tokens, self.known = Recent(CACHE_WORDS), Recent(CACHE_WORDS)

    def word_ids(self, word: str) -> list[int]:
        found = self.known[word]
        if found is None:
            found = self.lexicon.get(word.encode("utf-8", "surrogatepass"))
            if found is None:
                found = [self.merger.ids[part] for part in self.merger.merge(word)]
            self.known.put(word, found)
        return found

    def _token_ids(self, token: str) -> list[int]:
        ids: list[int] = []
        for part in self.parts.split(token) if self.parts and "<" in token else [token]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                clean = part.lower() if part.isascii() else self.normalize(part)
                for word in self.words.findall(clean):
                    ids += self.word_ids(word)
        return ids

    def _piece(self, token: bytes) -> tuple[int, str, str]:
        ids = self._token_ids(token.decode("utf-8", "surrogatepass"))
        return len(ids), " ".join(map(str, ids)), " ".join([self.names[x] for x in ids])

    def encode(self, text: str | None) -> tuple[int, str, str]:
        """(number of ids, the ids parted by blanks, the decoded text)."""
        pieces = []
        # No word and no special token crosses an ASCII blank, so what stands between two is encoded by itself.
        for token in (text or "").encode("utf-8", "surrogatepass").split():
            piece = self.tokens[token]
            if piece is None:
                piece = self.tokens.put(token, self._piece(token))
            if piece[0]:
                pieces.append(piece)
        return (sum(piece[0] for piece in pieces), " ".join([piece[1] for piece in pieces]),
                " ".join([piece[2] for piece in pieces]))


def word_pattern(parsed: dict) -> str:
    """The pattern by which the tokenizer file parts words."""
    steps = parsed["pre_tokenizer"].get("pretokenizers", [parsed["pre_tokenizer"]])
    return next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split")


def vocabulary_lexicon(parsed: dict) -> bytes:
    """Lexicon of the words that the vocabulary holds whole, with the ids that merging gives them."""
    merger, entries = Merger(parsed["model"]), {}
    byte_of = {letter: byte for byte, letter in enumerate(merger.letters)}
    for token in parsed["model"]["vocab"]:
        if merger.suffix and token.endswith(merger.suffix) and len(token) > len(merger.suffix):
            word = bytes(byte_of[letter] for letter in token[:-len(merger.suffix)])
            try:
                entries[word] = [merger.ids[part] for part in merger.merge(word.decode())]
            except UnicodeDecodeError:  # the end of a character that is cut between two tokens
                continue
    return compile_lexicon(entries)


#: The encoder of this Python worker, by the name of its lexicon. Later tasks find it with all words it has met.
_encoders: dict[str, Encoder] = {}


def encoder(name: str, definition: str) -> Encoder:
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(definition, Lexicon.open(SparkFiles.get(name)))
    return _encoders[name]


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    The digests are of the decimal ids joined by one blank and of the
    decoded text. Null text counts as empty: no token, digests of nothing.
    Repeated rows each get their row. Other columns are not read.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{shared_dir(spark)}/{name}"
    write_bytes(spark, path, vocabulary_lexicon(json.loads(definition)))
    spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(definition)

    def run(ids: list, texts: list) -> list:
        encode_text = encoder(name, shared.value).encode
        found = [encode_text(text) for text in texts]
        digests = [[sha256(x[k].encode("utf-8", "surrogatepass")).hexdigest() for x in found] for k in (1, 2)]
        return [ids, [x[0] for x in found], *digests]

    return map_columns(documents.select("doc_id", "text"), run,
                       "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
