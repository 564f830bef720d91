"""Toxicity by a gapped-subsequence string kernel.

Two strings are alike when they share letters in the same order, even with
other letters in between; each letter skipped halves the weight. So an
insult is still found with inserted characters or another ending. A support
vector machine works on the likeness of a string to a few landmark strings
(the Nyström approximation of the kernel). A document is as toxic as the
most toxic of its strings, so one insult in a long text is enough. Only
strings that begin like many in clean texts prove nothing alone; they count
from the second one on.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, functions as F

from newsrelay.llm import svm
from newsrelay.llm.batches import with_columns

#: Letters spelled out one by one with blanks between them.
SPELLED = re.compile(r"(?<!\S)\w(?:\s\w(?!\S)){2,}")
NOT_LETTER = re.compile(r"[\W\d_]+")
SYMBOLS = 64
#: Positions of three letters and their weight: two letters are skipped at most.
PATTERNS = [(1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25)]
LONGEST = 24
CACHE_WORDS = 400_000
#: Letters by which words with different endings are taken together when the toxic ones are looked for.
STEM = 4
#: Times as common in toxic texts as in clean ones.
ENRICHED = 5
#: Clean texts for each toxic one from which on a stem is doubtful: a single string with it proves nothing.
DOUBTFUL = 0.1


def tokens_of(text: str | None) -> set[str]:
    """The distinct lower-case tokens of a text, and words spelled out letter by letter as one token each."""
    if not text:
        return set()
    text = text.lower()
    return set(text.split()).union("".join(x.split()) for x in SPELLED.findall(text))


def strings_of(token: str) -> list[str]:
    """What can be toxic in a token: its runs of letters, and all its letters together.

    Runs of one or two letters are too short to tell. One longer than
    LONGEST letters counts as several strings that overlap by half.
    """
    runs = [token] if token.isalpha() else {*NOT_LETTER.split(token), NOT_LETTER.sub("", token)}
    return [x[i:i + LONGEST] for x in runs if len(x) > 2
            for i in range(0, max(1, len(x) - LONGEST // 2), LONGEST // 2)]


def all_strings(text: str | None) -> set[str]:
    return {x for token in tokens_of(text) for x in strings_of(token)}


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence id, weight) of every gapped three-letter subsequence."""
    codes = np.zeros((len(words), LONGEST + 2), dtype=np.int32)
    for row, word in enumerate(words):
        letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
        codes[row, 1:len(letters) + 1] = letters % (SYMBOLS - 2) + 2
    codes[:, 0] = 1
    numbers, ids, weights = [], [], []
    for a, b, weight in PATTERNS:
        width = codes.shape[1] - b
        code = (codes[:, :width] * SYMBOLS + codes[:, a:a + width]) * SYMBOLS + codes[:, b:b + width]
        row, column = np.nonzero(codes[:, b:b + width])
        numbers.append(row)
        ids.append(code[row, column])
        weights.append(np.full(len(row), weight, dtype=np.float32))
    number, weight = np.concatenate(numbers), np.concatenate(weights)
    norm = np.sqrt(np.bincount(number, weight * weight, len(words))) + 1e-9
    return number, np.concatenate(ids), weight / norm[number]


def _dense(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of subsequence weights over the subsequences that occur, and the ids of those."""
    number, ids, weight = _features(words)
    kept, column = np.unique(ids, return_inverse=True)
    rows = np.zeros((len(words), len(kept)), dtype=np.float32)
    np.add.at(rows, (number, column), weight)
    return rows, kept


class ToxicityModel:
    """Landmark machine folded into one weight for each subsequence, so scoring is a table look-up."""

    def __init__(self, weights: np.ndarray, intercept: float, doubtful: frozenset[str] = frozenset()):
        self.weights, self.intercept, self.doubtful, self.cache = weights, intercept, doubtful, {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "intercept": self.intercept, "doubtful": self.doubtful, "cache": {}}

    def margins(self, words: list[str]) -> np.ndarray:
        found = [np.zeros(0)]
        for start in range(0, len(words), 10_000):
            part = words[start:start + 10_000]
            number, ids, weight = _features(part)
            found.append(np.bincount(number, weight * self.weights[ids], len(part)) + self.intercept)
        return np.concatenate(found)

    def scores(self, texts: list[str | None]) -> list[float]:
        """The margin of each text's most toxic string as a probability.

        The most toxic of the doubtful strings is passed over. A text without any other string scores 0.
        """
        tokens = [tokens_of(text) for text in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache = {}
        new = list(set().union(*tokens) - self.cache.keys())
        for start in range(0, len(new), 20_000):
            strings = {token: strings_of(token) for token in new[start:start + 20_000]}
            words = list(set().union(*strings.values()))
            margin = dict(zip(words, self.margins(words).tolist()))
            for token, own in strings.items():
                self.cache[token] = heapq.nlargest(2, ((margin[x], x) for x in own))
        best = []
        for own in tokens:
            found = set(chain.from_iterable(map(self.cache.__getitem__, own)))
            largest = max(found, default=(-np.inf, ""))
            if largest[1][:STEM] in self.doubtful:
                found.discard(largest)
                largest = max(found, default=(-np.inf, ""))
            best.append(largest[0])
        return [float(1.0 / (1.0 + np.exp(min(50.0, -3.0 * x)))) for x in best]


def _train(positive: Counter, negative: Counter, landmarks: int) -> ToxicityModel:
    """Kernel machine between strings, through their likeness to the landmarks."""
    common = [w for w, _ in positive.most_common(landmarks // 2)]
    common += [w for w, _ in negative.most_common(landmarks - len(common))]
    words = sorted(positive) + sorted(negative.keys() - positive.keys())
    labels = np.arange(len(words)) < len(positive)
    marks = sorted(set(common))
    rows, kept = _dense(marks + words)
    base, rows = rows[:len(marks)], rows[len(marks):]
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    good = values > 1e-4 * values.max()
    project = base.T @ (vectors[:, good] / np.sqrt(values[good]))
    mapped = rows @ project
    dual = svm.fit(mapped @ mapped.T + 1.0, labels)
    weights = np.zeros(SYMBOLS ** 3, dtype=np.float32)
    weights[kept] = project @ (mapped.T @ dual)
    return ToxicityModel(weights, float(dual.sum()))


def _without_copies(sets: list[set[str]]) -> list[set[str]]:
    """One of each group of nearly equal sets: those that agree on the three smallest hashes for any of four seeds."""
    kept, seen = [], set()
    for own in sets:
        hashes = np.array([crc32(word.encode()) for word in own], dtype=np.uint64)
        keys = {(seed, *np.sort(hashes * np.uint64(seed) % np.uint64(0xFFFFFFFB))[:3].tolist())
                for seed in (1, 48271, 69621, 16807)}
        if keys.isdisjoint(seen):
            kept.append(own)
        seen |= keys
    return kept


def fit_strings(labelled: list[tuple[set[str], bool]], landmarks: int = 400, rounds: int = 4,
                strings: int = 800) -> ToxicityModel:
    """Fit on sets of strings of which a toxic one holds at least one toxic string.

    Toxic examples are the strings whose first letters are many times more
    common in toxic than in clean sets, and more so than by chance; an
    insult counts with all its endings. With too few labels for that,
    nothing is toxic. Copies of one text count once. Clean examples are the ``strings``
    most common strings of clean sets. Each round fits the machine and adds the strings
    of clean sets that it takes for toxic to the clean examples, until none
    is left. The stems of those still left, and toxic stems that clean sets
    often have too, are doubtful.
    """
    toxic = _without_copies([own for own, label in labelled if label and own])
    clean = _without_copies([own for own, label in labelled if not label and own])
    if not toxic or not clean:
        return ToxicityModel(np.zeros(SYMBOLS ** 3, dtype=np.float32), -2.0 if clean or not toxic else 2.0)
    in_toxic, in_clean = (Counter(x for own in sets for x in {w[:STEM] for w in own}) for sets in (toxic, clean))
    marked = set()
    for stem, n in in_toxic.items():
        expected = len(toxic) * (in_clean[stem] + 0.5) / len(clean)
        # By chance, fewer than one stem in all would be this much too common (Chernoff's bound).
        if n > ENRICHED * expected and n * np.log(n / expected) - n + expected > np.log(2 * len(in_toxic)):
            marked.add(stem)
    doubtful = frozenset(stem for stem in marked if in_clean[stem] > DOUBTFUL * in_toxic[stem])
    if not marked:
        return ToxicityModel(np.zeros(SYMBOLS ** 3, dtype=np.float32), -2.0)
    positive = Counter(w for own in toxic for w in own if w[:STEM] in marked)
    harmless = Counter(w for own in clean for w in own)
    harmless = Counter({w: n for w, n in harmless.items() if w[:STEM] not in marked})
    negative = Counter(dict(harmless.most_common(strings)))
    words = list(harmless)
    for _ in range(rounds):
        model = _train(positive, negative, landmarks)
        margins = model.margins(words)
        wrong = [words[k] for k in np.argsort(-margins, kind="stable")[:strings] if margins[k] > -0.3]
        if not wrong:
            break
        negative.update(wrong)
    return ToxicityModel(model.weights, model.intercept, doubtful | {w[:STEM] for w in wrong})


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 1200, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean documents of at most ``max_chars`` characters.

    ``labels`` has (doc_id, toxic); rows with null in either are left out.
    The sampled ids are the smallest by hash. They are few by the stated
    bound, so they are broadcast to the scan of the texts.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for label in (0, 1)]
    sample = (documents.select("doc_id", "text").where(F.length("text") <= max_chars)
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect())
    return fit_strings([(all_strings(text), toxic == 1)
                        for _, toxic, text in sorted((row["doc_id"], row["toxic"], row["text"]) for row in sample)])


def score(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on), from the whole text alone.

    Null, empty and wordless texts score 0. Repeated rows each get their
    score. Earlier columns of the two names are replaced.
    """
    def run(texts: list) -> list:
        found = model.scores(texts)
        return [found, [int(x >= threshold) for x in found]]

    return with_columns(documents, ["text"], run, "score double, predicted int")
