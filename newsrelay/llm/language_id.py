"""Language identification in two steps: language family, then language within the family.

Every decision is a vote of one-versus-one linear support vector machines
over byte trigrams. Closely related languages are only ever compared with
each other, by machines fitted on nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from newsrelay.llm import svm
from newsrelay.llm.batches import with_columns

#: Languages that are told apart within a group of their own; any other language is its own family.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "mr", "ne", "bn"],
    "finnic": ["fi", "et"],
}
UNKNOWN = "und"
DIMENSIONS = 1 << 13
BLOCK_BYTES = 1 << 20


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _trigrams(text: str):
    """Hashed byte trigrams of the whole lower-cased text, block by block; everything but letters is a blank."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, len(data) - 2, BLOCK_BYTES):
        block = data[start:start + BLOCK_BYTES + 2].astype(np.uint32)
        block[(block < 97) | ((block > 122) & (block < 128))] = 32
        code = (block[:-2] << 16) | (block[1:-1] << 8) | block[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(19)


def _frequencies(text: str) -> np.ndarray:
    counts = sum(np.bincount(ids, minlength=DIMENSIONS) for ids in _trigrams(text))
    return counts * (10.0 / counts.sum())


class Vote:
    """One-versus-one linear machines over a set of classes."""

    def __init__(self, rows: np.ndarray, kernel: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            own = np.flatnonzero(np.isin(labels, [self.classes[a], self.classes[b]]))
            dual = svm.fit(kernel[np.ix_(own, own)] + 1.0, labels[own] == self.classes[a])
            weights.append(np.append(dual @ rows[own] * 10.0, dual.sum()))
        self.weights = np.array(weights, dtype=np.float32).reshape(len(self.pairs), DIMENSIONS + 1).T.copy()

    def choose(self, text: str) -> tuple[str, float]:
        """The class with the most votes (ties: the larger sum of margins), and its smallest margin."""
        if not self.pairs:
            return self.classes[0], 4.0
        total, n = 0.0, 0
        for ids in _trigrams(text):
            total = total + self.weights[ids].sum(axis=0, dtype=np.float64)
            n += len(ids)
        margins = total / n + self.weights[-1]
        votes = np.zeros((len(self.classes), 2))
        least = np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin >= 0 else b, 0] += 1
            votes[a, 1] += margin
            votes[b, 1] -= margin
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(range(len(self.classes)), key=lambda k: (votes[k, 0], votes[k, 1]))
        return self.classes[best], float(least[best])


class LanguageModel:
    """Machines between families and, for each family, between its languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.families, self.within = None, {}
        if texts:
            labels = np.array(languages, dtype=object)
            rows = np.empty((len(texts), DIMENSIONS), dtype=np.float32)
            for row, text in zip(rows, texts):
                row[:] = _frequencies(text)
            kernel = (rows @ rows.T).astype(np.float64)
            groups = np.array([family_of(x) for x in languages], dtype=object)
            self.families = Vote(rows, kernel, groups)
            for name in self.families.classes:
                own = np.flatnonzero(groups == name)
                self.within[name] = Vote(rows[own], kernel[np.ix_(own, own)], labels[own])

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.families is None or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        family, first = self.families.choose(text)
        language, second = self.within[family].choose(text)
        return language, float(1.0 / (1.0 + np.exp(-2.0 * min(first, second))))


def fit(labelled: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> LanguageModel:
    """Fit on (text, lang) rows: at most ``per_language`` texts of each language, none longer than ``max_chars``.

    The sample is the rows with the smallest hash of their text, so it is
    the same in every run. Rows without text, letter or language teach
    nothing and are left out. The fitted weights fit in a task's closure.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                            & (F.length("text") <= max_chars))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [])
    # Twice the wanted share of the hash range holds the smallest hashes wanted; the exact cut is made below.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, (2.0 * per_language + 50) / n))))
    rank = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sample = (usable.select("text", "lang", rank.alias("rank"))
              .where(F.col("rank") < share[F.col("lang")] * (1 << 30)).collect())
    texts, languages = [], []
    for language in sorted(counts):
        own = sorted((r["rank"], r["text"]) for r in sample if r["lang"] == language)[:per_language]
        texts += [text for _, text in own]
        languages += [language] * len(own)
    return LanguageModel(texts, languages)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, predicted from the whole text alone.

    Null text, empty text and text without a letter are ``und`` with score
    0. Repeated rows each get their prediction. Earlier columns of the two
    names are replaced.
    """
    def predict(texts: list) -> list:
        found = [model.predict(text) for text in texts]
        return [[x[0] for x in found], [x[1] for x in found]]

    return with_columns(documents, ["text"], predict, "lang_pred string, score double")
