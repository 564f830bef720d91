"""Vector codes, fill-in-the-middle texts and the shingle join against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrelay.llm import fill_in_middle, prefilter, shingle_join, vector_codes

# Extra columns whose names the operators also use.
SCHEMA = "doc_id bigint, text string, form string, output string, n int, size int, half string, node string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcDEé") for _ in range(rng.randint(1, 5))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    base, passage = words(rng, 120), words(rng, 60)
    texts = [None, "", " \n\t ", "one two", "ONE  two", "a b c d e", "a b c d e f", "\n\n\n", "no end", "end\n",
             "holds <S> itself\nand more", "\r\nx\ry z\n", " ".join(words(rng, 30_000)), "é" * 70_000 + "\nb\nc"]
    for place in range(0, 120, 6):  # near copies at growing distance, some of them on the limit
        changed = list(base)
        changed[place] = "changed"
        texts.append(" ".join(changed))
        texts.append("\n".join(changed[:place] + changed))
    texts += [" ".join(passage + words(rng, 20)) for _ in range(8)] + [" ".join(base)] * 3
    found = [(k * 5 % 97, text, "f", "o", 1, 1, "h", "n") for k, text in enumerate(texts)]
    return found + [found[7], found[-1], (None, " ".join(base), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rearranged(doc_id, text: str, rate: int) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("rate", [100, 50])
def test_middles_move_to_the_end_and_back(documents, rows, rate):
    found = fill_in_middle.rearrange(documents, rate=rate)
    found = found.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form")))
    assert Counter(map(tuple, found.collect())) == Counter(rearranged(row[0], row[1] or "", rate) for row in rows)
    assert fill_in_middle.rearrange(documents.limit(0)).count() == 0


@pytest.mark.parametrize("error", [0, 3, 1000])
def test_rank_index_gives_every_offset(error):
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 50, 3000):
        offsets = np.concatenate([[0], rng.choice([1, 2, 80, 100_000], size, p=[.5, .3, .19, .01]).cumsum()]).astype(int)
        index = fill_in_middle.RankIndex(offsets, error)
        assert [index[k] for k in range(size + 1)] == offsets.tolist()
        assert np.abs(index.residuals).max() <= error


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, list]:
    kept = [(vec_id, [math.floor(4096 * max(-8192, min(8192, x))) for x in vector]) for vec_id, vector, _ in vectors
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    width = -(-max(len(vector) for _, vector in kept) // parts)
    cut = [(vec_id, [(vector + [0] * width * parts)[k * width:(k + 1) * width] for k in range(parts)])
           for vec_id, vector in kept]
    first = sorted(cut, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[:entries]
    books = [[vector[part] for _, vector in first] for part in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for part in range(parts):
            groups: dict[int, list] = {}
            for _, vector in cut:
                groups.setdefault(nearest(vector[part], books[part])[1], []).append(vector[part])
            for k, pieces in groups.items():
                books[part][k] = [sum(column) // len(pieces) for column in zip(*pieces)]
    coded = []
    for vec_id, vector in cut:
        found = [nearest(piece, book) for piece, book in zip(vector, books)]
        coded.append((vec_id, "".join(f"{k:02x}" for _, k in found), sum(error for error, _ in found)))
    return coded, books


@pytest.mark.parametrize("count", [5, 150])
def test_vector_codes_equal_plain_arithmetic(spark, count):
    rng = random.Random(count)
    vectors = [(k * 7 % 151, [rng.gauss(k % 3, 1) for _ in range(12)], k % 4) for k in range(count)]
    vectors += [vectors[0], vectors[2], (999, vectors[1][1], None), (None, [0.5] * 12, 1), (500, [1.0, 2.0], 1), (501, [], 2),
                (502, None, 1), (503, [None] * 12, 1), (504, [float("nan")] * 12, 1), (505, [float("inf")] * 12, 1),
                (506, [1e30] + [0.0] * 11, 1), (-3, [0.25, -0.25] * 6, 1), (-2, [0.25, -0.25] * 6, 1)]
    table = spark.createDataFrame([(*row, "x", "y") for row in vectors],
                                  "vec_id bigint, embedding array<double>, label int, code string, whole string")
    found, books = vector_codes.compress(table.repartition(3), parts=4, entries=6, rounds=3)
    want, entries = plain_codes(vectors, 4, 6, 3)
    assert Counter((row["vec_id"], row["code"], row["error"]) for row in found.collect()) == Counter(want)
    assert books.entries.tolist() == entries
    found, books = vector_codes.compress(table.where("embedding is null"))
    assert books is None and found.count() == 0


def plain_groups(sets: dict, percent: int) -> dict:
    roots = {key: key for key in sets}

    def find(key):
        while roots[key] != key:
            key = roots[key]
        return key

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = find(a), find(b)
            roots[max(x, y)] = min(x, y)
    return {key: find(key) for key in sets}


@pytest.mark.parametrize("sets_a_tree", [8192, 6])
def test_shingle_join_equals_all_pairs(documents, rows, monkeypatch, sets_a_tree):
    monkeypatch.setattr(shingle_join, "TREE_SETS", sets_a_tree)
    sets = {}
    for doc_id, text, *_ in rows:
        found = (text or "").encode().lower().split()
        shingles = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
        sets[doc_id] = shingles
    groups = plain_groups({key: found for key, found in sets.items() if key is not None}, 80) | {None: None}
    want = Counter((row[0], len(sets[row[0]]), groups[row[0]]) for row in rows)
    assert len(set(groups.values())) < len(groups) - 20
    assert Counter(map(tuple, shingle_join.similar_sets(documents).collect())) == want
    assert shingle_join.similar_sets(documents.limit(0)).count() == 0


def test_only_partners_are_joined_however_many_shingles_are_shared(spark, monkeypatch):
    # A filter of this size lets every key pass, as a larger one does once a corpus has enough shared shingles.
    monkeypatch.setattr(prefilter, "BITS", 8)
    texts = [" ".join(f"w{k}_{n}" for n in range(60)) for k in range(40)]
    texts.append(texts[3] + " more")
    looks = zip(*shingle_join._first_look([text.encode() for text in texts], 5, 80))
    sets = spark.createDataFrame([(k, size, half, other, keys.tolist()) for k, (size, half, other, keys) in enumerate(looks)],
                                 "doc_id bigint, size int, half bigint, other bigint, keys array<bigint>")
    assert {row["node"] for row in shingle_join._likely(sets, 80).collect()} == {3, 40}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_tree_equals_all_pairs(percent):
    rng = random.Random(percent)
    for _ in range(60):
        base = rng.sample(range(60), rng.randint(1, 30))
        sets = [sorted({x for x in base if rng.random() > .1} | set(rng.sample(range(60), rng.randint(1, 4))))
                for _ in range(rng.randint(2, 25))]
        found = shingle_join.join_sets([len(x) for x in sets], [np.array(x, dtype=np.int64) for x in sets], percent)
        assert found == list(plain_groups({k: set(x) for k, x in enumerate(sets)}, percent).values())
