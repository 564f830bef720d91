"""Corpus operators against plain versions, on small corpora with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from newsrelay.llm import (bpe, components, exact_dedup, fuse_filter, jobs, language_id, licenses, line_dedup, packing,
                           simhash, suffix_dedup, text_hashes, toxicity)

# Extra columns whose names the operators also use.
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, score string, kept string, spans int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéo") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    passage, long = sentence(rng, 60), sentence(rng, 9_000)
    texts = [sentence(rng, 80) for _ in range(20)]
    texts += [texts[0], texts[0], texts[1] + " x", f"{texts[2]}\n{passage}\n{texts[3]}", f"{passage} {texts[4]}",
              long, long[:20_000] + "z" + long[20_000:], "a" * 3_000, "", None, " \n ", "12 34", "short", "short"]
    found = [(k * 3, text, "xx", f"s{k % 3}", "r", "s", "k", 1) for k, text in enumerate(texts)]
    return found + [found[5], (None, "no id at all", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_equal_a_plain_search(documents, rows, empty):
    length, starts = 200, Counter()
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    for _, data in texts:
        starts.update(data[k:k + length] for k in range(len(data) - length + 1))
    want = Counter()
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if starts[data[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(x for x, out in zip(data, gone) if not out)
        want[doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    found = suffix_dedup.remove_repeats(documents)
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                   for r in found.collect()) == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_crowded_anchors_give_the_same_repeats(documents, monkeypatch):
    columns = ["doc_id", "n_removed", "n_spans"]
    usual = sorted(suffix_dedup.remove_repeats(documents).select(columns).collect(), key=str)
    monkeypatch.setattr(suffix_dedup, "ANCHOR_WINDOWS", 1)
    assert sorted(suffix_dedup.remove_repeats(documents).select(columns).collect(), key=str) == usual


def test_exact_copies_over_snapshot_and_batch(documents, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        best = max((x for x in ids if x is not None), default=None)
        want.update((x, best, len(ids), x == best, sha256(text.encode()).hexdigest()) for x in ids)
    old = documents.where("doc_id is null or doc_id < 50")
    found = exact_dedup.deduplicate(documents, old, documents.where("doc_id >= 50"))
    assert Counter(map(tuple, found.collect())) == want
    assert exact_dedup.deduplicate(empty, empty, empty).count() == 0
    assert exact_dedup.deduplicate(documents, empty, documents).count() == len(rows)


def test_filters_know_all_their_keys_and_few_others():
    import numpy as np

    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 100, 50_000):
        keys = rng.integers(-2**62, 2**62, size)
        made = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(made, keys).all()
    assert fuse_filter.contains(made, rng.integers(-2**62, 2**62, 50_000)).mean() < 0.01
    assert len(made) < 1.4 * size


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(documents, rows, empty):
    prints = [plain_simhash(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if x == group[a] else x for x in group]
    least = {g: min((row[0] for row, x in zip(rows, group) if x == g and row[0] is not None), default=None)
             for g in group}
    want = Counter((row[0], f"{own:016x}", least[g]) for row, own, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(documents).collect())) == want
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("tile", [8, 1 << 14])
def test_links_of_crowded_fingerprints(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for c in centres * 40})
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(prints)],
                                  "fingerprint bigint, node bigint")
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = dict(map(tuple, components.smallest_reachable(simhash.links(frame)).collect()))
    assert [found.get(k, k) for k in range(len(prints))] == root


def test_chains_become_one_component(spark):
    frame = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(5, 5), (100, 99), (100, 99)], "a long, b long")
    found = dict(map(tuple, components.smallest_reachable(frame).collect()))
    assert found == {**{k: 0 for k in range(61)}, 99: 99, 100: 99}


def test_lines_of_earlier_documents_go(spark, empty):
    shared = ["one two three four five", "six seven eight nine ten", "a line of the very common kind"]
    frame = spark.createDataFrame([
        (1, "\n".join(["first own line of text", *shared])), (2, "\n".join([*shared, "own words of the second text"])),
        (3, "\n".join([shared[1], shared[0], "short line"])), (4, None), (5, ""), (6, "short line")],
        "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_lines(frame).collect()}
    assert found[1] == ("\n".join(["first own line of text", *shared]), 0)
    assert found[2] == ("own words of the second text", 3)
    assert found[3] == ("short line", 2)
    assert (found[4], found[5], found[6]) == ((None, 0), ("", 0), ("short line", 0))
    assert line_dedup.remove_lines(empty).count() == 0


def removed(spark, *texts: str) -> list[tuple]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r["text"], r["removed_lines"]) for r in line_dedup.remove_lines(frame).orderBy("doc_id").collect()]


def test_short_lines_of_a_common_block_go_too(spark):
    refrain, verse = "this line is sung very often", "the first verse has these words"
    song = "\n".join(["Title", refrain, "", verse, refrain, "Oh.", refrain, "End."])
    found = removed(spark, song, song, f"Hello.\n{song}\nmy own line is not common\nEnd.")
    assert found == [(song, 0), ("", 8), ("Hello.\nmy own line is not common\nEnd.", 8)]


def test_lines_in_another_order_go_with_their_blocks(spark):
    a, b = "one two three four five", "six seven eight nine ten"
    found = removed(spark, f"{b}\nOh.\n{a}", f"{a}\nsome words of its own here\n{b}\nOh.", f"{a}\n{b}\nx", f"{a}\n{b}\ny")
    assert found[1:] == [("some words of its own here", 3), ("x", 2), ("y", 2)]


@pytest.mark.parametrize("rare", [0, 3, 100])
def test_long_lines_stay_once_and_unrelated_documents_change_nothing(spark, rare):
    rng = random.Random(rare)
    pool = [f"line {k} has five words" for k in range(30)] + ["short", "Oh.", "", "two words"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)]
    texts[7] = "\n".join(pool[:3])
    texts += [texts[3], texts[3], "short", "short", None, "", "\n".join(pool * 300)]
    # Columns and ids that clash with the operator's own, a repeated row and a row without an id.
    frame = [(k, text, "r", 7) for k, text in enumerate(texts)] + [(5, texts[5], "r", 7), (None, texts[7], "r", 7)]
    more = [(1000 + k, f"other {k} words stand in here\nshort", "r", 7) for k in range(20)]

    def run(rows: list) -> Counter:
        made = spark.createDataFrame(rows, "doc_id long, text string, row string, REMOVED_LINES int").repartition(3)
        return Counter(tuple(r) for r in line_dedup.remove_lines(made, rare=rare).collect())

    found, seen = run(frame), set()
    assert sum(found.values()) == len(frame)
    by_id = {r[0]: r for r in found}
    assert found[by_id[5]] == 2 and by_id[None][1:] == ("", "r", 3)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        long = {line for line in lines if len(line.split()) >= 5}
        kept = by_id[doc_id][1]
        assert [line for line in (kept or "").split("\n") if line in long] == [x for x in lines if x in long - seen]
        assert long & seen or kept == text
        assert not kept or by_id[doc_id][3] == len(lines) - len(kept.split("\n"))
        seen |= long
    with_more = run(frame + more)
    assert all(with_more[r] == n for r, n in found.items())


def test_packing_keeps_every_word_and_every_rule(documents, rows, empty):
    found = packing.pack(documents, capacity=256).collect()
    assert sum(r["words"] for r in found) == sum(len((row[1] or "").split()) for row in rows)
    assert {r["doc_id"] for r in found} == {row[0] for row in rows}
    bins = defaultdict(list)
    for r in found:
        if r["bin_id"] is not None:
            bins[r["bin_id"]].append(r)
    for own in bins.values():
        assert len({r["source"] for r in own}) == len(own)
        end = 0
        for r in sorted(own, key=lambda r: r["bin_offset"]):
            assert r["bin_offset"] == end
            end += r["words"]
        assert end <= 256
    assert packing.pack(empty).count() == 0


def test_tightest_compatible_bin_is_taken():
    found = packing.pack_items([7, 6, 3, 3, 1], ["a", "b", "a", "c", "a"], [1, 2, 3, 4, 5], 10)
    assert [(item, bin_) for item, _, _, bin_, _ in found] == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 2)]


def test_tokens_equal_the_library(documents, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = Counter()
    for row in rows:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        want[row[0], len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
             sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.encode(documents, path).collect())) == want
    assert bpe.encode(empty, path).count() == 0
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encoder = bpe.Encoder(definition, bpe.Lexicon(bpe.vocabulary_lexicon(json.loads(definition))))
    for text in ("Hello World's don't", "<|endoftext|>ab<|startoftext|> x", "ΑΣ ΟΔΟΣ.", "x\x1cz\x85w", "日本語 ½ ﬁ 😀12"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == (len(ids), " ".join(map(str, ids)),
                                        library.decode(ids, skip_special_tokens=False))


def test_fingerprints_of_edited_texts(documents, rows, empty):
    order = sorted((row for row in rows if row[0] is not None), key=lambda row: row[0])
    found = {r["doc_id"]: r for r in text_hashes.compare_with_edited(documents).collect()}
    for row, after in zip(order, order[1:]):
        text, cut = row[1] or "", len(row[1] or "") // 4
        if after[0] != row[0] and row[0] != rows[5][0]:
            edited = text[:len(text) - cut] + (after[1] or "")[:cut]
            assert found[row[0]]["edited_sha256"] == sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[60]["fingerprint"] and found[0]["near_edited"] > 0.3
    assert found[0]["near_next"] < 0.1 and found[0]["common_prefix"] >= 0.7 * found[0]["n_chars"]
    assert text_hashes.compare_with_edited(empty).count() == 0
    a, b = text_hashes.PrefixHashes("hello world, ab"), text_hashes.PrefixHashes("xxhello worle")
    assert a.common_extension(b, 0, 2) == 10 and a.span(4, 5) == b.span(6, 7)


def test_licences_are_told_apart(spark, empty):
    frame = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT License.\nMore text."), (2, "licensed under CC-BY-NC 4.0"), (3, None),
        (4, "This work is licensed\nunder the GNU General Public License,\nversion 3. Other text."), (5, ""),
        (6, "the license of the work is under review")], "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in licenses.scan(frame).collect()} == {
        (1, "MIT"), (2, "CC-BY-NC-4.0"), (4, "GPL-3.0")}
    assert licenses.scan(empty).count() == 0


def test_languages_of_held_out_documents(spark, folder, documents, empty):
    truth = {r["doc_id"]: r["lang"] for r in jobs.read(spark, folder, "documents").collect()}
    held_out = [r for r in jobs.languages(spark, folder).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) > 0.97 * len(held_out) > 100
    nothing = language_id.fit(empty)
    assert {r["lang_pred"] for r in language_id.identify(documents, nothing).collect()} == {"und"}
    one = language_id.fit(documents)
    assert {r["text"] for r in language_id.identify(documents, one).where("lang_pred = 'und'").collect()} == {
        None, "", " \n ", "12 34"}


def test_licence_versions_and_families_are_told_apart(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\nMore.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
             "products derived from\n   this software without specific prior written permission.\n")
    texts = {
        gnu.format("program", ";", "", ";", "2"): "GPL-2.0", gnu.format("program", ":", "", ",", "3"): "GPL-3.0",
        gnu.format("library", ";", "Lesser ", ";", "2.1"): "LGPL-2.1", gnu.format("library", ":", "Lesser ", ",", "3"): "LGPL-3.0",
        gnu.format("program", ":", "Affero ", ",", "3"): "AGPL-3.0", gnu.format("program", ";", "", ";", "9"): None,
        bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 3.0.": None, "This project is not licensed under the terms of the MIT license.": None,
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': "Apache-2.0",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.scan(frame).collect())
    assert found == [(k, name) for k, name in enumerate(texts.values()) if name]


def test_toxicity_of_held_out_documents(spark, documents, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in jobs.read(spark, folder, "labels").collect()}
    found = [(truth[r["doc_id"]], r["predicted"]) for r in jobs.toxic_documents(spark, folder).collect()
             if r["held_out"] and truth.get(r["doc_id"]) is not None]
    counts = Counter(found)
    assert counts[1, 1] > 0.85 * (counts[1, 0] + counts[1, 1]) > 50
    assert counts[0, 1] < 0.03 * counts[0, 0]
    untaught = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["predicted"] for r in toxicity.score(documents, untaught).collect()} == {0}


def test_insults_are_found_with_gaps_and_other_endings():
    rng = random.Random(3)
    labelled = []
    for k in range(300):
        words = {"".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(30)}
        labelled.append((words | ({rng.choice(["moron", "scumbag"])} if k % 3 == 0 else set()), k % 3 == 0))
    model = toxicity.fit_strings(labelled)
    scores = model.scores(["a moron, scumbag", "mo-ron and morons", "m o r o n", "mooron", "scumbags", "a moron here", "moron! " * 4 + "a table", "a table here", "", None])
    assert min(scores[:7]) > 0.7 and max(scores[7:]) < 0.5
    # One doubtful string proves nothing in any spelling, and hides no other one.
    model.doubtful = frozenset({"moro"})
    variants = " ".join(f"moron{mark}" for mark in ["", *"!?.,;:#*-+"])
    found = model.scores(["moron scumbag", f"{variants} scumbag", "moron-scumbag", variants])
    assert min(found[:3]) > 0.7 and found[3] < 0.5
