"""Operators on texts: line dedup, near duplicates, fingerprints, mixing, shards, toxicity and licences."""

import collections
import hashlib
import itertools
import math
import random
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from basketry.llm import fingerprints, license_scan, line_dedup, mixing, ngram_jaccard, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, copies string"
WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def corpus():
    """Made-up texts with copies, edits, shared lines and odd rows; two columns clash with inner names."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    for _ in range(60):
        base = draw.choice(texts).split(" ")
        base[draw.randrange(len(base))] = draw.choice(words)
        texts.append(draw.choice([" ", "\n", "\t"]).join(base))
    texts += [texts[3]] * 12 + [texts[4].upper()] * 3 + [None, None, "", " \n ", "É É É É É", "x" * 70_000]
    texts = [t if t is None or i % 4 else f"{t}\n  Shared LINE {i % 3}\x0b\n" for i, t in enumerate(texts)]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_brute_force(rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        parts = [w for w in _split(lower(text or ""))]
        sets[i] = {tuple(parts[k:k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_counting_repeats_holds_little_more_than_one_window():
    window = 1 << 18
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 1 << 17, 1000, np.uint64)) for _ in range(200)]
    flat = np.concatenate(sets)
    expected = [collections.Counter(flat[at:at + window].tolist()) for at in range(0, len(flat), window)]
    found = [dict(zip(values.tolist(), counts.tolist())) for values, counts in ngram_jaccard.repeats(iter(sets), window)]
    assert found == [{value: n for value, n in part.items() if n > 1} for part in expected]
    tracemalloc.start()
    try:  # nearly all shingles differ, as in real texts
        for _ in ngram_jaccard.repeats((draw.integers(0, 2**63, 1000, np.uint64) for _ in range(1000)), window):
            pass
        assert tracemalloc.get_traced_memory()[1] < 2 * 8 * window
    finally:
        tracemalloc.stop()


def _split(text):
    for char in WHITE:
        text = text.replace(char, " ")
    return [word for word in text.split(" ") if word]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_groups_equal_brute_force(docs, words, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_jaccard.near_duplicate_groups(docs, words, percent).collect()}
    assert found == groups_by_brute_force(corpus(), words, percent)


def test_one_document_of_each_group_stays(docs, empty):
    want = groups_by_brute_force(corpus(), 5, 80)
    kept = [r.doc_id for r in ngram_jaccard.one_per_group(docs.unionByName(docs)).collect()]
    worded = [i for i in kept if want[i][0]]
    assert sorted(worded) == sorted({group for size, group in want.values() if size})
    assert ngram_jaccard.one_per_group(empty).count() == 0


def test_no_text_is_lost_over_missing_or_repeated_ids(spark):
    rows = [(1, "one text here"), (1, "quite another text"), (None, "a third text"), (None, "a third text"),
            (None, "one text HERE"), (2, "quite another text"), (None, None), (3, "one text here"), (4, "")]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, doc int, hash string")
    kept = ngram_jaccard.one_per_group(docs)
    assert kept.columns == docs.columns
    found = [(row.doc_id, (row.text or "").lower()) for row in kept.collect()]
    assert sorted(text for _, text in found) == ["", "", "a third text", "one text here", "quite another text"]
    assert {i for i, text in found if text == "one text here"} <= {1, 3}


def test_rows_without_id_take_the_group_of_an_equal_text(spark):
    rows = [(5, "a b c"), (None, "A b c"), (None, "z"), (None, None)]
    found = ngram_jaccard.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 1, 0), (0, 1, 5), (5, 1, 5)]


def kept_lines(rows, index_rows, least):
    def key(line):
        return lower(line.strip(WHITE))

    counts = {}
    for _, text, *_ in index_rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            counts[line] = counts.get(line, 0) + 1
    return {i: text and "\n".join(x for x in text.split("\n") if not key(x) or counts.get(key(x), 0) < least)
            for i, text, *_ in rows}


@pytest.mark.parametrize("most_bytes", [1 << 28, 0])
def test_shared_lines_go_by_filter_and_by_join(docs, most_bytes):
    index = line_dedup.LineIndex.build(docs, min_docs=10)
    found = {r.doc_id: r for r in index.drop_lines(docs, most_bytes).collect()}
    want = kept_lines(corpus(), corpus(), 10)
    assert {i: r.text for i, r in found.items()} == want
    assert sum(r.n_dropped for r in found.values()) > 20
    assert all(r.n_lines == len((t or "").split("\n")) for (_, t, *_), r in zip(corpus(), (found[k] for k in sorted(found))))


@pytest.mark.parametrize("most_bytes", [1 << 28, 0])
def test_first_document_keeps_its_shared_lines(docs, most_bytes):
    index = line_dedup.LineIndex.build(docs, min_docs=10)
    found = {r.doc_id: r.text for r in index.drop_lines(docs, most_bytes, keep_first=True).collect()}
    want, seen = {}, set()
    for i, text, *_ in corpus():
        alone = kept_lines([(i, text)], corpus(), 10)[i]
        gone = {lower(x.strip(WHITE)) for x in (text or "").split("\n")} - {lower(x.strip(WHITE)) for x in (alone or "").split("\n")}
        want[i] = text and "\n".join(x for x in text.split("\n") if lower(x.strip(WHITE)) not in gone & seen)
        seen |= gone
    assert found == want


def test_pipeline_keeps_one_of_many_copies(spark):
    text = "a made-up first line\nand a second one"
    rows = [(i, text, "en", "s", len(text)) for i in range(3, 28)] + [(None, text, "en", "s", len(text))] * 12
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.where("text <> ''").collect()] == [(3, text, len(text))]
    assert kept.count() == len(rows)
    assert corpus_pipeline.drop_near_duplicates(spark, kept, "").where("text <> ''").count() == 1


def test_line_index_follows_added_and_removed_documents(docs, empty):
    part, rest = docs.where("doc_id < 90"), docs.where("doc_id >= 90")
    index = line_dedup.LineIndex.build(part, min_docs=10)
    grown = index.add(rest)
    assert {r.doc_id: r.text for r in grown.drop_lines(docs).collect()} == kept_lines(corpus(), corpus(), 10)
    back = grown.remove(rest)
    assert back.references.exceptAll(index.references).count() == 0 == index.references.exceptAll(back.references).count()
    assert {r.doc_id: r.text for r in back.drop_lines(docs).collect()} == kept_lines(corpus(), corpus()[:90], 10)
    assert line_dedup.LineIndex.build(empty).drop_lines(empty).count() == 0


def test_line_index_grows_and_shrinks(spark, monkeypatch):
    """From one frequent line to many thousand and back, over full filters and more shards."""
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 20_000)
    first = spark.createDataFrame([(i, "common\nown %d" % i) for i in range(3)], "doc_id long, text string")
    index = line_dedup.LineIndex.build(first, min_docs=2)
    steps = []
    for lines in 400, 100_000:
        text = "\n".join(f"{lines} line {i}" for i in range(lines))
        steps.append(spark.createDataFrame([(lines + i, f"{text}\nlast {lines} {i}") for i in range(2)], "doc_id long, text string"))
        index = index.add(steps[-1])
        assert {r.text for r in index.drop_lines(steps[-1]).collect()} == {f"last {lines} 0", f"last {lines} 1"}
        assert {r.text for r in index.drop_lines(first).collect()} == {"own 0", "own 1", "own 2"}
    assert index.shards > 1
    for step in reversed(steps):
        index = index.remove(step)
    assert index.references.count() == 4
    assert {r.text for r in index.drop_lines(first).collect()} == {"own 0", "own 1", "own 2"}


@pytest.mark.parametrize("most_bytes", [1 << 28, 0])
def test_columns_named_like_inner_ones_stay(docs, most_bytes):
    clashing = docs.selectExpr("doc_id", "text", "1 own_keys", "2 text_key", "3 frequent_keys", "4 holder", "5 c1")
    found = line_dedup.LineIndex.build(docs, min_docs=10).drop_lines(clashing, most_bytes, keep_first=True)
    assert found.columns == [*clashing.columns, "n_lines", "n_dropped"]
    assert {tuple(row)[2:7] for row in found.collect()} == {(1, 2, 3, 4, 5)}


def test_cuckoo_filter_holds_what_was_added_and_not_removed():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = line_dedup.CuckooFilter.sized_for(5000)
    assert table.add(keys)
    table.remove(keys[:2500])

    class Row:
        shard, buckets = 0, table.buckets.tobytes()

    held = line_dedup.FilterSet(1, [Row], []).holds([key.tobytes() for key in keys])
    assert held[2500:].all() and held[:2500].mean() < 0.01


def test_fingerprints_of_texts_and_their_edits(docs, empty):
    found = sorted(fingerprints.fingerprint_with_edits(docs, rarest=0.01, commonest=0.5).collect())
    texts = [t or "" for _, t, *_ in corpus()]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert [r.edited_sha256 for r in found] == [hashlib.sha256(x.encode()).hexdigest() for x in edited]
    assert [r.n_chars for r in found] == [len(x) for x in texts]
    assert len({(t, r.fingerprint) for t, r in zip(texts, found)}) == len(set(texts))
    assert np.mean([r.near_edited for r in found]) > 2 * np.mean([r.near_next for r in found[:60]])
    assert fingerprints.fingerprint_with_edits(empty).count() == 0


def test_one_document_follows_itself(spark):
    row, = fingerprints.fingerprint_with_edits(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_sources_reach_their_weights(spark, empty):
    docs = spark.range(30_000).selectExpr("id doc_id", "'t' text", "if(id % 3 = 0, null, if(id % 30 = 1, 'b', 'a')) source", "9 copy")
    weights = spark.createDataFrame([(None, 1.0), ("b", 2.0), ("a", 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts[None] == pytest.approx(7500, rel=0.05) and counts["a"] == pytest.approx(7500, rel=0.05)
    assert counts["b"] == pytest.approx(15_000, rel=0.05)
    copies = [r["count"] for r in mixed.where("source = 'b'").groupBy("doc_id").count().collect()]
    assert np.var(copies) == pytest.approx(15, rel=0.25)
    assert mixing.mix_sources(docs, weights).exceptAll(mixed).count() == 0
    assert mixing.mix_sources(empty, mixing.smoothed_weights(empty)).count() == 0


def poisson_count(mean, draw):
    """How many copies a draw from [0, 1) gives, by adding up the chances."""
    chance = total = math.exp(-mean)
    count = 0
    while draw >= total:
        count += 1
        chance *= mean / count
        total += chance
    return count


def test_copies_invert_the_poisson_distribution_and_columns_stay(spark):
    names = ["copies", "random_place", "rated", "rate_steps", "rate_least", "place", "doc", "rate"]
    docs = spark.range(3000).selectExpr("id doc_id", "cast(id as string) text", "if(id % 4 = 0, 'a', 'b') source",
                                        *(f"id + {i} as {name}" for i, name in enumerate(names)))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, seed=3).collect()
    assert mixed[0].__fields__ == [*docs.columns, "copy"]
    assert all(row[name] == row.doc_id + i for row in mixed for i, name in enumerate(names))
    draws = docs.selectExpr("doc_id", "source", "shiftrightunsigned(xxhash64(3, doc_id, text), 12) / power(2D, 52) draw")
    expected = {r.doc_id: poisson_count(1500 / {"a": 750, "b": 2250}[r.source], r.draw) for r in draws.collect()}
    found = collections.Counter(row.doc_id for row in mixed)
    assert {i: found[i] for i in expected} == expected


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, shards):
    draw = random.Random(2)
    texts = ["a" * draw.randint(0, 400) + str(draw.random()) for _ in range(2000)] + ["copy " * 30] * 2000 + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_by_bytes(rows, shards).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {
        (i, len(t or "") + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    total = sum(r["size"] for r in found)
    for shard in range(shards):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r["size"] for r in own) == pytest.approx(total / shards, rel=0.12)


def test_equal_texts_share_a_shard(spark):
    texts = [f"text {i} " * (1 + i % 40) for i in range(4000)]
    rows = spark.createDataFrame([(i, texts[i % 4000]) for i in range(8000)], "doc_id long, text string")
    found = sharding.shard_by_bytes(rows, 16).collect()
    assert len({(r.text_crc32, r.shard) for r in found}) == len(set(texts))
    sizes = collections.Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_no_documents_need_no_shards(empty):
    assert sharding.shard_by_bytes(empty).count() == 0


def test_severity_separates_held_out_texts(spark, docs):
    draw = random.Random(3)
    words, marked = [f"w{i}" for i in range(400)], ["grumble", "snarl", "hiss"]  # made-up words stand for insults
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        text = draw.choices(words, k=50) + (draw.choices(marked, k=draw.randint(2, 6)) if toxic else [])
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table, table.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = toxicity.score(table.withColumnRenamed("toxic", "label"), model).where("doc_id >= 1000").collect()
    assert np.mean([r.toxic == bool(r.label) for r in scored]) > 0.98
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = toxicity.score(docs, model).collect()
    assert len(odd) == len(corpus()) and not any(r.toxic for r in odd)
    unlabelled = toxicity.fit_on_labels(table, table.select("doc_id", "toxic").limit(0))
    assert toxicity.score(table, unlabelled).where("toxic").count() == 0


def test_licence_notices_are_found_reworded_and_in_place(spark, docs):
    notice = "Released under the MIT License."
    rows = [(1, f"word {notice} more\n{notice}"), (2, "licensed, under: CC\nBY-NC 4.0"), (3, "the license of the MIT students"),
            (4, None), (5, "This work is licensed under a GNU General Public License, version 3. " + "a b " * 9000)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0"), (5, "GPL-3.0")]
    assert rows[0][1][found[0].start:found[0].end] == notice[:-1]
    assert license_scan.find_licenses(docs).count() == 0


@pytest.mark.parametrize("text,wrong", [
    ("Released under the BSD License.", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "GPL-3.0"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation, either version 3 of the License", "GPL-3.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-4.0"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", "BSD-3-Clause"),
])
def test_near_miss_notices_are_not_taken_for_another_licence(spark, text, wrong):
    found = license_scan.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert wrong not in {r.license for r in found}


def test_common_licences_are_found_by_notice_and_by_whole_text(spark):
    texts = [
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("ISC", "Released under the ISC License."), ("CC0-1.0", "Released under CC0 1.0 Universal"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("LicenseRef-All-Rights-Reserved", "(c) A. All rights reserved."), ("BSD", "Released under the BSD License."),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
        ("AGPL-3.0", "Licensed under the AGPLv3"), ("CC-BY-3.0", "Licensed under CC BY 3.0."),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ] + [(name, max(license_scan.NOTICES[name], key=len)) for name in license_scan.NOTICES]
    rows = [(i, f"Some words before. {text} And after.") for i, (_, text) in enumerate(texts)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]
    assert all(r.coverage == 1 for r in found)
    assert all(r.end - r.start > len(texts[r.doc_id][1]) - 12 for r in found if r.license in ("MIT", "ISC", "BSD-3-Clause"))


def test_templates_without_marked_phrases_are_found(spark):
    rows = spark.createDataFrame([(1, "use it as you like it"), (2, None)], "doc_id long, text string")
    found = license_scan.find_licenses(rows, notices={"Own": ["Use it as you like."]}).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "Own")]


def test_alignment_uses_anchors_in_rising_order():
    pairs = license_scan.align("x a b q c a d y".split(), "a b c a d".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]
