"""SimHash groups against plain fingerprints and a comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from basketry.llm import simhash


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, most):
    """The smallest place that each value reaches over near values."""
    group = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= most and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def clusters(dice, count):
    """Fingerprints of which many lie a few bits apart."""
    values = [0, 2**64 - 1]
    while len(values) < count:
        value = dice.choice(values) if dice.random() < 0.7 else dice.getrandbits(64)
        for _ in range(dice.randrange(4)):
            value ^= 1 << dice.randrange(64)
        values.append(value)
    return values


@pytest.mark.parametrize("depth, most", [(0, 2), (0, 0), (5, 3), (21, 1)])
def test_trie_join(depth, most, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    values = sorted(set(clusters(random.Random(depth), 400)))
    tops = [value >> 64 - depth for value in values]
    expected = list(range(len(values)))
    for top in set(tops):  # values that differ in their first bits are not compared
        places = [i for i, t in enumerate(tops) if t == top]
        for i, g in zip(places, plain_groups([values[i] for i in places], most)):
            expected[i] = places[g]
    assert simhash.near_in_trie(np.array(values, np.uint64), depth, most).tolist() == expected


@pytest.mark.parametrize("trie_size", [100_000, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, trie_size):
    """Also where groups of equal bits are too large for one trie and are cut again."""
    monkeypatch.setattr(simhash, "TRIE_SIZE", trie_size)
    values = sorted(set(clusters(random.Random(8), 500)))
    rows = [(i, value - 2**64 if value >= 2**63 else value) for i, value in enumerate(values)]
    links = simhash._near_links(spark.createDataFrame(rows, "node long, value long"), 2).collect()
    group = list(range(len(values)))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(values, 2)


def test_groups_of_texts(spark):
    dice = random.Random(2)
    texts = [None, "", " \n", "One", "one", "a b", "é ü É", "x" * 5000]
    for _ in range(60):
        words = [dice.choice(["tea", "Milk", "ham", "rye", "fig", "oat"]) for _ in range(dice.randrange(1, 200))]
        texts += [" ".join(words), "\t".join(words[:-1] + ["end"]), "\n ".join(words).upper()]
    docs = spark.createDataFrame([(text, 1000 - i, "x") for i, text in enumerate(texts)], "text string, doc_id long, value string")
    prints = [plain_fingerprint(text, 3) for text in texts]
    groups = plain_groups(prints, 2)
    smallest = {g: min(1000 - i for i, other in enumerate(groups) if other == g) for g in set(groups)}
    found = {tuple(row) for row in simhash.near_duplicate_groups(docs, words=3, most=2).collect()}
    assert found == {(1000 - i, f"{p:016x}", smallest[g]) for i, (p, g) in enumerate(zip(prints, groups))}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "quite another text")], "doc_id long, text string")
    found = [(row.doc_id, row.component_id) for row in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
