"""Periodic runs against plain searches over all periods and all Lyndon words."""

import random

import numpy as np
import pytest

from basketry.llm import word_runs


def plain_runs(words, least):
    """All (start, length, period), by comparing words for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.mark.parametrize("reverse", [False, True])
def test_lyndon_lengths(reverse):
    dice = random.Random(3)
    for _ in range(300):
        word = [dice.randrange(1, dice.choice([2, 3, 5])) for _ in range(dice.randrange(1, 14))]
        order = [-x for x in word] if reverse else word
        # A longest Lyndon word ends where the first smaller suffix begins.
        expected = [next((j for j in range(i + 1, len(word)) if order[j:] < order[i:]), len(word)) - i
                    for i in range(len(word))]
        assert list(word_runs.lyndon_lengths(np.array([0, *word]), reverse)[1:]) == expected


def odd_texts():
    dice = random.Random(11)
    texts = [None, "", " \t\n", "one", "a " * 12, "A a " * 5 + "A", "é ü " * 13, "x" * 300]
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts.append(fibonacci[-1])
    texts.append(" ".join("ab"[i.bit_count() % 2] for i in range(4096)))
    for _ in range(250):
        words = [dice.choice("abcdefgh"[:dice.choice([2, 3, 8])]) for _ in range(dice.randrange(60))]
        for _ in range(dice.randrange(3)):
            at = dice.randrange(len(words) + 1)
            part = [dice.choice("abcxyz") for _ in range(dice.randrange(1, 9))]
            words[at:at] = part * dice.randrange(2, 7) + part[:dice.randrange(len(part))]
        texts.append("".join(word + dice.choice([" ", "\n", " \t", "\x0b\x0c"]) for word in words))
    return texts


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_and_collapsed_texts(spark, least):
    texts = odd_texts() if least > 2 else [text for text in odd_texts() if len(text or "") < 2000]
    docs = spark.createDataFrame([(text, i, [1]) for i, text in enumerate(texts)], "text string, doc_id long, runs array<int>")
    found = {row.doc_id: row for row in word_runs.find_runs(docs, least).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, least)
        assert [tuple(run) for run in found[i].runs] == runs, text
        assert found[i].text == plain_collapse(words, runs)
        assert found[i].n_words == len(words)


def test_empty_table(spark):
    assert word_runs.find_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
