"""Spelling variants against all pairs of words. All words are made up for these tests."""

import random
from collections import Counter

import pytest

from tessera.llm.spelling import spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(row) for w, row in out.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(8)
    words = []
    for _ in range(12):
        word = "".join(rng.choices("aabé", k=rng.randrange(6, 10)))
        for n in (300, 25, 25, 2, 2, 2, 1):
            words += [word] * n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "ab"[n % 2] + word[at:], word[:at] + "é" + word[at + 1:]])
    rng.shuffle(words)
    texts = [None, "", "123 | $", *[rng.choice([" ", ", ", "\n"]).join(words[i::40]) for i in range(40)]]
    texts[5] = texts[5].replace("a", "A")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(7)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    got = spelling_variants(docs).collect()
    expected = brute_force(counts)
    assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_upper_case_accents_stay_and_equal_letters_count_once(spark):
    text = "aaaaaaa aaaaaaaa ÉÉÉÉÉÉÉ ééééééÉ " * 2
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert {w: r.n_near for w, r in got.items()} == {"aaaaaaa": 1, "aaaaaaaa": 1, "ÉÉÉÉÉÉÉ": 0, "ééééééÉ": 0}
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), times=1)
