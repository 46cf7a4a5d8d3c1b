"""The filter audit against a plain run of every order. All texts are made up for these tests."""

import random
import re
from itertools import permutations

import pytest

from tessera.llm.filter_audit import filter_interactions, mask_cells, text_failures


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier}.items() if fails}


def audit(rows, labels):
    """Every order run filter by filter over the documents of each part."""
    fails, seen = {}, set()
    for i, text, _ in sorted(rows):
        fails[i] = failed(text or "", seen)
        seen.add(text or "")
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                total[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in fails[i] for i in ids) - len(gone),
                    sum(fails[i] == {letter} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [None, "", "A B é", " \t\n"]
    for _ in range(60):
        vocabulary = ["".join(rng.choices("abcdé", k=6)) for _ in range(rng.choice([20, 400]))]
        text = rng.choice([" ", "\n", "\x0b"]).join(rng.choices(vocabulary, k=rng.choice([199, 200, 300])))
        texts.append(rng.choice([text, text.upper(), text + " #", texts[rng.randrange(len(texts))]]))
    return [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]


def test_audit_matches_every_order_run_one_by_one(spark, rows):
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 50, 2)} | {3: (None, 1), 900: (1, 1)}
    judged = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, mask int").repartition(5)
    got = filter_interactions(mask_cells(text_failures(docs, "lang"), judged)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == audit(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(mask_cells(text_failures(docs, "lang"), labels)).count() == 0
