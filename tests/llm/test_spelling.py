"""Spelling variants equal comparing all words with each other."""

import random
from collections import Counter

from parvis.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(rows, min_length, min_count, times):
    n = {w: c for w, c in Counter(w for w in rows if w is not None).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if v != w and abs(len(v) - len(w)) < 2 and _near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return sorted(out)


def _check(spark, rows, min_length=5, min_count=3, times=2):
    words = spark.createDataFrame([(w,) for w in rows], "word string").repartition(4)
    got = spelling.variants(words, min_length, min_count, times)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, min_length, min_count, times)


def test_equals_comparing_all_words(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(700):
        word = "".join(rnd.choices("aabcé", k=rnd.randrange(1, 8)))
        rows += [word] * rnd.choice([1, 2, 3, 5, 9, 20, 70])
    rows += [None, ""] + ["z" * 9000] * 3 + ["z" * 9001] * 8 + ["z" * 500 + "y" + "z" * 8500] * 30
    _check(spark, rows)
    _check(spark, rows, min_length=0, min_count=1)


def test_forms_of_forms_lead_to_the_root(spark):
    chain = ["aaaaaaa"[:7 - i] + "bbbbbbb"[:i] for i in range(8)]
    _check(spark, [w for i, w in enumerate(chain) for _ in range(3 * 2 ** i)])


def test_empty_table(spark):
    _check(spark, [])
