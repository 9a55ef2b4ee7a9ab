"""SimHash groups against all pairs of fingerprints."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from parvis.llm import simhash


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, bits=3):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in root}


def test_documents_match_all_pairs(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdeéß", k=rnd.randint(1, 6)))
    base = [" ".join(word() for _ in range(400)) for _ in range(6)]
    texts = [None, "", " \t", "one", "One", "one two", "A b c d", "same line\n" * 300] + base
    for text in base:
        for _ in range(8):
            words = text.split()
            words[rnd.randrange(400)] = word()
            texts.append(" ".join(words))
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x"), (7, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = simhash.near_duplicates(docs).select("doc_id", "fp", "component_id").collect()
    groups = _groups({_print(t) for _, t, _ in rows})
    least = {}
    for i, t, _ in rows:
        if i is not None:
            g = groups[_print(t)]
            least[g] = min(i, least.get(g, i))
    want = [(i, _print(t), least[groups[_print(t)]]) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.fp % (1 << 64), r.component_id) for r in got], key=key) == sorted(want, key=key)


def test_small_blocks_give_the_same_groups(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(64)
    prints = [centre ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(24)) for _ in range(120)]
    prints += [rnd.getrandbits(64) for _ in range(50)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for bits in (0, 1, 3):
        links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), bits, block=7).collect()
        assert all((a % (1 << 64) ^ b % (1 << 64)).bit_count() <= bits for a, b in links)
        groups, root = _groups(set(prints), bits), {p: p for p in prints}
        for a, b in links:
            a, b = a % (1 << 64), b % (1 << 64)
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        assert len(set(root.values())) == len(set(groups.values()))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_longer_than_one_round_of_hashes():
    words = [str(i % 977) for i in range(65_536)] + ["the last words differ"] * 4
    assert simhash.fingerprint(" ".join(words).encode()) == _print(" ".join(words))
