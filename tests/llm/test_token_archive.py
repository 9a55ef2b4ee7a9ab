"""Archives give back every token id in order."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from parvis.llm import token_archive as A
from parvis.llm.encoding import read_tokenizer


def test_round_trip(spark, scratch):
    file = read_tokenizer("word_bpe_49k.json")
    texts = [None, "", "One short text.", "long " * 50_000, "<|endoftext|> é ü"] + [f"the {i} words of {i * i}" for i in range(400)]
    rows = [(i * 3 % 401, t) for i, t in enumerate(texts[:401])] + [(7, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(5)
    A.write_archive(docs, f"{scratch}/a", file, 1)
    library = Tokenizer.from_str(file)
    want = sorted((-1 if i is None else i, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    got = sorted(A.read_archive(spark, f"{scratch}/a").collect(), key=lambda r: r[:3])
    order = [-1 if r.id is None else r.id for r in got]
    assert order == sorted(order) and sorted((-1 if r.id is None else r.id, r.token_ids) for r in got) == want
    start = 0
    for r, s in zip(got, sorted(A.with_start(spark, f"{scratch}/a").collect(), key=lambda r: r[:3])):
        assert (s.start, s.n_tokens, s.crc32) == (start, len(r.token_ids), zlib.crc32(np.array(r.token_ids, "<u4").tobytes()))
        start += s.n_tokens
    assert A.read_document(spark, f"{scratch}/a", 9) == next(ids for i, ids in want if i == 9)
    assert A.read_document(spark, f"{scratch}/a", 9999) is None


def test_empty_table(spark):
    assert A.archive_table(spark.createDataFrame([], "id long, text string")).count() == 0
