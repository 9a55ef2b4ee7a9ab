"""Counts through the cache against the library, and what a second run encodes."""

from tokenizers import Tokenizer

from parvis.llm import token_counts
from parvis.llm.encoding import read_tokenizer


def test_counts_and_cache(spark, scratch):
    file, cache = read_tokenizer("byte_bpe_50k.json"), f"{scratch}/cache"
    library = Tokenizer.from_str(file)
    texts = [None, "", "  two  spaces ", "one<|endoftext|>two", "é" * 5000, "copy", "copy", "Copy"]
    rows = list(enumerate(texts)) + [(None, "copy"), (3, "again")]

    def counts(rows):
        got = token_counts.count_tokens(spark.createDataFrame(rows, "id long, text string"), file, cache).collect()
        want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
        return spark.read.parquet(cache).count()

    assert counts(rows) == len({t or "" for _, t in rows})
    assert counts(rows + [(50, "new text")]) == len({t or "" for _, t in rows}) + 1
    assert counts([]) == len({t or "" for _, t in rows}) + 1
