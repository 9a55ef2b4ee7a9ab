"""Language predictions on held-out documents, and word chances against every segmentation."""

import os
from itertools import combinations

import numpy as np
import pyarrow as pa

from parvis.llm import language


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_held_out_documents(spark, sf001):
    got = language.document_language(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 100 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_word_chance_sums_over_all_segmentations():
    model = language.fit([("a", "the tester tests these international", 2), ("b", "été tété", 1)], language.pieces(_file()))
    place = {code: i for i, code in enumerate(model.codes.tolist())}
    text = b"international"  # itself a piece of the vocabulary
    word, n = np.frombuffer(text, np.uint8), len(text)
    part = {(i, j): place.get(int(language._codes(word[None, i:j], n)[-1][0, 0]), -1) for i in range(n) for j in range(i + 1, n + 1)}
    assert part[0, n] >= 0
    want = sum(np.prod([model.chance[part[c]] for c in zip((0, *cuts), (*cuts, n))], axis=0)
               for k in range(n) for cuts in combinations(range(1, n), k))
    assert np.allclose(model.word_chances(word, np.array([0]), np.array([n]))[0], np.log(want))


def test_every_piece_is_found():
    codes, longest = language.pieces(_file())
    model = language.PieceUnigrams(["a"], codes, longest, np.ones((len(codes) + 1, 1)), np.ones(1))
    table, slots = model.table(), codes >> np.uint64(64 - language._SLOT_BITS)
    shared = np.flatnonzero(slots[1:] == slots[:-1])
    assert len(shared) and (table[slots[shared + 1]] <= shared).all() and longest > 8


def test_odd_texts(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([("the cat sat there", "en"), ("la niña ñandú", "es")] * 30)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "123 ... —", None), (103, "x" * 100_000 + " the cat", None), (None, "la niña", "es")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    predict = language.predicted_language(language.train(docs, _file()))
    got = {r.id: (r.p.lang, r.p.score) for r in docs.select("id", predict("text").alias("p")).collect()}
    assert [got[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert (got[0][0], got[1][0], got[None][0]) == ("en", "es", "es") and got[103][0] in ("en", "es")
    none = language.predicted_language(language.train(docs.where("false"), _file()))
    assert {r.p.lang for r in docs.select(none("text").alias("p")).collect()} == {"und"}
    assert language.fit([("a", "b", 1)], language.pieces(_file())).predict(pa.array([], pa.string()))[0].size == 0
