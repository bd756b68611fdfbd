"""Encoding against the SentencePiece library and brute-force best paths."""

import os
import random
from functools import cache

import pytest
import sentencepiece

from cuvee.llm import sentencepiece_lattice as lattice
from tests.llm.samples import SCHEMA, documents, frame

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("block_words", [4_000_000, 300])
def test_encoding_equals_the_library_and_decodes_back(spark, block_words):
    rnd = random.Random(6)
    texts = ["The quick brown fox jumps.", "  two  spaces ", "\n\n\ttab\r\n", "naïve café — 日本語 😀 \x00", "a" * 300,
             "internationalization  aaaa aaaaaaa the thethe", "".join(rnd.choices("ab the\n", k=500))]
    rows = documents(60) + [(500 + i, t, None, None, 0, "", 0.0) for i, t in enumerate(texts)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    out = lattice.decode(lattice.encode(frame(spark, rows), MODEL, block_words=block_words), MODEL).collect()
    assert len(out) == len(rows)
    source = {r[0]: r[1] or "" for r in rows}
    for r in out:
        assert r.ids == library.encode(source[r.doc_id]), source[r.doc_id][:80]
        assert r.text == source[r.doc_id]
    assert lattice.encode(spark.createDataFrame([], SCHEMA), MODEL).count() == 0


def test_unigram_words_take_the_best_path(spark):
    rnd = random.Random(7)
    scores = {p: -rnd.random() * 5 for p in {"".join(rnd.choices("abc", k=rnd.randint(1, 4))) for _ in range(40)} | set("abc")}
    pieces = spark.createDataFrame([(p, i, s) for i, (p, s) in enumerate(scores.items())], "piece string, id int, score double")
    names = list(scores)

    @cache
    def best(word):
        return max((best(word[:i]) + scores[word[i:]] for i in range(len(word)) if word[i:] in scores), default=0.0)

    words = {"".join(rnd.choices("abc", k=rnd.randint(1, 12))) for _ in range(80)}
    out = lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, 1000, unigram=True).collect()
    for r in out:
        assert "".join(names[i] for i in r.ids) == r.word
        assert sum(scores[names[i]] for i in r.ids) == pytest.approx(best(r.word))
    assert {r.word for r in out} == words


def test_encoding_moves_no_row_between_tasks(spark):
    plan = lattice.encode(frame(spark, documents(10)).coalesce(1), MODEL)._jdf.queryExecution().optimizedPlan().toString()
    stored = [part for part in ("Join", "Aggregate", "CoGroups", "parquet") if part in plan]
    assert "MapInArrow" in plan and not stored
