"""Tokens against the SentencePiece library, and the classifiers on held-out texts. Texts are made up for these tests."""

import random
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyspark.llm import appraisal, divergence, grams, interactions, language, pieces, toxicity


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def _texts(n, rng):
    letters = ["abcdefghijklmnopqrstuvwxyz", "the ing tion ", "0123456789", "漢字かなé ▁\n", "=-_/ ", "ab"]
    return ["".join(rng.choices("".join(rng.sample(letters, 2)), k=rng.randint(1, 400))) for _ in range(n)]


def test_chunks_give_the_librarys_pieces(model):
    encoder, library = pieces.Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    for text in _texts(150, rng):
        whole, size = pieces.prepared(text), rng.choice([20, 33, 64])
        chunks = []
        for start in range(0, len(whole), size):
            low, end = max(0, start - encoder.longest), min(len(whole), start + size)
            chunks.append((whole[low:end + encoder.longest], start - low, end - low))
        matrices = [encoder.transfer(*c) for c in chunks]
        states = pieces.path_states(matrices)
        left = reduce(pieces.combined, matrices)
        assert left == reduce(lambda later, m: pieces.combined(m, later), reversed(matrices)) and ((0, 0), (0, 0)) in left
        ids = [i for c, a, b in zip(chunks, states, states[1:]) for i in encoder.between(*c, a, b)]
        assert ids == library.encode(text)


def test_encoding_is_whole_and_reversible(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP", 2)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    giant = " ".join(rng.choice(["stone", "water", "é漢", "x" * 50]) for _ in range(20_000))
    texts = [None, "", " ", "  two\nlines \t", giant, giant, "end"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert all(r.round_trip == (r.decoded == (r.text or "")) for r in rows)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "")
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


LETTERS = {"en": "thewandison", "de": "schuberdeng", "fr": "quelaoieux", "es": "ciondosara"}


def _prose(lang, rng, n=40):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, _prose(lang, rng), lang) for i, lang in enumerate(list(LETTERS) * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 120"))
    extra = spark.createDataFrame([(900, None, None), (901, "12 !", "en")], docs.schema)
    out = language.predict(docs.filter("doc_id >= 120").union(extra), model)
    found = {r.doc_id: (r.lang_pred, r.score) for r in out.collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows[120:]) >= 76
    assert found[900] == found[901] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    rows = [("the same words", "en")] * 300 + [(f"other words {i}", "en") for i in range(20)] + [("the same words", "de")]
    monkeypatch.setattr(language, "fit", lambda texts, langs: sorted(zip(texts, langs)))
    found = language.train(spark.createDataFrame(rows, "text string, lang string"), rows=50)
    assert found == sorted({(text.encode(), lang) for text, lang in rows})


def test_misspelt_insults_score_high(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = _prose("en", rng, 120).split()
        if i % 3 == 0:
            words[rng.randrange(120)] = rng.choice(["grumbleface", "grumblefaced", "grumblefaces"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic").filter("doc_id < 500"))
    unseen = spark.createDataFrame([(1000, _prose("en", rng, 90) + " grumblefacing", 1), (1001, None, 0), (1002, "", 0)], docs.schema)
    found = {r.doc_id: r.score for r in toxicity.score(docs.filter("doc_id >= 500").union(unseen), model).collect()}
    right = sum((found[i] >= 0.3) == bool(y) for i, _, y in rows[500:])
    assert right >= 95 and found[1000] >= 0.3 and found[1001] < 0.3 and found[1002] < 0.3
    empty = toxicity.train(docs.limit(0), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(docs.limit(3), empty).filter(F.col("score").between(0, 1)).count() == 3


def test_scored_passages_overlap_by_half():
    table = np.random.default_rng(8).normal(size=toxicity.BUCKETS)
    table[0] = 0

    def average(words):
        index = grams.Grams([" ".join(words).encode()], toxicity.SIZES, toxicity.BUCKETS).index
        return table[index].sum() / max(1, (index > 0).sum())

    rng = random.Random(9)
    texts = [["".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(n)] for n in (0, 1, 8, 9, 16, 17, 24, 25, 100)]
    found = toxicity.worst_passages([" ".join(words).encode() for words in texts], table)
    half = toxicity.PASSAGE // 2
    assert found == pytest.approx([max(average(words[a:a + 2 * half]) for a in range(0, max(1, len(words) - half), half))
                                   for words in texts])


def test_texts_come_in_runs_of_bounded_size():
    texts = [None, b"", b"one two three four", b"x" * 30, b"five six"]
    found = list(grams.runs(texts, 8))
    assert all(sum(map(len, part[:-1])) < 8 for _, part in found)
    joined = {}
    for places, part in found:
        for place, piece in zip(places, part):
            joined[place] = joined.get(place, b"") + piece
    assert joined == {i: t or b"" for i, t in enumerate(texts)}


def test_new_models_on_odd_rows(spark, monkeypatch):
    giant = "word " * 300_000 + "Rare!! " * 3
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "web", i % 2, i % 2) for i, t in enumerate([None, "", " ", giant, giant, "a b c", "12"])]
    docs = spark.createDataFrame(rows + [(None,) * 6, rows[5], rows[5]], "doc_id long, text string, lang string, source string, quality int, toxic int")
    labels = docs.select("doc_id", "quality", "toxic")
    for model in (appraisal.train(docs, labels), appraisal.train(docs, labels.limit(0)), appraisal.train(docs.limit(0), labels)):
        scores = appraisal.score(docs, model).collect()
        assert len(scores) == 10 and all(0 <= r.score <= 1 for r in scores)
        assert len({r.score for r in scores if r.doc_id in (0, 1, 2)}) == 1
    audit = interactions.filter_interactions(docs, labels).filter("filter_order = 'ABCDE'").collect()
    assert sum(r.removed for r in audit) == 10 and {r.kept for r in audit if r.step == 5} == {0}
    monkeypatch.setattr(divergence, "RUN_BYTES", 1000)
    rows = divergence.source_divergence(docs, min_docs=1).collect()
    assert {(r.lang, r.source) for r in rows} == {("", ""), ("", "web"), ("en", ""), ("en", "web")}
    assert interactions.filter_interactions(docs.limit(0), labels).count() == divergence.source_divergence(docs.limit(0)).count() == 0
