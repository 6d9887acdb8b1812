"""Quality rules, duplicates, mixing, url rules and personal data on rows made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import exact, lines, mixing, near, personal, quality, urls

LONG = " ".join(f"word{i}" for i in range(60))
# Odd rows: NULLs in every column, empty and blank texts, repeated rows, and a column named like a result.
ODD = [(1, LONG, "a", 7), (1, LONG, "a", 7), (2, LONG.upper(), "a", None), (3, None, None, 1), (None, "", "b", 2),
       (4, " \t\n", "b", 3), (5, LONG.replace("word59", "other"), "c", 4), (None, None, None, None)]
SCHEMA = "doc_id long, text string, source string, n_words int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ledger_measures_and_policies(spark):
    repeated = "a b c d e f g h " * 3
    docs = spark.createDataFrame([(1, LONG), (2, repeated), (3, "short"), (4, None), (5, LONG + " #" * 30)], "doc_id long, text string")
    ledger = quality.rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.withColumn("kept", quality.passes(quality.STRICT)).collect()}
    assert rows[2].n_repeat_words == 24 and rows[1].n_repeat_words == 0
    assert [i for i, r in sorted(rows.items()) if r.kept] == [1]
    report = {r.rule: (r.failing, r.only_this) for r in quality.ablation(ledger, quality.STRICT).collect()}
    assert report["too_few_words"][0] == 2 and report["many_symbols"][0] == 1


def test_quality_filter_on_odd_rows(odd, empty):
    assert quality.keep_good(odd).columns == odd.columns
    assert sorted(r.doc_id for r in quality.keep_good(odd).collect()) == [1, 1, 2, 5]
    assert quality.keep_good(empty).count() == 0


def test_exact_duplicates_keep_the_largest_id(odd, empty):
    rows = exact.duplicate_groups(odd).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (1, 2, 3, False), (2, 2, 3, True), (3, 3, 3, True), (None, 3, 3, False), (4, 4, 1, True), (5, 5, 1, True)}
    kept = exact.drop_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert exact.duplicate_groups(empty).count() == exact.drop_duplicates(empty).count() == 0


def test_a_crowded_filter_stays_exact(odd):
    full = {tuple(r) for r in exact.duplicate_groups(odd).collect()}
    assert {tuple(r) for r in exact.duplicate_groups(odd, bits=64).collect()} == full


def test_near_duplicates_link_over_steps(spark, odd, empty):
    def text(*changed):
        return " ".join(f"x{i}" if i in changed else f"w{i}" for i in range(200))
    docs = [(10, text()), (11, text(0, 199)), (12, text(0, 199, 100)), (13, text(0, 199, 100, 50)), (14, text(*range(0, 200, 3))),
            (15, "one two"), (16, "one two"), (17, None)]
    rows = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {10: 10, 11: 10, 12: 10, 13: 10, 14: 14, 15: 15, 16: 15, 17: 17}
    assert {r.doc_id: r.n_shingles for r in rows}[15] == 1
    odd_rows = near.near_duplicates(odd).collect()
    assert len(odd_rows) == len(ODD) and {r.component_id for r in odd_rows if r.doc_id in (1, 2, 5)} == {1}
    assert near.drop_near_duplicates(odd).columns == odd.columns
    assert near.near_duplicates(empty).count() == 0


def test_the_pipeline_links_from_80_percent(spark):
    words = [f"w{i}" for i in range(200)]
    other = ["new" if i in (30, 80, 120, 160) else w for i, w in enumerate(words)]  # similarity 176 / 216
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert near.drop_near_duplicates(docs, percent=85).count() == 2
    for percent in (50, 80, 85, 95):
        bands, rows = near.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= near.UNSEEN
    assert near.banding(85) == (21, 6)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_NODES", 5)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1000)
    docs = [(i, " ".join("new" if k == i else f"w{k}" for k in range(150))) for i in range(40)]
    out = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.component_id for r in out.collect()} == {0}


def test_a_long_chain_in_a_large_group(spark, monkeypatch):
    # Every text differs from the next in one word, so few are like the group's leader; two others stand apart.
    monkeypatch.setattr(near, "BLOCK_NODES", 5)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1000)
    docs = [(i, " ".join(f"{'new' if k % 6 == 0 and k < 6 * i else 'w'}{k}" for k in range(200))) for i in range(30)]
    docs += [(90 + k, " ".join(f"w{j}" if j % 10 else f"{k}x{j}" for j in range(200))) for k in range(2)]
    out = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {**{i: 0 for i in range(30)}, 90: 90, 91: 91}


def test_mix_reaches_its_weights_and_repeats_itself(spark, odd, empty):
    docs = spark.createDataFrame([(i, "x" * 100, "a" if i % 10 else "b") for i in range(5000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"a": 0.5, "b": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 2500) < 250 and abs(counts["b"] - 2500) < 250
    assert mixed.exceptAll(mixing.mix_sources(docs, {"a": 0.5, "b": 0.5})).count() == 0
    copies = mixed.filter("source = 'b'").groupBy("doc_id").count().agg(F.avg("count")).first()[0]
    assert 4.5 < copies < 5.6
    assert mixing.mix_sources(odd, copy_column=None).columns == odd.columns
    assert mixing.mix_sources(empty).count() == 0


def test_longest_url_rule_wins(spark, empty):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow")],
                                  "host string, path string, verdict string")
    cases = {"http://A.com/x/1": ("a.com/x/", "block"), "http://m.a.com/x/1?q": ("a.com/x/", "block"),
             "https://www.a.com/x/": ("www.a.com/x/", "allow"), "http://ba.com/x/1": ("com/", "allow"),
             "http://a.com": (None, "none"), "http://a.org/x/": (None, "none"), "a.com/x/": (None, "none"), None: (None, "none")}
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate([*cases, "http://A.com/x/1"])], "page_id long, url string, rule string")
    out = urls.apply_rules(pages, rules, "none").collect()
    assert len(out) == 9 and all((r.rule, r.verdict) == cases[r.url] for r in out)
    assert urls.apply_rules(pages.limit(0), rules).count() == 0


def test_one_busy_url_over_several_ranges(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"https://{'example' if i % 10 else 'aaa'}.com/en/?q={i}") for i in range(2000)], "page_id long, url string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        out = urls.apply_rules(pages, rules).groupBy("host", "rule", "verdict").count().collect()
    finally:
        spark.conf.unset(merging)
    assert sorted(map(tuple, out)) == [("aaa.com", "com/", "allow", 200), ("example.com", "example.com/en/", "block", 1800)]


def test_personal_spans_and_revealing_terms(spark, empty):
    held = [(i, f"Filler{i} sentence about things.\nCall Zebulon at zeb@mail.example or 10.0.0.{i} {'again ' * i}") for i in range(5)]
    rest = [(i, f"Call things again at noon, sentence {i} about filler") for i in range(10, 40)]
    docs = spark.createDataFrame([*held, *rest, (50, None), (51, "4111 1111 1111 1111, +1 (555) 123-4567, 1.2.3.999")],
                                 "doc_id long, text string")
    found = personal.find_personal(docs).select("doc_id", personal.listed(F.col("spans")).alias("s"), "masked").collect()
    spans, masked = {r.doc_id: r.s for r in found}, {r.doc_id: r.masked for r in found}
    assert masked[1] == "Filler1 sentence about things.\nCall [TERM] at [EMAIL] or [IP] again " and masked[10] is None
    text = held[3][1]
    at = text.index("Zebulon")
    assert f"term:{at}:{at + 7}" in spans[3] and spans[3].count("term") == 1
    assert f"email:{text.index('zeb@')}:{text.index(' or ')}" in spans[3]
    assert spans[50] == "" and spans[51] == "card:0:19,phone:21:38"
    clean = docs.filter("doc_id = 51").select(personal.masked(F.col("text"), personal.base_spans(F.col("text")))).first()[0]
    assert clean == "[CARD], [PHONE], 1.2.3.999"
    assert personal.find_personal(empty).count() == 0


def test_terms_beside_values_that_occur_once(spark):
    # Made-up addresses: each occurs in one text, and those of one domain stand beside the same word.
    held = [(i, f"Ask Quillon{'' if i % 2 else ' or rare' + chr(97 + i) * 4} at clerk{i}@depot.example today") for i in range(8)]
    others = [(i, f"Ask someone at person{i}@site{i}.example today") for i in range(10, 30)]
    rest = [(i, f"Nobody is at home today, someone says in text {i}") for i in range(100, 400)]
    docs = spark.createDataFrame([*held, *others, *rest], "doc_id long, text string")
    spans = {r.doc_id: r.s for r in personal.find_personal(docs).select("doc_id", personal.listed(F.col("spans")).alias("s")).collect()}
    assert all(spans[i].count("term") == 1 and "term:4:11" in spans[i] for i, _ in held)
    assert not any("term" in spans[i] for i, _ in [*others, *rest])


def test_lines_repeated_with_one_edit_go(spark, odd, empty):
    line = "the quick brown fox jumps over the lazy dog today"
    docs = [(1, f"{line}\nshort line"), (2, f"own words stand here and only here in full\n{line}\nshort line"),
            (3, line.replace("brown", "red")), (4, line.replace("lazy ", "")), (5, line.replace("brown", "red").replace("dog", "cat")),
            (6, None)]
    out = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: r.dropped_lines for i, r in out.items()} == {1: [], 2: [1, 2], 3: [0], 4: [0], 5: [0], 6: []}
    assert out[2].text == "own words stand here and only here in full" and out[6].text is None
    assert lines.drop_repeated_lines(odd).count() == len(ODD)
    assert lines.drop_repeated_lines(empty).count() == 0


def test_short_lines_repeat_too(spark):
    docs = [(1, "one two three four five six seven\nAll rights reserved.\n\nYes"), (2, "All  rights reserved. \n\nNo\nYes"),
            (3, "one two three four five six seven eight"), (4, "one two three four five six other"), (5, "All rights waived.")]
    out = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped_lines for r in out} == {1: [], 2: [0, 3], 3: [0], 4: [], 5: []}


def test_lines_delete_words_only_where_another_line_can_differ(spark, monkeypatch):
    shared = [f"w{i}" for i in range(20)]
    ends = {a: [f"{a}{i}" for i in range(20)] for a in "ab"}
    texts = [" ".join(words) for words in (shared + ends["a"], shared + ends["b"], ["x"] + shared[1:] + ends["a"])]
    written, store = {}, lines.stored
    monkeypatch.setattr(lines, "stored", lambda df, label: written.setdefault(label, store(df, label)))
    out = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped_lines for r in out} == {0: [], 1: [], 2: [0]}
    # Lines 0 and 1 share their first 20 words, 0 and 2 their last 20; no line is one word longer than another.
    assert written["deletions"].count() == 40 + 20 + 20


def test_repeated_lines_are_those_a_comparison_of_all_lines_finds(spark):
    rng = random.Random(5)
    texts, known = [], [[rng.choice("abcdefgh\u00e9") * 2 for _ in range(n)] for n in range(1, 14) for _ in range(3)]
    for _ in range(60):
        rows = []
        for _ in range(rng.randrange(5)):
            words = list(rng.choice(known))
            for _ in range(rng.choice([0, 1, 1, 2])):
                k = rng.randrange(len(words))
                words[k:k + rng.randrange(2)] = rng.choice([[], ["new"], ["aa"]])
                words = words or ["aa"]
            rows.append(rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", " ", "\r"]))
        texts.append("\n".join(rows + [""] * rng.randrange(3)))
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for no, words in enumerate(line.split() for line in text.split("\n")):
            if any(words == e or max(len(words), len(e)) >= 8 and lines.one_edit_apart(words, e) for e in earlier) and words:
                expected[i].append(no)
            earlier += [words] if words else []
    out = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped_lines for r in out} == expected
    assert {r.doc_id: r.n_lines for r in out} == {i: text.count("\n") + 1 for i, text in enumerate(texts)}


def test_one_edit_apart():
    a = re.findall(r"\w", "abcdef")
    assert lines.one_edit_apart(a, a) and lines.one_edit_apart(a, a[1:]) and lines.one_edit_apart(a[:3] + ["x"] + a[4:], a)
    assert not lines.one_edit_apart(a, a[2:]) and not lines.one_edit_apart(["x", *a[1:5], "y"], a)


def test_short_lines_can_count_as_edited(spark):
    texts = ["red green blue", "red green", "red pink blue", "one two three four", "one two four", "five six", "seven six eight"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = lambda **args: {r.doc_id for r in lines.drop_repeated_lines(docs, **args).collect() if r.dropped_lines}
    assert dropped() == set() and dropped(edit_words=3) == {1, 2, 4} and dropped(edit_words=4) == {4}
