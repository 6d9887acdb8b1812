"""The jobs' results against short single-machine versions, on the small tables and on those with odd rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tallyspark.llm import jobs

from conftest import folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = folder(request.param)
    return path, {t: pq.read_table(f"{path}/{t}.parquet").to_pylist() for t in ("documents", "labels", "pages")}


def _rows(job, spark, path, *columns):
    return sorted((tuple(r[c] for c in columns) for r in job(spark, path).collect()), key=repr)


def test_quality_measurements(spark, tables):
    path, data = tables
    expected = []
    for d in data["documents"]:
        text = d["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        n = len(words)
        expected.append((d["doc_id"], n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         len(repeated), n < 20 or 100 * len(repeated) > 30 * n))
    assert _rows(jobs.quality_ledger, spark, path, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                 "n_repeat_words", "base_failed") == sorted(expected, key=repr)


def test_exact_groups(spark, tables):
    path, data = tables
    groups = defaultdict(list)
    for d in data["documents"]:
        groups[hashlib.sha256((d["text"] or "").translate(UPPER).encode()).hexdigest()].append(d["doc_id"])
    expected = [(i, max(ids), len(ids), i == max(ids), sha) for sha, ids in groups.items() for i in ids]
    assert _rows(jobs.exact_duplicates, spark, path, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected, key=repr)


def test_near_duplicate_components(spark, tables):
    path, data = tables
    sets, holders = {}, defaultdict(list)
    for d in data["documents"]:
        words = WORD.findall((d["text"] or "").translate(UPPER))
        sets[d["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[d["doc_id"]]:
            holders[shingle].append(d["doc_id"])
    common = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    root = {i: i for i in sets}
    for (a, b), n in common.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    expected = [(i, len(s), root[i], root[i] == i) for i, s in sets.items()]
    assert _rows(jobs.near_duplicates, spark, path, "doc_id", "n_shingles", "component_id", "kept") == sorted(expected, key=repr)


def test_url_verdicts(spark, tables):
    path, data = tables
    expected = []
    for page in data["pages"]:
        scheme, found, rest = (page["url"] or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        where = re.split("[?#]", rest[len(host):])[0]
        host = host.translate(UPPER)
        fits = [(len(h.split(".")), len(p), h + p, v) for h, p, v in jobs.URL_RULES
                if found and (host == h or host.endswith("." + h)) and where.startswith(p)]
        expected.append((page["page_id"], host, where, *(max(fits)[2:] if fits else (None, None))))
    found = _rows(jobs.judged_urls, spark, path, "page_id", "host", "path", "rule", "verdict")
    assert [r[:4] for r in found] == sorted((e[:4] for e in expected), key=repr)
    assert all(r[4] == e[4] for r, e in zip(found, sorted(expected, key=repr)) if e[3])


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_personal(kind, match):
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_patterns(spark, tables):
    path, data = tables
    expected = []
    for d in data["documents"]:
        spans = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PERSONAL.items())
                       for m in re.finditer(p, d["text"] or "") if _is_personal(kind, m[0]))
        listed = ",".join(f"{list(PERSONAL)[k]}:{a}:{b}" for a, k, b in spans)
        expected.append((d["doc_id"], *[sum(s[1] == k for s in spans) for k in range(4)], hashlib.sha256(listed.encode()).hexdigest()))
    assert _rows(jobs.personal_data, spark, path, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected, key=repr)


def test_source_divergence(spark, tables):
    path, data = tables
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for d in data["documents"]:
        lang, source = d["lang"] or "", d["source"] or ""
        terms = [t.translate(UPPER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", d["text"] or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    expected = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        sources = {s: c for (code, s), c in counts.items() if code == lang}
        whole, part = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in part.items():
            pairs = [(o, sum(apart(p[t], q[t]) for t in kept)) for o, q in part.items() if o != s]
            terms = [(t, apart(p[t], whole[t])) for t in kept if sources[s][t] and p[t] > whole[t]]
            for name, items, limit in (("pair", pairs, None), ("term", terms, 200)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                expected += [(lang, s, name, item, value, rank) for rank, (item, value) in enumerate(items[:limit], 1)]
    assert _rows(jobs.divergent_sources, spark, path, "lang", "source", "part", "item", "value", "rank") == sorted(expected, key=repr)


def test_filter_interactions(spark, tables):
    path, data = tables
    labels = {r["doc_id"]: r for r in data["labels"]}
    first, parts = {}, defaultdict(list)
    for d in sorted(data["documents"], key=lambda d: d["doc_id"]):
        text = d["text"] or ""
        words = WORD.findall(text)
        fails = "".join(letter for letter, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, d["doc_id"]) != d["doc_id"]}.items() if bad)
        label = labels.get(d["doc_id"], {})
        parts[d["source"] or ""].append((fails, label.get("quality") == 1, label.get("toxic") == 1))
    expected = []
    for part, docs in parts.items():
        rows, removals = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                removals[letter] += len(gone)
                rows.append((part, order, step, len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone),
                             sum(d[0] == letter for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)))
        expected += [(*r, removals[r[1][r[2] - 1]]) for r in rows]
    assert _rows(jobs.filter_interactions, spark, path, "part", "filter_order", "step", "kept", "removed", "redundant",
                 "unique_fails", "good_lost", "toxic_lost", "shapley") == sorted(expected, key=repr)


def test_classifiers_on_held_out_labels(spark, tables):
    path, data = tables
    labels = {r["doc_id"]: r for r in data["labels"]}
    texts = {d["doc_id"]: d for d in data["documents"]}
    for job, label, least in ((jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.85)):
        rows = job(spark, path).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
        known = [r.predicted == labels[r.doc_id][label] for r in rows if r.held_out and labels.get(r.doc_id, {}).get(label) is not None]
        assert len(known) > 50 and sum(known) >= least * len(known)
    rows = jobs.languages(spark, path).collect()
    known = [r.lang_pred == texts[r.doc_id]["lang"] for r in rows if r.held_out and texts[r.doc_id]["lang"] and texts[r.doc_id]["text"]]
    assert len(rows) == len(texts) and sum(known) >= 0.95 * len(known)
