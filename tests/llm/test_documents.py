"""Document operators against plain Python over small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cuvee.llm import exact_dedup, packing, quality_rules, simhash, substring_dedup, tables
from cuvee.llm.queries import n_words
from tests.llm.samples import SCHEMA, documents, frame

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


def words(text):
    return WORD.findall(text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table_bytes", [32 << 20, 20_000])
def test_exact_copies_match_grouping_by_text(docs, rows, table_bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = Counter((d, max(ids), len(ids), digest(t)) for t, ids in groups.items() for d in ids)
    out = exact_dedup.exact_copies(docs, table_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == expected
    kept = [r for r in out if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_equal_texts_larger_than_a_table_meet(spark, monkeypatch):
    written = []

    def stored(df, name):
        written.append(name)
        assert len(written) < 12, "buckets are dealt again without end"
        return tables.stored(df, name)

    monkeypatch.setattr(exact_dedup, "stored", stored)
    texts = ["a" * 5000, "b" * 5000, "a" * 5000, "c", "b" * 5000, "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    out = exact_dedup.exact_copies(docs, table_bytes=4000).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in out) == [
        (0, 5, 3, False), (1, 4, 2, False), (2, 5, 3, False), (3, 3, 1, True), (4, 4, 2, True), (5, 5, 3, True)]


def plain_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_simhash_groups_match_brute_force(docs, rows):
    prints = {d: plain_fingerprint(t) for d, t, *_ in rows}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] > component[b]:
                    component[a], changed = component[b], True
    out = simhash.simhash_groups(docs).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in out} == {
        (d, f"{p:016x}", component[d]) for d, p in prints.items()}


def test_near_pairs_are_all_pairs_within_the_limit():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 4, dtype=np.uint64)
    prints = np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 4, dtype=np.uint64)) for _ in range(30))])
    a, b = simhash.near_pairs(np.zeros(len(prints), np.int64), prints, 2)
    expected = {(i, j) for j in range(len(prints)) for i in range(j) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == expected and len(a) == len(expected)


@pytest.mark.parametrize("min_words", [3, 13, 30])
@pytest.mark.parametrize("group_bytes", [16 << 20, 20_000])
def test_removed_passages_match_brute_force(docs, rows, min_words, group_bytes):
    texts = {d: words(t) for d, t, *_ in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - min_words + 1):
            first.setdefault(tuple(texts[d][i:i + min_words]), d)
    expected = {}
    for d, w in texts.items():
        gone = set()
        for i in range(len(w) - min_words + 1):
            if first[tuple(w[i:i + min_words])] < d:
                gone.update(range(i, i + min_words))
        kept = [x for i, x in enumerate(w) if i not in gone]
        expected[d] = (len(w), len(gone), digest(" ".join(kept)), kept)
    out = substring_dedup.remove_repeats(docs, min_words, group_bytes).collect()
    assert len(out) == len(rows)
    source = {d: (t or "", lang) for d, t, lang, *_ in rows}
    for r in out:
        assert (r.n_words, r.n_removed, r.kept_sha256, words(r.text)) == expected[r.doc_id]
        assert r.other.lang == source[r.doc_id][1] and r.other.kept == "x"
        assert r.n_removed or r.text == source[r.doc_id][0]


def test_quality_counts_and_limits(docs, rows):
    out = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for doc_id, text, *_ in rows:
        w, text = words(text), text or ""
        grams = defaultdict(list)
        for i in range(len(w) - 2):
            grams[tuple(w[i:i + 3])].append(i)
        repeats = len({i + k for at in grams.values() if len(at) > 1 for i in at for k in range(3)})
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(w) < 50 or 100 * repeats > 50 * len(w)
        r = out[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats, failed)
        assert not (failed and r.kept)


def test_outliers_are_rejected_and_clean_documents_kept(spark):
    clean = [(i, f"line {i} " + " ".join(f"w{(i * 7 + k * k) % 991}" for k in range(80 + i % 50)), "en", "a", 0, "", 0.0)
             for i in range(500)]
    junk = [(1000 + i, " ".join(f"W{i}{k}$$$" for k in range(90)), "en", "a", 0, "", 0.0) for i in range(100)]
    out = quality_rules.quality_verdicts(spark.createDataFrame(clean + junk, SCHEMA)).collect()
    assert {r.doc_id for r in out if r.kept} == set(range(500))


def test_packing_fits_and_loses_nothing(docs, rows):
    items = docs.select("doc_id", n_words().alias("n_words"), "source", "text").withColumnRenamed("text", "cluster")
    out = packing.pack(items, capacity=256, group_rows=60).collect()
    sources, texts = {r[0]: r[3] for r in rows}, {r[0]: r[1] for r in rows}
    covered, bins = defaultdict(int), defaultdict(list)
    for r in out:
        covered[r.doc_id] += r.n_words
        bins[r.sequence_id].append(r)
    repeats = Counter(r[0] for r in rows)
    assert covered == {d: len(words(t)) * repeats[d] for d, t in texts.items()}
    for held in bins.values():
        held.sort(key=lambda r: (r.offset, r.n_words))
        assert all(a.offset + a.n_words == b.offset for a, b in zip(held, held[1:]))
        assert held[-1].offset + held[-1].n_words <= 256
        for label in (sources, texts):
            found = [label[r.doc_id] for r in held if label[r.doc_id] is not None]
            assert len(found) == len(set(found))


def test_best_fit_takes_the_tightest_compatible_room():
    # Rooms 4 and 3 are free when the last piece of 3 comes; its source is in the tighter one.
    assert packing.best_fit([7, 6, 3], ["a", "b", "a"], [None] * 3, 10) == [(0, 0), (1, 0), (1, 6)]
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], [None] * 3, 10) == [(0, 0), (1, 0), (0, 7)]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, rows):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").cache()
        assert kept.schema.names == docs.schema.names, name
    once = {d for d, t, *_ in rows if len(words(t)) >= 50 and sum(t == u for _, u, *_ in rows) == 1}
    left = {r.doc_id: r.text for r in kept.collect()}
    assert len(left.keys() & once) > 0.5 * len(once)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    pieces = defaultdict(list)
    for r in sorted(packed, key=lambda r: r.first_word):
        pieces[r.doc_id] += words(r.text)
    assert {d: p[:9000] for d, p in pieces.items()} == {d: words(t)[:9000] for d, t in left.items()}


def test_pipeline_judges_rows_that_lack_or_share_a_doc_id(spark):
    rnd = random.Random(8)

    def prose(k):
        return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(3, 8))) for _ in range(k))

    clean, copied, near, shared, passage = prose(90), prose(90), prose(900), prose(90), prose(40)
    holders = [prose(80) + " " + passage, prose(80) + " " + passage]
    # One word of 900 changes the fingerprint by two bits at most.
    changed = next(t for i in range(200) if (t := near + f" x{i}") and (simhash.fingerprint(t.encode(), 3)
                   ^ simhash.fingerprint(near.encode(), 3)).bit_count() <= 2)
    rows = [(None, clean), (None, "too short"), (None, copied), (None, copied), (None, copied), (None, near),
            (None, changed), (7, shared), (7, "too short as well"), *((None, t) for t in holders)]
    table = spark.createDataFrame([(d, t, "en", f"s{i}", len(t), "x", 0.5) for i, (d, t) in enumerate(rows)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "").cache()
    left = [(r.doc_id, r.text) for r in table.collect()]
    whole = [t for d, t in left if d is None and t in (clean, copied, near, changed)]
    assert len(left) == 6 and (7, shared) in left
    assert len(whole) == 3 and {clean, copied} < set(whole)
    assert sum(passage in t for _, t in left) == 1
    # Packing alone gives each of several equal rows its place once.
    equal = spark.createDataFrame([(None, copied, "en", None, 0, "x", 0.5)] * 4, SCHEMA)
    assert corpus_pipeline.pack_sequences(spark, equal, "").count() == 4


@pytest.mark.parametrize("case", ["empty", "null"])
def test_odd_tables(spark, case):
    table = spark.createDataFrame([] if case == "empty" else [(None,) * 7] * 3 + [(5, None, None, None, None, None, None)], SCHEMA)
    n = 0 if case == "empty" else 4
    for run in (exact_dedup.exact_copies, simhash.simhash_groups, substring_dedup.remove_repeats, quality_rules.quality_verdicts):
        assert run(table).count() == n
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, "")
        table.count()
