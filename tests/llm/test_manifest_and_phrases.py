"""Merkle manifest, phrase mining and the Jaccard join against plain Python
over small made-up tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cuvee.llm import collocations, merkle, parity_join
from tests.llm.samples import SCHEMA, documents, frame

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = ["-" if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(v if raw is None else f"{len(v.encode())}:{v}" for v, raw in zip(values, (doc_id, source, lang, n_chars, text)))


def grow(nodes):
    """The root over (digest, members) nodes, and each member's siblings."""
    proofs = defaultdict(list)
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += [d for k, (d, _) in enumerate(run) if k != i]
            above.append((digest(d for d, _ in run), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_matches_plain_trees(spark, rows, levels):
    unique = list({r[0]: (*r[:3], None if r[0] % 11 == 0 else r[3], r[4] if r[0] % 5 else None, *r[5:]) for r in rows}.values())
    unique += [(1000 + i, f"Text {i}", "en", "large", 6, "x", 0.0) for i in range(600)]
    out = {r.doc_id: r for r in merkle.merkle_manifest(frame(spark, unique), levels).collect()}
    by_source = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in sorted(unique):
        by_source[source].append((leaf(doc_id, source, lang, n_chars, text), [doc_id]))
    order = sorted(by_source, key=lambda s: (s is not None, s))
    subroots, proofs = {}, defaultdict(list)
    for source in order:
        subroots[source], found = grow(by_source[source])
        for doc_id, siblings in found.items():
            proofs[doc_id] += siblings
    root, found = grow([(subroots[s], [d for _, (d,) in by_source[s]]) for s in order])
    assert len(out) == len(unique)
    for doc_id, text, lang, source, n_chars, *_ in unique:
        r = out[doc_id]
        changed = zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None and lower(text) != text
        assert (r.leaf, r.subroot, r.root) == (leaf(doc_id, source, lang, n_chars, text), subroots[source], root)
        assert r.proof_sha256 == digest(proofs[doc_id] + found[doc_id])
        assert r.verified == (r.folded_root == root) == (not changed)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 700])
def test_log_positions_find_every_node(leaves):
    height = merkle.height_of(leaves, 3)
    names = [f"{i}" for i in range(leaves)]
    log = merkle.postorder_log(names, height)
    level, seen = names, 0
    for k in range(height + 1):
        for i, node in enumerate(level):
            assert log[merkle.log_position(k, i, leaves, height)] == node
        seen += len(level)
        level = [digest(level[i:i + 16]) for i in range(0, len(level), 16)]
    assert seen == len(log)


def test_phrases_match_plain_counts(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_WORDS", 3000)  # several shards
    counts, sizes, expected = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(found)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    for lang, c in counts.items():
        ranked = []
        inside = {short for long, b in c.items() if len(long) == 3 and b >= 4 for short in (long[:2], long[1:]) if 100 * b >= 50 * c[short]}
        for phrase, a in c.items():
            if len(phrase) > 1 and a >= 4 and phrase not in inside:
                score, cut = min((10**6 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), c[phrase[:cut]], c[phrase[cut:]]))
        expected += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:40], 1)]
    out = collocations.collocations(docs, min_count=4, top=40).collect()
    assert len(expected) > 20 and sorted(map(tuple, out)) == sorted(expected)


def test_filters_give_back_every_phrase_and_count():
    rng = np.random.default_rng(5)
    grams = rng.integers(0, 2**64, (500, 3), dtype=np.uint64)[rng.integers(0, 500, 4000)]
    assert (collocations.restored(collocations.permuted(grams)) == grams).all()
    rows, counts = collocations.counted(collocations.permuted(grams), np.ones(len(grams), np.int64))
    read = [collocations.entries(*row.values(), 3) for row in collocations.filters(rows, counts, 4).to_pylist()]
    assert (np.concatenate([r for r, _ in read]) == rows).all() and (np.concatenate([c for _, c in read]) == counts).all()
    plain = Counter(map(tuple, grams.tolist()))
    assert dict(zip(map(tuple, collocations.restored(rows).tolist()), counts.tolist())) == plain


def test_equal_first_values_of_different_phrases_are_told_apart():
    rows = np.array([[7, 1], [7, 2], [7, 1], [3, 9], [7, 2], [7, 1]], np.uint64)
    found, counts = collocations.counted(rows, np.ones(6, np.int64))
    assert found.tolist() == [[3, 9], [7, 1], [7, 2]] and counts.tolist() == [1, 3, 2]


def shingles(text, n=5):
    w = WORD.findall(lower(text))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def edited(seed):
    """A long text changed again and again, so that only neighbours are alike,
    and short texts that differ in one word or in none."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 150)]
    texts = []
    for _ in range(60):
        for at in rng.integers(0, len(words), 2):
            words[at] = f"w{rng.integers(0, 10**6)}"
        texts.append(" ".join(words))
    return texts + ["a b c d e f g h", "a b c d e f g h i", "A  b c", "a b c", "a b c d", "x a b c d e f g h"]


@pytest.mark.parametrize("percent,tile", [(80, 1000), (80, 7), (50, 1000)])
def test_groups_match_comparing_all_pairs(spark, rows, monkeypatch, percent, tile):
    monkeypatch.setattr(parity_join, "TILE", tile)
    rows = rows + [(5000 + i, t, "en", "a", 0, "x", 0.0) for i, t in enumerate(edited(2))]
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    out = parity_join.jaccard_groups(frame(spark, rows), percent=percent).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == {(d, len(s), group[d]) for d, s in sets.items()}


def test_similar_sets_share_more_blocks_than_either_can_spare():
    rng = np.random.default_rng(9)
    for size in [1, 2, 4, 5, 6, 9, 13, 40, 200, 1500]:
        for _ in range(40):
            a = rng.integers(0, 2**64, size, dtype=np.uint64)
            # The most that may go and come while four fifths stay.
            gone = rng.integers(0, size // 5 + 1)
            come = max(0, int((size - gone) / 0.8 - size + 1e-9))
            b = np.concatenate([a[gone:], rng.integers(0, 2**64, come, dtype=np.uint64)])
            (one, spare), (other, spare_other) = [parity_join.block_keys(np.unique(x), 80) for x in (a, b)]
            assert len(np.intersect1d(one, other)) > max(spare, spare_other)


def test_wide_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(10)
    a, b = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (3000, 5000))
    both = np.union1d(a, b[:2000])
    wide = [parity_join.parity_bits(x, width) for x, width in ((a, 4096), (b, 8192), (both, 8192))]
    assert parity_join.bits_apart(wide[2], parity_join.parity_bits(both, 4096)) == 0
    assert 0 < parity_join.bits_apart(wide[0], wide[2]) <= 2000
    assert parity_join.bits_apart(wide[0], wide[1]) > 1500


@pytest.mark.parametrize("case", ["empty", "null"])
def test_odd_tables(spark, case):
    table = spark.createDataFrame([] if case == "empty" else [(None,) * 7] * 3 + [(5, None, None, None, None, None, None)], SCHEMA)
    n = 0 if case == "empty" else 4
    assert merkle.merkle_manifest(table).count() == n
    assert parity_join.jaccard_groups(table).count() == n
    assert collocations.collocations(table).count() == 0
