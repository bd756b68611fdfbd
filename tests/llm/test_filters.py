"""Licence scan, quality and toxicity models and URL rules on made-up rows."""

import itertools
import random

import numpy as np
import pytest

from cuvee.llm import licenses, quality_model, quality_rules, toxicity, url_rules
from tests.llm.samples import SCHEMA, documents, frame


def doc(doc_id, text):
    return (doc_id, text, "en", "a", 0, "", 0.0)


def prose(rnd, k):
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(k))


def test_licences_are_found_wherever_they_stand(spark):
    rnd, rows, expected = random.Random(2), [], set()
    for i in range(400):
        name, wording = licenses.NOTICES[i % len(licenses.NOTICES)]
        rows.append(doc(i, prose(rnd, rnd.randint(0, 90)) + "\n" + wording.upper() + "\n" + prose(rnd, rnd.randint(0, 90))))
        expected.add((i, name))
    clean = [doc(1000, "the license of this software was permitted by the general public in version 2.0"),
             doc(1001, None), doc(1002, ""), doc(1003, "License"), doc(1004, prose(rnd, 20_000))]
    found = licenses.license_matches(spark.createDataFrame(rows + rows[:5] + clean, SCHEMA)).collect()
    # Bands may miss one match in a thousand.
    assert len({(r.doc_id, r.license) for r in found} ^ expected) <= 1
    assert len(found) == len({(r.doc_id, r.license) for r in found})


def test_only_windows_near_a_notice_are_compared(spark):
    rnd = random.Random(3)
    name, wording = licenses.NOTICES[1]
    mentions = " ".join(f"{prose(rnd, 9)} license permission" for _ in range(500))
    docs = spark.createDataFrame([doc(1, mentions), doc(2, f"{mentions} {wording} {mentions}")], SCHEMA)
    windows = licenses.notice_windows(docs, licenses.notice_shingles(spark, licenses.NOTICES), 0.8).collect()
    first, length = len(mentions.split()), len(wording.split())
    assert windows and {w.doc_id for w in windows} == {2}
    assert all(first - 1.5 * w.length < w.at <= first + length for w in windows)
    assert [(r.doc_id, r.license, r.share) for r in licenses.license_matches(docs).collect()] == [(2, name, 1.0)]


def test_a_licence_needs_most_of_its_shingles(spark):
    words = licenses.NOTICES[1][1].split()
    late, early = words.copy(), words.copy()
    late[-2] = "other"           # spoils 2 of 25 shingles
    early[7] = early[14] = "x"   # spoils 10
    found = licenses.license_matches(spark.createDataFrame([doc(1, " ".join(late)), doc(2, " ".join(early))], SCHEMA))
    assert [(r.doc_id, r.license) for r in found.collect()] == [(1, "MIT")]


def test_the_version_and_kind_of_a_licence_are_told_apart(spark):
    gnu = "This work is licensed under the GNU General Public License, version "
    later = "of the License, or (at your option) any later version"
    cases = [
        (gnu + "2", {"GPL-2.0"}), (gnu + "3.", {"GPL-3.0"}), (f"{gnu}2. {gnu}3.", {"GPL-2.0", "GPL-3.0"}),
        (f"either version 2 {later}", {"GPL-2.0-or-later"}),
        ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
         f"either version 3 {later}", {"AGPL-3.0-or-later"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License", {"MPL-2.0"}),
    ]
    found = licenses.license_matches(spark.createDataFrame([doc(i, t) for i, (t, _) in enumerate(cases)], SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (_, names) in enumerate(cases) for name in names}


def test_trees_descend_like_single_rows_and_learn():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] < 0)).astype(float)
    trees = quality_model.fit_trees(x[:2000], y[:2000])
    scores = trees.scores(x)
    assert ((scores[2000:] > 0.5) == (y[2000:] == 1)).mean() > 0.97
    for row, score in zip(x[:20], scores):
        total = trees.start
        for statistic, limit, leaf in zip(trees.statistic, trees.limit, trees.leaf):
            node = 0
            while node < len(statistic):
                node = 2 * node + 1 + int(row[statistic[node]] > limit[node])
            total += leaf[node - len(statistic)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_scores_hold_on_unseen_documents(spark):
    rnd = random.Random(4)
    rows = [doc(i, prose(rnd, rnd.randint(10, 200)) if i % 3 else " $$$ ".join(prose(rnd, 40).upper().split()))
            for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id bigint, good int")
    out = quality_model.quality_scores(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(out) == 600 and all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in out)


def test_toxicity_is_learned_from_examples_and_mixed_text(spark):
    rnd = random.Random(5)
    insults = ["grumbold", "snarfle", "blorptard", "quenchwit"]  # made up for the test
    rows = [doc(i, prose(rnd, 60) + (" " + " ".join(rnd.sample(insults, 2)) + "! " + prose(rnd, 9) if i % 5 == 0 else ""))
            for i in range(1500)]
    # Half of the toxic documents are not marked.
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(900)], "doc_id bigint, toxic int")
    out = [r for r in toxicity.toxicity_scores(spark.createDataFrame(rows, SCHEMA), labels).collect() if r.doc_id >= 900]
    toxic, clean = ([r.score for r in out if (r.doc_id % 5 == 0) == t] for t in (True, False))
    assert len(out) == 600 and min(toxic) > max(clean)


def test_scores_of_odd_tables(spark):
    docs = frame(spark, documents(40))
    none = spark.createDataFrame([], "doc_id bigint, good int, toxic int")
    some = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (3, None, None), (None, 1, 1)], none.schema)
    for labels in (none, some):
        for run in (quality_model.quality_scores, toxicity.toxicity_scores):
            out = run(docs, labels).collect()
            assert len(out) == docs.count() and all(0 <= r.score <= 1 for r in out)
            assert run(docs.limit(0), labels).count() == 0
    assert licenses.license_matches(docs.limit(0)).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    cases = [
        ("http://A.Example.NET/en/X?q#f", "a.example.net", "/en/X", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://example.net", "example.net", "", None, "allow"),
        ("x://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("x://www.example.com/de/1#a://b", "www.example.com", "/de/1", "example.com/de/", "block"),
        ("x://ÄB.org?u=/fr/", "Äb.org", "", None, "allow"),
        ("no host", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases + cases[:2])], "page_id int, url string, host string")
    out = sorted(url_rules.url_verdicts(pages, RULES).collect())
    assert [r[1:5] for r in out] == [c[1:] for c in cases + cases[:2]]
    assert url_rules.url_verdicts(pages.limit(0), RULES).count() == 0


def test_mined_rules_extend_the_list(spark):
    # The site "pills" is listed under .net only, but its pages elsewhere look the same.
    urls = ([f"http://pills.shop.net/buy/{i}" for i in range(200)] + [f"http://news.com/buy/{i}" for i in range(200)]
            + [f"http://pills.shop.com/buy/{i}" for i in range(5)])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    out = url_rules.url_verdicts(pages, RULES).collect()
    assert {r.page_id for r in out if r.verdict == "block"} == {*range(200), *range(400, 405)}
    assert all((r.confidence is not None) == (r.page_id >= 400) for r in out)


def test_mined_rules_block_what_counting_all_combinations_does(spark):
    rnd = random.Random(8)
    baskets = []
    for _ in range(400):
        tokens = [t for t in "abcdefg" if rnd.random() < 0.45] + rnd.choice([[], ["x", "y", "z"]])
        bad = {"a", "b"} <= set(tokens) or {"c", "d", "x"} <= set(tokens) or "g" in tokens
        baskets.append((tokens, bad and rnd.random() < 0.97))
    support, confidence = 0.03, 0.9
    wanted = []
    for size in range(1, 6):
        for rule in map(set, itertools.combinations("abcdefgxyz", size)):
            labels = [blocked for tokens, blocked in baskets if rule <= set(tokens)]
            if sum(labels) >= support * sum(bool(t) for t, _ in baskets) and sum(labels) >= confidence * len(labels):
                wanted.append(rule)
    known = spark.createDataFrame(baskets, "tokens array<string>, blocked boolean")
    rules = [set(r.rule_tokens) for r in url_rules.mine_rules(known, support, confidence).collect()]
    blocked = lambda found: [any(rule <= set(tokens) for rule in found) for tokens, _ in baskets]
    assert blocked(rules) == blocked(wanted) and any(len(r) > 1 for r in rules) and not all(blocked(rules))


def test_long_urls_that_recur_are_mined_in_time(spark):
    long = "/".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    urls = [f"http://a.{top}/{long}" for top in ("net", "net", "net", "com")] * 10 + [f"http://b.com/{i}" for i in range(1000)]
    out = url_rules.url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), RULES).collect()
    assert len(out) == len(urls) and {r.page_id for r in out if r.verdict == "block"} == {i for i in range(40) if i % 4 < 3}


def test_outlier_distances_equal_a_plain_estimate(spark):
    rnd = random.Random(9)
    rows = [(i, prose(rnd, rnd.randint(60, 150)) + " #" * rnd.choice([0, 0, 1, 40]), "en", "ab"[i % 3 == 0], 0, "", 0.0)
            for i in range(150)]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    floor = np.diag(np.square(list(quality_rules.STATISTICS.values())))
    for source in "ab":
        texts = {r[0]: r[1] for r in rows if r[3] == source}
        x = []
        for text in texts.values():
            words, chars = text.split(), len("".join(text.split()))
            symbols = text.count("#")
            runs = list(zip(words, words[1:], words[2:]))
            held = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
            x.append([np.log((chars + 1) / (len(words) + 1)), (symbols / chars) ** 0.5, 0, (len(held) / len(words)) ** 0.5, 0])
        x = np.array(x)
        at = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
        centre = at(x, 0.5)
        inverse = np.diag(1 / (((at(x, 0.75) - at(x, 0.25)) / 1.35) ** 2 + np.diag(floor)))
        distance = lambda: np.einsum("ni,ij,nj->n", x - centre, inverse, x - centre)
        for _ in range(4):
            core = x[distance() <= at(distance(), 0.75)]
            centre, inverse = core.mean(axis=0), np.linalg.inv(np.cov(core.T, bias=True) + floor)
        assert [got[i].distance for i in texts] == pytest.approx(distance().tolist(), rel=1e-6, abs=1e-9)
