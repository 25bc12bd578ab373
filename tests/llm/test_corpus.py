"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import class_model, components, repeated_passages
from pricecast.llm.buckets import bucket_groups, shared_buckets
from pricecast.llm.class_model import score_texts
from pricecast.llm.components import connected_components
from pricecast.llm.decision_lists import learn_rules
from pricecast.llm.decontamination import contamination
from pricecast.llm.language_id import predict_language, train_language_model
from pricecast.llm.licenses import find_licenses
from pricecast.llm.near_duplicates import near_duplicates
from pricecast.llm.packing import differencing, fill_windows, pack_texts
from pricecast.llm.pages import main_text
from pricecast.llm.quality_rules import judged_texts
from pricecast.llm.repeated_lines import BLOCKS, PLACES, _keyed, _keys, _votes, remove_repeated_lines
from pricecast.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, component_id string, kept int"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts() -> list[tuple]:
    """Random texts with copies, close copies, shared passages, and rows with nothing to read."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(600)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 120, 300]))
        rows.append(" ".join(words))
        if i % 4 == 0:
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            rows += [" ".join(changed), " ".join(words).upper()]
        if i % 5 == 0:
            rows.append(" ".join(words[:30]) + "\n" + passage + "\t" + " ".join(words[30:60]))
    rows += [None, "", " \n\t ", "one", "one", "x" * 50_000, "word " * 3_000]
    # Other columns have the names of results, and one row comes without an id.
    return [(i, text, "a", "b", 1) for i, text in enumerate(rows)] + [(None, rows[0], "a", "b", 1), (1, rows[1], "a", "b", 1)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ordered(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, str(row[1:])))


@pytest.mark.parametrize("merged", [500_000, 20])
def test_components_of_chains_and_stars(spark, merged, monkeypatch):
    monkeypatch.setattr(components, "MERGED", merged)
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 160), 100), 200: 199}


def test_one_link_joins_two_groups_of_a_large_bucket(spark, tmp_path):
    # The second group is larger, but only one of its members is linked with one of the first.
    rng = random.Random(5)
    rows = [(bucket, bucket * 1_000 + i, int(i >= 110)) for bucket in range(12) for i in range(260)]
    links = [(bucket * 1_000 + rng.randrange(1, 110)) * 100_000 + bucket * 1_000 + rng.randrange(110, 260) for bucket in range(12)]
    members = spark.createDataFrame(rows, "bucket long, node long, side int")
    sides = members.select("node", F.struct("side").alias("traits"))
    linked = F.expr("(a % 1000 >= 110) = (b % 1000 >= 110)") | (F.col("a") * 100_000 + F.col("b")).isin(links)
    groups = bucket_groups(shared_buckets(members.select("bucket", "node"), str(tmp_path)), sides, "true", lambda pairs: pairs.withColumn("linked", linked), str(tmp_path))
    found = {r["node"]: r["component"] for r in groups.collect()}
    assert {node for _, node, _ in rows if found.get(node, node) != node // 1_000 * 1_000} == set()


def test_near_duplicates_equal_all_pairs(documents, empty):
    texts = {r[0]: r[1] for r in _texts() if r[0] is not None}
    sets = {}
    for doc_id, text in texts.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {x: low if g == high else g for x, g in group.items()}
    found = near_duplicates(documents, width=4).collect()
    assert len(found) == len(_texts())
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            want = group[row["doc_id"]]
            assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[row["doc_id"]]), want, want == row["doc_id"])
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("large", [5_000, 1])
def test_repeated_passages_equal_counted_windows(documents, empty, large, monkeypatch):
    monkeypatch.setattr(repeated_passages, "LARGE", large)
    rows = [(r[0], _words(r[1])) for r in _texts()]
    windows = Counter(tuple(words[i : i + 35]) for _, words in rows for i in range(len(words) - 34))
    want = []
    for doc_id, words in rows:
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want.append((doc_id, len(words), len(gone), " ".join(x for i, x in enumerate(words) if i not in gone)))
    assert _ordered(map(tuple, remove_repeated_passages(documents).collect())) == _ordered(want)
    assert remove_repeated_passages(empty).count() == 0


def test_pairs_at_the_limit_are_linked(spark):
    # Sets of 90 words, 80 of them common: a similarity of exactly 0.8.
    rows = []
    for i in range(4_000):
        common = " ".join(f"c{i}x{x}" for x in range(80))
        rows += [(2 * i + side, common + "".join(f" s{i}x{side}x{x}" for x in range(10))) for side in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), width=1)
    assert found.where("kept").count() == 4_000


def test_contamination_equals_search_for_each_window(spark, documents, empty):
    texts = [r[1] for r in _texts()]
    items = [(1, texts[1]), (2, "one"), (3, None), (4, "?!"), (5, " ".join(_words(texts[4])[:12]).upper()), (5, texts[9])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item_id))
    want = []
    for doc_id, text, *_ in _texts():
        words, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[window]
        want.append((doc_id, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert _ordered(map(tuple, contamination(documents, benchmark).collect())) == _ordered(want)
    assert contamination(empty, benchmark).count() == 0
    assert {r["n_hit"] for r in contamination(documents, benchmark.limit(0)).collect()} == {0}


def test_word_counts_behind_text_scores(spark):
    rng = random.Random(12)
    vocabulary = [f"W{i}" if i % 3 else f"é{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, range(300, 0, -1), k=rng.choice([0, 1, 30, 200])))) for i in range(150)]
    rows += [(150, None), (151, "\n\t "), (153, "unseen W1 w1"), (153, "unseen W1 w1"), (154, "long " * 50_000)]
    learned = {i for i in range(200) if i % 9}
    found = score_texts(spark.createDataFrame([(*row, "a", 1) for row in rows], "doc_id long, text string, word string, n int"), F.col("doc_id") % 9 != 0).collect()
    tokens = {doc_id: [*(re.sub("[A-Z]+", lambda x: x[0].lower(), word) for word in _words(text)), None] for doc_id, text in rows}
    counts = Counter(token for doc_id, text in rows if doc_id in learned for token in tokens[doc_id])
    total = sum(counts.values())
    assert sorted(row["doc_id"] for row in found) == sorted(doc_id for doc_id, _ in rows)
    for row in found:
        given = tokens[row["doc_id"]]
        assert (row["learned"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (row["doc_id"] in learned, len(given), sum(x in counts for x in given), total)
        assert np.isclose(row["unigram_score"], sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in given))


def test_frequent_words_with_several_rows_of_neighbours(spark, monkeypatch):
    rng = random.Random(2)
    pairs = Counter((rng.randrange(40), rng.randrange(40)) for _ in range(3_000))
    table = spark.createDataFrame([(*pair, n) for pair, n in pairs.items()], "before long, after long, n long")
    size = np.array([sum(n for (before, _), n in pairs.items() if before == entry) for entry in range(40)], float)
    one_row = class_model.exchange_clusters(table, size)
    monkeypatch.setattr(class_model, "NEIGHBOURS", 10)
    several = class_model.exchange_clusters(table, size)
    assert (one_row[0] == several[0]).all() and np.allclose(one_row[1], several[1])


def test_similar_lines_leave_one(spark, empty):
    long = [f"word{i}" for i in range(60)]
    rows = [(3, "the quick brown fox jumps over\nshort one\nwords of its own in here"), (1, "The quick, brown fox jumps over!\nshort one"), (2, None), (4, "")]
    rows += [(10 + i, " ".join(long[:i] + long[i + 1 :])) for i in range(4)]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[1][1] and found[1]["n_removed"] == 0
    assert found[3]["text"] == "short one\nwords of its own in here" and found[3]["n_lines"] == 3
    assert found[2]["text"] is None and found[4]["text"] == ""
    assert found[10]["n_removed"] == 0
    assert remove_repeated_lines(empty).count() == 0


def _word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_are_those_that_comparing_all_pairs_finds(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3_000)]
    lines, close = {}, set()
    for i in range(400):
        words = rng.choices(vocabulary, [1 / (x + 1) for x in range(3_000)], k=rng.choice([5, 9, 10, 25, 57]))
        changed = list(words)
        for at in sorted(rng.sample(range(len(words)), rng.randint(1, len(words) // 5 + i % 2)), reverse=True):
            changed[at : at + 1] = rng.choice([[], [f"new{i}x{at}"], [changed[at], f"new{i}x{at}"]])
        lines |= {i: words, 1_000 + i: changed}
    lines = {i: words for i, words in lines.items() if len(words) >= 5}
    similar = set()
    for a, b in combinations(lines, 2):
        longest = max(len(lines[a]), len(lines[b]))
        if abs(len(lines[a]) - len(lines[b])) <= longest // 5 and len(set(lines[a]) & set(lines[b])) > 1:
            edits = _word_edits(lines[a], lines[b])
            if edits <= longest // 5:
                similar.add(b)
                if edits <= longest // 10:
                    close.add(b)
    rows = [(i, " ".join(words)) for i, words in lines.items()]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    found = {r["doc_id"] for r in found}
    assert len(similar) > 200 and len(close) > 50
    assert found <= similar and len(found) >= 0.9 * len(similar) and len(found & close) >= 0.97 * len(close)


def test_lines_with_five_other_blocks_still_share_a_key():
    assert all(any(not set(places) & set(other) for places in PLACES) for other in combinations(range(BLOCKS), 5))


def test_lines_that_only_share_some_words_seldom_share_a_key(spark):
    rng = random.Random(8)
    letters = [chr(0x1000 + i) for i in range(1_500)]
    rows = [(i, "".join(rng.sample(letters, 30))) for i in range(3_000)]
    keyed = _keyed(spark.createDataFrame(rows, "node long, shape string"))
    keys = keyed.select(F.explode(_keys(range(BLOCKS))).alias("key"))
    assert keys.groupBy("key").count().where("count > 1").count() < 100


def test_votes_need_little_more_memory_than_their_table():
    tracemalloc.start()
    try:
        size = _votes(np.ones(1 << 16)).nbytes
        assert tracemalloc.get_traced_memory()[1] < 1.5 * size
    finally:
        tracemalloc.stop()


def test_text_scores_beat_single_words(spark, empty):
    # Two made-up tongues: which one a word is from tells much about the next word.
    rng = random.Random(1)
    tongues = [[f"{a}{b}{end}" for a in "bdgk" for b in "aeiou"] for end in ("xa", "zo")]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60))) for i in range(200)] + [(200, None), (201, "never seen")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0).collect()
    assert len(found) == len(rows) and all(r["score"] < 0 for r in found)
    unseen = [r for r in found if not r["learned"] and r["n_tokens"] == 61]
    assert sum(r["score"] for r in unseen) > sum(r["unigram_score"] for r in unseen) + 3 * len(unseen)
    assert {r["doc_id"]: r["n_tokens"] for r in found}[200] == 1
    assert score_texts(empty, F.lit(True)).count() == 0


def test_text_scores_learn_the_classes_of_many_words(spark):
    # Two made-up tongues of 4,000 words each, whose endings are the same.
    rng = random.Random(7)
    tongues = [[f"{start}{i}end" for i in range(4_000)] for start in "ab"]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=100))) for i in range(3_000)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0).where("not learned")
    gain = found.agg(F.sum(F.col("score") - F.col("unigram_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.2  # it is log10(2) = 0.3 if the tongue of every word is known


def test_packing_holds_every_id_once(documents, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_texts(documents, file, capacity=256).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text, *_ in _texts():
        if doc_id not in (None, 1):  # the ids of two rows
            ids = [x for row in sorted(pieces[doc_id], key=lambda r: r["start"]) for x in row["ids"]]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for spans in sequences.values():
        assert [x for x, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))])[:-1].tolist()
        assert sum(n for _, n in spans) <= 256
    assert pack_texts(empty, file).count() == 0


def test_differencing_balances(spark):
    sums = sorted(sum([8, 7, 6, 5, 4][x] for x in window) for window in differencing([8, 7, 6, 5, 4], 2))
    assert sums == [14, 16]
    assert [len(x) for x in fill_windows([6, 6, 6], 10)] == [1, 1, 1]


def test_languages_of_unseen_texts(spark, empty):
    rng = random.Random(2)
    letters = {"aa": "abcdeé", "bb": "klmnoß"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang) for i in range(100) for lang in letters]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(known.where("doc_id < 60"))
    found = predict_language(known.where("doc_id >= 60").selectExpr("doc_id", "text"), model).collect()
    assert Counter(r["lang_pred"] for r in found) == {"aa": 40, "bb": 40} and all(0.5 < r["score"] <= 1 for r in found)
    blank = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3")], "doc_id long, text string")
    assert {r["lang_pred"] for r in predict_language(blank, model).collect()} == {"und"}
    assert predict_language(blank, train_language_model(known.limit(0))).count() == 3


def test_rules_find_marked_texts(spark, documents, empty):
    rng = random.Random(4)
    plain = lambda: [rng.choice("abcdefgh") * rng.randint(1, 5) + str(rng.randint(0, 99)) for _ in range(40)]
    rows = [(i, " ".join(plain() + ["nasty", "vile"] * (i % 5 == 0))) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    judged, rules = judged_texts(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert rules and {r["doc_id"] for r in judged.where("not kept").collect()} == set(range(0, 300, 5))
    judged, rules = judged_texts(documents, labels.limit(0))
    assert rules == [] and judged.count() == len(_texts())
    assert judged_texts(empty, labels)[0].count() == 0
    assert learn_rules({"x": np.zeros(0)}, np.zeros(0, bool)) == []


@pytest.mark.parametrize("entries", [1, 100, 400, 800])
def test_every_entry_of_a_notices_file_is_found(spark, entries):
    lines = [f"part{i}: {'Released under the MIT License.' if i % 3 else 'Licensed under the Apache License, Version 2.0.'}" for i in range(entries)]
    found = Counter(r["license"] for r in find_licenses(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect())
    assert found == Counter("MIT" if i % 3 else "Apache-2.0" for i in range(entries))


def test_statements_after_many_lines_about_rights(spark):
    rng = random.Random(8)
    words = "copyright holder names list of parts used rights notes file see also page".split()
    rows = []
    for number, lines in enumerate((0, 3, 10, 50, 300, 1_000, 3_000)):
        about = ["copyright " + " ".join(rng.choices(words, k=9)) for _ in range(lines)]
        rows.append((number, "\n".join([*about, "Released under the MIT License.", *about[:40], "Licensed under the GNU Lesser General Public License, version 3."])))
    found = sorted((r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(number, name) for number in range(len(rows)) for name in ("LGPL-3.0", "MIT")]


def test_license_wording(spark, empty):
    rows = [(1, "Text.\nLicensed under the Apache License,\nVersion 2.0.\nMore"), (2, "Licensed under the Apache License, Version 1.1."), (3, None), (4, "All rights\nreserved. Released under the MIT license")]
    found = sorted((r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "Apache-2.0"), (4, "LicenseRef-All-Rights-Reserved"), (4, "MIT")]
    assert find_licenses(empty).count() == 0


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("GNU Lesser General Public License as published, version 3", set()),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        ("GNU General Public License, version 2.", {"GPL-2.0"}),
        ("Under the GNU General Public License, version 2 or later.", {"GPL-2.0-or-later"}),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
            "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            {"AGPL-3.0-or-later"},
        ),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"CC-BY-ND-4.0"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
        ("Licensed under CC0 1.0.", {"CC0-1.0"}),
        ("Distributed under the Boost Software License, Version 1.0.", {"BSL-1.0"}),
        ("Made available under the Eclipse Public License 2.0", {"EPL-2.0"}),
        ("// SPDX-License-Identifier: MIT", {"MIT"}),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause", {"GPL-2.0-only", "BSD-3-Clause"}),
    ],
)
def test_similar_licenses_are_told_apart(spark, text, licenses):
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r["license"] for r in found} == licenses and len(found) == len(licenses)


def test_article_of_pages(spark):
    page = "<body><nav>menu</nav><article><h1>T&eacute;</h1><p>a <b>b<br>c<p>d<div class='ad'>buy</div></article><footer>f</footer>"
    rows = [(1, "http://a.x/1", page), (2, None, None), (3, "http://a.x/2", ""), (4, "x", page[:60])]
    rows += [(10 + i, f"http://b.x/{i}", f"<body><div class=t>Same words</div><div class=c><p>own {i}</div>") for i in range(20)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Té\na b c\nd" and found[2] == found[3] == "" and found[4] == "Té\na b"
    assert [found[10 + i] for i in range(20)] == [f"own {i}" for i in range(20)]


def test_labels_do_not_empty_pages(spark):
    pages = [
        "<div class='content with-sidebar'><article class='post no-comments'><p>The article</p></article><div class=sidebar>links</div></div>",
        "<main id=share-page><div class=with-sidebar><article>The article</article></div><div class=share>Share</div></main>",
        "<div class='content with-sidebar'><p>The article</p></div><p>end</p>",
    ]
    rows = [(i, f"http://{i}.x/", page) for i, page in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "The article", 1: "The article", 2: "The article\nend"}


def test_notices_inside_articles_and_teasers_beside_the_text(spark):
    notice = "<main><div class=x>Read our terms</div><p>All about number {0}</p><p>{0} is a number</p></main>"
    rows = [(i, f"http://a.x/{i}", notice.format(i)) for i in range(4)]
    # Copies of one article, which are no notices.
    rows += [(10 + i, f"http://b.x/{i}", "<article><p>The same article</p></article>") for i in range(5)]
    rows += [(20, "http://c.x/", "<div class=t><p>The long text of this page, in a plain element</div><article>Read more</article>")]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"All about number {i}\n{i} is a number" for i in range(4)]
    assert {found[10 + i] for i in range(5)} == {"The same article"}
    assert found[20].startswith("The long text of this page")
