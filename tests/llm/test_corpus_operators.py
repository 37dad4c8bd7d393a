"""Corpus operators against brute force, round trips and held-out labels, odd rows included.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from sluice.llm import (byte_bpe, chat, exact_dedup, licenses, line_dedup, mixing, neighbours, quality,
                        simhash, toxicity)
from sluice.llm.components import connected_components

ODD_TEXTS = [None, "", "  ", "one", "Two  words", "two words", "\n\na b\n c\n", "é 漢字 🙂 it's I'LL 42\t\t",
             "=-" * 700, "ab" * 5000, "same same", "same same", "a\x00b \x1c\x85 x"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with an extra column whose name clashes with one that operators add."""
    rows = [(i, text, "x" if i % 3 else None, i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, score int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_bpe_equals_tiktoken_and_round_trips(odd, empty):
    path = byte_bpe.default_rank_path()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN,
                                mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    coded = byte_bpe.encode_texts(odd, path)
    assert coded.count() == odd.count() and "score" in coded.columns
    for row in coded.collect():
        assert row.token_ids == library.encode_ordinary(ODD_TEXTS[row.doc_id] or "")
    for row in byte_bpe.decode_ids(coded, path).collect():
        assert bytes(row.decoded) == (ODD_TEXTS[row.doc_id] or "").encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(empty, path), path).count() == 0


def _fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = _words(words)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, empty):
    draw = random.Random(1)
    base = [[f"w{draw.randrange(500)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", "  ", "few words", "few Words"]
    for words in base:
        for _ in range(8):
            copy = list(words)
            copy[draw.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    prints = [_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == least
    assert simhash.near_duplicates(empty).count() == 0
    stay = simhash.without_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in stay.collect()) == sorted(set(least))


def test_near_copies_with_shared_or_missing_ids(spark):
    draw = random.Random(7)
    bodies = [" ".join(f"w{draw.randrange(900)}" for _ in range(400)) for _ in range(6)]
    rows = [(None, bodies[0]), (None, bodies[1]), (None, bodies[1].upper()), (5, bodies[2]), (5, bodies[3]),
            (5, bodies[3]), (None, bodies[3]), (4, bodies[4]), (5, bodies[4]), (None, None), (5, bodies[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter((r.doc_id, (r.text or "").lower()) for r in simhash.without_near_duplicates(docs).collect())
    assert left == Counter([(None, bodies[0]), (None, bodies[1]), (5, bodies[2]), (5, bodies[3]), (4, bodies[4]),
                            (None, ""), (5, bodies[5])])


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (None, 5), (3, 2), (3, 2)], "x long, y long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}


def test_license_scan_equals_word_search(spark, odd, empty):
    texts = ["The MIT License, mit license", "GNU General Public\nLicense v2", "apache LICENSE", "license mit",
             "permit license", "Licensed under the Apache License, Version 2.0", None, "mit licenseé"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        lowered = (texts[row.doc_id] or "").lower()
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words) and sorted(map(tuple, row.base)) == places
        assert {label for _, label in places} <= set(row.labels) and 0 <= row.score <= 1
        spans = [(d.start, d.end) for d in row.detections]
        assert not any(a != b and a[0] <= b[0] and b[1] <= a[1] for a in spans for b in spans)
    assert licenses.scan_licenses(odd).count() == odd.count()
    assert licenses.scan_licenses(empty).count() == 0
    assert len(licenses.rules()) > 200


def test_licenses_are_found_without_the_word_license(spark):
    texts = {"Released under GPLv3.": ["gpl"], "DISTRIBUTED\n * under the terms of the GNU GPL": ["gpl"],
             "available under: MIT": ["mit"], "SPDX: none": [], "hidden under the MIT dome": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert [found[i].score for i in range(len(texts))] == [0.8, 0.8, 0.8, 0, 0]


LICENSE_TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal": "mit",
    "Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "You can redistribute it under the GPL.": "gpl", "GPL-2.0-or-later": "gpl", "BSD-3-Clause": "bsd", "CC-BY-SA-4.0": "cc-by-sa",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "gpl,lgpl",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache,mit",
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "gpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Not licensed under the MPL license": "", "It is not released under the GPL": "", "A driver license php course": "",
    "The MIT License": "mit", "Planting permission for plots": "", "License: Zlib": "zlib"}


def test_license_texts_identifiers_and_denials(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSE_TEXTS)), "doc_id long, text string")
    found = {row.doc_id: ",".join(row.labels) for row in licenses.scan_licenses(docs).collect()}
    assert dict(zip(LICENSE_TEXTS, (found[i] for i in range(len(found))))) == LICENSE_TEXTS


def test_suppression_equals_brute_force(spark):
    draw, parts = random.Random(3), [*LICENSE_TEXTS, "licensed under the", "MIT license", "version 2", "apache", "or", "license", "gpl", "not"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randrange(1, 7))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = licenses.rules()
    for row in licenses.scan_licenses(docs).collect():
        words = " " + " ".join(re.findall("[0-9a-z]+", texts[row.doc_id].lower())) + " "
        found = [(words[:m.start()].count(" ") - 1, words[:m.end()].count(" ") - 1, -priority, label)
                 for *_, pattern, label, priority, _ in table for m in regex.finditer(pattern, words)]
        outer = {(a, b, label) for a, b, order, label in found if label and not any(
            (c <= a and b <= d and (c, d) != (a, b)) or ((c, d) == (a, b) and other < order) for c, d, other, _ in found)}
        assert {(d.start, d.end, d.label) for d in row.detections} == outer, texts[row.doc_id]


def _best_segment(scores):
    return max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=0)


def test_passages_are_maximal_segments():
    draw = random.Random(5)
    for _ in range(200):
        words = [draw.choice(["bad", "worse", "x", "y"]) for _ in range(draw.randrange(1, 25))]
        odds = {"bad": draw.random() * 0.05, "worse": 0.03}
        scores = [odds.get(w, -toxicity.GAP_COST) for w in words]
        found = toxicity.find_passages(words, odds)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(_best_segment(scores), 0), abs=1e-9)
        for start, end, score in found:
            assert score == pytest.approx(sum(scores[start:end]))
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_frequent_words_are_not_toxic_when_few_texts_are(spark):
    draw = random.Random(3)
    prose = lambda word: " ".join(f"the {word if draw.random() < 0.2 else ''} {_invented(draw)}" for _ in range(60))
    texts = [(prose("grobian" if i % 50 == 0 else ""), int(i % 50 == 0)) for i in range(3000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(texts, "text string, label int"))
    assert "grobian" in model.odds and "the" not in model.odds
    fresh = spark.createDataFrame([(prose("grobian" if i < 20 else ""), i) for i in range(200)], "text string, doc_id long")
    assert {r.doc_id for r in toxicity.score_toxicity(fresh, model).where("score >= 0.7").collect()} == set(range(20))


def test_counted_words_are_not_judged_by_their_stem(spark):
    draw = random.Random(4)
    prose = lambda word: " ".join(f"{_invented(draw)} {word}" for _ in range(30))
    texts = [(prose("grobian"), 1) for _ in range(40)] + [(prose(""), 0) for _ in range(40)] + [
        (f"{prose('')} grobe", 0) for _ in range(8)]
    odds = toxicity.fit_toxicity(spark.createDataFrame(texts, "text string, label int")).odds
    assert toxicity.find_passages(["grobians"], odds) and not toxicity.find_passages(["grobe"], odds)


def _invented(draw):
    return "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))


def _held_out(scores, labels, label, folds, held):
    rows = scores.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held)
    return [(r["score"], r[label]) for r in rows.select("score", label).collect()]


def test_classifiers_on_held_out_labels(spark, data_root, odd, empty):
    from sluice.llm import queries

    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for query, label, folds, held in ((queries.toxicity_scores, "toxic", 3, 1), (queries.quality_scores, "quality", 4, 2)):
        rows = _held_out(query(spark, tables), labels, label, folds, held)
        yes, no = [s for s, y in rows if y], [s for s, y in rows if not y]
        assert np.mean([(a > b) + 0.5 * (a == b) for a in yes for b in no]) > 0.9
    nothing = spark.createDataFrame([], "text string, label int")
    mild = toxicity.fit_toxicity(nothing)
    assert toxicity.score_toxicity(odd, mild).count() == odd.count()
    assert toxicity.without_toxic(odd, mild, 0.7).columns == odd.columns
    flat = quality.fit_quality(empty, nothing)
    assert {round(r.score, 6) for r in quality.score_quality(odd, flat).collect()} == {0.5}


def test_widespread_words_have_vectors_of_their_own(spark, empty):
    texts = ["Good good a", "good b.", "a b good", ""]
    sample = spark.createDataFrame([(t, 1) for t in texts], "text string, label int")
    own = quality.own_rows(sample)
    assert own == {"good": 0, "a": 1, "b": 2, ".": 3}
    rows = quality._rows("b unseen GOOD", quality._RowOf(own)).tolist()
    assert rows[0] == 2 and rows[2] == 0 and rows[1] >= quality.OWN_ROWS
    table = quality.word_vectors(sample, own)
    assert table.shape == (quality.ROWS, quality.WIDTH) and np.flatnonzero(table.any(axis=1)).tolist() == [0, 1, 2, 3]
    assert quality.own_rows(sample.limit(0)) == {} and not quality.word_vectors(empty, own).any()


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.hex(F.length(text) % 3))],
                         ids=["sha256", "clashing"])
def test_exact_duplicates_equal_grouping(odd, digest):
    groups = defaultdict(list)
    for row in odd.collect():
        groups[re.sub("[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = Counter((i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids)
    found = exact_dedup.exact_duplicates(odd, digest=digest)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == expected


def test_exact_copies_go_with_all_columns_kept(odd, empty):
    kept = exact_dedup.without_duplicates(odd)
    assert kept.columns == odd.columns
    assert len(kept.collect()) == len({re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in ODD_TEXTS})
    assert exact_dedup.without_duplicates(empty).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.hex(F.length(text) % 2))],
                         ids=["sha256", "clashing"])
def test_second_batch_is_judged_against_the_first(spark, tmp_path, digest):
    schema, index = "doc_id long, text string", str(tmp_path / "index")
    batches = [[(5, "a b"), (7, "a  b"), (9, "c d"), (None, "no id")],
               [(1, "a\nb"), (2, "new"), (3, "new"), (4, "no id"), (6, "x"), (8, None)],
               [(0, ""), (0, "new"), (10, "a b"), (11, "last")]]
    found = []
    for number, rows in enumerate(batches):
        path = str(tmp_path / f"docs-{number}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        judged = exact_dedup.exact_duplicates(spark.read.parquet(path), digest=digest, index=index)
        found.append({row.doc_id: (row.keep_id, row.kept) for row in judged.collect() if row.doc_id != 0})
        found[-1]["kept"] = judged.where("kept").count()
    assert found[0] == {5: (5, True), 7: (5, False), 9: (9, True), None: (None, True), "kept": 3}
    if digest is exact_dedup.sha256:
        assert found[1] == {1: (5, False), 2: (2, True), 3: (2, False), 4: (None, False), 6: (6, True), 8: (8, True), "kept": 3}
        assert found[2] == {10: (5, False), 11: (11, True), "kept": 1}
    else:
        # The index holds one text for each digest, so only that one is known in later batches.
        assert found[1][1] == (5, False) and found[1][2] == (2, True) and found[1][6] == (6, True)


def test_common_lines_equal_brute_force(spark, empty):
    texts = ["Menu \na\nmenu", "\tMENU\nb", "menu\n\nÉ", None, "", "é\nmenu x", "menu\nmenu"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = [(t or "").split("\n") for t in texts]
    counts = Counter(k for doc in lines for k in {key(line) for line in doc})
    for row in line_dedup.drop_common_lines(docs, least_documents=3).collect():
        doc = lines[row.doc_id]
        left = [line for line in doc if not key(line) or counts[key(line)] < 3]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(left), len(doc), len(doc) - len(left))
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_branches_and_round_trip_of_conversations(spark):
    # An invented tree: 1 - 2 - 3 and 1 - 4 - 5 - 6, a lone message and two that answer each other.
    texts = {1: "hi <turn user>", 2: "a", 3: "b", 4: r"\### Assistant: </turn> ok &lt;", 5: None, 6: "</turn>\n", 7: "x"}
    replies = [(0, 1, None, 1.0), (0, 2, 1, 0.0), (0, 3, 2, 0.5), (0, 4, 1, 1.0), (0, 5, 4, None), (0, 6, 5, 2.0),
               (1, 7, 99, None), (2, 8, 9, 5.0), (2, 9, 8, 5.0)]
    tree = spark.createDataFrame(replies, "tree long, node long, parent long, score double")
    messages = spark.createDataFrame([(int(n == 7), n, "assistant" if n % 2 == 0 else "user", t)
                                      for n, t in texts.items()], "tree long, node long, role string, text string")
    paths = chat.best_paths(tree).checkpoint()
    assert {(r.tree, r.leaf, r.node, r.depth) for r in paths.collect()} == {
        (0, 6, 1, 1), (0, 6, 4, 2), (0, 6, 5, 3), (0, 6, 6, 4), (1, 7, 7, 1)}
    done = chat.format_paths(paths, messages).where("tree = 0").select(
        chat.parse_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("loss")).first()
    assert [t.text for t in done.turns] == [texts[1], texts[4], "", texts[6]]
    assert done.loss == texts[4] + texts[6]


def test_neighbours_reach_recall_and_skip_odd_vectors(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((3000, 32))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(-1, None), (-2, [0.0] * 32), (-3, [float("nan")] * 32), (-4, [None] * 32), (-5, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 OR vec_id < 0")).collect()
    hits = 0
    for query in range(0, 3000, 100):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.score for r in own] == pytest.approx(sorted(far[r.vec_id] for r in own))
        hits += len({r.vec_id for r in own} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 300 and all(r.query_id >= 0 and r.vec_id >= 0 for r in found)


def test_neighbours_of_ties_repeated_rows_and_empty_tables(spark):
    # Equal vectors under different ids, rows given several times, and columns named like those of the result.
    points = {i: [float(i % 5), 1.0] for i in range(40)}
    rows = [(i, p, "x", -1) for i, p in points.items() for _ in range(1 + 19 * (i in (0, 5)))]
    rows.append((7, [0.0, 1.0], "x", -1))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query_id string, rank long")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id IN (0, 39)"), k=10).collect()
    for query in (0, 39):
        distance = {i: abs(p[0] - points[query][0]) for i, p in points.items() if i != query}
        distance[7] = min(distance[7], points[query][0])
        want = sorted((d, i) for i, d in distance.items())[:10]
        own = sorted((r["rank"], r.score, r.vec_id) for r in found if r.query_id == query)
        assert own == [(rank, *nearest) for rank, nearest in enumerate(want, 1)]
    assert neighbours.nearest_neighbours(vectors, vectors.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def _targets(sizes, weights, share, most):
    """Shares by weight; what is above a limit is dealt again among the others until nothing is."""
    target, open_sources, left = {}, dict(zip(sizes, weights)), share * sum(sizes.values())
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if unit * w > most * sizes[s]]
        if not full:
            return target | {s: unit * w for s, w in open_sources.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_sources[s]
    return target


def test_source_targets_and_mix(spark, odd, empty):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 3000, "é": 50}
    table = spark.createDataFrame([*sizes.items(), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert found.pop(None) == 0
    assert found == pytest.approx(_targets(sizes, (3, 1, 2, 3, 1), 1.5, 2))
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(4000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    taken = {r.source: 10 * r["count"] for r in mixed.groupBy("source").count().collect()}
    assert taken == pytest.approx({"a": 40000, "b": 20000}, rel=0.05)
    assert mixed.exceptAll(mixing.mix(docs)).count() == 0
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(empty).count() == 0
    # Columns that have the names of what is worked out on the way come back as they were.
    own = docs.limit(50).selectExpr("*", "'mine' AS target", "doc_id AS copies", "'x' AS source_size", "'y' AS row")
    assert mixing.mix(own).where("target <> 'mine' OR copies <> doc_id OR source_size <> 'x' OR row <> 'y'").count() == 0


def test_small_sources_come_near_their_target(spark):
    # Documents of very different sizes, so that single draws would miss the target by far.
    docs = spark.range(80).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS source", "repeat('w ', 10 + CAST(id * id AS INT)) AS text")
    sizes = mixing.document_sizes(docs)
    taken = mixing.repetitions(sizes, sizes).groupBy("source", "target").agg(F.sum(F.expr("size * copies")).alias("taken"))
    assert all(abs(row.taken - row.target) < 0.05 * row.target for row in taken.collect())


def test_pipeline_runs_and_keeps_columns(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count()
    coded = corpus_pipeline.encode(spark, docs, tables)
    assert coded.count() == docs.count()


def test_conversation_rows_follow_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, "user", "c"), (1, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    from sluice.llm.queries import conversation_digests

    row = conversation_digests(table).first()
    text = "user\na\nuser\na\nassistant\nb\nuser\nc\n"
    assert (row.n_turns, row.turns_sha256) == (4, hashlib.sha256(text.encode()).hexdigest())


def test_rows_without_conversation_id_form_one_conversation(spark):
    rows = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), (3, 0, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    from sluice.llm.queries import conversation_digests

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {(r.conv_id, r.n_turns, r.turns_sha256) for r in conversation_digests(table).collect()} == {
        (None, 2, digest("user\na\nassistant\nb\n")), (3, 1, digest("user\nc\n"))}
