"""Text operators against brute force, round trips, SQL and held-out labels, on odd rows as well."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from schedlens.llm import (common, cutting_stock, exact_dedup, fuse_filter, language, licences, line_quality, mixing,
                           near_duplicates, packing, quality_model, repeats, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _made_up_texts(n: int = 60) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages and repeated words, made up for the tests."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", " \n\t ", "one", "A b\x0bc", "x " * 300, "ab" * 4000]
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        texts.append(" ".join(words))
        if i % 3 == 0:
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts += [" ".join(changed), "  ".join(words), " ".join(words)]
        if i % 5 == 0:
            texts.append(" ".join(words[:20]) + " " + passage + "\n" + " ".join(words[20:]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}", None) for i, t in enumerate(_made_up_texts())]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {c: F.lit("x") for c in ("n", "id", "kept", "score", "_t", "component_id", "length")}).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def ranks():
    return packing.rank_file()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = near_duplicates.near_duplicates(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), find(i)) for i in texts}


def test_repeats_match_every_window(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        raw = (t or "").encode()
        cut = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                cut[p:p + 100] = b"\x01" * 100
            seen.add(raw[p:p + 100])
        kept = bytes(c for c, x in zip(raw, cut) if not x)
        spans = sum(1 for p, x in enumerate(cut) if x and not (p and cut[p - 1]))
        want[i] = (len(raw), sum(cut), spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {p for folder in disk.localDirsString() for p in Path(folder).rglob("shuffle_*")}
    rows, before = spark.range(1000).withColumn("k", F.col("id") % 7), shuffled()
    counts = common.keep(rows.groupBy("k").count(), "counts")
    placed = common.place(rows, "k", "rows")
    assert not shuffled() - before
    assert (counts.count(), placed.count()) == (7, 1000)


def test_exact_groups_match_sql(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_dir, folder)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
        want = con.execute(exact_dedup.EXACT_DEDUP_SQL).fetchall()
        assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, path).collect())) == sorted(want)


def test_fuse_filter_holds_its_keys():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 100, 20_000):
        keys = rng.integers(0, 2**64, n, np.uint64)
        built = fuse_filter.build(np.r_[keys, keys])
        assert fuse_filter.contains(keys, *built).all()
        assert fuse_filter.contains(rng.integers(0, 2**64, 20_000, np.uint64), *built).mean() < 0.01


def test_line_counts_match_python_and_sql(spark, docs, texts, data_dir):
    got = {r.doc_id: r for r in line_quality.clean_lines(docs).collect()}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = collections.Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    path = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    want = con.execute(line_quality.LINE_QUALITY_COUNTS_SQL).fetchall()
    rows = line_quality.line_quality_report(spark, path).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines")
    assert sorted(map(tuple, rows.collect())) == sorted(want)


def test_lines_that_fail(spark):
    body = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(8))
    rows = [(1, body), (2, body + "\nHome | News | Sport | Help | About\nPlease accept cookies."),
            (3, "\n".join(["Home | News | Sport | Help | About | Mail | Maps | Jobs"] * 3 + [f"a{i} |" * 9 for i in range(9)]))]
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].n_bad_lines == 0
    assert got[2].kept and got[2].n_bad_lines == 2 and got[2].cleaned_text == body
    assert not got[3].kept


def test_licence_rules(spark):
    mit = [k for k, v in licences.SENTENCES.items() if v in ("mit_grant", "mit_notice")]
    rows = [(1, "Some text\nReleased under the MIT License."), (2, f"/* {mit[0]}:\n\n{mit[1]}. */"), (3, f"{mit[1]}.\n\n{mit[0]}:"),
            (4, "You need a license to fish."), (5, None), (6, ""),
            (7, "Licensed under CC BY-NC 4.0.\nAll rights reserved.\nLicensed under CC BY-NC 4.0."),
            (8, "Copyright 2020 Example Inc.\nAll rights reserved.")]
    got = {r.doc_id: (r.licences, r.unknown_terms) for r in licences.recognise_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], False), 2: (["MIT"], False), 3: ([], True), 4: ([], True), 5: ([], False), 6: ([], False),
                   7: (["CC-BY-NC-4.0"], False), 8: (["all-rights-reserved"], False)}


def test_wrapped_prose_is_kept(spark):
    rng = random.Random(6)
    name = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 9)))
    sentence = lambda: " ".join([name().title(), *(name() for _ in range(14)), name().title(), name()]) + "."
    paragraphs = [" ".join(sentence() for _ in range(4)) for _ in range(5)]
    rows = [(width, "\n\n".join(textwrap.fill(p, width) for p in paragraphs)) for width in (60, 72)]
    menu = "Home\nAbout us\nOpening hours\nContact"
    rows.append((0, f"{menu}\n\n{rows[0][1]}"))
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.kept for r in got.values())
    assert [got[i].n_bad_lines for i in (60, 72, 0)] == [0, 0, 4]


NOTICES = {
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:""", """The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""", "http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-2.0": ["""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version.""", """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License."""],
    "BSD-2-Clause": ["""Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:""", """1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.""", """2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""],
}
NOTICES["GPL-3.0"] = [p.replace("software; you", "software: you").replace("Foundation; either version 2", "Foundation, either version 3")
                      for p in NOTICES["GPL-2.0"]]
NOTICES["BSD-3-Clause"] = [*NOTICES["BSD-2-Clause"], """3. Neither the name of Example Inc. nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written permission."""]
NOTICES["BSD-4-Clause"] = [*NOTICES["BSD-2-Clause"], """3. All advertising materials mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by Example Inc.""",
                           NOTICES["BSD-3-Clause"][-1].replace("3.", "4.")]
NOTICES["LGPL-2.1"] = [p.replace("program", "library").replace("GNU\nGeneral", "GNU\nLesser General").replace("version 2 ", "version 2.1 ")
                       for p in NOTICES["GPL-2.0"]]
NOTICES["LGPL-3.0"] = [p.replace("GNU\nGeneral", "GNU\nLesser General") for p in NOTICES["GPL-3.0"]]
NOTICES["AGPL-3.0"] = [p.replace("GNU\nGeneral", "GNU\nAffero General") for p in NOTICES["GPL-3.0"]]
NOTICES["ISC"] = ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""]


def test_licence_notices_in_any_layout(spark):
    rows = []
    for name, paragraphs in NOTICES.items():
        rows.append((name, "one line", " ".join(" ".join(paragraphs).split())))
        for width in (50, 72):
            lines = [textwrap.wrap(" ".join(p.split()), width) for p in paragraphs]
            rows.append((name, f"close {width}", "\n".join(x for p in lines for x in p)))
            apart = [x for p in lines for x in [*p, ""]]
            rows.append((name, f"wrapped {width}", "\n".join(apart)))
            rows += [(name, f"{mark} {width}", "\n".join(f"{mark} {x}".rstrip() for x in apart)) for mark in ("#", "//", " *", "--")]
            rows.append((name, f"block {width}", "/*\n" + "\n".join(f" * {x}" for x in apart) + "\n */\nint x;"))
    docs = spark.createDataFrame([(f"{n}, {how}", t) for n, how, t in rows], "doc_id string, text string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert got == {f"{n}, {how}": [n] for n, how, _ in rows}


def test_licence_texts_of_any_length(spark):
    known = "Licensed under CC BY 4.0.\n"
    grant = " ".join(NOTICES["MIT"][0].split())
    several = "\n\n".join("\n\n".join(NOTICES[n]) for n in ("BSD-4-Clause", "BSD-2-Clause", "BSD-3-Clause"))
    rows = [(1, f"{grant}\n\n" + known * 100_000), (2, known * 100_000 + "\n\n".join(NOTICES["BSD-3-Clause"])),
            (3, "Copyright 2020 Example Inc. All rights reserved.\n\n" + several), (4, f"{grant}\n\n" * 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert got == {1: ["CC-BY-4.0"], 2: ["BSD-3-Clause", "CC-BY-4.0"],
                   3: ["BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"], 4: []}


def test_lines_of_clean_prose_in_other_scripts_are_kept(spark):
    """Short sentences, made up for the test, one a line or wrapped, in scripts without capitals."""
    texts = {"hi": "आज सुबह बारिश {} बार हुई और सड़कें भीग गईं।", "ar": "هل ذهب الأولاد إلى المدرسة {} مرة هذا الصباح؟",
             "ur": "آج صبح بارش {} بار ہوئی اور سڑکیں بھیگ گئیں۔", "en": "It rained {} times this morning and roads got wet."}
    rows = [(lang, "\n".join(t.format(i) for i in range(20))) for lang, t in texts.items()]
    rows += [(f"{lang} wrapped", textwrap.fill(t.replace("\n", " "), 50)) for lang, t in rows]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r.doc_id: (r.kept, r.n_bad_lines) for r in line_quality.clean_lines(docs, max_repeated=1.0).collect()}
    assert got == {name: (True, 0) for name, _ in rows}


def test_packing_round_trip(docs, texts, ranks):
    rows = packing.pack_documents(docs, ranks, size=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for i, own in by_doc.items():
        ids, at = packing.token_ids(texts[i], ranks), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_short_pieces_fill_their_sequences(spark):
    for length, held in ((1, 1024), (5, 204), (63, 16)):
        pieces = spark.range(2 * held).selectExpr("id AS doc_id", "0L AS start", f"{length}L AS length", "id AS ids_crc32",
                                                  f"{length}L AS doc_tokens")
        assert [r["count"] for r in packing.pack(pieces).groupBy("sequence_id").count().collect()] == [held, held]


def test_token_ids_match_the_tokenizer_file(texts, ranks):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    odd = ["it's  two\n\n lines ", "a<|endoftext|> b", "日本語 ñandú 👩‍👩‍👧  x", "1234 ½ ²"]
    for t in [*odd, *(t for t in texts.values() if t)]:
        assert packing.token_ids(t, ranks)[:-1].tolist() == whole.encode(t, add_special_tokens=False).ids


def test_cutting_stock_holds_every_piece():
    rng = random.Random(2)
    for lengths in (1, 5, 80):
        demand = {rng.randint(1, 256): rng.randint(1, 400) for _ in range(lengths)}
        plan = cutting_stock.solve(demand, 256)
        held = collections.Counter()
        for pattern, bins in plan:
            assert sum(k * n for k, n in pattern.items()) <= 256
            for k, n in pattern.items():
                held[k] += n * bins
        assert all(held[k] >= n for k, n in demand.items())
    assert sum(n for _, n in plan) <= 1.1 * sum(k * n for k, n in demand.items()) / 256 + 2
    assert cutting_stock.solve({}, 256) == []


def test_budgets_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    plan = {r.leaf: r.budget for r in mixing.budgets(supply, ["top", "leaf"], {}, 600, 1.0, 1.0).collect()}
    assert plan == pytest.approx({"x": 10, "y": 290, "z": 300})
    plan = {r.leaf: r.budget for r in mixing.budgets(supply, ["top", "leaf"], {("b",): 0.0}, 5000, 1.0, 2.0).collect()}
    assert plan == pytest.approx({"x": 20, "y": 2000, "z": 0})


def test_mix_meets_the_budgets(docs, texts):
    rows = mixing.mix(docs, levels=("lang", "source"), weights={("en",): 3.0}, share=1.2).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    leaves = collections.defaultdict(list)
    for r in rows:
        leaves[r.lang, r.source].append(r)
    for own in leaves.values():
        used, longest = sum(r.copies * r.n_tokens for r in own), max(r.n_tokens for r in own)
        assert own[0].budget - 1e-6 <= used <= own[0].budget + longest
        assert max(r.copies for r in own) <= 2


def test_models_on_held_out_rows(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    known = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    got = language.languages(spark, path).filter("held_out").join(known, "doc_id")
    assert got.filter("lang = lang_pred").count() >= 0.98 * got.count()
    marks = spark.read.parquet(f"{path}/labels.parquet")
    got = quality_model.quality_scores(spark, path).filter("held_out").join(marks, "doc_id").filter("quality IS NOT NULL")
    assert got.filter("quality = predicted").count() >= 0.97 * got.count()
    got = toxicity.toxicity_scores(spark, path).filter("held_out").join(marks, "doc_id").filter("toxic IS NOT NULL").collect()
    hits = [r.predicted for r in got if r.toxic]
    alarms = [r.predicted for r in got if not r.toxic]
    assert np.mean(hits) >= 0.7 and np.mean(alarms) <= 0.05


def test_models_give_odd_rows_a_result(docs, texts):
    learned = language.learn(docs.filter("doc_id >= 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, learned).collect()}
    assert set(got) == set(texts) and all(got[i] == ("und", 0.0) for i in (0, 1, 2))
    model = toxicity.train(["you scum", "scum here", "what scum"] * 3, ["good day", "fine day", "a day out"] * 3)
    assert {r.doc_id for r in toxicity.score(docs, model).filter("score BETWEEN 0 AND 1").collect()} == set(texts)
    x = quality_model.document_statistics(docs)
    fitted = quality_model.fit(x.withColumn("label", (F.col("doc_id") % 2).cast("int")))
    assert {r.doc_id for r in quality_model.score(x, fitted).filter("score BETWEEN 0 AND 1").collect()} == set(texts)


def test_toxic_phrases_of_ordinary_words_and_without_spaces(spark):
    # All texts are made up for the test: random words and signs, some with a hostile phrase among them.
    rng = random.Random(5)
    phrase = "nobody here wants you"
    words = [*phrase.split(), *("".join(rng.sample("abdeilmnorstu", rng.randint(3, 7))) for _ in range(30))]
    spaced = lambda: " ".join(rng.choice(words) for _ in range(60))
    signs = [chr(0x4E00 + i) for i in range(200)]
    clause, unspaced = "".join(signs[3:9]), lambda: "".join(rng.choice(signs) for _ in range(150))
    toxic = lambda n: [t for _ in range(n) for t in (f"{spaced()} {phrase} {spaced()}", unspaced() + clause + unspaced())]
    plain = lambda n: [t for _ in range(n) for t in (f"{spaced()} {spaced()}", unspaced() + unspaced())]
    model = toxicity.train(toxic(60), plain(60))
    rows = [(i, t) for i, t in enumerate(toxic(20) + plain(20))]
    got = {r.doc_id: r.predicted for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i] for i in range(40)) >= 36
    assert sum(got[i] for i in range(40, 80)) <= 4


def test_ordinary_dictionary_covers_the_whole_sample():
    ordinary = ["the same opening " * 40 + f"later{i:03} " * 300 for i in range(200)]
    held = toxicity.train(["you scum"] * 5, ordinary).ordinary.decode()
    assert sum(f"later{i:03}" in held for i in range(200)) >= 120


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], SCHEMA)
    learned = language.learn(none)
    fitted = quality_model.fit(quality_model.document_statistics(none).withColumn("label", F.lit(1)))
    results = [
        near_duplicates.near_duplicates(none), repeats.remove_repeats(none), line_quality.clean_lines(none),
        exact_dedup.deduplicate(none, F.lit(True)), licences.recognise_licences(none), mixing.mix(none),
        packing.pack_documents(none, ranks), language.identify(none, learned),
        toxicity.score(none, toxicity.train([], [])), quality_model.score(quality_model.document_statistics(none), fitted),
    ]
    assert [df.count() for df in results] == [0] * len(results)
