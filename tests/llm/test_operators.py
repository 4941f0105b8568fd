"""Each corpus operator on small rows against a plain version of the same rule, odd rows included."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.broadcast import Broadcast
from pyspark.sql import functions as F

from starling.llm import decontamination, languages, licenses, near_duplicates, neighbours, packing, quality, suffix_tree, warc, wrappers
from starling.llm.words import ALPHANUMERIC, split_words
from starling.session import run_folder

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
#: Null, empty and blank texts, punctuation only, and letters of several bytes.
ODD = [None, "", " \n\t", "?!", "É É é", "x"]


def words(text, pattern=SPACED):
    return pattern.findall((text or "").translate(SMALL))


def made_up_texts(n, seed=1, vocabulary=60, longest=80):
    rng = random.Random(seed)
    names = ["".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(rng.choice(names) for _ in range(rng.randint(1, longest))) for _ in range(n)]


def frame(spark, texts, **more):
    """doc_id and text, with a column whose name an operator might use itself."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_words_match_the_pattern_and_equal_words_have_equal_hashes():
    texts = [*ODD, "A a-b_c 1É", "é" * 9, *made_up_texts(5)]
    found = split_words(pa.array(texts), ALPHANUMERIC)
    expected = [w for t in texts for w in words(t, ALNUM)]
    assert [found.text(i, i + 1).decode() for i in range(len(found.hashes))] == expected
    assert len(set(zip(expected, found.hashes.tolist()))) == len(set(expected)) == len(set(found.hashes.tolist()))


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_benchmark_words_are_those_in_any_window(spark, block_chars):
    items = {"10": " ".join(f"w{i}" for i in range(20)), "9": "short item here", "7": "", "8": None}
    texts = [*ODD, "a " * 30 + items["10"] + " b", "SHORT, item; here! " + "z " * 70, " ".join(f"w{i}" for i in range(12)), items["10"]]
    benchmark = spark.createDataFrame([(int(k), v) for k, v in items.items()] * 2, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(frame(spark, texts), benchmark, block_chars=block_chars).collect()}
    for i, text in enumerate(texts):
        own, hit, seen = words(text, ALNUM), set(), set()
        for item, passage in items.items():
            gram = words(passage, ALNUM)
            size = min(13, len(gram))
            for g, at in itertools.product(range(len(gram) - size + 1 if size else 0), range(len(own))):
                if own[at : at + size] == gram[g : g + size]:
                    hit |= set(range(at, at + size))
                    seen.add(item)
        r = found[i]
        assert (r.n_words, r.n_hit, set(r["items"]), r.contaminated) == (len(own), len(hit), seen, bool(hit) and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("block_chars", [10**6, 50])
def test_rows_that_share_an_id_are_judged_one_by_one(spark, block_chars):
    passage = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(i, f"{passage} {i}") for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (None, passage), (None, "clean"), (None, None)], "doc_id long, text string")
    found = decontamination.contamination(docs, benchmark, block_chars=block_chars).collect()
    expected = [(None, 0, False), (None, 1, False), (None, 20, True), (1, 1, False), (1, 20, True)]
    assert sorted(((r.doc_id, r.n_words, r.contaminated) for r in found), key=lambda r: (r[0] or 0, r[1])) == expected


def test_passages_are_cut_out_of_texts(spark):
    docs = spark.createDataFrame([("A, b c. D!", [(1, 3)]), (None, []), ("é", [])], "text string, spans array<struct<first: long, last: long>>")
    assert [r.text for r in decontamination.without_passages(docs).collect()] == ["A, . D!", None, "é"]


def test_neighbours_are_nearly_those_of_a_full_search(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 12))
    x[100:140] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (620, [0.0] * 12), (640, [float("nan")] * 12), (660, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], score[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -score))[:20].tolist()))
    assert hits >= 0.9 * 600 and len(found) == 600


def plain_suffix_tree(texts, depth):
    """A function that gives the log10 probability of a text's tokens, by the same rules without hashes or tables."""
    count = Counter(tuple(own[i - k : i + 1]) for own in texts for i in range(len(own)) for k in range(min(i, depth) + 1))
    total, kinds = sum(n for g, n in count.items() if len(g) == 1), sum(len(g) == 1 for g in count)
    states = {}

    def p(context, token):
        if not context:
            return (count[(token,)] + 1) / (total + kinds + 1)
        if context not in states:
            return p(context[1:], token)
        following, rest = states[context]
        return following[token] if token in following else rest * p(context[1:], token)

    for k in range(1, depth + 1):
        following = {}
        for gram, n in count.items():
            if len(gram) == k + 1 and n >= suffix_tree.STEP_LEAST and count[gram[:-1]] >= suffix_tree.CONTEXT_LEAST:
                following.setdefault(gram[:-1], {})[gram[-1]] = n
        found = {}
        for context, own in following.items():
            occurs, below = count[context], {t: p(context[1:], t) for t in own}
            share = {t: (n + suffix_tree.PRIOR * below[t]) / (occurs + suffix_tree.PRIOR) for t, n in own.items()}
            rest = max(1 - sum(share.values()), 1e-12) / max(1 - sum(below.values()), 1e-12)
            ratio = 2 * (sum(n * math.log(share[t] / below[t]) for t, n in own.items()) + (occurs - sum(own.values())) * math.log(rest))
            if ratio > len(own) + suffix_tree.SURPRISE * math.sqrt(2 * len(own)):
                found[context] = share, rest
        states |= found
    return lambda own: sum(math.log10(p(tuple(own[max(0, i - depth) : i]), t)) for i, t in enumerate(own)), states, p


def test_rare_keys_meet_their_entries_in_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(suffix_tree, "materialize", lambda rows, name: written.append(rows.collect()) or rows)
    scored = spark.createDataFrame([(1, [3, -5, 8, 8]), (2, [-5, 99]), (3, [])], "row long, rare array<long>")
    entries = spark.createDataFrame([(k, 1, float(k > 0), 0.5) for k in (3, -5, 8, 10)], "key long, n long, base double, more double")
    found = {r.row: (r._base, r._more, r._known) for r in suffix_tree.rare_sums(scored, entries).collect()}
    assert found == {1: (3.0, 2.0, 3), 2: (0.0, 0.5, 0)}
    assert len(written) == suffix_tree.ROUNDS > 1 and max(map(len, written)) <= 2


def test_scoring_leaves_neither_steps_nor_its_broadcast_on_disk(spark, monkeypatch):
    destroyed, destroy = [], Broadcast.destroy
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: destroyed.append(type(self.value)) or destroy(self, *a))
    folders = lambda: {p.name for p in Path(run_folder(spark, "any").removeprefix("file:")).parent.glob("*-*")}
    before = folders()
    suffix_tree.score_texts(frame(spark, made_up_texts(20)), F.lit(True)).collect()
    left = {name.rsplit("-", 1)[0] for name in folders() - before}
    assert {"judged", "states"} <= left and "steps" not in left
    assert suffix_tree.Frequent in destroyed


@pytest.mark.parametrize("frequent", [suffix_tree.FREQUENT, 30])
def test_scores_equal_those_of_a_plain_suffix_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    texts = [*ODD, *made_up_texts(80), *["the cat sat on the mat and the dog sat on the log"] * 40, *["a dog sat by the cat"] * 30]
    found = {r.doc_id: r for r in suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") % 7 != 2).collect()}
    tokens = [[*words(t), None] for t in texts]
    seen = [own for i, own in enumerate(tokens) if i % 7 != 2]
    score, states, p = plain_suffix_tree(seen, suffix_tree.DEPTH)
    count = Counter(t for own in seen for t in own)
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[t] + 1) / (count.total() + len(count) + 1)) for t in own)
        assert found[i].base_score == pytest.approx(base, rel=1e-5) and found[i].score == pytest.approx(score(own), rel=1e-5)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(t in count for t in own), count.total())
    assert {len(context) for context in states} == {1, 2, 3}
    for context in states:  # the last term is the unknown word
        assert sum(p(context, t) for t in [*count, "unknown"]) == pytest.approx(1)


def test_a_larger_corpus_keeps_its_contexts(spark):
    texts = [*made_up_texts(60, vocabulary=15), *["the cat sat on the mat"] * 30]
    keys = lambda times: {r.key for r in suffix_tree.learn_tree(spark.createDataFrame([(t,) for t in texts * times], "text string")).entries.collect()}
    assert keys(1) <= keys(10)


def test_packed_pieces_cover_all_tokens_without_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, *made_up_texts(60), "long text " * 700, "<|endoftext|>", "a<|endoftext|>b <|endoftext|> c", " " * 1_100_000 + "x"]
    found = packing.pack_documents(frame(spark, texts)).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == packing.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    for _, group in itertools.groupby(sorted(found, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 1024
    total = sum(r.length for r in found)
    assert len({r.sequence_id for r in found}) <= math.ceil(total / 1024) + 1


def test_shouted_symbols_score_lower_than_prose(spark):
    good, bad = made_up_texts(60), [t.upper().replace(" ", "!!# ") for t in made_up_texts(60, 2)]
    docs = frame(spark, [*good, *bad, *ODD])
    model = quality.fit_quality(docs, spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, label int"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()}
    assert np.mean([(scores[i] > 0.5) == (i < 60) for i in range(1, 120, 2)]) > 0.9
    assert all(0 <= s <= 1 for s in scores.values())
    none = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.s for r in docs.select(quality.quality_score(none, F.col("text")).alias("s")).collect()} == {0.5}


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    rng, texts = random.Random(5), [*ODD, *made_up_texts(40, vocabulary=500)]
    for text in made_up_texts(6, 9, 500):  # an original and copies with some words changed, some past the limit
        own = text.split() * 2
        texts += [" ".join(f"v{rng.random()}" if rng.random() < share else w for w in own) for share in [0, 0] + [0.02] * 8 + [0.05] * 8]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_archives_give_back_what_was_written(spark):
    pages = ["<p>é" + "x" * 200, None, "", "y", "y", "<p>é" + "x" * 200, "z\r\n\r\n" * 50_000]
    rows = [(i, f"http://h/{i}%0A\n" if i else None, p) for i, p in enumerate(pages)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), run_folder(spark, "warc"))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    for i, url, page in rows:
        payload, r = (page or "").encode(), found[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload and bytes(r.payload)) == (("revisit", 0, None) if i == 5 else ("response", None, payload or r.payload))


def test_a_damaged_record_is_found():
    import io
    import zlib

    page = {"page_id": 1, "url": None, "payload": b"some text", "digest": hashlib.sha256(b"some text").hexdigest(), "refers_to": None}
    plain = zlib.decompress(warc.encode_record(page, "2020-01-01T00:00:00Z"), 31).replace(b"some", b"same")  # deliberately corrupted
    member = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member.compress(plain) + member.flush())))


def test_archives_go_where_spark_addresses_point():
    system, path = warc.file_system("s3a://bucket/crawl/a?region=us-east-1")  # with a region, nothing is looked up
    assert (system.type_name, path) == ("s3", "bucket/crawl/a")
    assert warc.file_system("file:///tmp/a")[1] == "/tmp/a" == warc.file_system("/tmp/a")[1]


def test_licence_phrases_are_counted_where_their_words_stand_together(spark):
    texts = [*ODD, "MIT License. cc-by, Apache\nLicense apache license", "gnu general license", "under the GNU General Public License", "mit x license"]
    texts.append("Redistribution and use in source and binary forms, with or without any modification, are permitted")
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = words(text, ALNUM)
        places = [(at, label) for p, label in licenses.PHRASES.items() for at in range(len(own)) if own[at : at + len(p.split())] == p.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(sorted({x for _, x in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[len(texts) - 1].labels == "bsd"


def test_notices_tell_related_licences_apart(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    expected = {
        free.format("General Public License") + ", either version 3": "gpl",
        free.format("Lesser General Public License"): "lgpl",
        free.format("Affero General Public License"): "agpl",
        "Released under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        "Released under the GNU General Public License v3": "gpl,gpl-3.0",
        "Licensed under the Apache License, Version 2.0 (the 'License')": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "Creative Commons Attribution 4.0 International, free of charge to any person": "",
        "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.": "bsd",
    }
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(frame(spark, list(expected))).collect()}
    assert [found[i] for i in sorted(found)] == list(expected.values())


def test_repeated_words_of_a_notice_are_no_notice(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "mit").split()
    changed = [*notice[:6], "and", "gladly", *notice[6:]]
    texts = ["free of charge " * 6, " ".join(notice[8:] + notice[:8]), " ".join(changed), " ".join(notice), "of this software " * 500 + " ".join(notice)]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == ["", "", "mit", "mit", "mit"]


def test_articles_lose_what_stands_around_them(spark):
    page = "<html><nav>Menu</nav><article><h1>T&eacute;st</h1><p>One <b>t</b>wo<p>Three<div class='ad'>Buy</div></article><footer>c</footer>"
    pages = {1: ("http://a/1", page), 2: ("http://a/2", None), 3: (None, "<p>a <"), 4: ("http://a/3", "<div>" * 3000 + "deep"), 5: ("http://b", "")}
    found = wrappers.extract_text(spark.createDataFrame([(k, *v) for k, v in pages.items()], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "Tést One two Three", 2: "", 3: "a <", 4: "deep", 5: ""}


def article_texts(pages):
    """The texts of one host's pages."""
    wrapper = ["", 1, 1, []]
    for page in pages:
        wrapper[3] = wrappers.align(wrapper[3], wrappers.shape(page)[3]) if wrapper[3] else wrappers.shape(page)[3]
    return [wrappers.main_text(page, wrappers.find_layout(wrapper)) for page in pages]


@pytest.mark.parametrize("name", ["has-sidebar", "no-header", "post", "x"])
def test_articles_without_a_tag_of_their_own_are_whole(name):
    texts = made_up_texts(40, 4, longest=30)
    pages, expected = [], []
    for i in range(0, 40, 8):
        title, one, two, *cells = texts[i : i + 8]
        table = f"<table><tr><td>{cells[0]}<td>{cells[1]}</tr><tr><td>{cells[2]}<td>{cells[3]}</tr></table><ul><li>{cells[4]}<li>x</ul>"
        head = f"<div class='article-header'><h1>{title}</h1></div>"
        pages.append(f"<body><nav>Menu</nav><div class='{name}'>{head}<p>{one}<p>{two}{table}<div class='hint'>Write to us</div></div><p>All rights reserved</p></body>")
        expected.append(" ".join([title, one, two, *cells, "x"]))
    assert article_texts(pages) == expected


@pytest.mark.parametrize("n", [1, 2, 3, 50])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_what_all_articles_share_stays_in_them(n, tag):
    pages, expected = [], []
    for title, one, two, cell in zip(*[iter(made_up_texts(4 * n, 8, longest=30))] * 4):
        table = f"<table><thead><tr><th>Name<th>Value</thead><tr><td>{cell}<td>1</table>"
        text = f"<h1>{title}</h1><h2>Method</h2><p>{one}</p><h2>Results</h2>{table}<dl><dt>Note<dd>{two}</dl><p>Thank you for reading"
        menu = "<ul class=menu><li>Home<li>News</ul><nav>More</nav>"
        pages.append(f"<body>{menu}<{tag}>{text}<div class=notice>We use cookies</div></{tag}><footer>Imprint</footer></body>")
        expected.append(f"{title} Method {one} Results Name Value {cell} 1 Note {two} Thank you for reading")
    assert article_texts(pages) == expected


def test_wrappers_of_unlike_pages_stay_small_and_lose_no_text():
    rng, pages, expected = random.Random(7), [], []
    for text in made_up_texts(150, 9):
        words, html = text.split(), ""
        for word in words:
            kind = rng.choice(["div", "section", "h2"])
            html += f"<{kind} class='{''.join(rng.choices('abcdefgh', k=6))}'>{word}</{kind}>"
        pages.append(f"<nav>Menu</nav><article>{html}<div class=sidebar>Buy</div></article>")
        expected.append(" ".join(words))
    wrapper = ["", 1, 1, []]
    for page in pages:
        wrapper = wrappers.trim(["", 1, 1, wrappers.align(wrapper[3], wrappers.shape(page)[3])])
        assert len(str(wrapper)) < 200_000
    layout = wrappers.find_layout(wrapper)
    assert [wrappers.main_text(page, layout) for page in pages] == expected


def test_a_small_article_tag_is_not_the_text():
    pages = [f"<div><p>{t} {t} {t}</p><article>teaser {i}</article></div>" for i, t in enumerate(made_up_texts(5, 6))]
    assert all(text.startswith(page[8:20]) for text, page in zip(article_texts(pages), pages))


def test_copies_of_one_page_keep_their_article():
    pages = [f"<p>The same long article on each of the pages</p><div>{i}</div>" for i in range(5)]
    assert article_texts(pages) == ["The same long article on each of the pages"] * 5


def test_languages_are_told_apart(spark):
    texts = {"en": "the thing that was there with them", "de": "der schöne ungeheure schatz und das licht", None: "zzz"}
    docs = spark.createDataFrame([(k, v) for k, v in texts.items()] * 5, "lang string, text string")
    predict = languages.predict_language(languages.learn_languages(docs), spark)
    asked = spark.createDataFrame([(t,) for t in ["this thing", "das schatz", "12 ?", "", None]], "text string")
    assert [r.p.lang for r in asked.select(predict("text").alias("p")).collect()] == ["en", "de", "und", "und", "und"]


def test_empty_tables_give_empty_results(spark):
    docs, pages = frame(spark, ["x"]).where("false"), spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        decontamination.contamination(docs, benchmark),
        near_duplicates.near_duplicate_groups(docs),
        suffix_tree.score_texts(docs, F.lit(True)),
        packing.pack_documents(docs),
        licenses.scan_licenses(docs),
        wrappers.extract_text(pages),
        warc.read_archives(warc.write_archives(pages, run_folder(spark, "warc"))),
        neighbours.nearest_neighbours(vectors, F.lit(True)),
    ):
        assert result.collect() == []
