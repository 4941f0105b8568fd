"""The corpus jobs over small tables, against plain versions of their rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from starling.llm import alignment, jobs, packing, tokens, variants
from starling.llm.toxicity import passages
from tests.conftest import data_dir

#: Null, empty and blank texts, a text with the mark for spaces, one with marks of the vocabularies, and letters of several bytes.
ODD = [None, "", " ", "  \n\n ", "a▁b", "<s> </s> <0x0A> <|endoftext|>", "Ünïcödé 漢字 🙂🙂", "word", "word"]


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    names = ["".join(rng.choice("aeiourstlnmé") for _ in range(rng.randint(2, 12))) for _ in range(150)]
    return [" ".join(rng.choice(names) for _ in range(rng.randint(1, 80))) for _ in range(n)]


def write_documents(spark, folder, texts, **tables):
    """The texts as table ``documents`` with columns whose names the jobs use themselves."""
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n long").repartition(5)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def plain_alignment(texts):
    first = tokens.byte_pairs(tokens.vocabulary_file(None, tokens.RANKS))
    second = tokens.sentence_pieces(tokens.vocabulary_file(None, tokens.PIECES))
    links, groups, sizes = {}, {}, {}
    for i, text in enumerate(texts):
        data = b" " + (text or "").encode()
        both = [v.encode(text).tolist() if text else [] for v in (first, second)]
        if any(b"".join(v.tokens[t] for t in own) != data for v, own in zip((first, second), both)):
            both = [[], []]
        spans = []
        for v, own in zip((first, second), both):
            at, found = 0, []
            for t in own:
                found.append((at, at + len(v.tokens[t]), t))
                at = found[-1][1]
            spans.append(found)
        links[i] = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        inside = lambda own, a, b: ",".join(str(t) for s, e, t in own if a <= s < b)
        groups[i] = ";".join(f"{inside(spans[0], a, b)}|{inside(spans[1], a, b)}" for a, b in zip([0, *cuts], cuts))
        sizes[i] = (len(both[0]), len(both[1]), len(cuts))
    count = Counter(pair for own in links.values() for pair in own)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {
        i: (*sizes[i], len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), hashlib.sha256(groups[i].encode()).hexdigest() if own else "")
        for i, own in links.items()
    }


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 100])
def test_aligned_tokens_equal_a_plain_alignment(spark, scratch_dir, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "FAN", 2)  # several levels of sums
    monkeypatch.setattr(alignment, "BLOCK", 150)
    texts = [*ODD, *made_up_texts(40)]
    found = jobs.aligned_tokens(spark, write_documents(spark, scratch_dir, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_alignment(texts)


def test_texts_are_encoded_once_for_all_passes(spark, scratch_dir):
    encoded = alignment.encode_texts(spark.read.parquet(write_documents(spark, scratch_dir, made_up_texts(50)) + "/documents.parquet"))
    files = alignment.align_texts(encoded, alignment.count_pairs(encoded)).inputFiles()
    assert files and not any("documents.parquet" in f for f in files)


def test_a_perfect_hash_numbers_its_keys_without_gaps():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(-(2**62), 2**62, n))
        assert sorted(alignment.PerfectHash.of(keys).numbers(keys).tolist()) == list(range(len(keys)))


def test_long_runs_of_blanks_keep_their_tokens(monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = tokens.vocabulary_file(None, tokens.RANKS)
    for blanks in (" ", "\n", " \n", "　"):
        for text in (f"a{blanks * 600_000}b", f"{blanks * 600_000}<|endoftext|>", f"x {blanks * 600_000}", f"{blanks * 120_000}, c{blanks * 120_000}"):
            assert tokens.encode(text, ranks, ("<|endoftext|>",)).tolist() == plain.encode(text, add_special_tokens=False).ids


def plain_variants(texts):
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(small)
            h = crc32(f"{i}:{run}".encode())
            words[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, vs in close.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(close[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_spelling_variants_equal_a_comparison_of_all_words(spark, scratch_dir):
    rng = random.Random(3)
    base = ["".join(rng.choice("abÉéÿz") for _ in range(rng.randint(7, 11))) for _ in range(12)]
    words = [*base, "aaaaaaa", "aaaaaaaa", "abababab", "bababab", "abababa"]
    for word in base:  # words with one or two letters changed, lost or added
        for _ in range(12):
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "b", "é", "zz"]) + word[at + 1 :]
            words.append(word)
    weight = [rng.choice([1, 1, 2, 3, 30, 400]) for _ in words]
    texts = [*ODD, *(", ".join(w.capitalize() if rng.random() < 0.1 else w for w in rng.choices(words, weight, k=60)) for _ in range(150))]
    expected = plain_variants(texts)
    found = jobs.spelling_variants(spark, write_documents(spark, scratch_dir, texts)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected) and sum(r.form is not None for r in found) > 20


def test_roots_follow_forms_of_forms(spark):
    rows = [("grammatik", 1000), ("gramatik", 90), ("gramatk", 8), ("anderes", 5)]
    found = {r.word: (r.form, r.root) for r in variants.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "grammatik": (None, "grammatik"),
        "gramatik": ("grammatik", "grammatik"),
        "gramatk": ("gramatik", "grammatik"),
        "anderes": (None, "anderes"),
    }


def test_growing_word_tables_are_not_sent_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("grammatik", 1000), ("gramatik", 90)], "word string, n long")
    variants.near_pairs(words.select("word").distinct()).explain()
    variants.group_variants(words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def plain_passages(scores):
    """The longest-sum passage, then the same to its left and right."""
    def search(first, last):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(first, last) for b in range(a + 1, last + 1)), default=None)
        if best is None or best[0] <= 0:
            return []
        _, _, _, a, b = best
        return [*search(first, a), (a, b, best[0]), *search(b, last)]

    return search(0, len(scores))


def test_passages_are_those_that_no_change_of_ends_can_raise():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.uniform(-1, 1) for _ in range(rng.randint(0, 14))]
        found = passages(np.array(scores))
        assert [p[:2] for p in found] == [p[:2] for p in plain_passages(scores)]
        assert np.allclose([p[2] for p in found], [p[2] for p in plain_passages(scores)])


def write_toxic(spark, folder, n=400):
    """Made-up harmless texts; every third holds a passage of made-up insults, mostly short in a long text."""
    rng, texts = random.Random(2), [*made_up_texts(n, 5)]
    for i in range(0, n, 3):
        own = texts[i].split()
        at = rng.randrange(len(own))
        own[at:at] = [rng.choice(["zorkbrain", "blarghead", "vexscum", "drubface"]) for _ in range(5)]
        texts[i] = " ".join(own)
    write_documents(spark, folder, [*texts, *ODD])
    labels = [(i, int(i % 3 == 0), 1) for i in range(n)] + [(n + 1, None, None), (10**9, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(os.path.join(folder, "labels.parquet"))


def test_held_out_toxic_texts_are_found(spark, scratch_dir):
    write_toxic(spark, scratch_dir)
    found = jobs.toxic_documents(spark, scratch_dir).collect()
    assert len(found) == 400 + len(ODD)
    for r in found:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    held_out = [r for r in found if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held_out]) > 0.97
    assert not any(r.predicted for r in found if r.doc_id >= 400)


def test_texts_without_labels_of_both_kinds_score_one_half(spark, scratch_dir):
    write_documents(spark, scratch_dir, ODD)
    spark.createDataFrame([(2, 1)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    assert {r.score for r in jobs.toxic_documents(spark, scratch_dir).collect()} == {0.5}


def test_new_jobs_take_empty_tables(spark, scratch_dir):
    write_documents(spark, scratch_dir, [])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    for job in (jobs.aligned_tokens, jobs.spelling_variants, jobs.toxic_documents):
        assert job(spark, scratch_dir).collect() == []


def longest_first(counts, capacity=1024):
    """Sequences needed if each takes, again and again, the longest piece left that fits."""
    left, sequences = counts.copy(), 0
    while left.any():
        fill, room, free = [], capacity, left.copy()
        while (fits := np.flatnonzero(free[: room + 1])).size:
            fill.append(int(fits[-1]))
            free[fill[-1]] -= 1
            room -= fill[-1]
        lengths, each = np.unique(fill, return_counts=True)
        times = int((left[lengths] // each).min())
        left[lengths] -= times * each
        sequences += times
    return sequences


def test_planned_fills_need_no_more_sequences_than_longest_first(spark):
    docs = jobs.table(spark, data_dir("sf0.01"), "documents")
    counts = np.zeros(1025, np.int64)
    for r in packing.pieces(docs, "doc_id", "text", 1024, 2, None).groupBy("length").count().collect():
        counts[r.length] = r["count"]
    for times in (1, 25, 100):
        fills = packing.plan_fills(counts * times)
        placed = np.zeros(1025, np.int64)
        for fill, n in fills:
            assert fill.sum() <= 1024
            np.add.at(placed, fill, n)
        assert np.array_equal(placed, counts * times)
        least = math.ceil((counts * times) @ np.arange(1025) / 1024)
        assert least <= sum(n for _, n in fills) <= min(longest_first(counts * times), 1.002 * least)


def test_prices_beat_longest_first_where_few_fills_are_full():
    counts = np.bincount([500, 400, 124, 300], [50, 77, 13, 200], 1025).astype(np.int64)
    assert sum(n for _, n in packing.plan_fills(counts)) < 0.93 * longest_first(counts)
