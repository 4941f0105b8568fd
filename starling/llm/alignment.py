"""Align the tokens of two vocabularies over a corpus and count which ones stand for the same text.

Both vocabularies cut a text's bytes into tokens. Where both cut at the same place, a group ends.
Two tokens are linked if they share a byte. How often a pair of ids is linked in the whole corpus
tells how well one stands for the other, as needed to carry embeddings or a teacher's
predictions over to another vocabulary.

1. Each text is encoded once, as that takes most of the time. Later passes read the stored ids.
   The first of them counts the pairs of each partition.
2. The distinct pairs get a minimal perfect hash: numbers from 0 on without gaps, in about four
   bits a pair. Pairs are dealt into blocks of about ``BLOCK``, each with a hash of its own.
3. Each partition's counts become a dense vector a block, indexed by hash. Vectors are added up
   as a tree, ``FAN`` at a time, so no task holds more than that many.
4. A second pass aligns the stored ids again and looks their pairs up. The ``FREQUENT`` pairs with
   most links are broadcast, again under a perfect hash, which stores the pairs to tell unknown
   ones. The texts' other pairs meet their counts in a join.

Null and empty texts have no tokens, nor have texts that a vocabulary doesn't give back byte by
byte. Rows that repeat an id, or have none, each get a result and each count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.counts import most_frequent
from starling.llm.tokens import PIECES, RANKS, Vocabulary, byte_pairs, sentence_pieces, vocabulary_file
from starling.llm.words import mixed, parts
from starling.operators.rows import materialize

BLOCK = 1 << 19
FAN = 16
FREQUENT = 1 << 20
#: Distinct pairs that a task holds before it passes their counts on.
HELD = 1 << 20


class Tokens(NamedTuple):
    """One vocabulary's tokens of a batch, in order."""

    ids: np.ndarray
    ends: np.ndarray  # place behind each token's last byte, all texts end to end
    bounds: np.ndarray  # text i has the tokens bounds[i] to bounds[i + 1]


class Links(NamedTuple):
    """All overlapping pairs of tokens, in order."""

    first: np.ndarray  # token of the first vocabulary
    second: np.ndarray
    ends_group: np.ndarray  # whether both tokens end here
    bounds: np.ndarray  # text i has the links bounds[i] to bounds[i + 1]


def encode_both(texts: pa.Array, vocabularies: tuple[Vocabulary, Vocabulary]) -> list[pa.Array]:
    """Both vocabularies' ids of each text; none where either loses a byte."""
    none = np.zeros(0, np.int64)
    found = []
    for text in texts.to_pylist():
        ids = [v.encode(text).astype(np.int64) if text else none for v in vocabularies]
        same = text and all(v.joined(own) == b" " + text.encode() for v, own in zip(vocabularies, ids))
        found.append(ids if same else [none, none])
    out = []
    for own in zip(*found) if found else ((), ()):
        bounds = np.cumsum([0, *map(len, own)])
        out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([none, *own]), pa.int32())))
    return out


def place_tokens(ids: pa.Array, vocabulary: Vocabulary) -> Tokens:
    """The tokens of a list of ids for each text."""
    own = ids.flatten().to_numpy().astype(np.int64)
    return Tokens(own, np.cumsum(vocabulary.lengths[own]), np.cumsum(np.append(0, ids.value_lengths().to_numpy())))


def link(first: Tokens, second: Tokens) -> Links:
    """Between two neighbouring cuts lies one token of each vocabulary: that is a link."""
    size = int(first.ends[-1]) + 1 if len(first.ends) else 1
    cuts = np.zeros((2, size), bool)
    cuts[0, first.ends] = cuts[1, second.ends] = True
    at = np.flatnonzero(cuts[0] | cuts[1])
    ends = cuts[:, at]
    tokens = np.cumsum(ends, 1) - ends
    last = np.concatenate([[0], first.ends])[first.bounds]
    return Links(tokens[0], tokens[1], ends[0] & ends[1], np.searchsorted(at, last, "right"))


def group_texts(first: Tokens, second: Tokens, links: Links, tables: tuple[list[str], list[str]]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both vocabularies."""
    last = [np.zeros(len(t.ids), bool) for t in (first, second)]
    last[0][links.first[links.ends_group]] = last[1][links.second[links.ends_group]] = True
    group = [np.cumsum(x) - x for x in last]
    ended = [np.append(0, np.flatnonzero(x) + 1) for x in last]  # tokens before each group
    codes = np.zeros(len(first.ids) + len(second.ids), np.int64)
    codes[np.arange(len(first.ids)) + ended[1][group[0]]] = 2 * first.ids + last[0]
    codes[np.arange(len(second.ids)) + ended[0][group[1] + 1] if len(second.ids) else []] = 2 * (second.ids + len(tables[0]) // 2) + last[1]
    table, bounds = [*tables[0], *tables[1]], first.bounds + second.bounds
    return ["".join(map(table.__getitem__, codes[a:b].tolist()))[:-1] for a, b in zip(bounds[:-1], bounds[1:])]


class PerfectHash(NamedTuple):
    """Numbers 0 to n - 1 for n keys.

    Keys take places in a table of bits about twice their number. Those that share a place go on
    to the next table. A key's number is how many bits are set before its own.
    """

    words: np.ndarray  # the tables' bits, 64 each, one table after another
    sizes: np.ndarray  # words of each table

    @staticmethod
    def of(keys: np.ndarray) -> PerfectHash:
        """For distinct keys."""
        tables, left = [], keys.view(np.uint64)
        while len(left):
            size = len(left) // 32 + 1
            place = PerfectHash.places(left, len(tables), size)
            taken = np.bincount(place, minlength=64 * size)
            tables.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            left = left[taken[place] > 1]
        return PerfectHash(np.concatenate([np.zeros(0, np.uint64), *tables]), np.array(list(map(len, tables)), np.int64))

    @staticmethod
    def places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mixed(keys + mixed(np.array([table + 1], np.uint64))) % np.uint64(64 * size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that the hash wasn't made for gets any."""
        keys = keys.view(np.uint64)
        before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        out, left, start = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for table, size in enumerate(self.sizes.tolist()):
            place = self.places(keys[left], table, size)
            word, bit = start + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64)
            bits = self.words[word]
            own = bits & bit != 0
            out[left[own]] = before[word[own]] + np.bitwise_count(bits[own] & (bit[own] - np.uint64(1)))
            left, start = left[~own], start + size
        return out


class Counts(NamedTuple):
    """What the second pass looks up."""

    hash: PerfectHash
    keys: np.ndarray  # by number
    links: np.ndarray
    best: np.ndarray  # for each id of the second vocabulary, the links of its most frequent pair

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The pairs' links, 0 for those that aren't here."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        number = self.hash.numbers(keys)
        return np.where(self.keys[number] == keys, self.links[number], 0)


def encode_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", ranks_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Each document's ids in both vocabularies: doc_id, first, second."""
    files = (ranks_file, pieces_file)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(files)
        for batch in batches:
            for ids, texts in parts(batch.column("doc_id"), batch.column("text")):
                yield pa.RecordBatch.from_arrays([ids, *encode_both(texts, both)], ["doc_id", "first", "second"])

    return materialize(docs.mapInArrow(encode, f"doc_id {kind}, first array<int>, second array<int>"), "token_ids")


def count_by_part(encoded: DataFrame, files: tuple[str | None, str | None]) -> DataFrame:
    """The links of each pair in each partition: part, key, n. Takes lists of ids: first, second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, part = load(files), TaskContext.get().partitionId()
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), part)), pa.array(keys), pa.array(n)], ["part", "key", "n"])

        for batch in batches:
            for own in parts(batch.column("first"), batch.column("second")):
                first, second = map(place_tokens, own, both)
                found, times = np.unique(pair_keys(first, second, link(first, second), both), return_counts=True)
                keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, times]), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield rows()
                    keys, n = keys[:0], n[:0]
        yield rows()

    return encoded.mapInArrow(count, "part bigint, key bigint, n bigint")


def load(files: tuple[str | None, str | None]) -> tuple[Vocabulary, Vocabulary]:
    return byte_pairs(vocabulary_file(files[0], RANKS)), sentence_pieces(vocabulary_file(files[1], PIECES))


def pair_keys(first: Tokens, second: Tokens, links: Links, vocabularies: tuple[Vocabulary, Vocabulary]) -> np.ndarray:
    return first.ids[links.first] * len(vocabularies[1].tokens) + second.ids[links.second]


def add_up(counted: DataFrame) -> DataFrame:
    """The corpus-wide links of each pair: key, n. Takes part, key and n."""
    size = counted.agg(F.approx_count_distinct("key").alias("keys"), F.coalesce(F.max("part"), F.lit(0)).alias("part")).first()
    blocks, branches = math.ceil(size["keys"] / BLOCK) or 1, size["part"] // FAN + 1
    counted = counted.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))

    def make_hash(key: tuple, keys: pa.Table) -> pa.Table:
        found = keys.column("key").to_numpy()
        made = PerfectHash.of(found)
        ordered = np.zeros_like(found)
        ordered[made.numbers(found)] = found
        return pa.table({"block": [key[0].as_py()], "words": [made.words.tobytes()], "sizes": [made.sizes.tolist()], "keys": [ordered.tobytes()]})

    def make_vector(key: tuple, rows: pa.Table, hashes: pa.Table) -> pa.Table:
        row = hashes.to_pylist()[0]
        made = PerfectHash(np.frombuffer(row["words"], np.uint64), np.array(row["sizes"]))
        number = made.numbers(rows.column("key").to_numpy())
        if not np.array_equal(np.frombuffer(row["keys"], np.int64)[number], rows.column("key").to_numpy()):
            raise ValueError("pairs changed between two reads of their counts")
        vector = np.bincount(number, rows.column("n").to_numpy(), len(row["keys"]) // 8).astype(np.int64)
        return pa.table({"block": [key[0].as_py()], "branch": [key[1].as_py()], "vector": [vector.tobytes()]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for vector in batch.column("vector"):
                own = np.frombuffer(vector.as_py(), np.int64)
                total = own if total is None else total + own
        yield pa.RecordBatch.from_pylist([{"block": key[0].as_py(), "branch": key[1].as_py(), "vector": total.tobytes()}])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, vector in zip(batch.column("keys"), batch.column("vector")):
                columns = [pa.array(np.frombuffer(x.as_py(), np.int64)) for x in (keys, vector)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n"])

    distinct = counted.select("block", "key").distinct().groupBy("block")
    hashes = materialize(distinct.applyInArrow(make_hash, "block bigint, words binary, sizes array<bigint>, keys binary"), "pair_hashes")
    by_branch = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(branches - 1).cast("bigint"))))
    own = counted.withColumn("branch", F.floor(F.col("part") / FAN)).groupBy("block", "branch")
    vectors = own.cogroup(by_branch.groupBy("block", "branch")).applyInArrow(make_vector, "block bigint, branch bigint, vector binary")
    while branches > 1:
        branches = math.ceil(branches / FAN)
        joined = vectors.withColumn("branch", F.floor(F.col("branch") / FAN))
        vectors = joined.groupBy("block", "branch").applyInArrow(add, "block bigint, branch bigint, vector binary")
    return materialize(hashes.join(vectors, "block").select("keys", "vector").mapInArrow(unfold, "key bigint, n bigint"), "pairs")


def count_pairs(encoded: DataFrame, *, ranks_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """How often each pair of ids is linked: first, second, key, n. Takes what ``encode_texts`` gives."""
    files = (ranks_file, pieces_file)
    counted = materialize(count_by_part(encoded.select("first", "second"), files), "pairs_by_part")
    size = F.lit(len(load(files)[1].tokens))
    return add_up(counted).select(F.floor(F.col("key") / size).alias("first"), (F.col("key") % size).alias("second"), "key", "n")


def align_texts(encoded: DataFrame, pairs: DataFrame, *, ranks_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum and rare.

    ``encoded`` is what ``encode_texts`` gives, ``pairs`` what ``count_pairs`` gives for the corpus. ``rare`` lists pairs whose counts the last two numbers
    lack; ``add_rare_pairs`` adds them.
    """
    files = (ranks_file, pieces_file)
    best = np.zeros(len(load(files)[1].tokens), np.int64)
    for row in pairs.groupBy("second").agg(F.max("n").alias("n")).collect():  # one row for each id at most
        best[row.second] = row.n
    keys, n = most_frequent(pairs, FREQUENT, "n")
    made = PerfectHash.of(keys)
    order = np.argsort(made.numbers(keys))
    counts = encoded.sparkSession.sparkContext.broadcast(Counts(made, keys[order].view(np.int64), n[order], best))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load(files)
        tables = tuple([f"{i}{mark}" for i in range(len(v.tokens)) for mark in ("," + end)] for v, end in zip(both, "|;"))
        for batch in batches:
            for ids, *own in parts(batch.column("doc_id"), batch.column("first"), batch.column("second")):
                first, second = map(place_tokens, own, both)
                links = link(first, second)
                keys = pair_keys(first, second, links, both)
                n = counts.value.look_up(keys)
                sums = lambda x: np.diff(np.append(0, np.cumsum(x))[links.bounds])
                is_best = n == counts.value.best[second.ids[links.second]]
                columns = [np.diff(first.bounds), np.diff(second.bounds), sums(links.ends_group), np.diff(links.bounds), sums(is_best), sums(n)]
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n == 0))[links.bounds], pa.int32()), pa.array(keys[n == 0]))
                groups = pa.array(group_texts(first, second, links, tables), pa.string())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns), groups, rare], ["doc_id", *numbers, "groups", "rare"])

    return encoded.mapInArrow(align, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in numbers)}, groups string, rare array<bigint>")


def add_rare_pairs(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``aligned`` (any columns, with ``n_best``, ``count_sum`` and ``rare``) with the counts of rare pairs added."""
    aligned = materialize(aligned.withColumn("aligned_row", F.monotonically_increasing_id()), "aligned")
    best = pairs.groupBy("second").agg(F.max("n").alias("most"))
    known = pairs.join(best, "second").select("key", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    rare = aligned.select("aligned_row", F.explode("rare").alias("key")).join(known, "key")
    rare = rare.groupBy("aligned_row").agg(F.sum("n").alias("more_links"), F.sum("best").alias("more_best"))
    more = lambda column, extra: (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)
    kept = [c for c in aligned.columns if c not in ("aligned_row", "rare")]
    return aligned.join(rare, "aligned_row", "left").select(
        *(more(c, {"n_best": "more_best", "count_sum": "more_links"}[c]) if c in ("n_best", "count_sum") else c for c in kept)
    )
