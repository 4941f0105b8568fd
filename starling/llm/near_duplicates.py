"""Find groups of nearly equal texts with bottom-k sketches.

A text's set is the hashes of its runs of ``words`` words. Its ``SKETCH`` smallest hashes are
the sketch: one hash function, and the smallest values of two sets' union tell their overlap.

1. Texts with equal sets are one class, which its smallest id stands for from here on.
2. Inverted lists bring together classes that keep the same values. A single common passage
   would make them long, so a list is for ``RUN`` neighbouring values of a sketch, or for two
   in small sets. Sets with a similarity of 0.8 share such a run but for one pair in 100,000.
3. Each list elects the class with most company, so that copies meet their original first.
   Pairs that the union of their sketches rules out are dropped; the others are compared on
   their full sets.
4. Members that the elected class didn't take in are then compared with all others of its
   lists on their full sets, in blocks of a bounded size. A block returns only links that join
   what it hasn't joined yet, so that even a large group needs few.
5. Connected links make a group.

The work grows with the number of texts, and with outsiders times members in step 4. Null and
empty texts have no set and are alone. Rows that repeat an id are reported each. Rows without
an id join the group of equal texts, but never stand for it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.words import SPACED, in_parts, parts, split_words, windows
from starling.operators.rows import materialize

WORDS = 5
PERCENT = 80
SKETCH = 64
RUN = 4
#: Sets up to the first size also have lists for two values; those from the second on have full runs.
SMALL, LARGE = 24, 16
#: How far an estimate may fall short of the wanted similarity: five standard deviations.
MARGIN = 0.25
#: Hashes in the sets of a block, on either side.
BLOCK = 250_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct hashes in ascending order; fewer words than ``words`` are one run."""
    split = split_words(texts, SPACED)
    hashes, whole = windows(split, words)
    short = {int(n): windows(split, int(n))[0] for n in np.unique(split.counts) if 0 < n < words}
    out = []
    for first, last in zip(split.bounds[:-1].tolist(), split.bounds[1:].tolist()):
        n = last - first
        out.append(short[n][first : first + 1] if n in short else np.unique(hashes[first:last][whole[first:last]]))
    return out


def sketch_keys(sketch: np.ndarray, size: int) -> np.ndarray:
    """The lists that a class is in."""
    keys = []
    for run in ((2,) if size <= SMALL else ()) + ((RUN,) if size > LARGE else ()):
        key = np.full(max(len(sketch) - run + 1, 0), run, np.uint64)
        for i in range(run):
            key = (key ^ sketch[i : i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys.append(key)
    return np.concatenate(keys)


def rows_of(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """A column of lists of hashes, one array for each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = column.flatten().to_numpy().view(np.uint64), column.value_lengths().to_numpy()
    return np.split(values, np.cumsum(lengths)[:-1]) if len(column) else []


def estimate(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the smallest values of the union that both sketches have."""
    both = np.sort(np.concatenate([one, other]))
    same = both[1:] == both[:-1]
    union = both[np.concatenate([[True], ~same])][:SKETCH]
    return int((both[1:][same] <= union[-1]).sum()) / len(union)


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each connected group: id, label. Takes links a, b; only linked ids are listed.

    Neighbours are tied to the smallest one around, larger and smaller ones in turn, until all are tied to their group's smallest.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = materialize(smaller.union(least.select("u", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
        state = now


class Classes:
    """Texts that stand for all with an equal set, and the tests between them."""

    def __init__(self, sketches: DataFrame, texts: DataFrame, words: int, percent: int):
        self.sketches, self.texts, self.words, self.percent = sketches, texts, words, percent

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs a, b that their sketches don't rule out."""
        least = self.percent / 100

        @F.arrow_udf("boolean")
        def near(one: pa.Array, other: pa.Array) -> pa.Array:
            return pa.array([estimate(a, b) >= least - MARGIN for a, b in zip(rows_of(one), rows_of(other))], pa.bool_())

        side = lambda name: self.sketches.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b")
        fits = 100 * F.least("size_a", "size_b") >= self.percent * F.greatest("size_a", "size_b")
        return joined.where(fits).where(near("sketch_a", "sketch_b")).select("a", "b")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Pairs a, b that are similar enough on their full sets."""
        words, percent = self.words, self.percent

        @F.arrow_udf("boolean")
        @in_parts
        def similar(one: pa.Array, other: pa.Array) -> pa.Array:
            out = []
            for a, b in zip(shingle_sets(one, words), shingle_sets(other, words)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            return pa.array(out, pa.bool_())

        side = lambda name: self.texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("text_a", "text_b")).select("a", "b")


def elect(lists: DataFrame) -> DataFrame:
    """Members of all lists of each elected class: hub, id. Takes key, id and n, the length of the list."""
    company = lists.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = lists.join(company, "id").groupBy("key").agg(F.min(F.struct(-F.col("company"), F.col("id").alias("hub"))).alias("best"))
    return lists.join(hubs, "key").select("best.hub", "id").distinct()


def outsider_links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a, b between members of one hub that have different labels. Takes hub, id, size, label and hub_label."""
    outside = members.where("label != hub_label")
    blocks = lambda df, name: df.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias(name))
    sizes = blocks(outside, "outer").join(blocks(members, "inner"), "hub")
    dealt = lambda df: df.join(sizes, "hub").join(texts, "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [F.col(c).alias(c) for c in ("hub", "id", "label", "text")]  # both sides come from one table
    left = dealt(outside).select(block("outer").alias("x"), every("inner").alias("y"), *columns)
    right = dealt(members).select(every("outer").alias("x"), block("inner").alias("y"), *columns)

    def sets_of(rows: pa.Table) -> list[np.ndarray]:
        return [s for (part,) in parts(rows["text"].combine_chunks()) for s in shingle_sets(part, words)]

    def compare(outside: pa.Table, members: pa.Table) -> pa.Table:
        links = []
        if outside.num_rows and members.num_rows:
            sets, others = sets_of(outside), sets_of(members)
            lengths = np.array([len(s) for s in others])
            values, codes = np.unique(np.concatenate(others), return_inverse=True)
            starts, marked = np.cumsum(lengths) - lengths, np.zeros(len(values), bool)
            ids, labels, outer = members["id"].to_numpy(), members["label"].to_numpy().copy(), outside["label"].to_numpy().copy()
            for i, (own, one) in enumerate(zip(outside["id"].to_pylist(), sets)):
                place = np.minimum(np.searchsorted(values, one), len(values) - 1)
                place = place[values[place] == one]
                marked[place] = True
                common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
                marked[place] = False
                near = np.flatnonzero((100 * common >= percent * (len(one) + lengths - common)) & (labels != outer[i]))
                for other, first in zip(*np.unique(labels[near], return_index=True)):
                    links.append((own, int(ids[near[first]])))
                    labels[labels == other] = outer[i]
                    outer[outer == other] = outer[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    key = ["hub", "x", "y"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest id of its group) and kept, true for that one.

    Texts are linked if at least ``percent`` in a hundred of their sets' union are common.
    """

    @F.arrow_udf("struct<size: bigint, digest: binary, sketch: array<bigint>>")
    @in_parts
    def sketched(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        lists = pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), lists], ["size", "digest", "sketch"])

    @F.arrow_udf("array<bigint>")
    def keys(sketch: pa.Array, size: pa.Array) -> pa.Array:
        return pa.array([sketch_keys(s, n).view(np.int64) for s, n in zip(rows_of(sketch), size.to_pylist())], pa.list_(pa.int64()))

    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = materialize(docs.select("id", F.xxhash64("text").alias("text_hash"), sketched.asNondeterministic()("text").alias("s")).select("id", "text_hash", "s.*"), "sketches")
    # Rows of a class have equal sketches, so the one with the smallest id brings them along.
    classes = materialize(
        rows.where("digest is not null and id is not null")
        .groupBy("digest").agg(F.min(F.struct("id", "text_hash", "size", "sketch")).alias("r")).select("digest", "r.*"),
        "classes",
    )
    listed = classes.select("id", F.explode(keys("sketch", "size")).alias("key")).distinct()
    lengths = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = materialize(listed.join(lengths, "key"), "lists")
    stars = materialize(elect(lists), "stars")
    members = stars.select("id").distinct()
    sketches = materialize(classes.join(members, "id").select("id", "size", "sketch", "text_hash"), "members")
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(sketches.select("id", "text_hash"), ["id", "text_hash"]).select("id", "text")
    found = Classes(sketches.drop("text_hash"), materialize(texts.dropDuplicates(["id"]), "texts"), words, percent)

    links = materialize(found.links(found.likely(stars.where("hub != id").select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct())), "links")
    labels = components(links)
    label = lambda of, name: labels.select(F.col("id").alias(of), F.col("label").alias(name))
    placed = stars.join(label("id", "label"), "id", "left").join(label("hub", "hub_label"), "hub", "left").join(sketches.select("id", "size"), "id")
    placed = placed.select("hub", "id", "size", F.coalesce("label", "id").alias("label"), F.coalesce("hub_label", "hub").alias("hub_label"))
    more = outsider_links(materialize(placed, "placed"), found.texts, words, percent)
    labels = components(materialize(links.union(more), "links"))

    groups = classes.select("digest", "id").join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    alone = rows.where("digest is null").select("id", "size", F.col("id").alias("component_id"))
    grouped = rows.where("digest is not null").join(groups, "digest", "left").select("id", "size", component.alias("component_id"))
    return alone.union(grouped).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
