"""Tell the language of texts by prediction by partial matching.

For each language, a context tree of bytes holds how often each byte followed the up to
``ORDER`` bytes before it. A text's code length under a language is what an arithmetic coder
with that tree, its counts frozen, would need: a byte seen in the longest context is coded
there, else an escape leads to the next shorter one. The shortest code names the language.

Bytes are folded into ``CLASSES`` classes first, so that letters count without their case and
digits, punctuation and white space are all one gap. That keeps a whole tree in one array: its
size depends on the order and the languages, never on the corpus, so it can be broadcast.

Null texts and texts without a letter are undetermined (``UNKNOWN``, score 0). Null languages
teach nothing. Texts in which several languages tie go to the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import text_bytes

ORDER = 3
UNKNOWN = "und"
SLICE_BYTES = 400_000


def _classes() -> np.ndarray:
    """0: all ASCII but letters; 1 to 26: letters; then 16 classes of other bytes by their low bits."""
    byte = np.arange(256)
    small = np.where((byte >= ord("A")) & (byte <= ord("Z")), byte + 32, byte)
    letter = (small >= ord("a")) & (small <= ord("z"))
    return np.where(byte >= 128, 27 + byte % 16, np.where(letter, small - ord("a") + 1, 0)).astype(np.int32)


CLASS_OF = _classes()
CLASSES = int(CLASS_OF.max()) + 1


class Trees(NamedTuple):
    languages: list[str]
    bits: np.ndarray  # by context and next byte, then language


def symbols(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> np.ndarray:
    """For the bytes ``first`` to ``last``: the classes of the byte and of those before it in its text, as one number."""
    back = min(ORDER, first)
    classes = CLASS_OF[data[first - back : last]]
    number = classes[back:].copy()
    starts = offsets[np.searchsorted(offsets, first - ORDER, "right") : np.searchsorted(offsets, last)] - first
    for k in range(1, ORDER + 1):
        before = np.zeros(last - first, np.int32)
        before[max(0, k - back) :] = classes[max(0, back - k) : len(classes) - k]
        for j in range(k):  # a text's first bytes have gaps before them
            near = starts + j
            before[near[(near >= 0) & (near < len(before))]] = 0
        number += before * np.int32(CLASSES**k)
    return number


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each symbol occurs in each language: lang, symbol, n. Takes columns lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            which = langs.indices.to_numpy(zero_copy_only=False)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                data, offsets = text_bytes(batch.column("text").filter(pa.array(which == k)))
                total = np.zeros(CLASSES ** (ORDER + 1), np.int64)
                for at in range(0, len(data), SLICE_BYTES):
                    total += np.bincount(symbols(data, offsets, at, min(at + SLICE_BYTES, len(data))), minlength=len(total))
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "symbol", "n"])

    counted = texts.where("lang is not null and text is not null").select("lang", "text").mapInArrow(count, "lang string, symbol bigint, n bigint")
    return counted.groupBy("lang", "symbol").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each next byte in each context, from the counts of the longest contexts."""
    counts = counts.reshape([CLASSES] * (ORDER + 1))
    share = np.full(CLASSES, 1 / CLASSES)
    for order in range(ORDER + 1):
        n = counts.sum(axis=tuple(range(ORDER - order))).astype(np.float64)
        total, kinds = n.sum(-1, keepdims=True), (n > 0).sum(-1, keepdims=True)
        room = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / room, 1.0)
        share = np.where(n > 0, n / room, escape * share)
    return -np.log2(share).ravel()


def learn_languages(texts: DataFrame) -> Trees:
    """Trees of all languages in ``texts`` (lang, text), counted over all rows."""
    found = count_contexts(texts).toArrow()
    langs = np.array(found.column("lang").to_pylist(), object)
    symbol, n = found.column("symbol").to_numpy(), found.column("n").to_numpy()
    languages = sorted(set(langs))
    bits = np.empty((CLASSES ** (ORDER + 1), len(languages)), np.float16)  # every worker holds it; three digits are enough
    for k, lang in enumerate(languages):
        counts = np.zeros(len(bits), np.int64)
        counts[symbol[langs == lang]] = n[langs == lang]
        bits[:, k] = code_lengths(counts)
    return Trees(languages, bits)


def text_bits(texts: pa.Array, trees: Trees) -> np.ndarray:
    """Each text's code length in bits under each language."""
    data, offsets = text_bytes(texts)
    total = np.zeros((len(texts), len(trees.languages)))
    for at in range(0, len(data), SLICE_BYTES):
        end = min(at + SLICE_BYTES, len(data))
        bits = trees.bits[symbols(data, offsets, at, end)]
        first, last = np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, end)
        filled = first + np.flatnonzero(np.diff(np.clip(offsets[first : last + 1], at, end)))
        total[filled] += np.add.reduceat(bits, np.maximum(offsets[filled], at) - at, axis=0, dtype=np.float64)
    return total


def predict_language(trees: Trees, spark) -> callable:
    """A column function from text to ``struct<lang, score>``; the score is the language's probability."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        trees = shared.value
        if not trees.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        bits = text_bits(texts, trees)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        known = np.array([x.is_valid and has_letter(x.as_py()) for x in texts], bool)
        langs = np.where(known, np.array(trees.languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.where(known, score, 0.0))], ["lang", "score"])

    predict = predict.asNondeterministic()  # evaluated once, though filters look at it too

    def column(text: str | Column) -> Column:
        return predict(F.col(text) if isinstance(text, str) else text)

    return column


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
