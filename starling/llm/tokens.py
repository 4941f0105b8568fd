"""Token ids of texts under two kinds of vocabulary, and the bytes that each id stands for."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: How texts are split before byte pairs are merged; it belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that can be one token wherever they stand in a text; they belong to the vocabulary, too.
SPECIAL = {"<|endoftext|>": 50256}
#: Blanks in a row that are encoded by themselves: the split pattern keeps a step in memory for each.
LONG = 100_000
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def vocabulary_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_encodings(ranks_file: str):
    """The byte-pair encoding in a file of base64 tokens and their ranks, and one that doesn't split texts."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
        for name, pattern in (("split", SPLIT), ("whole", r"(?s).+"))
    )


def encode(text: str, ranks_file: str, special: tuple[str, ...] = ()) -> np.ndarray:
    """The text's token ids; ``special`` are the marks that count as one token instead of as text."""
    split, whole = load_encodings(ranks_file)
    ordinary = lambda part: split.encode_to_numpy(part, allowed_special=set(special), disallowed_special=())
    found, at = [], 0
    for blanks in _BLANKS.finditer(text) if len(text) >= LONG else ():
        # the last blank belongs to the word behind it, but not to a mark
        last = blanks.end() - (blanks.end() < len(text) and not text.startswith(special, blanks.end()))
        found += [ordinary(text[at : blanks.start()]), whole.encode_to_numpy(text[blanks.start() : last], disallowed_special=())]
        at = last
    rest = ordinary(text[at:])
    return np.concatenate([*found, rest]) if found else rest


class Vocabulary(NamedTuple):
    """How to encode a text, and each id's bytes with their number."""

    encode: Callable[[str], np.ndarray]
    tokens: list[bytes]
    lengths: np.ndarray

    @staticmethod
    def of(encode: Callable[[str], np.ndarray], tokens: list[bytes]) -> Vocabulary:
        return Vocabulary(encode, tokens, np.array(list(map(len, tokens))))

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def byte_pairs(ranks_file: str) -> Vocabulary:
    """Byte pairs over a text with a space before it; special marks are plain text."""
    split, _ = load_encodings(ranks_file)
    tokens = [split.decode_single_token_bytes(i) for i in range(split.n_vocab)]
    return Vocabulary.of(lambda text: encode(" " + text, ranks_file), tokens)


@cache
def sentence_pieces(model_file: str) -> Vocabulary:
    """Sentence pieces, whose encoding puts a space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Vocabulary.of(lambda text: np.array(model.encode(text, num_threads=1), np.int64), [piece(i) for i in range(len(model))])
