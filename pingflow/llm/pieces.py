"""Encoding of whole texts by pieces that tokenise alone, each piece once.

Byte-level vocabularies split a text before every blank that a character other
than white space follows, so the pieces between those places have the same ids
in any text.  Corpora repeat most pieces; a worker keeps the ids of those it saw.
``PieceCache`` looks up each piece of a text, ``ColumnEncoder`` each distinct piece
of a whole column.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from pingflow.llm.words import text_bytes

# So many new pieces are encoded together.
ROW_PIECES = 4000
# What a cache holds before it starts to forget, and what an entry takes besides its bytes.
CACHE_BYTES = 24 << 20
ENTRY_BYTES = 200
# The cache of a tokenizer, for which a new piece is dear.
TOKENIZER_BYTES = 48 << 20

_BLANK_THEN_SPACE = re.compile(r" \s")
_BEFORE_WORD = re.compile(r" (?=\S)")


def split_pieces(text: str) -> list[str]:
    """The text cut before each blank that starts a word; joined, they are the text."""
    if "\0" in text:
        at = [0, *(m.start() for m in _BEFORE_WORD.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:], strict=False)]
    if _BLANK_THEN_SPACE.search(text):
        return _BEFORE_WORD.sub("\0 ", text).split("\0")
    return text.replace(" ", "\0 ").split("\0")


class PieceCache:
    """Ids of pieces as bytes.

    Pieces are kept in two generations: when the recent ones fill ``limit`` bytes,
    those before them are forgotten, so frequent pieces stay.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], split: Callable[[str], list[str]] = split_pieces, limit: int = CACHE_BYTES
    ) -> None:
        self.encode, self.split, self.limit = encode, split, limit
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size = 0

    def texts(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [self.split(t) for t in texts]
        ids = self.pieces(chain.from_iterable(cut))
        return [b"".join(map(ids.__getitem__, c)) for c in cut]

    def pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of at least these pieces."""
        missing = set(pieces).difference(self.recent)
        found = {p: self.earlier[p] for p in missing.intersection(self.earlier)} if self.earlier else {}
        new = list(missing.difference(found) if found else missing)
        found.update(zip(new, self.encode(new), strict=True))
        self.recent.update(found)
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY_BYTES * len(found)
        held = self.recent
        if self.size > self.limit:
            self.earlier, self.recent, self.size = held, {}, 0
        return held


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_BYTES = np.arange(256)
_ASCII = _BYTES < 128
_LETTER = _ASCII & np.array([chr(b).isalpha() for b in range(256)])
_MARK = (_BYTES > 32) & (_BYTES < 127)
# First bytes of characters that are not white space; white space beyond ASCII begins with one of the four left out.
_SOLID = _MARK | (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, and the end, whether the text before and after it tokenise alone.

    That is so before a blank that starts a word, after an ASCII letter that no
    letter follows, and on both sides of a single line break between two marks.
    """
    starts = np.zeros(len(data) + 1, bool)
    letter, mark = _LETTER[data], _MARK[data]
    starts[:-2] |= (data[:-1] == 32) & _SOLID[data[1:]]
    starts[1:-1] |= letter[:-1] & (_ASCII[data] & ~letter)[1:]
    breaks = np.flatnonzero(data[1:-1] == 10) + 1
    breaks = breaks[mark[breaks - 1] & mark[breaks + 1]]
    starts[breaks] = starts[breaks + 1] = True
    return starts


class ColumnEncoder:
    """Ids of the texts of a column, two bytes each; each distinct piece is looked up once."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int) -> None:
        self.cache = PieceCache(encode, limit=limit)

    def texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null counts as empty."""
        data, ends = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        starts = piece_starts(data)
        starts[ends] = True
        at = np.flatnonzero(starts)
        cut = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        distinct = cut.dictionary.to_pylist()
        ids = self.cache.pieces(distinct)
        found = pa.array(map(ids.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(cut.indices)
        _, offsets, joined = found.buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(at, ends)].tolist()
        return [joined[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def tokenizer_encoder(content: str, limit: int = TOKENIZER_BYTES) -> ColumnEncoder:
    """Encoder of the byte-level vocabulary in ``content`` (JSON), two bytes for an id.

    A worker keeps one encoder for its tasks.  New pieces that are one word of ASCII
    letters go straight to the merge rules.  The others are encoded in long rows with
    a zero character between them, at which the tokenizer is told to split; the length
    of the tokens tells where each piece ends.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task a core
    from tokenizers import Tokenizer

    described = json.loads(content)
    at_zero = {"type": "Split", "pattern": {"String": "\0"}, "behavior": "Removed", "invert": False}
    described["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [at_zero, described["pre_tokenizer"]]}
    single, rows = Tokenizer.from_str(content), Tokenizer.from_str(json.dumps(described))
    single.encode_special_tokens = rows.encode_special_tokens = True  # their strings in a text are ordinary text
    model, blank = single.model, byte_letters()[32]
    entries = single.get_vocab()
    size = np.zeros(max(entries.values()) + 1, np.int64)
    size[list(entries.values())] = [len(entry) for entry in entries]

    def row_ids(pieces: list[str]) -> Iterator[bytes]:
        for k in range(0, len(pieces), ROW_PIECES):
            part = pieces[k : k + ROW_PIECES]
            ids = np.array(rows.encode_batch_fast(["\0".join(part)], add_special_tokens=False)[0].ids, np.uint16)
            ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum([len(p.encode()) for p in part])) + 1
            data, cuts = ids.tobytes(), [0, *(2 * ends).tolist()]
            yield from (data[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    def encode(pieces: list[str]) -> Iterator[bytes]:
        words = [p.isascii() and p.removeprefix(" ").isalpha() for p in pieces]
        held = row_ids([p for p, word in zip(pieces, words, strict=True) if not word and "\0" not in p])
        for p, word in zip(pieces, words, strict=True):
            if word:
                yield array("H", [token.id for token in model.tokenize(p.replace(" ", blank))]).tobytes()
            else:
                yield array("H", single.encode(p, add_special_tokens=False).ids).tobytes() if "\0" in p else next(held)

    return ColumnEncoder(encode, limit)
