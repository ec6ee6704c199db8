"""Byte-level BPE token ids, and texts back from them.

A vocabulary is a file of byte strings with ranks.  It becomes a sentencepiece
BPE model without any training: every byte is written as one character, a
piece scores by its negative rank, and texts are not normalised, so merging
the best-scored pair first is merging by rank.  A text is split by a pattern,
each match is encoded separately, and decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.llm.text import slices

#: Letters and numbers that Unicode got after version 16, as hexadecimal ranges.
#: The vocabularies were cut with older tables, in which they are neither.
LATER_LETTERS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_LATER = "".join("-".join(f"\\U{int(x, 16):08X}" for x in r.split("-")) for r in LATER_LETTERS.split())
#: Texts without a character of this range need no look at those letters.
_MAY_HOLD_LATER = regex.compile(r"[՘-\U0010FFFF]")

#: Contractions, words, numbers and signs, each with a space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters split at a time; a text is only cut between a word and the next.
BLOCK = 1 << 18
_BETWEEN_WORDS = regex.compile(r"(?<=[a-z])(?= [a-z])")
#: Characters of the distinct matches whose ids a task remembers.
REMEMBERED = 500_000

#: The characters that stand for the bytes 0 to 255.
_BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Ranks of a vocabulary file: a token in base64 and its rank on each line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _field(number: int, value: int | float | str | bytes) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    data = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(data)) + data


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i`` is ``tokens[i]``, best first; the
    required piece for unknown characters comes last and is never used."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, t.decode("latin-1").translate(_to_byte_chars())) + _field(2, -float(i)) + _field(3, normal))
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    as_it_is = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, as_it_is)


@functools.lru_cache(maxsize=1)
def _to_byte_chars() -> dict[int, str]:
    return dict(enumerate(_BYTE_CHARS))


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


class _Memory:
    """Ids of the distinct matches met before, one after the other.  A match
    that is a token is that token."""

    def __init__(self, tokens: list[bytes]):
        texts = {t.decode(): i for i, t in enumerate(tokens) if _is_text(t)}
        self.place: dict[str, int] = defaultdict(count(len(texts)).__next__, zip(texts, count()))
        self.ids = np.fromiter(texts.values(), "<u4", len(texts))
        self.start = np.arange(len(texts) + 1)
        self.room = REMEMBERED

    def places(self, matches: list[list[str]], model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
        """The place of every match; those not met before are encoded together."""
        before = len(self.place)
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(matches)), np.int64, sum(map(len, matches)))
        fresh = list(islice(reversed(self.place), len(self.place) - before))[::-1]
        if fresh:
            pieces = [m.encode("utf-8", "replace").decode("latin-1").translate(_to_byte_chars()) for m in fresh]
            found = model.encode(pieces, num_threads=1)
            ends = np.cumsum([len(ids) for ids in found]) + len(self.ids)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4")])
            self.start = np.concatenate([self.start, ends])
            self.room -= sum(map(len, fresh))
        return at

    def ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at places, joined, and how many each place has."""
        sizes = self.start[at + 1] - self.start[at]
        shift = np.repeat(self.start[at] - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))], sizes


class Tokenizer:
    """Encodes and decodes with one vocabulary, whose ranks count from 0 and
    hold every single byte.  Pickles as the vocabulary; the model is built once
    in every task."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.tokens = sorted(ranks, key=ranks.get)
        self.split = split
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))):
            raise ValueError("the ranks of a vocabulary must count from 0")
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("a vocabulary must hold every single byte")

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "split": self.split}

    @functools.cached_property
    def _patterns(self) -> tuple[regex.Pattern, regex.Pattern]:
        """For texts without later letters, and for others."""
        careful = self.split
        for known in (r"\p{L}", r"\p{N}"):
            careful = careful.replace(known, f"[{known}--[{_LATER}]]")
        return regex.compile(self.split, regex.V1), regex.compile(careful, regex.V1)

    @functools.cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))

    @functools.cached_property
    def _memory(self) -> _Memory:
        return _Memory(self.tokens)

    def _blocks(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > BLOCK and (cut := _BETWEEN_WORDS.search(text, at + BLOCK)):
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:]

    def _encode_part(self, texts: list[str]) -> list[bytes]:
        matches = [self._patterns[_MAY_HOLD_LATER.search(t) is not None].findall(t) for t in texts]
        at = self._memory.places(matches, self._model)
        ids, sizes = self._memory.ids_at(at)
        ends = 4 * np.append(0, np.cumsum(sizes))[np.cumsum([len(m) for m in matches])]
        raw = ids.tobytes()
        if self._memory.room < 0:
            del self._memory
        return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of texts, each as little-endian unsigned 32-bit integers."""
        texts = [t or "" for t in texts]
        out = []
        for part in slices([len(t) for t in texts], BLOCK):
            if len(texts[part]) > 1:
                out += self._encode_part(texts[part])
            else:
                out.append(b"".join([self._encode_part([b])[0] for b in self._blocks(texts[part][0])]))
        return out

    def decode(self, ids: Sequence[bytes | None]) -> list[bytes]:
        """The bytes that ids stand for: the UTF-8 text, if they are those of a
        whole text.  An id outside the vocabulary raises ``IndexError``."""
        out = []
        for numbers in (np.frombuffer(i or b"", "<u4") for i in ids):
            parts = (numbers[i:i + BLOCK].tolist() for i in range(0, len(numbers), BLOCK))
            out.append(b"".join([b"".join(map(self.tokens.__getitem__, p)) for p in parts]))
        return out


def in_parts(step: Callable[[list], list[bytes]], batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The results of a step for all values, a few at a time: those of a whole batch
    of long texts would be held several times over before they are sent."""
    for values in batches:
        for part in slices([len(v or "") for v in values], BLOCK):
            yield pd.Series(step(values.iloc[part].tolist()), dtype=object)


def _on_rows(rows: DataFrame, tokenizer: Tokenizer, column: str, method: str) -> Column:
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(getattr(shared.value, method), batches)

    return F.pandas_udf(run, "binary")(F.col(column))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """All rows and columns with the token ids of the whole text as ``ids_col``
    (replacing a column of that name): four bytes an id, lowest byte first, as
    training shards hold them.  Null and empty texts have no ids."""
    return docs.withColumn(ids_col, _on_rows(docs, tokenizer, text_col, "encode"))


def decode_ids(rows: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """All rows and columns with the bytes that ``ids_col`` stands for as
    ``bytes_col``.  Null and empty ids give no bytes."""
    return rows.withColumn(bytes_col, _on_rows(rows, tokenizer, ids_col, "decode"))
