"""Format-preserving pseudonyms for personal data.

Validated values in a text (card numbers, phone numbers, account numbers, network
addresses, e-mail addresses, dates, secret tokens) are replaced by other
values of the same format.  Each replacement is a keyed permutation: a
Feistel network over the digits or letters of the value.  Equal values get
equal pseudonyms in every document, different values never share one, and
whoever holds the key can turn a pseudonym back.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import math
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEX = "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

ROUNDS = 10
FIRST_DAY = dt.date(1900, 1, 1)
N_DAYS = (dt.date(2100, 1, 1) - FIRST_DAY).days


class Permutation:
    """A keyed permutation of the numbers below any given size.

    A Feistel network works on the smallest square grid that holds the range;
    a result outside the range is permuted again (cycle walking), which keeps
    the mapping one-to-one.
    """

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, label: bytes, i: int, value: int, side: int) -> int:
        data = label + b"|%d|%d" % (i, value)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "big") % side

    def apply(self, value: int, size: int, label: str, inverse: bool = False) -> int:
        side = math.isqrt(size - 1) + 1
        tag = f"{label}|{size}".encode()
        while True:
            left, right = divmod(value, side)
            if inverse:
                for i in reversed(range(ROUNDS)):
                    left, right = (right - self._mix(tag, i, left, side)) % side, left
            else:
                for i in range(ROUNDS):
                    left, right = right, (left + self._mix(tag, i, right, side)) % side
            value = left * side + right
            if value < size:
                return value

    def symbols(self, text: str, label: str, inverse: bool = False, alphabet: Callable[[str], str] | None = None) -> str:
        """Permute the characters of a text of any length, each within its own
        alphabet: a digit stays a digit of its script, a letter a letter of its
        script and case.  Other characters are format and stay.

        The two halves of the text shift each other in turns, by a stream that
        is drawn from the key and the other half.
        """
        alphabets = [(i, a) for i, c in enumerate(text) if len(a := (alphabet or alphabet_of)(c)) > 1]
        held = [a.index(text[i]) for i, a in alphabets]
        sizes = [len(a) for _, a in alphabets]
        halves = slice(0, len(held) // 2), slice(len(held) // 2, None)
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            turned, other = halves[i % 2], held[halves[1 - i % 2]]
            seed = self.key + f"{label}|{i}|{len(held)}|".encode() + struct.pack(f"<{len(other)}I", *other)
            n = len(held) - len(other)
            stream = struct.unpack(f"<{n}I", hashlib.shake_256(seed).digest(4 * n))
            held[turned] = [(x - y if inverse else x + y) % size for x, y, size in zip(held[turned], stream, sizes[turned])]
        out = list(text)
        for (i, a), k in zip(alphabets, held):
            out[i] = a[k]
        return "".join(out)


@functools.lru_cache(maxsize=10_000)
def alphabet_of(c: str) -> str:
    """The characters that may stand for one: the digits of its script, or the
    letters of its kind (lower case, upper case, other) among the 128 code points
    around it; a-z and A-Z stand apart.  Empty for other characters."""
    if c.isdecimal():
        zero = ord(c) - unicodedata.decimal(c)
        return "".join(map(chr, range(zero, zero + 10)))
    if c.isascii():
        return LETTERS if c in LETTERS else LETTERS.upper() if c.isalpha() else ""
    first = ord(c) & ~127
    return "".join(x for x in map(chr, range(first, first + 128))
                   if x.isalpha() and unicodedata.category(x) == unicodedata.category(c)) if c.isalpha() else ""


def plain_digits(value: str) -> str:
    """The digits of a value, whatever their script, as 0-9."""
    return "".join(str(unicodedata.decimal(c)) for c in value if c.isdecimal())


def _in_script(new: str, value: str) -> str | None:
    """``new`` with the digits of the value's script; None if it mixes scripts."""
    zeros = {ord(c) - unicodedata.decimal(c) for c in value if c.isdecimal()}
    if len(zeros) != 1:
        return None
    return new.translate({48 + i: zero + i for zero in zeros for i in range(10)})


def luhn_digit(digits: str) -> str:
    """Check digit that completes a card number."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _spread(digits: str, shape: str) -> str:
    """Put digits back into the places that digits had in ``shape``, each in
    the script of the one before."""
    new = iter(digits)
    return "".join(alphabet_of(c)[int(next(new))] if c.isdecimal() else c for c in shape)


#: First digits of card numbers; years have others.
ISSUED = r"(?:[3-6]|2[2-7])"
_ISSUED = re.compile(ISSUED)


def _card(value: str, p: Permutation, inverse: bool) -> str | None:
    digits = plain_digits(value)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    # Numbers that card issuers use turn into such numbers, and others into others.
    body, issued = digits[:-1], bool(_ISSUED.match(digits))
    while True:
        body = p.symbols(body, "card", inverse)
        if bool(_ISSUED.match(body)) == issued:
            return _spread(body + luhn_digit(body), value)


def _phone(value: str, p: Permutation, inverse: bool) -> str | None:
    digits = plain_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    # The country code is part of the format.
    keep = len(digits) - 10 if value.startswith("+") and len(digits) > 10 else 2 if value.startswith("+") else 0
    return _spread(digits[:keep] + p.symbols(digits[keep:], "phone", inverse), value)


def _address(value: str, p: Permutation, inverse: bool) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    number = p.apply(int.from_bytes(bytes(parts), "big"), 2 ** 32, "ip", inverse)
    return _in_script(".".join(map(str, number.to_bytes(4, "big"))), value)


def _email(value: str, p: Permutation, inverse: bool) -> str | None:
    name, _, host = value.rpartition("@")
    host, _, top = host.rpartition(".")
    return f"{p.symbols(name, 'mail', inverse)}@{p.symbols(host, 'host', inverse)}.{top}"


def _only_digits(c: str) -> str:
    return alphabet_of(c) if c.isdecimal() else ""


def _account(value: str, p: Permutation, inverse: bool) -> str | None:
    """International bank account numbers, whose check digits are recomputed."""
    plain = value.replace(" ", "")

    def check(country: str, body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + "00")) % 97

    if not 15 <= len(plain) <= 34 or (98 - check(plain[:2], plain[4:])) != int(plain[2:4]):
        return None
    body = p.symbols(plain[4:], "iban", inverse, _only_digits)
    new = iter(f"{plain[:2]}{98 - check(plain[:2], body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in value)


def _social(value: str, p: Permutation, inverse: bool) -> str | None:
    return _spread(p.symbols(plain_digits(value), "social", inverse), value)


def _date(value: str, p: Permutation, inverse: bool) -> str | None:
    """Year, month, day or day, month, year; where that is no date, month, day,
    year.  The last form only turns into dates that can't be read otherwise."""
    plain = "".join(plain_digits(c) or c for c in value)
    first, sep, second, third = re.match(r"(\d+)([-/.])(\d+)[-/.](\d+)", plain).groups()
    orders = (("%Y", "%m", "%d"),) if len(first) == 4 else (("%d", "%m", "%Y"), ("%m", "%d", "%Y"))
    for k, order in enumerate(orders):
        form = sep.join(order)
        try:
            number = (dt.datetime.strptime(plain, form).date() - FIRST_DAY).days
        except ValueError:
            continue
        while 0 <= number < N_DAYS:
            number = p.apply(number, N_DAYS, f"date{k}", inverse)
            day = FIRST_DAY + dt.timedelta(number)
            if k == 0 or day.day > 12:
                return _in_script(day.strftime(form), value)
    return None


def _secret(value: str, p: Permutation, inverse: bool) -> str | None:
    head, token = re.match(r"(?s)(.*?[\"'=:\s])([0-9A-Fa-f]{16,})$", value).groups()
    new = p.symbols(token.lower(), "secret", inverse, lambda c: HEX)
    return head + (new.upper() if token.upper() == token else new)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: a pattern for candidates, and a function that
    validates a candidate and returns its pseudonym, or None to leave it."""

    name: str
    pattern: str
    replace: Callable[[str, Permutation, bool], str | None]


#: Characters of words, but for scripts that put no spaces between words: there
#: an address would take the text beside it along.
_W = r"[^\W\u0E00-\u0EFF\u1000-\u107F\u1780-\u17FF\u3000-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]"
#: Accents that stand as characters of their own.
_MARKS = r"\u0300-\u036F"
_EMAIL = (rf"(?<![.+{_MARKS}-])(?<!{_W})(?=[^\W_]){_W}(?:{_W}|[.+{_MARKS}-]){{0,63}}"
          rf"@(?:(?:{_W}|[{_MARKS}-]){{1,63}}\.){{1,8}}(?:(?![\d_]){_W}){{2,24}}(?!{_W})")

#: Tried in this order.  The usual layouts of cards and phones come before the
#: looser ones, which would run on into a number that follows.
KINDS = (
    Kind("secret", r"(?i:\b(?:api[_-]?key|access[_-]?key|token|secret|password|passwd)\s*[=:]\s*[\"']?[0-9a-f]{16,}\b)",
         _secret),
    Kind("email", _EMAIL, _email),
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    Kind("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    Kind("date", r"(?<![\d/.-])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?!\d)", _date),
    Kind("social", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![-\d])", _social),
    Kind("card", r"(?<![\d+])\d{13,19}(?!\d)", _card),
    Kind("card", rf"(?<![\d+])(?={ISSUED})\d{{4}}([ -])(?:\d{{4}}\1\d{{4}}\1\d{{4}}|\d{{6}}\1\d{{4,5}})(?!\d)", _card),
    Kind("phone", r"(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)", _phone),
    Kind("phone", r"(?<![\w+(])(?<!\+\d )(?<!\+\d\d )(?<!\+\d{3} )(?:\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
                  r"|(?<!-)\d{3}[.-]\d{3}[.-]\d{4}(?![\d-]))", _phone),
    Kind("card", r"(?<![\d+])\d(?:[ -]?\d){12,18}(?![ -]?\d)", _card),
    Kind("phone", r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)", _phone),
)


#: Every kind but e-mail addresses has two digits close to each other or a long token.
_ANY_VALUE = re.compile(r"\d[ ()./-]{0,2}\d|[0-9A-Fa-f]{16}")
#: What joins two values belongs to neither.
_JOINTS = " -/.,;\"'"


class Pseudonymizer:
    """Replaces personal data in texts under one key."""

    def __init__(self, key: str | bytes, kinds: tuple[Kind, ...] = KINDS):
        self.permutation = Permutation(key.encode() if isinstance(key, str) else key)
        self.kinds = [(k, re.compile(k.pattern)) for k in kinds]

    def _values(self, kind: Kind, pattern: re.Pattern, text: str, inverse: bool) -> Iterator[tuple[int, int, str]]:
        """Values of a kind as (start, end, pseudonym).  A candidate that does not
        validate is tried again without its last groups, then from its next one."""
        at = 0
        while m := pattern.search(text, at):
            start, end = m.span()
            at = start + 1
            for stop in range(end, start, -1):
                if stop < end and (text[stop].isalnum() or not text[stop - 1].isalnum()
                                   or not pattern.fullmatch(text, start, stop)):
                    continue
                new = kind.replace(text[start:stop], self.permutation, inverse)
                if new is not None:
                    yield start, stop, new
                    at = stop
                    break

    def replace(self, text: str, inverse: bool = False) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many values of each kind it had.
        With ``inverse`` pseudonyms turn back into the values."""
        if "@" not in text and not _ANY_VALUE.search(text):
            return text, {}
        found: list[tuple[int, int, str, str]] = []
        free, before = [(0, len(text))], -1
        # A value that is found parts its neighbours from each other, so they are looked for again.
        while len(found) > before:
            before = len(found)
            for kind, pattern in self.kinds:
                if kind.name == "email" and "@" not in text:
                    continue
                rest = []
                for a, b in free:
                    at = a
                    for i, j, new in self._values(kind, pattern, text[a:b], inverse):
                        found.append((a + i, a + j, new, kind.name))
                        rest.append((at, at + len(text[at:a + i].rstrip(_JOINTS))))
                        at = a + j
                        while at < b and text[at] in _JOINTS:
                            at += 1
                    rest.append((at, b))
                free = [(a, b) for a, b in rest if b - a > 6]
        if not found:
            return text, {}
        parts, at, counts = [], 0, {}
        for a, b, new, name in sorted(found):
            parts += [text[at:a], new]
            at = b
            counts[name] = counts.get(name, 0) + 1
        return "".join([*parts, text[at:]]), counts


def pseudonymize(docs: DataFrame, key: str | bytes, text_col: str = "text",
                 counts_col: str | None = None, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace the personal data of every text by pseudonyms of its format.

    All rows and columns stay; only ``text_col`` changes, and only where a
    value validates (a card number by its check digit, a date by the
    calendar, an address by its ranges).  Null texts stay null.  With
    ``counts_col`` a map of the number of values by kind is added under that
    name (replacing a column that has it).
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pseudonymizer(key, kinds))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        worker = shared.value
        for texts in batches:
            rows = [(None, {}) if t is None else worker.replace(t) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "counts"])

    names = docs.columns
    done = F.pandas_udf(run, "text string, counts map<string, int>")(F.col(text_col))
    held = docs.select(F.struct(*names).alias("_row"), done.alias("_new"))
    out = [F.col("_new.text").alias(c) if c == text_col else F.col("_row")[c].alias(c)
           for c in names if c != counts_col]
    return held.select(*out, *([F.col("_new.counts").alias(counts_col)] if counts_col else []))
