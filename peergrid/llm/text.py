"""Shared pieces of the text operators.

A *word* is a run of characters other than the ASCII white space
(``WORD``); Python's ``bytes.split()`` cuts UTF-8 text in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peergrid.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with this package shipped to the
    Python workers that later steps start."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def n_words(text: Column) -> Column:
    """Number of words, evaluated in the JVM; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sampled(rows: DataFrame, by: Column, share: float) -> DataFrame:
    """About the given share of the rows, however small, by a hash of ``by``."""
    if share >= 1:
        return rows
    return rows.filter(F.xxhash64(by) < F.lit(int((2 * share - 1) * 2 ** 63)))


def slices(lengths: list[int], limit: int) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``limit`` characters, so that
    per-character arrays stay small whatever the batch holds.  A longer text
    gets a run of its own."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))


def word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hashes of the words of UTF-8 text, the same on every machine."""
    words = raw.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
