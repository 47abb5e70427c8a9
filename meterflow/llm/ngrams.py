"""Hashed character n-grams of whole texts, for the linear text classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

NOT_LETTERS = re.compile(r"[\W\d_]+")
CHARS_AT_ONCE = 1_000_000


def ngram_buckets(text: bytes, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """The buckets (of 2**bits) that a text's character n-grams hash to, repeats included, in parts.

    Letters are lower-cased; what is no letter becomes one space, and a space
    stands before and after the text, so n-grams see where words begin and end.
    """
    letters = f" {NOT_LETTERS.sub(' ', text.decode('utf-8', 'replace').lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    for start in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[start : start + CHARS_AT_ONCE + max(sizes) - 1].astype(np.uint64)
        for size in sizes:
            wanted = min(CHARS_AT_ONCE, len(part) - size + 1)
            if wanted > 0:
                mixed = np.full(wanted, size, np.uint64)
                for offset in range(size):
                    mixed = (mixed ^ part[offset : offset + wanted]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                yield (mixed >> np.uint64(64 - bits)).astype(np.int64)


def ngram_shares(text: bytes, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Each bucket's share of the text's n-grams; all 0 for a text too short to have any."""
    counts = np.zeros(1 << bits, np.int64)
    for buckets in ngram_buckets(text, sizes, bits):
        counts += np.bincount(buckets, minlength=1 << bits)
    return counts / max(counts.sum(), 1)


def bounded_sample(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """All rows if there are at most ``most``, else a random sample of about that many."""
    count = rows.count()
    return rows if count <= most else rows.sample(most / count, seed=seed)
