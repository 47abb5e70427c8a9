"""Quality rules for repetition inside a text, by suffix arrays over its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import ROWS_AT_ONCE, texts

BASE_WINDOW = 8
# Shortest repeat that counts, in words; largest share of a text that repeats
# may cover; and longest single repeat, in words.  Both are stricter than the
# base rule, which allows 30 % in repeated windows, however long the passage.
MIN_REPEAT = 6
MAX_COVERED = 0.25
MAX_REPEAT = 50
SYMBOLS = b"#*$%&|<>"
# Words whose suffixes are sorted together: short texts share one array.
WORDS_AT_ONCE = 200_000


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal."""
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    size = 1
    while size < len(codes) and ranks[-1].max() + 1 < len(codes):
        after = np.full(len(codes), -1, np.int64)
        after[:-size] = ranks[-1][size:]
        pairs = ranks[-1] * (len(codes) + 1) + after + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return ranks


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated substring that begins there.

    Suffixes that are next to each other in sorted order share the longest
    prefixes.  The larger of a suffix's two common prefixes is the length of
    the innermost interval of the sorted suffixes that holds it, which is a
    maximal repeated substring.
    """
    if len(codes) < 2:
        return np.zeros(len(codes), np.int64)
    ranks = suffix_ranks(codes)
    order = np.argsort(ranks[-1], kind="stable")
    one, other = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(codes) - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(one, other) + (1 << level) <= len(codes))
        equal = inside[ranks[level][one[inside]] == ranks[level][other[inside]]]
        common[equal] += 1 << level
        one[equal] += 1 << level
        other[equal] += 1 << level
        np.minimum(one, len(codes), out=one)
        np.minimum(other, len(codes), out=other)
    lengths = np.zeros(len(codes), np.int64)
    lengths[order[:-1]] = common
    lengths[order[1:]] = np.maximum(lengths[order[1:]], common)
    return lengths


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in the union of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _plain_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int]:
    """Code points in words, symbols, and lines with a word that equal an earlier line."""
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.split()]
    return (
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


COLUMNS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "covered_words": pa.int64(),
    "longest_repeat": pa.int64(),
}


def _measure(min_repeat: int):
    """Arrow function over (doc_id, text): the columns above for each text."""

    def several(documents: list[bytes]) -> list[tuple[int, ...]]:
        """Texts measured with one array of suffixes; each numbers its words anew, so none repeats another."""
        plain, codes, bounds = [], [], [0]
        for text in documents:
            words = text.split()
            numbers: dict[bytes, int] = {}
            first = bounds[-1]
            codes.append(np.fromiter((numbers.setdefault(w, first + len(numbers)) for w in words), np.int64, len(words)))
            bounds.append(first + len(words))
            plain.append((len(words), *_plain_counts(text, words)))
        lengths = repeat_lengths(np.concatenate(codes))
        size = bounds[-1]
        windows = np.flatnonzero(lengths >= BASE_WINDOW)
        repeats = np.flatnonzero(lengths >= min_repeat)
        in_windows = np.r_[0, np.cumsum(covered(windows, np.full(len(windows), BASE_WINDOW), size))]
        in_repeats = np.r_[0, np.cumsum(covered(repeats, lengths[repeats], size))]
        return [
            (
                *plain[i],
                int(in_windows[end] - in_windows[start]),
                int(in_repeats[end] - in_repeats[start]),
                int(lengths[start:end].max()) if end > start else 0,
            )
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made, waiting, size = [], [], 0
                for text in part.column(1).to_pylist():
                    waiting.append(text)
                    size += len(text) // 6
                    if size >= WORDS_AT_ONCE:
                        made += several(waiting)
                        waiting, size = [], 0
                made += several(waiting) if waiting else []
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*made), COLUMNS.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc_id", *COLUMNS])

    return run


def judge_repetition(
    docs: DataFrame, min_repeat: int = MIN_REPEAT, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT
) -> DataFrame:
    """Counts and verdict for every document, over its whole text.

    Words end at ASCII white space.  ``n_repeat_words`` are the words inside
    eight-word windows that occur twice or more in the text; ``covered_words``
    those inside any repeated substring of ``min_repeat`` words or more;
    ``longest_repeat`` is the longest such substring.  ``base_failed`` marks
    texts of under 20 words and those with over 30 % of their words in repeated
    windows.  ``kept`` texts pass that, have at most ``max_covered`` of their
    words covered, and repeat no more than ``max_repeat`` words in one piece.

    A null or empty text has no words and is not kept.
    """
    fields = ", ".join(f"{name} long" for name in COLUMNS)
    measured = texts(docs).mapInArrow(
        _measure(min_repeat), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}"
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fits = (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)
