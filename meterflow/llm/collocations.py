"""Phrases whose words stand together more often than their parts explain, counted as pairs of ranked ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import written

LONGEST = 5
LEAST_COUNT = 100
# Ends a piece of text, within which phrases lie.  UTF-8 never holds this byte.
BREAK = b"\xff"
SEPARATORS = b".,;:!?\n\v\f\r"
WORDS = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else BREAK[0] if b in SEPARATORS else b for b in range(256))
# Words that a task holds while it numbers them; and counts that it sends on at a time.
BLOCK_WORDS = 1_000_000
COUNTS_AT_ONCE = 50_000
# Counts of spelled phrases that a task holds while it adds up those of its blocks.
COUNTS_HELD = 400_000
# Ids to a tile's side, at least; a tile is counted in an array with a cell for each pair.
TILE = 1_024
TILES = 256
# Bits of the filter for each frequent phrase, and at most.
FILTER_BITS = 64
MOST_FILTER_BITS = 1 << 30
BITMAP_BITS = 1 << 15
# A block fills a Parquet page of its own.  By default a page takes at least 100 rows,
# which readers would have to hold, unpacked, all at once.
SHORT_PAGES = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


class _Ids(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def text_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(lang, words array<string>, ids binary, n_words): texts of one language as 32-bit ids, the most frequent word first.

    A-Z are lower-cased; the id -1 ends a piece.  Null texts have no words, a
    null ``lang`` becomes ``und``.  A task closes its largest block when all that
    it holds come to ``block_words`` words.
    """

    def block(lang: str, ids: _Ids, parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(parts)
        order = np.argsort(-np.bincount(found, minlength=len(ids))[1:], kind="stable") + 1
        rank = np.full(len(ids), -1, np.int32)
        rank[order] = np.arange(len(order))
        words = pa.array(ids, pa.binary()).take(pa.array(order)).cast(pa.string())
        listed = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        columns = [pa.array([lang]), listed, pa.array([rank[found].tobytes()]), pa.array([np.count_nonzero(found)])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "ids", "n_words"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[_Ids, list[np.ndarray]]] = {}
        sizes: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().translate(WORDS).replace(BREAK, b" %b " % BREAK).split()
                ids, parts = waiting.setdefault(lang, (_Ids({BREAK: 0}), []))
                parts.append(np.fromiter(map(ids.__getitem__, [*words, BREAK]), np.int32, len(words) + 1))
                sizes[lang] += len(words) + 1
                if sizes.total() >= block_words:
                    largest = max(sizes, key=sizes.get)
                    yield block(largest, *waiting.pop(largest))
                    del sizes[largest]
        for lang, held in waiting.items():
            yield block(lang, *held)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.where("text IS NOT NULL").select(lang, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, words array<string>, ids binary, n_words long"
    )


def count_pairs(left: np.ndarray, right: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids below ``ids`` as (left, right, count), and the position of each given pair among them.

    The pair space is cut into square tiles.  Ids are ranks by frequency, so
    pairs crowd into a few tiles.  A tile with many pairs has a counter for
    every cell; the pairs of all others are sorted.
    """
    side = max(TILE, -(-ids // TILES))
    tile = (left // side * TILES + right // side).astype(np.uint16)
    sizes = np.bincount(tile, minlength=1)
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(sizes)
    where = np.empty(len(left), np.int64)
    pairs, counts, found = [], [], 0
    dense = np.flatnonzero(sizes * 4 >= side * side)
    sparse = np.ones(len(left), bool)
    for one in dense:
        part = slice(ends[one] - sizes[one], ends[one])
        sparse[part] = False
        at = order[part]
        cell = left[at] % side * side + right[at] % side
        cells = np.bincount(cell, minlength=side * side)
        used = np.flatnonzero(cells)
        number = np.empty(side * side, np.int64)
        number[used] = np.arange(found, found + len(used))
        where[at] = number[cell]
        pairs.append((used // side + one // TILES * side) * ids + used % side + one % TILES * side)
        counts.append(cells[used])
        found += len(used)
    at = order[sparse]
    used, number, cells = np.unique(left[at] * ids + right[at], return_inverse=True, return_counts=True)
    where[at] = number + found
    pairs, counts = np.concatenate([*pairs, used]), np.concatenate([*counts, cells])
    return pairs // ids, pairs % ids, counts, where


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Codes of phrases from those of the phrases without their last, and without their first word."""
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Filter:
    """A bitmap of the codes of frequent phrases: it lacks none of them, but may seem to hold a few others."""

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> Filter:
        """Grows with the number of phrases up to ``MOST_FILTER_BITS``; beyond, it lets more others through."""
        size = BITMAP_BITS
        wanted = FILTER_BITS * phrases.count()
        while size < min(wanted, MOST_FILTER_BITS):
            size *= 2
        at = F.col("code").bitwiseAND(F.lit(size - 1))
        maps = phrases.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit(BITMAP_BITS - 1))).alias("bits"))
        bits = np.zeros((size // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
        for row in maps.collect():
            bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits.ravel())

    def holds(self, codes: np.ndarray) -> np.ndarray:
        at = codes & np.uint64(len(self.bits) * 8 - 1)
        return self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


@dataclass(frozen=True)
class Phrases:
    """The phrases of one length in a block, ranked by frequency, and where they start."""

    at: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    # The phrases spelled out, and their last words; None where only the codes are wanted.
    texts: pa.Array | None
    last_words: pa.Array | None

    @classmethod
    def single_words(cls, lang: str, words: pa.Array, ids: np.ndarray, spelled: bool) -> Phrases:
        seed = xxhash.xxh64_intdigest(lang)
        codes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()), np.uint64, len(words))
        at = np.flatnonzero(ids >= 0)
        texts = words if spelled else None
        return cls(at, ids[at].astype(np.int64), np.bincount(ids[at], minlength=len(words)), codes, texts, texts)

    def kept(self, frequent: Filter) -> Phrases:
        found = frequent.holds(self.codes)[self.ids]
        return replace(self, at=self.at[found], ids=self.ids[found])

    def longer(self, frequent: Filter | None = None) -> Phrases:
        """Phrases of one more word: pairs of phrases that start at neighbouring words, ranked anew."""
        next_to = np.flatnonzero(np.diff(self.at) == 1)
        left, right = self.ids[next_to], self.ids[next_to + 1]
        if frequent:
            found = frequent.holds(combined(self.codes[left], self.codes[right]))
            next_to, left, right = next_to[found], left[found], right[found]
        first, second, counts, where = count_pairs(left, right, len(self.codes))
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        first, second = first[order], second[order]
        texts = last_words = None
        if self.texts is not None:
            last_words = self.last_words.take(pa.array(second))
            texts = pc.binary_join_element_wise(self.texts.take(pa.array(first)), last_words, " ")
        codes = combined(self.codes[first], self.codes[second])
        return Phrases(self.at[next_to], rank[where], counts[order], codes, texts, last_words)


def added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up ``count`` over rows that are equal in all other columns.

    What is held goes on once its different rows fill half of ``COUNTS_HELD``, so a row may come again.
    """

    def total(waiting: list[pa.RecordBatch | pa.Table]) -> pa.Table:
        rows = pa.concat_tables([pa.Table.from_batches([part]) if isinstance(part, pa.RecordBatch) else part for part in waiting])
        others = [name for name in rows.column_names if name != "count"]
        sums = rows.group_by(others, use_threads=False).aggregate([("count", "sum")])
        return sums.select([*others, "count_sum"]).rename_columns([*others, "count"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= COUNTS_HELD:
            waiting = [total(waiting)]
            size = waiting[0].num_rows
            if size >= COUNTS_HELD // 2:
                yield from waiting[0].to_batches(COUNTS_AT_ONCE)
                waiting, size = [], 0
    if waiting:
        yield from total(waiting).to_batches(COUNTS_AT_ONCE)


def _phrases(blocks: DataFrame, find: Callable[[Phrases], Iterator[tuple[int, Phrases]]], schema: str, spelled: bool) -> DataFrame:
    """A row for each phrase that ``find`` makes of a block's words, with the columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in zip(*batch.columns):
                of_words = Phrases.single_words(lang.as_py(), words.values, np.frombuffer(ids.as_py(), np.int32), spelled)
                for n_words, found in find(of_words):
                    size = len(found.counts)
                    columns = {
                        "lang": pa.repeat(lang, size),
                        "phrase": found.texts,
                        "n_words": pa.repeat(pa.scalar(n_words, pa.int32()), size),
                        "code": pa.array(found.codes.view(np.int64)),
                        "count": pa.array(found.counts),
                    }
                    counted = pa.RecordBatch.from_arrays([columns[name] for name in names], names)
                    for start in range(0, size, COUNTS_AT_ONCE):
                        yield counted.slice(start, COUNTS_AT_ONCE)

    # Frequent phrases come in most blocks; other codes seldom come twice, so there it wouldn't pay.
    whole = (lambda batches: added_up(run(batches))) if spelled else run
    return blocks.select("lang", "words", "ids").mapInArrow(whole, schema)


def phrase_codes(blocks: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """(code, count) per block, for phrases of one word more than there are filters.

    Left out are phrases that hold a shorter one which its filter lacks: they
    can't be frequent.
    """

    def find(found: Phrases) -> Iterator[tuple[int, Phrases]]:
        if filters:
            found = found.kept(filters[0].value)
            for frequent in filters[1:]:
                found = found.longer(frequent.value)
            found = found.longer()
        yield len(filters) + 1, found

    return _phrases(blocks, find, "code long, count long", spelled=False)


def filtered_phrases(blocks: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """(lang, phrase, n_words, count) per task, for the phrases of every length that the filters hold."""

    def find(found: Phrases) -> Iterator[tuple[int, Phrases]]:
        held = filters[0].value.holds(found.codes)
        yield 1, replace(found, counts=found.counts[held], codes=found.codes[held], texts=found.texts.filter(pa.array(held)))
        found = found.kept(filters[0].value)
        for n_words, frequent in enumerate(filters[1:], 2):
            found = found.longer(frequent.value)
            yield n_words, found

    return _phrases(blocks, find, "lang string, phrase string, n_words int, count long", spelled=True)


def frequent_phrases(blocks: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n_words int, count) of every phrase of up to ``longest`` words that comes ``least`` times in its language.

    One length after the other, phrases are counted by their codes, which are
    small to shuffle; only codes that come often enough stay in the filter.
    Two phrases may share a code, so a last pass counts the texts of what the
    filters let through: its counts are exact.
    """
    filters = []
    for length in range(1, longest + 1):
        counts = phrase_codes(blocks, filters).groupBy("code").agg(F.sum("count").alias("count"))
        often = written(counts.where(F.col("count") >= least).select("code"), f"phrase-codes-{length}")
        filters.append(blocks.sparkSession.sparkContext.broadcast(Filter.of(often)))
    counts = filtered_phrases(blocks, filters).groupBy("lang", "phrase", "n_words").agg(F.sum("count").alias("count"))
    return written(counts.where(F.col("count") >= least), "frequent-phrases")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, most: int = 2_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` phrases that hold together best.

    A phrase of 2 to ``longest`` words that comes ``a`` >= ``least`` times is
    cut in two parts that come ``l`` and ``r`` times among the language's ``n``
    words; its score is floor(1000 a n / (l r)) at the cut where that is
    lowest (of equal ones the first).  A phrase that never stands outside a
    longer one of these is left out.  Ties go to the larger ``a``, then to the
    phrase that sorts first by its bytes.

    Null texts have no words; a null ``lang`` counts as ``und``; repeated rows
    count as often as they come.
    """
    blocks = written(text_blocks(docs), "text-blocks", **SHORT_PAGES)
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    frequent = frequent_phrases(blocks, least, longest)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    longer = frequent.where("n_words > 1")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "cut",
        part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("rest"),
    )
    counted = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    exact = lambda name: f"cast({name} AS decimal(20, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    lowest = (
        cuts.join(counted("first", "l"), ["lang", "first"])
        .join(counted("rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    )
    # A phrase comes at least as often as a longer one that holds it, so only equal counts
    # matter, and then a phrase of one more word has the same count.
    inner = longer.where("n_words > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))).alias("phrase"), F.col("count").alias("a")
    )
    ranked = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        lowest.join(inner, ["lang", "phrase", "a"], "left_anti")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
