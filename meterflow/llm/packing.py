"""Packing documents into training sequences of one length, by a best-fit plan over the histogram of lengths."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.bpe import SPLIT, byte_symbols
from meterflow.llm.common import texts, written

SEQUENCE_TOKENS = 2_048
# Token id that ends every document.
END = 0
TEXTS_AT_ONCE = 256


class RankedVocabulary:
    """A byte-level vocabulary whose ids follow the order of its merges, so that a token's id is its rank."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> RankedVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return RankedVocabulary, (self.definition,)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        definition = json.loads(self.definition)
        symbols = byte_symbols()
        special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        vocabulary = definition["model"]["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in definition["model"]["merges"]]
        order = [vocabulary["".join(pair)] for pair in merges]
        if any(earlier >= later for earlier, later in zip(order, order[1:])):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens that it spells out become their ids, none are added."""
        return self.encoding.encode(text, allowed_special="all")


def document_pieces(
    docs: DataFrame, vocabulary: RankedVocabulary, size: int = SEQUENCE_TOKENS, end: int | None = END
) -> DataFrame:
    """(doc_id, piece int, start long, length long, tokens binary): every document's ids, cut only if over ``size``.

    ``tokens`` holds little-endian unsigned 32-bit ids, ``end`` after the last
    one of a document.  Of a longer document every piece but the first has
    ``size`` tokens; ``start`` counts the document's ids before the piece.  A
    null text counts as empty: its only token is ``end`` (without ``end`` it
    has no piece).  Repeated rows are encoded as often as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    last = [] if end is None else [end]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                rows, pieces, starts, lengths, tokens = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = np.array(encode(text.decode("utf-8", "replace")) + last, "<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)] if len(ids) else []
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        tokens.append(ids[start:stop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, tokens binary")


class PackingPlan:
    """Slots for every length, from how many pieces have it: best fit, the longest pieces first.

    Sequences with the same room left stand next to each other and are planned
    as one group, so the plan has a few entries for each length, however many
    pieces there are.  An entry takes the pieces of one length from rank
    ``first`` on: ``each`` of them go into one sequence, one after another from
    ``offset`` on, then the next sequence follows.
    """

    def __init__(self, counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> None:
        room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        self.sequences = 0
        self.before = np.zeros(size + 2, np.int64)
        entries, placed = [], 0
        for length in range(size, 0, -1):
            self.before[length] = placed
            left, free = counts.get(length, 0), length
            while left:
                while free <= size and not room[free]:
                    free += 1
                if free > size:
                    new = -(-left // (size // length))
                    room[size].append((self.sequences, new))
                    self.sequences += new
                    free = size
                sequence, alike = room[free].pop()
                each = min(free // length, left)
                used = min(alike, left // each)
                entries.append((placed, sequence, each, size - free))
                room[free - each * length].append((sequence, used))
                if alike > used:
                    room[free].append((sequence + used, alike - used))
                placed += used * each
                left -= used * each
        self.first, self.sequence, self.each, self.offset = np.array(entries, np.int64).reshape(-1, 4).T

    def slots(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0) within their length."""
        place = self.before[lengths] + ranks
        entry = np.searchsorted(self.first, place, side="right") - 1
        inside = place - self.first[entry]
        return self.sequence[entry] + inside // self.each[entry], self.offset[entry] + inside % self.each[entry] * lengths


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each row's ``length`` tokens stand.

    No sequence holds more than ``size`` tokens, and each is filled from 0
    without gaps.  Rows may have any other columns.  Rows are numbered within
    their length: by partition of a written copy, so that no task holds all
    rows of a frequent length, and the numbers stay the same if a task runs
    again.  Only the histogram, one count for each length, reaches the driver.
    A length that is null, below 1 or above ``size`` is an error.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    kept = written(
        pieces.select(row.alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("at")),
        "pieces",
    ).withColumn("part", F.shiftright("at", 33))
    sizes = written(kept.groupBy("part", "length").agg(F.count("*").alias("rows")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("rows").alias("n")).orderBy("length").limit(size + 1).collect()}
    if not all(length and 0 < length <= size for length in counts):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    plan = pieces.sparkSession.sparkContext.broadcast(PackingPlan(counts, size))

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.value.slots(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in found], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "length", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("at"))
    ranked = kept.withColumn("within", within).join(offsets, ["part", "length"])
    placed = ranked.select("row", slot(F.col("length"), F.col("before") + F.col("within") - 1).alias("slot"))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in pieces.columns], "slot.sequence_id", "slot.offset")


def training_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, tokens): the pieces of each sequence joined in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    joined = F.aggregate("pieces", F.lit(b""), lambda found, piece: F.concat(found, piece["tokens"]))
    return (
        packed.groupBy("sequence_id")
        .agg(ordered.alias("pieces"), F.sum("length").alias("length"))
        .select("sequence_id", "length", joined.alias("tokens"))
    )
