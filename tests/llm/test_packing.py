"""Packed sequences against the tokenizers library, a naive best fit and the pieces put together again."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import packing
from meterflow.llm.queries import packed_documents, tokenizer_file

DOCS = "doc_id long, text string, sequence_id string, at int, length string"


@pytest.fixture(scope="module")
def vocabulary():
    return packing.RankedVocabulary.from_file(tokenizer_file())


def naive_best_fit(lengths, size):
    """Room left in each sequence when the longest piece always goes where it leaves least room."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, free in enumerate(room) if free >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(size - length)
    return room


@pytest.mark.parametrize("seed", range(20))
def test_plan_over_counts_equals_best_fit_over_pieces(seed):
    draw = np.random.default_rng(seed)
    size = int(draw.integers(4, 70))
    lengths = draw.integers(1, size + 1, int(draw.integers(1, 250)))
    values, counts = np.unique(lengths, return_counts=True)
    plan = packing.PackingPlan(dict(zip(values.tolist(), counts.tolist())), size)
    assert plan.sequences == len(naive_best_fit(lengths, size))
    ranks = np.concatenate([np.arange(count) for count in counts])
    sequence, offset = plan.slots(np.repeat(values, counts), ranks)
    filled = np.zeros(plan.sequences, int)
    for i in np.lexsort((offset, sequence)):
        assert offset[i] == filled[sequence[i]]
        filled[sequence[i]] += np.repeat(values, counts)[i]
    assert filled.max() <= size and filled.min() > 0


def test_sequences_hold_all_documents(spark, vocabulary):
    texts = [None, "", " \n ", "one", "é 漢 🙂 don't  stop", "a <|endoftext|> b", "same text here"] + ["same text here"] * 30 + ["word and more " * 500]
    rows = [(None if i == 3 else i, text, "x", 1, "y") for i, text in enumerate(texts)]
    pieces = packing.document_pieces(spark.createDataFrame(rows, DOCS).repartition(3), vocabulary, size=64).cache()
    library = Tokenizer.from_file(tokenizer_file())
    found = {}
    for piece in sorted(pieces.collect(), key=lambda r: r.piece):
        ids = found.setdefault(piece.doc_id, [])
        assert piece.start == len(ids) and piece.length * 4 == len(piece.tokens)
        assert piece.length == 64 or piece.piece == 0
        ids += np.frombuffer(piece.tokens, "<u4").tolist()
    assert found == {i: library.encode(text or "", add_special_tokens=False).ids + [0] for i, text, *_ in rows}

    packed = packing.pack(pieces, size=64).cache()
    assert packed.count() == pieces.count()
    sequences = {r.sequence_id: r for r in packing.training_sequences(packed).collect()}
    for piece in packed.collect():
        assert sequences[piece.sequence_id].tokens[4 * piece.offset : 4 * (piece.offset + piece.length)] == piece.tokens
    assert sum(r.length for r in sequences.values()) == sum(map(len, found.values()))
    assert len(sequences) == len(naive_best_fit([r.length for r in pieces.collect()], 64))


def test_other_columns_pass_and_wrong_lengths_fail(spark, vocabulary):
    rows = spark.createDataFrame([(3, "a", 1), (5, None, 2), (8, "b", 3)], "length long, part string, `at.row` int")
    found = packing.pack(rows, size=8).orderBy(F.col("`at.row`")).collect()
    assert [r["part"] for r in found] == ["a", None, "b"] and len({r.sequence_id for r in found}) == 2
    assert packing.pack(rows.limit(0)).count() == 0
    for length in (0, 9, None):
        with pytest.raises(ValueError):
            packing.pack(spark.createDataFrame([(length,)], "length long"), size=8)


def test_query_over_a_table(spark, sf_small):
    found = packed_documents(spark, sf_small).collect()
    library = Tokenizer.from_file(tokenizer_file())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert {r.doc_id for r in found} == set(texts)
    ids = {}
    for r in found:
        if r.doc_id not in ids:
            ids[r.doc_id] = np.array(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
