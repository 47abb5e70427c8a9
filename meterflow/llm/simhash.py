"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import rowwise, texts, written
from meterflow.llm.components import connected_components

SEED = 42
PIVOTS = 16
# Fingerprints compared in one task at a time; larger blocks are split.
BLOCK_ROWS = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted, as a signed number.

    A-Z are lower-cased; words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) for every document, over its whole text."""
    run = rowwise(lambda text: (fingerprint(text, shingle_words),), [("fingerprint", pa.int64())])
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return texts(docs).mapInArrow(run, schema)


def pivot_fingerprints(count: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints: fixed, and about half their bits apart from each other."""
    return np.array([xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(count)], np.uint64)


def spanning_links(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one block which are close, directly or through others.

    The table holds each fingerprint's distances to the pivots.  By the
    triangle inequality two fingerprints are further apart than ``max_bits``
    if any of these distances differs by more, so only pairs that pass this
    are compared bit by bit.  A fingerprint that is already linked is not
    compared again with others of its group, so the links number fewer than
    the fingerprints, however many of these are close to each other.
    """
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    left = np.arange(1, len(prints))
    waiting, links = [0], []
    while left.size:
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            continue
        one = waiting.pop()
        near = np.flatnonzero(np.abs(table[left] - table[one]).max(axis=1) <= max_bits)
        close = near[np.bitwise_count(prints[left[near]] ^ prints[one]) <= max_bits]
        if close.size:
            found = left[close].tolist()
            links += [(one, other) for other in found]
            waiting += found
            left = np.delete(left, close)
    return links


def _link_blocks(max_bits: int):
    """Arrow function over rows sorted by block: the spanning links of each block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = pivot_fingerprints()

        def link(blocks: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(blocks)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(blocks)]
            several = ends - starts > 1
            a, b = [], []
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                for one, other in spanning_links(prints[start:end], pivots, max_bits):
                    a.append(start + one)
                    b.append(start + other)
            signed = prints.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(signed[np.array(x, np.int64)]) for x in (a, b)], ["a", "b"]
            )

        blocks, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            blocks = np.concatenate([blocks, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            open_block = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
            if open_block:
                yield link(blocks[:open_block], prints[:open_block])
                blocks, prints = blocks[open_block:], prints[open_block:]
        if len(blocks):
            yield link(blocks, prints)

    return run


def _blocks(prints: DataFrame, max_bits: int, block_rows: int) -> DataFrame:
    """(block, fingerprint): any two fingerprints within ``max_bits`` share a block.

    The 64 bits are cut into ``max_bits + 3`` runs.  Differing bits touch at
    most ``max_bits`` of them, so close fingerprints agree in three whole runs;
    there is a block for each choice of three runs and each value of these.
    A block that a sample finds larger than ``block_rows`` is dealt out by
    parts, each pair of parts to a block of its own.  The sample only decides
    how work is split; a block it misses is still compared as a whole.
    """
    runs = max_bits + 3
    bounds = [64 * i // runs for i in range(runs + 1)]
    masks = [
        sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in chosen) for chosen in combinations(range(runs), 3)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def keyed(df: DataFrame) -> DataFrame:
        keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
        return df.select("fingerprint", F.explode(keys).alias("block"))

    share = min(1.0, 500 / block_rows)
    large = written(
        keyed(prints.sample(share, seed=SEED))
        .groupBy("block")
        .agg(F.ceil(F.count("*") / F.lit(share * block_rows)).cast("int").alias("parts"))
        .where("parts > 1"),
        "large-blocks",
    )
    dealt = keyed(prints)
    if large.isEmpty():
        return dealt.select("block", "fingerprint")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    return (
        dealt.join(large, "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.when(F.col("parts") == 1, F.col("block"))
            .otherwise(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")))
            .alias("block"),
            "fingerprint",
        )
    )


def _members(docs: DataFrame, shingle_words: int, max_bits: int, block_rows: int) -> DataFrame:
    """(doc_id, fingerprint, root, component_id) for every document; ``root`` names the component."""
    of_docs = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = written(of_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    blocks = _blocks(groups.select("fingerprint"), max_bits, block_rows)
    links = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_link_blocks(max_bits), "a long, b long")
    roots = written(connected_components(links), "roots").withColumnRenamed("node", "fingerprint")
    linked = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    components = written(linked.join(first, "root").select("fingerprint", "root", "component_id"), "components")
    return of_docs.join(components, "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Copies share a fingerprint and are compared once.

    A null text counts as empty; texts without words share fingerprint 0.
    Repeated rows are returned as often as they come.  A row without a doc_id
    takes part, but cannot name its component (null if no member has an id).
    """
    return _members(docs, shingle_words, max_bits, block_rows).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays.

    Different texts under one doc_id are different documents; of rows equal in
    doc_id and fingerprint one stays.  Rows without a doc_id cannot be told
    apart and all stay.
    """
    found = written(_members(docs, shingle_words, max_bits, BLOCK_ROWS).where("doc_id IS NOT NULL"), "members")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("one"))
    kept = written(first.select("one.*"), "kept-rows")
    repeated = written(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))
    alone = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").join(repeated, "doc_id", "left_anti")

    @F.arrow_udf("long")
    def print_of(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(one.as_py() or b"", shingle_words) for one in text], pa.int64())

    # Only where an id comes twice must a row's own fingerprint tell which one stays.
    several = docs.join(repeated, "doc_id", "left_semi").select("doc_id", F.struct("*").alias("row"), print_of(F.col("text").cast("binary")).alias("fingerprint"))
    chosen = several.join(kept, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"]).select("row.*")
    return alone.select(docs.columns).union(chosen.select(docs.columns)).union(docs.where("doc_id IS NULL"))
