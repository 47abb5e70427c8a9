"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import collocations as c

DOCS = "doc_id long, text string, lang string, phrase string, n long, count int"


def brute_force(rows, least, longest, most):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        known = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and of[p[i:j]] <= a}
        scored = []
        for p, a in known.items():
            if p not in inside:
                score, cut = min((1000 * a * n[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def texts():
    draw = random.Random(2)
    word = lambda: draw.choices(["the", "The", "cat", "SAT", "é", "Été", "on", "漢字", "a", "x-1", "mat"], [9, 3, 5, 5, 4, 2, 4, 3, 9, 1, 2])[0]
    made = [" ".join(word() + draw.choice(["", "", "", ".", ",\n", " \t", "\x1c", "\xa0"]) for _ in range(60)) for _ in range(60)]
    made += ["one fixed phrase here"] * 12 + ["a a a a a a a a a"] * 3 + [None, "", " .,\n", "!"]
    return [(text, draw.choice(["en", "en", "en", None, "fr"])) for text in made] + [("the cat sat " * 4000, "en")]


@pytest.mark.parametrize("least, most", [(8, 1_000), (30, 5)])
def test_equals_brute_force(spark, monkeypatch, least, most):
    rows = texts()
    docs = spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, (text, lang) in enumerate(rows)], DOCS).repartition(5)
    found = c.collocations(docs, least=least, most=most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, least, c.LONGEST, most)
    assert c.collocations(docs.limit(0)).count() == 0


def test_small_blocks_count_alike(spark):
    docs = spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, (text, lang) in enumerate(texts())], DOCS)
    table = lambda blocks: sorted(map(tuple, c.frequent_phrases(blocks, 20).collect()))
    assert table(c.text_blocks(docs, 50)) == table(c.text_blocks(docs))


def test_tiles_count_like_a_dictionary():
    draw = np.random.default_rng(1)
    for ids, size in ((50, 400_000), (3_000, 400_000), (400_000, 5_000), (7, 0)):
        left, right = (np.minimum(draw.zipf(1.3, size) - 1, ids - 1) for _ in range(2))
        first, second, counts, where = c.count_pairs(left, right, ids)
        assert dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))
        assert (first[where] == left).all() and (second[where] == right).all()


def test_filter_lacks_no_phrase_and_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(c, "MOST_FILTER_BITS", 1 << 16)
    codes = np.random.default_rng(1).integers(-(2**63), 2**63, 3_000)
    found = c.Filter.of(spark.createDataFrame([(int(code),) for code in codes], "code long"))
    assert len(found.bits) * 8 == 1 << 16 and found.holds(codes.view(np.uint64)).all()
    assert found.holds(np.arange(50_000, dtype=np.uint64)).mean() < 0.1


def test_a_task_adds_up_the_counts_of_its_blocks(spark):
    docs = spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, (text, lang) in enumerate(texts())], DOCS).coalesce(1)
    everything = spark.sparkContext.broadcast(c.Filter(np.full(c.BITMAP_BITS // 8, 255, np.uint8)))
    table = lambda block_words: sorted(map(tuple, c.filtered_phrases(c.text_blocks(docs, block_words), [everything] * 3).collect()))
    assert table(50) == table(c.BLOCK_WORDS)


def test_counts_held_stay_bounded(monkeypatch):
    monkeypatch.setattr(c, "COUNTS_HELD", 40)
    parts = [pa.record_batch({"phrase": [f"p{i * j % 90}" for j in range(15)], "count": [1] * 15}) for i in range(30)]
    found, wanted = Counter(), Counter()
    for part in c.added_up(iter(parts)):
        assert part.num_rows <= 55
        for phrase, count in zip(*(column.to_pylist() for column in part.columns)):
            found[phrase] += count
    for part in parts:
        wanted.update(part["phrase"].to_pylist())
    assert found == wanted and list(c.added_up(iter([]))) == []
