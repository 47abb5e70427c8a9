"""Byte-level BPE encoding by a depth-first walk over a trie of distinct words, and decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterflow.llm.common import texts

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS = regex.compile(SPLIT)
# The same split for texts of Latin characters only, which the standard library
# makes in half the time: there, letters are what is a word character but no
# digit or underscore.  Texts with other characters, or with the few that the
# two libraries class differently, take the general pattern.
LATIN_WORDS = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)").replace(r"\p{L}", r"[^\W\d_]").replace(r"\p{N}", r"\d"))
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]")
# Encoded words, and judged pairs of tokens, that a worker remembers.
REMEMBERED = 250_000
# Texts whose new words are encoded together.
TEXTS_AT_ONCE = 1_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the others, in order, are written
    as the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Tokenizer:
    """A vocabulary, its merges and its special tokens, as a tokenizer file gives them."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return Tokenizer, (self.definition,)

    @cached_property
    def tables(self) -> Tables:
        return Tables(json.loads(self.definition))


class Tables:
    """Lookup tables of a tokenizer, and what one worker has encoded so far."""

    def __init__(self, definition: dict) -> None:
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(map(symbols.__getitem__, token))
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        tokens = {as_bytes(t): i for t, i in definition["model"]["vocab"].items() if t not in self.special}
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in definition["model"]["merges"])
        self.merges = {(tokens[as_bytes(a)], tokens[as_bytes(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.bytes_of = {i: token for token, i in tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        self.spelled = np.full(max(self.bytes_of) + 1, b"", object)
        self.spelled[list(self.bytes_of)] = list(self.bytes_of.values())
        self.ids = tokens
        # The two tokens that join last in each token, and the rank of that merge;
        # single bytes have none.  Tokens that merging can't reach are missing,
        # as they never end an encoding.
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.reachable: dict[bytes, int] = {}
        # Tokens with a merge that comes no later than those of its two halves.
        self.unordered: set[int] = set()
        for token, i in sorted(tokens.items(), key=lambda item: len(item[0])):
            halves = tuple(self.merged(token, 2))
            if len(token) > 1 and halves not in self.merges:
                continue
            self.reachable[token] = i
            self.rank[i] = self.merges.get(halves, -1)
            if len(token) > 1:
                self.halves[i] = halves
                if self.rank[i] <= max(self.rank[half] for half in halves) or not self.unordered.isdisjoint(halves):
                    self.unordered.add(i)
        self.longest = max(map(len, self.reachable))
        self.splits = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str | int, bytes] = {}
        self.earlier: dict[str | int, bytes] = {}

    def merged(self, word: bytes, fewest: int = 1) -> list[int]:
        """Encoding by the definition: join the pair of lowest rank until none, or ``fewest`` tokens, are left."""
        parts = [self.ids[word[i : i + 1]] for i in range(len(word))]
        while len(parts) > fewest:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.merges):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [self.ids[self.bytes_of[parts[at]] + self.bytes_of[parts[at + 1]]]]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when the text they spell is encoded."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            if left in self.unordered or right in self.unordered:
                found = self.merged(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            else:
                found = self.apart(left, right)
            self.fits[left, right] = found
        return found

    def apart(self, left: int, right: int) -> bool:
        """``fit`` for tokens whose merges come in order of rank, without merging anew.

        Takes the merges of both tokens back, the latest first.  The tokens
        that then touch would have joined if their merge ranks before the one
        just taken back; of equal merges the one further left goes first.
        """
        before = len(self.merges)
        while self.merges.get((left, right), before) >= before:
            if self.rank[left] > self.rank[right]:
                before = self.rank[left]
                left = self.halves[left][1]
            elif right in self.halves:
                before = self.rank[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``word[:end]``; ``last`` has those of its shorter prefixes.

        It is the one suffix in the vocabulary that stays apart from the token
        that ends the encoding of what comes before it.
        """
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = self.reachable.get(word[start:end])
            if token is not None and (start == 0 or self.fit(last[start - 1], token)):
                return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Encodings of distinct words, as packed 32-bit ids, by a depth-first walk over the trie they form.

        Sorted words come in the order of that walk.  ``last`` holds the state
        of every node on the path to the current word: the last token of that
        prefix's encoding.  Going on to the next word keeps the states of the
        prefix that both share.
        """
        last: list[int] = []
        before = b""
        for word, text in sorted((word.encode(), word) for word in words):
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                last.append(self.last_token(word, end, last))
            ids, end = [], len(word)
            while end:
                ids.append(last[end - 1])
                end -= len(self.bytes_of[ids[-1]])
            yield text, np.array(ids[::-1], "<i4").tobytes()
            before = word

    def pieces(self, text: str) -> list[str | int]:
        """A text's words in order, with the ids of special tokens that it spells out."""
        split = (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall
        found, start = [], 0
        for match in self.splits.finditer(text) if self.splits else ():
            found += [*split(text[start : match.start()]), self.special[match.group()]]
            start = match.end()
        return found + split(text[start:]) if start else split(text)

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """Token ids of each text.  Words that no earlier text had are encoded together first."""
        if len(self.words) > REMEMBERED:
            # Words still in use come back from there; rare ones go with the next change.
            self.earlier, self.words = self.words, {}
        self.words.update((i, np.array([i], "<i4").tobytes()) for i in self.special.values())
        split = [self.pieces(text) for text in batch]
        new = set()
        for pieces in split:
            new.update(compress(pieces, map(not_, map(self.words.get, pieces))))
        known = new & self.earlier.keys()
        self.words.update((word, self.earlier[word]) for word in known)
        self.words.update(self.encode_words(new - known))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, pieces)), "<i4") for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.spelled[ids]).decode("utf-8", "replace")


def id_lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(ids) for ids in found])].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *found]))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, token_ids array<int>) for every document, from its whole text.

    Special tokens that a text spells out become their ids; none are added.
    A null or empty text gives an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = tables.encode([text.decode("utf-8", "replace") for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists(found)], ["doc_id", "token_ids"])

    return texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, token_ids, text) for rows (doc_id, token_ids); special tokens are spelled out.

    Null ids count as none.  Bytes that aren't UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [
                    tables.decode(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)) for ids in part.column(1)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], ["doc_id", "token_ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, text string")


def encode_with_check(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, token_ids, n_tokens, exact) for every document.

    ``exact`` tells whether the ids decode to the document's text again; a
    null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                given = [text.decode("utf-8", "replace") for text in part.column(1).to_pylist()]
                found = tables.encode(given)
                exact = [tables.decode(ids) == text for ids, text in zip(found, given)]
                sizes = [len(ids) for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), id_lists(found), pa.array(sizes, pa.int64()), pa.array(exact, pa.bool_())],
                    ["doc_id", "token_ids", "n_tokens", "exact"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens long, exact boolean")
