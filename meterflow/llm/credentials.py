"""Secrets in texts: fixed formats, and random strings told from identifiers by Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.ngrams import bounded_sample
from meterflow.llm.spans import matches, replaced

# Kind, pattern, the group that must be long enough, and its least length.
# A run of the last two kinds is as long as it can be, so its length may stand
# in the pattern; an assignment that is too short still hides what it covers.
FORMATS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Strings that the models judge: long ones that are no part of a longer word.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{20,}(?![\p{L}\p{N}+/_=-])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RANDOM = "random"
SAMPLE_DOCUMENTS = 5_000
RANDOM_STRINGS = 20_000
LONG_NUMBERS = 1_000
# Mean log-likelihood ratio per character pair from which a string counts as random.
THRESHOLD = 0.5


def random_strings(spark: SparkSession, count: int = RANDOM_STRINGS) -> DataFrame:
    """Labelled samples of random strings: digests written as base64 and as upper- and lower-case hex."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(F.base64(F.unhex(digest)), digest, F.upper(digest))
    return spark.range(count).select(F.element_at(forms, (F.col("id") % 3 + 1).cast("int")).alias("text"), F.lit(1).alias("random"))


def ordinary_strings(docs: DataFrame, most: int = SAMPLE_DOCUMENTS, seed: int = 5) -> DataFrame:
    """Labelled samples of identifiers: words of about ``most`` documents, and long numbers.

    Words with digits are taken below the length from which a string may be a
    secret.  The numbers stand for those of parcels, accounts and the like.
    """
    words = F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])(?:[A-Za-z_-]{4,}|[A-Za-z0-9_-]{4,19})(?![\w+/=-])"), F.lit(0))
    sample = bounded_sample(docs.where("text IS NOT NULL").select("text"), most, seed)
    numbers = docs.sparkSession.range(LONG_NUMBERS).select(F.translate(F.sha2(F.col("id").cast("string"), 256), "abcdef", "").alias("text"))
    return sample.select(F.explode(words).alias("text")).union(numbers).withColumn("random", F.lit(0))


def markov_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character after another, random against ordinary, from rows (text, random 0/1).

    Every pair of ``ALPHABET`` counts once more than seen, so without samples
    all ratios are 0.  The list has one number a pair, whatever the samples' size.
    """
    pair = F.substr(F.col("text"), F.col("at"), F.lit(2))
    steps = samples.where(F.length("text") > 1).select(
        "random", "text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("at")
    )
    counts = {(row["random"], row["pair"]): row["count"] for row in steps.groupBy("random", pair.alias("pair")).count().collect()}
    ratios = []
    for one in ALPHABET:
        seen = [[counts.get((random, one + other), 0) + 1 for other in ALPHABET] for random in (0, 1)]
        ratios += [math.log(r / sum(seen[1])) - math.log(o / sum(seen[0])) for o, r in zip(*seen)]
    return ratios


def train_markov(docs: DataFrame) -> list[float]:
    return markov_ratios(random_strings(docs.sparkSession).union(ordinary_strings(docs)))


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over a string's character pairs: above 0, the random model explains it better."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    place = lambda at: F.position(F.substr(value, at, F.lit(1)), F.lit(ALPHABET))
    ratio = lambda at: F.element_at(table, (place(at) - 1) * len(ALPHABET) + place(at + 1))
    pairs = F.length(value) - 1
    return F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), lambda total, at: total + ratio(at)) / pairs


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """array<struct<start, place, end, kind>> of a text's secrets, in order; ``place`` numbers the kinds.

    Strings that only the models find have kind ``random`` and never overlap
    those of a known format.
    """

    def labelled(spans: Column, place: int, kind: str) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    known = F.concat(
        *[
            labelled(F.filter(matches(text, pattern, group), lambda s: F.length(s["value"]) >= least), place, kind)
            for place, (kind, pattern, group, least) in enumerate(FORMATS)
        ]
    )
    judged = F.filter(matches(text, CANDIDATE), lambda s: randomness(s["value"], ratios) > THRESHOLD)
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.sort_array(F.concat(known, labelled(F.filter(judged, apart), len(FORMATS), RANDOM)))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, secrets) for every document, over its whole text; see ``secret_spans``.

    Positions count code points, end exclusive.  A null or empty text has none.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return text.select("doc_id", secret_spans(F.col("text"), ratios).alias("secrets"))


def mask_secrets(docs: DataFrame, ratios: list[float], mask: str = "[SECRET]") -> DataFrame:
    """All documents and columns, with every secret in ``text`` exchanged for ``mask``; null texts stay null."""
    spans = secret_spans(F.col("text"), ratios)
    return docs.withColumn("text", replaced(F.col("text"), spans, lambda span: F.lit(mask)))
