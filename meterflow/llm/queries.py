"""The operators applied to whole tables: every function takes a session and a folder of Parquet tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    bpe,
    collocations,
    credentials,
    language,
    markup,
    mixing,
    neighbours,
    packing,
    repetition,
    simhash,
    surrogates,
    toxicity,
    whitening,
)
from meterflow.llm.common import written
from meterflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Keys the surrogates when no secret is set; set your own, or they can be drawn again.
SURROGATE_SECRET_CONF = "meterflow.llm.surrogate.secret"


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(tokenizer_file(folder))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of several, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that large sources don't drown small ones."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return markup.extract_main_text(read_table(spark, sf_dir, "pages"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.train_languages(docs.where(~held_out(3, 1)))
    return language.identify_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others, by exact search."""
    return neighbours.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0", count=5, relax=1.0)


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for the personal data in them."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, "meterflow")
    return surrogates.replace_personal_data(read_table(spark, sf_dir, "documents"), secret)


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return repetition.judge_repetition(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of both results."""
    vocabulary = tokenizer()
    encoded = bpe.encode_texts(read_table(spark, sf_dir, "documents"), vocabulary)
    decoded = bpe.decode_texts(encoded, vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is held out from training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out(5, 0)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: counts by format, and where they stand."""
    docs = read_table(spark, sf_dir, "documents")
    found = credentials.find_secrets(docs, credentials.train_markov(docs))
    known = F.filter("secrets", lambda s: s["kind"] != credentials.RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in credentials.FORMATS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document stands in the training sequences that hold all of them."""
    vocabulary = packing.RankedVocabulary.from_file(tokenizer_file())
    pieces = packing.document_pieces(read_table(spark, sf_dir, "documents"), vocabulary)
    # The ids stay behind: only their checksum goes through the shuffle.
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


WHITENED_COMPONENTS = 8
WHITENED_ROW = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's coordinates along the first principal components, scaled to variance one.

    Vectors are taken as whole numbers of 1/1024, so that sums over them are exact.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    steps = F.transform(vector, lambda c: F.floor(c * 1024) + 100_000)
    rows = read_table(spark, sf_dir, "embeddings").where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))
    numbers = F.col("steps").cast("array<double>")
    model = whitening.fit_whitening(rows.select(numbers))
    if model is None:
        return spark.createDataFrame([], WHITENED_ROW)
    count = min(WHITENED_COMPONENTS, len(model.variances))
    sums = F.array(*[F.lit(int(total)) for total in model.sums])
    from_mean = F.zip_with("steps", sums, lambda x, total: F.lit(model.rows) * x - total)
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda found, x: found + x * x)
    turned = written(rows.select("vec_id", deviation.alias("deviation"), model.whitened(numbers, count).alias("whitened")), "whitened")
    error = whitening.identity_error(turned, "whitened", count)
    explained = F.array(*[F.lit(None if math.isnan(share) else float(share)).cast("double") for share in model.explained[:count]])
    return turned.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
