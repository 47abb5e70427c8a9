"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import rowwise, texts
from meterflow.llm.ngrams import ngram_shares

SIZES = (1, 2, 3)
BITS = 12
# Labelled texts used to fit, for each language.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"

# Branches of related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "iranian": "fa ku ps tg",
    "turkic": "tr az uz kk ky tk tt",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
    "malayo-polynesian": "id ms tl jv",
}


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language.split("-")[0] in codes.split()), language)


def linear_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    Newton steps on the rows' products: the texts that lie within the margin
    fix the weights, until these are the same texts twice.
    """
    products = rows @ rows.T
    inside = np.ones(len(rows), bool)
    for _ in range(50):
        weight = np.zeros(len(rows))
        chosen = np.flatnonzero(inside)
        weight[chosen] = np.linalg.solve(
            products[np.ix_(chosen, chosen)] + penalty * np.eye(len(chosen)), signs[chosen]
        )
        now = signs * (products @ weight) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return rows.T @ weight


@dataclass(frozen=True)
class Choice:
    """One-versus-one machines between ``names``: a column of weights for each pair."""

    names: tuple[str, ...]
    weights: np.ndarray

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, nearer margins counting less, and its mean chance in them."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        chances = 1 / (1 + np.exp(-np.clip(2 * (row @ self.weights), -50, 50)))
        won = np.zeros(len(self.names))
        for (one, other), chance in zip(combinations(range(len(self.names)), 2), chances):
            won[one] += chance
            won[other] += 1 - chance
        best = int(won.argmax())
        return self.names[best], float(won[best] / (len(self.names) - 1))


def _fit_choice(rows: np.ndarray, names: np.ndarray) -> Choice:
    known = tuple(sorted(set(names)))
    columns = []
    for one, other in combinations(known, 2):
        of_pair = (names == one) | (names == other)
        columns.append(linear_svm(rows[of_pair], np.where(names[of_pair] == one, 1.0, -1.0)))
    return Choice(known, np.stack(columns, 1) if columns else np.zeros((rows.shape[1], 0)))


def _row(text: bytes) -> np.ndarray:
    """Square roots of the n-gram shares, which have unit length, and a constant."""
    return np.append(np.sqrt(ngram_shares(text, SIZES, BITS)), 1.0)


@dataclass(frozen=True)
class LanguageModel:
    families: Choice | None
    languages: dict[str, Choice]

    def predict(self, text: bytes) -> tuple[str, float]:
        """A language code and a score from 0 to 1; ``und`` and 0 for a text without a letter."""
        if self.families is None or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        row = _row(text)
        branch, of_family = self.families.decide(row)
        language, of_language = self.languages[branch].decide(row)
        return language, of_family * of_language


def train_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 11) -> LanguageModel:
    """Fit on rows (text, lang).

    Of each language at most about ``per_language`` texts are used, a random
    sample; their n-gram shares reach the driver.  Rows with a null text or
    language are left out.  Without any rows every text is ``und``.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(None, {})
    shares = {language: min(1.0, per_language / count) for language, count in counts.items()}
    sample = known.sampleBy("lang", shares, seed).select("lang", F.col("text").cast("binary").alias("text"))
    pack = rowwise(lambda text: (_row(text).astype(np.float32).tobytes(),), [("row", pa.binary())])
    found = sample.mapInArrow(pack, "lang string, row binary").toPandas()
    if found.empty:
        return LanguageModel(None, {})
    rows = np.stack([np.frombuffer(row, np.float32) for row in found["row"]]).astype(np.float64)
    names = found["lang"].to_numpy()
    branches = np.array([family(name) for name in names])
    inner = {branch: _fit_choice(rows[branches == branch], names[branches == branch]) for branch in set(branches)}
    return LanguageModel(_fit_choice(rows, branches), inner)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text.

    ``lang_pred`` is a language the model learned, or ``und`` with score 0 if
    the text is null or has no letter.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    run = rowwise(model.predict, [("lang_pred", pa.string()), ("score", pa.float64())])
    return texts(docs).mapInArrow(run, schema)
