"""Toxicity by multiple-instance learning: documents carry labels, sentences get the scores.

A document is a bag of sentences, of which one offending sentence is enough.  Each sentence is toxic
with probability ``1 - exp(-sum of its words' weights)``, weights being zero or more.  A noisy-or over
the sentences, with a small leak for wrong labels, gives the document's probability, so training on
document labels alone finds the words, and with them the sentences, that made a document toxic.  Most
weights end at exactly zero, so a long clean document gathers no score from its mere length.

A word can earn a weight only if it was seen between enough different neighbours.  Copies of a wrongly
labelled document repeat their neighbours and therefore teach nothing.

The model is fitted on a bounded sample (``sample_docs``); every whole text is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 4_000
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


PREFIX = 7


def features(words: Iterable[str]) -> set[str]:
    """The distinct words, and their beginnings (marked by a star), which inflected and compound forms share."""
    distinct = set(words)
    return distinct | {word[:PREFIX] + "*" for word in distinct if len(word) >= PREFIX}


@dataclass
class ToxicityModel:
    """Word weights of a sentence's score, and the share of documents labelled toxic for no visible reason."""

    weights: dict[str, float]
    leak: float

    def score(self, text: str) -> tuple[float, str | None]:
        """The document's probability, and the sentence that adds most to it (none: no word has a weight)."""
        total, most, worst = 0.0, 0.0, None
        for match in _SENTENCE.finditer(text):
            sentence = match.group().lower()
            found = self.weights.keys() & features(_WORD.findall(sentence))
            if found:
                weight = sum(map(self.weights.get, sorted(found)))
                total += weight
                if weight > most:
                    most, worst = weight, match.group().strip()
        return 1.0 - (1.0 - self.leak) * float(np.exp(-total)), worst


def fit(texts: Iterable[str], labels: Iterable[int], min_contexts: int = 5, evidence: float = 10.0) -> ToxicityModel:
    """Fit word weights to document labels.

    A first pass shrinks weights strongly: a word survives only if it explains more positives than
    ``evidence`` imagined harmless uses of it would balance.  A second pass fits the survivors freely.
    """
    texts, y = [text.lower() for text in texts], np.array([bool(label) for label in labels], dtype=bool)
    known = _well_known(texts, min_contexts)
    bags = [Counter(feature for words in _sentences(text) for feature in features(words) & known) for text in texts]
    weights, leak = _expectation_maximisation(bags, y, known, evidence)
    weights, leak = _expectation_maximisation(bags, y, {word for word, weight in weights.items() if weight > 0.05}, 0.1)
    return ToxicityModel({word: weight for word, weight in weights.items() if weight > 0.25}, leak)


def _sentences(text: str) -> Iterator[list[str]]:
    return (_WORD.findall(match.group()) for match in _SENTENCE.finditer(text))


def _well_known(texts: list[str], min_contexts: int) -> set[str]:
    """The features seen between at least so many different neighbours."""
    times = Counter(word for text in texts for words in _sentences(text) for word in words)
    totals = Counter()
    for word, n in times.items():
        for feature in features([word]):
            totals[feature] += n
    contexts = {feature: set() for feature, n in totals.items() if n >= min_contexts}
    del times, totals
    for text in texts:
        for words in _sentences(text):
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                for feature in features([word]):
                    seen = contexts.get(feature)
                    if seen is not None and len(seen) < min_contexts:
                        seen.add(hash((before, after)))
    return {feature for feature, seen in contexts.items() if len(seen) >= min_contexts}


def _expectation_maximisation(bags: list[dict], y: np.ndarray, words: set[str], penalty: float, rounds: int = 200) -> tuple[dict[str, float], float]:
    """Weights and leak of the noisy-or.

    Each use of a word is a Poisson source of offence; a document is toxic if any source fired.  Each
    round shares a toxic document's expected offences among its sources, then re-estimates their rates.
    """
    number = {word: k for k, word in enumerate(sorted(words))}
    entries = [(row, number[word], times) for row, bag in enumerate(bags) for word, times in bag.items() if word in number]
    rows, cols, times = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    uses = np.bincount(cols, times, len(number)) + penalty
    in_toxic = y[rows]
    toxic_rows, toxic_cols, toxic_times = rows[in_toxic], cols[in_toxic], times[in_toxic]
    rates, base = np.full(len(number), 0.02), max(1e-3, float(y.mean()) if len(y) else 0.0)
    for _ in range(rounds):
        total = base + np.bincount(toxic_rows, toxic_times * rates[toxic_cols], len(y))
        fired = 1.0 / -np.expm1(-total)
        rates = rates * np.bincount(toxic_cols, toxic_times * fired[toxic_rows], len(number)) / uses
        base = max(1e-3, base * float(fired[y].sum()) / max(1, len(y)))
    return dict(zip(number, rates.tolist())), -float(np.expm1(-base))


def fit_on(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on ``sample_docs`` labelled texts at most, chosen by a hash of the text.  Equal texts count once; rows without a label don't count."""
    text, label = F.coalesce(F.col(text_col), F.lit("")), F.col(label_col)
    sample = (labelled.where(label.isNotNull()).select(text.alias("text"), label.cast("int").alias("label"), F.xxhash64(text).alias("order"))
              .orderBy("order", "label").limit(sample_docs).toPandas().drop_duplicates("text"))
    return fit(sample["text"], sample["label"])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of ``score`` (0 to 1) and ``worst_sentence`` (null where nothing offends) for each whole text; null counts as empty."""

    @F.pandas_udf("score double, worst_sentence string")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(text) for text in texts], columns=["score", "worst_sentence"])

    return scored(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one id in three, by CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Score every document by a model fitted to the labels that aren't held out.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``worst_sentence``, one row per row of ``docs``.
    """
    model = fit_training_labels(docs, labels, sample_docs)
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("t"))
    return out.select("doc_id", "held_out", "t.score", (F.col("t.score") >= threshold).cast("int").alias("predicted"), "t.worst_sentence")


def fit_training_labels(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on the documents whose labels aren't held out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs))
    return fit_on(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sample_docs=sample_docs)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.where(toxicity(fit_training_labels(docs, labels, sample_docs), F.col("text"))["score"] < threshold)
