"""Scoring texts for toxicity with a classifier learned from positive and unlabelled texts.

Confirmed toxic texts are the positives.  A sample of all texts is unlabelled: most are clean,
but nobody has to vouch for them.  The risk of calling texts clean is therefore measured
on the unlabelled ones and corrected by the share of toxic texts that must be among them;
where this correction would push it below zero, training holds against it
(non-negative positive-unlabelled learning).

A text's features are the words in it and how its words begin, so that inflected forms
count too.  Only those that are clearly more or less frequent among the positives are
used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, stored

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
MAX_POSITIVES = 8_000
MAX_UNLABELLED = 16_000
MAX_FEATURES = 5_000
CLEAR_DIFFERENCE = 6.0
FOLDS = 5
MAX_KNOWN_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


def text_features(text: str | None) -> set[str]:
    return {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to score that looks at each distinct word once."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            found: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                features = known.get(word)
                if features is None:
                    features = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if features:
                    found.update(features)
            # Summing in a fixed order gives equal texts equal scores.
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30))))

        return score


def fit_non_negative(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, n_features: int, prior: float,
                     steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model by the non-negative positive-unlabelled risk.

    ``rows`` and ``columns`` list the features present in each text.  The risk is
    ``prior * loss(positives as toxic) + max(0, loss(unlabelled as clean) - prior *
    loss(positives as clean))``.  While the second term is negative, the step goes
    against it instead.  The loss is the probability given to the wrong side, which is
    bounded: one text can't outweigh all others.
    """
    n, n_positive = len(positive), max(1, int(positive.sum()))
    n_unlabelled = max(1, n - int(positive.sum()))
    w, moment, spread = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], n) + w[-1], -30, 30)))
        clean_risk = p[~positive].sum() / n_unlabelled - prior * p[positive].sum() / n_positive
        # Slopes of the two terms by the score of each text.
        steepness = p * (1 - p)
        toxic_slope = np.where(positive, -prior * steepness / n_positive, 0)
        clean_slope = np.where(positive, -prior * steepness / n_positive, steepness / n_unlabelled)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        g = np.append(np.bincount(columns, slope[rows], n_features), slope.sum())
        g[:-1] += decay * w[:-1]
        moment, spread = 0.9 * moment + 0.1 * g, 0.999 * spread + 0.001 * g * g
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of the id; all rows if there are fewer."""
    share = min(1.0, limit / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**32)) < share * 2**32)


def train(texts: DataFrame, marks: DataFrame | None = None, max_positives: int = MAX_POSITIVES,
          max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit on ``texts`` (id, text) and ``marks`` (id, toxic: 1 confirmed toxic, 0 confirmed clean).

    Without ``marks``, ``texts`` has the column toxic itself, NULL where unknown.  At most about
    ``max_positives`` toxic texts are read for fitting, and about ``max_unlabelled`` of all texts, toxic ones
    among them as often as in the whole.  The prior is the share of toxic texts among those with a
    label; the labels of clean ones serve for nothing else.  Texts without an id are not learned from.
    Without any toxic text the model scores everything near 0.
    """
    marks = (texts if marks is None else marks).groupBy("id").agg(F.max("toxic").alias("toxic"))
    # Ids are sampled first, so only the texts needed leave the table.
    known = stored(texts.select("id").where("id is not null").join(marks, "id", "left"), "toxicity-labels")
    n_toxic, n_labelled = known.agg(F.count_if(F.col("toxic") == 1), F.count("toxic")).first()
    if not n_toxic:
        return ToxicityModel({}, -10.0)
    positives = _sample(known.where("toxic = 1"), max_positives, 1).select("id", F.lit(True).alias("positive"))
    chosen = positives.unionByName(_sample(known, max_unlabelled, 2).select("id", F.lit(False).alias("positive"))).distinct()
    sample = stored(texts.select("id", "text").join(F.broadcast(chosen), "id"), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, positive in zip(batch["text"], batch["positive"]):
                seen[bool(positive)].update(text_features(text))
        names = list(seen[True].keys() | seen[False].keys())
        yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "a": [seen[True][f] for f in names], "b": [seen[False][f] for f in names]})

    n_positive, n = sample.agg(F.count_if("positive"), F.count("*")).first()
    n_other = max(1, n - n_positive)
    rate = (F.col("a") + F.col("b") + 1) / F.lit(n + 2)
    difference = (F.col("a") / n_positive - F.col("b") / n_other) / F.sqrt(rate * (1 - rate) * (1 / n_positive + 1 / n_other))
    chosen = (
        sample.select("text", "positive").mapInPandas(count, "feature string, a long, b long")
        .groupBy("feature").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .withColumn("difference", F.abs(difference)).where(F.col("difference") >= CLEAR_DIFFERENCE)
        .orderBy(F.col("difference").desc(), "feature").limit(MAX_FEATURES)
    )
    number = {r["feature"]: i for i, r in enumerate(chosen.collect())}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(number[f] for f in text_features(t) if f in number) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "positive": batch["positive"], "found": found})

    rows = sample.mapInPandas(present, "id long, positive boolean, found array<int>").toPandas().sort_values(["id", "positive"])
    lengths = rows["found"].str.len().to_numpy()
    columns = np.concatenate([np.asarray(f, np.int64) for f in rows["found"]] or [np.zeros(0, np.int64)])
    weights, bias = fit_non_negative(np.repeat(np.arange(len(rows)), lengths), columns, rows["positive"].to_numpy(bool),
                                     len(number), n_toxic / n_labelled)
    return ToxicityModel(dict(zip(number, weights.tolist())), bias)


def score(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1, the probability that it is toxic.

    NULL and empty texts get the score of a text without any known feature.  A column
    already named ``score_col`` is overwritten; the other columns pass through.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for batch in batches:
            yield pd.Series([scorer(text) for text in batch], dtype=float)

    return df.withColumn(score_col, scores(F.col(f"`{text_col}`").cast("string")))


def held_out(doc_id: Column) -> Column:
    """One document in ``FOLDS``, by a checksum of its id, is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_on_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from documents outside the test fold, with or without a label."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(~held_out(F.col("doc_id")))
    return train(texts, labels.select(F.col("doc_id").alias("id"), "toxic"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, and whether it is in the test fold."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return score(docs, train_on_documents(docs, read_table(spark, tables, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
