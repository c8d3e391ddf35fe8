"""Language identification with a small subword classifier trained on labelled rows.

The classifier learns from a bounded sample. On rows kept out of training its
probabilities are calibrated (one temperature), and the lowest probability
that genuine texts still reach becomes the threshold for rejection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.subwords import Scorer, SubwordModel, codes
from profileflow.llm.text import random_piece, whole_row

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000


@dataclass
class LanguageModel:
    """Languages, scores per n-gram, temperature and the probability below which a text is rejected."""

    languages: list[str]
    scorer: Scorer | None
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; :data:`UNDETERMINED` and 0 for a text without letters."""
        if self.scorer is None or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(self.scorer.logits(text)[None, :] / self.temperature)[0]
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by the CRC-32 of its id as text, is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(labelled: DataFrame, epochs: int = 5, piece: int = 200, rejected: float = 0.001,
          seed: int = 1) -> LanguageModel:
    """Fit a model on ``text, lang`` rows, of which about ``SAMPLE_ROWS`` per language are used.

    The rows are a random sample, so that rare languages are learned too. Of a long text a random piece of
    ``SAMPLE_CHARS`` characters is used; every epoch learns from another piece of that. A fifth is
    kept for calibration: ``rejected`` is the share of it that falls below the
    threshold. Without any labelled row every text is undetermined.
    """
    known = labelled.filter("text is not null and lang is not null")
    shares = {r["lang"]: min(1.0, SAMPLE_ROWS / r["count"]) for r in known.groupBy("lang").count().collect()}
    rows = known.sampleBy("lang", shares, seed).select(
        random_piece(F.col("text"), SAMPLE_CHARS).alias("text"), "lang").toPandas()
    rows = rows[rows["text"].map(lambda t: any(map(str.isalpha, t))).astype(bool)]
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], None)
    texts, y = [codes(t) for t in rows["text"]], np.searchsorted(languages, rows["lang"])
    random = np.random.default_rng(seed)
    model = SubwordModel.new(len(languages), (2, 3, 4), 1 << 16, 8, seed)
    order = random.permutation(len(texts))
    check, learn = order[:len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        order = random.permutation(learn)
        for i in range(0, len(order), 64):
            some, bags = order[i:i + 64], []
            for c in (texts[j] for j in some):
                at = random.integers(0, max(1, len(c) - piece))
                bags.append(model.bag(c[at:at + piece]))
            model.step(bags, y[some], 3.0 * (1 - epoch / epochs))
    scorer = model.scorer()
    if not len(check):
        return LanguageModel(languages, scorer)
    logits = np.array([scorer.logits(t) for t in rows["text"].iloc[check]])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).mean()
    temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
    best = _softmax(logits / temperature).max(axis=1)
    # Half the lowest genuine probability: a text has to stand out to be rejected.
    return LanguageModel(languages, scorer, temperature, float(np.quantile(best, rejected)) / 2)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` added or replaced.

    Whole texts are scored. Null texts and texts without a letter are
    undetermined, score 0 and are rejected, like those whose best
    probability is below the model's threshold.
    """
    added = ("lang_pred", "lang_score", "lang_rejected")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return _predicted(docs, model).select(*kept, *added)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is rejected; all columns stay as they are."""
    return _predicted(docs, model).filter(~F.col("lang_rejected")).select("row.*")


def _predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` as ``row``, and what the model says about its text."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.select(whole_row(docs).alias("row"), predict("text").alias("found")).select(
        "row", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"),
        ((F.col("found.lang") == UNDETERMINED) | (F.col("found.score") < model.threshold)).alias("lang_rejected"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels, and whether to reject it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))
