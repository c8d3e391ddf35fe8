"""Toxicity scores from averaged subword embeddings.

A few insults in a long text would vanish in its average, so a text is
scored in short overlapping windows and its score is that of the worst one.
Training does the same: from a toxic text it learns the window that looks most toxic so far,
from a clean one its worst and some random windows. Misspelt words share
n-grams with the words they imitate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.language import held_out
from profileflow.llm.subwords import Scorer, SubwordModel, codes
from profileflow.llm.text import random_piece

WINDOW = 64
THRESHOLD = 0.3
SAMPLE_ROWS = 2500
SAMPLE_CHARS = 20_000


@dataclass
class ToxicityModel:
    """Scores per n-gram, and the line that turns the worst window's margin into a probability."""

    scorer: Scorer | None
    slope: float = 1.0
    shift: float = 0.0

    def score(self, text: str | None) -> float:
        if self.scorer is None:
            return 0.0
        worst = self.scorer.window_margins(text or "", WINDOW).max()
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30))))


def _calibrate(margins: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted logistic regression, by Newton's method."""
    x = np.column_stack((margins, np.ones(len(margins))))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (weights * (toxic - p)) - 0.01 * w
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, pull)
        w += step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
    return float(max(w[0], 1e-3)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, seed: int = 1) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` rows, ``doc_id, toxic`` labels, of which about ``SAMPLE_ROWS`` per label are used.

    The labels are sampled at random before the texts are read. Of a clean text of over ``SAMPLE_CHARS``
    characters a random piece is used. A toxic one is left out, as its insult may be anywhere in it.
    Unless both labels occur, every score is 0.
    """
    known = labels.filter("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = known.sampleBy("toxic", {v: min(1.0, SAMPLE_ROWS / n) for v, n in counts.items()}, seed)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    rows = texts.filter((F.col("toxic") == 0) & F.col("text").isNotNull() | (F.length("text") <= SAMPLE_CHARS)).select(
        random_piece(F.col("text"), SAMPLE_CHARS).alias("text"), "toxic").toPandas()
    rows = rows.sort_values("toxic", kind="stable", ignore_index=True)
    return fit(rows, counts) if rows["toxic"].nunique() == 2 else ToxicityModel(None)


def fit(rows: pd.DataFrame, n: dict[int, int], epochs: int = 6, seed: int = 1) -> ToxicityModel:
    """Train on sampled ``text, toxic`` rows; ``n`` counts all rows per label.

    A fifth is kept to calibrate the probabilities, weighted to the true
    share of toxic rows.
    """
    texts, y = list(rows["text"]), rows["toxic"].to_numpy(np.int64)
    chars = [codes(t) for t in texts]
    random = np.random.default_rng(seed)
    fold = np.concatenate([random.permutation(int((y == v).sum())) % 5 for v in (0, 1)])
    learn, check = np.flatnonzero(fold), np.flatnonzero(fold == 0)
    model = SubwordModel.new(2, (3, 4, 5), 1 << 18, 8, seed)
    for epoch in range(epochs):
        scorer, bags, labels = model.scorer(), [], []
        for j in learn:
            margins = scorer.window_margins(texts[j], WINDOW)
            some = random.integers(0, len(margins), 4)
            if epoch:
                worst = np.argsort(-margins)
                some = worst[:1] if y[j] else np.concatenate((worst[:2], some[:2]))
            for i in np.unique(some) * (WINDOW // 2):
                bags.append(model.bag(chars[j][i:i + WINDOW]))
                labels.append(y[j])
        labels, order = np.array(labels), random.permutation(len(labels))
        for i in range(0, len(order), 64):
            model.step([bags[j] for j in order[i:i + 64]], labels[order[i:i + 64]],
                       3.0 * (1 - 0.8 * epoch / epochs))
    scorer = model.scorer()
    if not len(check):
        return ToxicityModel(scorer)
    margins = np.array([scorer.window_margins(texts[j], WINDOW).max() for j in check])
    weights = np.array([n[0] / max(1, (y == 0).sum()), n[1] / max(1, (y == 1).sum())])[y[check]]
    return ToxicityModel(scorer, *_calibrate(margins, y[check], weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, added or replaced; whole texts are scored, null counts as empty.

    Rows are scored one by one, so equal texts have equal scores.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score("text"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
