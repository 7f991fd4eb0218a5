"""Toxicity classifier that does not mind which group a text mentions.

A logistic model over hashed words and word stems. For labelled texts that mention a group, a
counterfactual copy names another group instead, and training penalises any difference between
the scores of the two. A term that merely keeps bad company in the labels then gains no weight of
its own, and neutral mentions are not flagged.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.features import BUCKETS, held_out, labelled_sample, word_buckets
from larkspur.llm.quality_classifier import score
from larkspur.llm.text import read_table

ship_with_tasks(__name__)

#: Terms of one line stand for each other in counterfactual texts.
IDENTITIES = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)
#: Labelled documents the model learns from, at most.
SAMPLE = 8_000
STEM = 4
STEPS, RATE = 150, 0.15
#: Weight of the largest word that training ignores, and of differences between counterfactuals.
SPARSITY, FAIRNESS = 2e-3, 5.0
#: Toxic texts are rare; each counts as much as so many others.
RARE = 5.0
THRESHOLD = 0.5

_OTHER = {term: line[(i + 1) % len(line)] for line in IDENTITIES for i, term in enumerate(line)}
_MENTION = re.compile(r"\b(" + "|".join(_OTHER) + r")\b", re.IGNORECASE)


def counterfactual(text: str | None) -> str | None:
    """``text`` with each identity term replaced by the next of its kind; None without any."""
    swapped, n = _MENTION.subn(lambda m: _OTHER[m[0].lower()], text or "")
    return swapped if n else None


class Model:
    """Logistic model over the buckets of a text's words and stems."""

    def __init__(self, bias: float, weights):
        self.bias, self.weights = bias, weights

    def score(self, texts: list[str | None]):
        import numpy as np

        total = np.array([self.weights[word_buckets(t, STEM)].sum() if t else 0.0 for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30)))


def fit(buckets: list[list[int]], swapped: list[list[int] | None], labels: list[float], fairness: float = FAIRNESS) -> Model:
    """Fits a model; ``swapped`` has the buckets of each text's counterfactual, where it has one.
    Without any labels the model scores every text 0.5."""
    import numpy as np

    model = Model(0.0, np.zeros(BUCKETS))
    if not labels:
        return model
    pairs = [i for i, other in enumerate(swapped) if other is not None]
    sets = [*buckets, *(swapped[i] for i in pairs)]
    lengths = [len(b) for b in sets]
    owner = np.repeat(np.arange(len(sets)), lengths)
    seen, places = np.unique(np.concatenate([np.array(b, np.int64) for b in sets]), return_inverse=True)
    target, n = np.array(labels), len(labels)
    weights, steps, bias_step = np.zeros(len(seen)), np.full(len(seen), 1e-8), 1e-8
    for _ in range(STEPS):
        odds = model.bias + np.bincount(owner, weights[places], len(sets))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = np.zeros(len(sets))
        error[:n] = (p[:n] - target) * np.where(target > 0, RARE, 1.0)
        apart = 2 * fairness * (odds[pairs] - odds[n:])
        np.add.at(error, pairs, apart)
        error[n:] -= apart
        gradient = np.bincount(places, error[owner], len(seen)) / n
        steps += gradient**2
        rate = RATE / np.sqrt(steps)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SPARSITY, 0)
        slope = float(error[:n].mean())
        bias_step += slope**2
        model.bias -= RATE * slope / bias_step**0.5
    model.weights[seen] = weights
    return model


def _examples(batches):
    for batch in batches:
        texts = batch.column("text").to_pylist()
        others = [counterfactual(t) for t in texts]
        kind = pa.list_(pa.int32())
        columns = [
            batch.column("label"),
            pa.array([word_buckets(t, STEM) for t in texts], kind),
            pa.array([None if t is None else word_buckets(t, STEM) for t in others], kind),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["label", "buckets", "swapped"])


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", rows: int = SAMPLE) -> Model:
    """A model fitted on at most ``rows`` labelled documents, none of them held out."""
    sample = labelled_sample(docs, labels, target, rows)
    found = sample.mapInArrow(_examples, "label double, buckets array<int>, swapped array<int>").toArrow()
    return fit(found["buckets"].to_pylist(), found["swapped"].to_pylist(), found["label"].to_pylist())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every row of the ``documents`` table, learned from the ``labels`` table."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, train(docs, read_table(spark, folder, "labels"))).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
