"""Quality classifier: a factorisation machine over hashed words and statistics of structure.

The score of a text is a linear model plus the interactions of all pairs of its features, each
pair weighted by the product of two short vectors. The sum over all pairs equals half the square
of the sum less the sum of squares, so scoring takes time linear in the number of features.

The machine is fitted on a bounded sample of labelled documents and then applied to every text
where it lies.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.features import BUCKETS, STATISTICS, held_out, labelled_sample, statistics, word_buckets
from larkspur.llm.text import read_table

ship_with_tasks(__name__)

#: Labelled documents the machine learns from, at most.
SAMPLE = 2_500
RANK = 4
STEPS, RATE, DECAY = 80, 0.1, 1e-4
#: A text with at least this score counts as good.
THRESHOLD = 0.3


def _vector(text: str | None) -> tuple[list[int], list[float]]:
    """Features of a text: places and values. Words share a total weight of one."""
    buckets = word_buckets(text)
    weight = len(buckets) ** -0.5 if buckets else 0.0
    return buckets + [BUCKETS + i for i in range(len(STATISTICS))], [weight] * len(buckets) + statistics(text)


class Machine:
    """A fitted factorisation machine. ``scales`` holds mean and deviation of each statistic."""

    def __init__(self, bias: float, weights, factors, scales):
        self.bias, self.weights, self.factors, self.scales = bias, weights, factors, scales

    def scaled(self, places, values):
        """``values`` with statistics in deviations from their mean."""
        import numpy as np

        values = values.copy()
        own = places >= BUCKETS
        mean, deviation = self.scales[:, places[own] - BUCKETS]
        values[own] = np.clip((values[own] - mean) / deviation, -5, 5)
        return values

    def raw(self, places, values, starts):
        """Log-odds of the texts whose features begin at ``starts``, and the sum of each factor."""
        import numpy as np

        odds, sums = self.bias + np.add.reduceat(self.weights[places] * values, starts), []
        for factor in self.factors:
            parts = factor[places] * values
            sums.append(np.add.reduceat(parts, starts))
            odds += 0.5 * (sums[-1] ** 2 - np.add.reduceat(parts**2, starts))
        return odds, sums

    def score(self, texts: list[str | None]):
        import numpy as np

        places, values, starts = flatten([_vector(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.raw(places, self.scaled(places, values), starts)[0], -30, 30)))


def flatten(vectors: list[tuple[list[int], list[float]]]):
    """Places and values of all vectors end to end, and where each begins; none may be empty."""
    import numpy as np

    starts = np.cumsum([0, *(len(p) for p, _ in vectors)])[:-1]
    places = np.concatenate([np.array(p, np.int64) for p, _ in vectors])
    return places, np.concatenate([np.array(v, np.float32) for _, v in vectors]), starts


def fit(vectors: list[tuple[list[int], list[float]]], labels: list[float]) -> Machine:
    """Fits a machine by gradient descent with a step per parameter (Adagrad). Without any labels
    it scores every text 0.5."""
    import numpy as np

    size, n = BUCKETS + len(STATISTICS), len(STATISTICS)
    machine = Machine(0.0, np.zeros(size, np.float32), np.zeros((RANK, size), np.float32), np.array([[0.0] * n, [1.0] * n]))
    if not labels:
        return machine
    places, values, starts = flatten(vectors)
    facts = values[places >= BUCKETS].reshape(-1, n)
    machine.scales = np.array([facts.mean(axis=0), np.maximum(facts.std(axis=0), 0.01)])
    values = machine.scaled(places, values)
    target, lengths = np.array(labels, np.float32), np.diff([*starts, len(places)])
    seen, short = np.unique(places, return_inverse=True)  # only features that occur have gradients
    # Rows of parameters: the weights, then the factors. Factors of words never seen stay zero.
    rows = np.random.default_rng(0).normal(0, 0.01, (1 + RANK, len(seen))).astype(np.float32)
    rows[0] = 0
    steps, bias_step = np.full(rows.shape, 1e-6), 1e-6
    small = Machine(0.0, rows[0], rows[1:], machine.scales)
    for _ in range(STEPS):
        odds, sums = small.raw(short, values, starts)
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        each = np.repeat(error / len(target), lengths) * values
        for i, row in enumerate(rows):
            slope = each * (np.repeat(sums[i - 1], lengths) - row[short] * values) if i else each
            gradient = np.bincount(short, slope, len(seen)) + DECAY * row / len(seen)
            steps[i] += gradient**2
            row -= RATE * gradient / np.sqrt(steps[i])
        bias_step += float(error.mean()) ** 2
        small.bias -= RATE * float(error.mean()) / bias_step**0.5
    machine.bias, machine.weights[seen], machine.factors[:, seen] = small.bias, rows[0], rows[1:]
    return machine


def _vectors(batches):
    for batch in batches:
        places, values = zip(*(_vector(t.as_py()) for t in batch.column("text"))) if batch.num_rows else ((), ())
        columns = [batch.column("label"), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["label", "places", "values"])


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = SAMPLE) -> Machine:
    """A machine fitted on at most ``rows`` labelled documents, none of them held out."""
    sample = labelled_sample(docs, labels, target, rows)
    found = sample.mapInArrow(_vectors, "label double, places array<int>, values array<float>").toArrow()
    vectors = list(zip(found["places"].to_pylist(), found["values"].to_pylist()))
    return fit(vectors, found["label"].to_pylist())


def _scorer(machine):
    def run(batches):
        model = cloudpickle.loads(machine.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds the memory of the features
                part = batch.slice(at, 256)
                score = pa.array(model.score(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("id"), score], names=["id", "score"])

    return run


def score(docs: DataFrame, machine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) of every row; ``machine`` is anything with a ``score`` of a list of texts.

    Scores lie between 0 and 1 and depend on the text alone: null and empty texts get the same
    one, and repeated rows get equal ones. An empty table gives an empty result.
    """
    # Its class travels with it, as executors may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(machine))
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return own.mapInArrow(_scorer(shared), "id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of the ``documents`` table, learned from the ``labels`` table."""
    docs = read_table(spark, folder, "documents")
    machine = train(docs, read_table(spark, folder, "labels"))
    scored = score(docs, machine).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
