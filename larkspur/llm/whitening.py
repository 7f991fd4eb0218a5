"""Whitening of embeddings: the directions of greatest variance, scaled to unit variance.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each step
multiplies X by a short vector v and its transpose by the long result u, all previous directions
taken out of both; what remains is a small bidiagonal matrix whose singular values and vectors
give the deviations and components of X.

The long vectors are never stored. Each u is X times some short vector, so its products with X and
with the others follow from short vectors kept here, and a step is one pass over the data: every
block of rows adds its share of X'Xv.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur._executor import ship_with_tasks
from larkspur.llm.text import read_table
from larkspur.workspace import new_run_folder

ship_with_tasks(__name__)

COMPONENTS = 4
#: Entries are multiplied by this and rounded down to whole numbers.
SCALE = 256
#: Entries of a block of vectors.
BLOCK = 1 << 20
#: Error of a component, as a share of the largest deviation, at which its search ends.
TOLERANCE = 1e-13
#: Deviations below this share of the largest are rounding errors, not components.
NOTHING = 1e-7

_WHITENED = "id long, component int, deviation long, whitened double"


@dataclass
class Whitening:
    """A fitted transformation. ``mean`` and ``components`` (one a row) are in the units of the
    whole numbers; ``deviations`` are the standard deviations along the components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, x) of every usable row, x being the entries as whole numbers.

    Left out are null and empty vectors, those with a null or non-finite entry, and those whose
    length is not the most frequent one (of equally frequent ones, the greatest)."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    own = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))
    own = own.filter((F.size("x") > 0) & ~F.exists("x", bad))
    lengths = own.groupBy(F.size("x").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return own.filter(F.size("x") == (common or 0)).select("id", F.transform("x", lambda c: F.floor(SCALE * c)).alias("x"))


def _matrix(column) -> np.ndarray:
    """A list column as a matrix, a vector a row."""
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _blocks(batches):
    for batch in batches:
        x = _matrix(batch.column("x"))
        step = max(1, BLOCK // max(1, x.shape[1]))
        for at in range(0, len(x), step):
            part = x[at : at + step]
            columns = [pa.array([len(part)]), pa.array([part.tobytes()]), pa.array([part.sum(axis=0).tolist()])]
            yield pa.RecordBatch.from_arrays(columns, names=["n", "block", "sums"])


def _partial_sums(share, mean: np.ndarray):
    """Sums over all blocks of ``share`` of a block's centred rows, as (place, value)."""

    def run(batches):
        total = 0.0
        for batch in batches:
            for block in batch.column("block"):
                rows = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean))
                total = total + share(rows - mean)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    return run


def _summed(blocks: DataFrame, share, mean: np.ndarray) -> np.ndarray:
    parts = blocks.select("block").mapInArrow(_partial_sums(share, mean), "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found["value"].to_numpy()


def _without(v: np.ndarray, others: np.ndarray, products: np.ndarray | None = None) -> np.ndarray:
    """``v`` less its share of each row of ``others``, taken out twice for full precision. What a
    share is follows from the inner products with ``products``, by default ``others`` themselves."""
    for _ in range(2):
        v = v - (others if products is None else products) @ v @ others
    return v


def bidiagonalise(
    product, size: int, wanted: int, apart: np.ndarray, least: float = 0.0, scale: float = 0.0
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Largest singular values of X, and their right vectors as rows, among those orthogonal to the
    rows of ``apart``. ``product(v)`` gives X'Xv and the squared length of Xv.

    Ends once the first ``wanted`` are exact to TOLERANCE, or the largest is seen to stay below
    ``least``, or with all there are; the last value tells whether these are all. ``scale`` is the
    largest singular value known.
    """
    # Rows of right are v; each u is X times a row of lefts, and X'u is a row of backs.
    right, lefts, backs = (np.zeros((0, size)) for _ in range(3))
    diagonal, above = [], []
    start = _without(np.random.default_rng(len(apart)).normal(size=size), apart)
    v = _without(product(start)[0], apart)  # leaves out what X maps to zero
    if np.linalg.norm(v) <= (NOTHING * scale) ** 2:
        return np.zeros(0), right, True
    while len(right) + len(apart) < size:
        v = v / np.linalg.norm(v)
        right = np.vstack((right, v))
        w = _without(v, lefts, backs)
        back, square = product(w)
        alpha = square**0.5
        scale = max(scale, alpha)
        if alpha <= NOTHING * scale:
            right = right[:-1]
            break
        diagonal.append(alpha)
        lefts, backs = np.vstack((lefts, w / alpha)), np.vstack((backs, back / alpha))
        v = _without(backs[-1], np.vstack((apart, right)))
        beta = float(np.linalg.norm(v))
        left, values, rows = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if beta <= 1e-12 * scale:
            break
        errors = beta * np.abs(left[-1, :wanted])
        if len(values) >= wanted and (errors <= TOLERANCE * scale).all() or values[0] + errors[0] < least:
            return values, rows @ right, False
        above.append(beta)
    if not len(right):
        return np.zeros(0), right, True
    _, values, rows = np.linalg.svd(np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1))
    return values, rows @ right, len(right) + len(apart) == size


def components(product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, fewer if its rank is less, and their vectors.

    One start finds a single direction of several with equal deviations. So the search is repeated
    orthogonal to all found, until it brings nothing that belongs among them."""
    values, vectors = np.zeros(0), np.zeros((0, size))
    while True:
        least = values[wanted - 1] if len(values) >= wanted else 0.0
        sought = 1 if len(values) else wanted
        found, rows, all_ = bidiagonalise(product, size, sought, vectors, least, max(values, default=0.0))
        new = np.flatnonzero(found[: wanted if all_ else sought] > least)
        values, vectors = np.concatenate((values, found[new])), np.vstack((vectors, rows[new]))
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
        if all_ or not len(new):
            return values[:wanted], vectors[:wanted]


def fit(vectors: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Fits a whitening to the distinct vectors in column x; None where there are none."""
    spark = vectors.sparkSession
    at = f"{new_run_folder(spark, 'whitening')}/blocks"
    distinct = vectors.select("x").distinct()
    distinct.mapInArrow(_blocks, "n long, block binary, sums array<long>").write.parquet(at)
    blocks = spark.read.parquet(at)
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    each = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    sums = each.toArrow().sort_by("place")["value"].to_numpy()
    mean = sums / n

    def product(v: np.ndarray) -> tuple[np.ndarray, float]:
        def share(rows):
            along = rows @ v
            return np.append(along @ rows, along @ along)

        total = _summed(blocks, share, mean)
        return total[:-1], float(total[-1])

    variance = float(_summed(blocks, lambda rows: np.array([np.square(rows).sum()]), mean)[0]) / n
    values, rows = components(product, len(mean), wanted)
    deviations = values / n**0.5
    scaled = rows.T / deviations if len(rows) else rows.T
    error = 0.0
    if len(rows):
        centre = _summed(blocks, lambda rows: (rows @ scaled).sum(axis=0), mean) / n
        spread = lambda z: (z.T @ z).ravel()
        covariance = _summed(blocks, lambda rows: spread(rows @ scaled - centre), mean).reshape(len(rows), -1) / n
        error = float(np.abs(covariance - np.eye(len(rows))).max())
    return Whitening(int(n), sums, rows, deviations, variance, error)


def _projected(model: Whitening):
    n, sums, mean, scaled = model.n, model.sums, model.mean, model.components.T / model.deviations
    count = scaled.shape[1]

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            if not len(x):
                continue
            far = n * x - sums
            total = np.square(far).sum(axis=1)
            fits = np.square(n * x.astype(float) - sums).sum(axis=1) < 2.0**63
            white = (x - mean) @ scaled
            columns = [
                pa.array(np.repeat(batch.column("id").to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.repeat(total, count), mask=np.repeat(~fits, count)),
                pa.array(white.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component: id, component (from 1, by falling variance), n (distinct
    vectors), deviation (n^2 times the squared distance from their mean, exact), whitened, explained
    (share of the whole variance) and identity_error (how far the whitened covariance is from the
    identity).

    Vectors become whole numbers first, and copies count once in mean and covariance but each has
    its rows. See ``whole_vectors`` for rows left out. There are fewer components where the vectors
    span fewer directions, so none where all are equal; an empty table gives an empty result. A
    deviation of 2^63 or more is null. Only the named columns are read, so others cannot clash.
    """
    own = whole_vectors(vectors, key, vector)
    model = fit(own, wanted)
    if model is None or not len(model.components):
        rows = own.sparkSession.createDataFrame([], _WHITENED)
        n, explained, error = 0, F.lit(None).cast("double"), 0.0
    else:
        rows = own.mapInArrow(_projected(model), _WHITENED)
        shares = [F.lit(float(d**2 / model.variance)) for d in model.deviations]
        n, explained, error = model.n, F.get(F.array(*shares), F.col("component") - 1), model.identity_error
    return rows.select(
        "id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of the ``embeddings`` table along its four main components."""
    return whiten(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
