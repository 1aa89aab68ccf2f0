"""Whiten embedding vectors: uncorrelated components of unit variance.

Equal vectors are grouped first. The covariance is fitted over the distinct ones,
each weighing one or as much as it has copies, and each is whitened once; the
result is then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shift_audit.session import saved

# Steps into which a unit of a vector's entry is divided.
STEPS = 256
# Entries are held within this bound after scaling, so that sums stay exact.
LARGEST = (1 << 31) - 1
# A vector with more than this share of all rows is joined apart; there are fewer than 1,000.
COMMON_SHARE = 0.001
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``terms`` of each batch's vectors and weights, added up over all of them.

    Each task adds up its own batches, so tasks shuffle as many numbers as one batch
    gives, and the driver gets as many.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = terms(_matrix(batch[0]), batch[1].to_numpy()).ravel() + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.astype(np.float64)})

    parts = vectors.select(column, "weight").mapInArrow(partial, "cell long, total double")
    cells = dict(parts.groupBy("cell").agg(F.sum("total")).collect())
    return np.array([cells[k] for k in range(len(cells))])


def _covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of a column of equally long vectors.

    Two passes, since the vectors are centred before they are multiplied.
    """
    sums = _summed(vectors, column, lambda x, weight: np.append(weight @ x, weight.sum()))
    n, sums = int(sums[-1]), sums[:-1]
    products = _summed(vectors, column, lambda x, weight: ((x - sums / n) * weight[:, None]).T @ (x - sums / n))
    return n, sums, products.reshape(len(sums), len(sums)) / n


def _scaled(entry: Column) -> Column:
    steps = F.floor(entry.cast("double") * STEPS)
    return F.greatest(F.least(steps, F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")


def whiten(embeddings: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """Each row's first whitened components, numbered from 1 by falling variance.

    ``embeddings`` has a vec_id and an embedding, whose entries are rounded down to
    1/256. Rows whose vector is null or holds a null, NaN or infinite entry are left
    out; shorter vectors are filled up with zeros. With ``by_copies`` a vector weighs as
    much as it has rows in the fit, otherwise one. Repeated rows and ids are all
    returned, other columns are not read, and no rows give no rows.

    ``n`` is the weight of the fit, ``deviation`` the exact sum of (n*x - S)^2 over the
    dimensions, with S the weighted sums (null beyond a long), ``explained`` the share
    of all variance, and ``identity_error`` how far the covariance of the whitened
    fit is from the identity. A component without variance has null values.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    valid = embeddings.select("vec_id", "embedding").filter(F.col("embedding").isNotNull() & finite)
    dimensions, rows = valid.agg(F.max(F.size("embedding")), F.count("*")).first()
    if not dimensions:
        return spark.createDataFrame([], RESULT)
    x = F.transform("embedding", _scaled)
    filled = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size(x)))
    scaled = valid.select("vec_id", filled.alias("x"))
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    distinct = scaled.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight)
    distinct = saved(distinct, "distinct-vectors")

    n, totals, covariance = _covariance(distinct, "x")
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    has_variance = variances > np.finfo(float).eps * dimensions * max(variances[0], 0)
    used = int(has_variance.sum())
    to_white = axes[:, :used] / np.sqrt(variances[:used])
    mean, sums = totals / n, totals.astype(np.int64)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch[0])
            size = ((float(n) * x - sums) ** 2).sum(axis=1)
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            white = (x - mean) @ to_white
            offsets = np.arange(len(x) + 1, dtype=np.int32) * used
            yield pa.RecordBatch.from_pydict(
                {
                    "x": batch[0],
                    "copies": batch[1],
                    "weight": batch[2],
                    "deviation": pa.array(deviation, mask=size >= 2.0**63),
                    "white": pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                }
            )

    schema = "x array<long>, copies long, weight long, deviation long, white array<double>"
    result = saved(distinct.mapInArrow(whitened, schema), "whitened-vectors")
    error = None
    if used:
        error = float(np.abs(_covariance(result, "white")[2] - np.eye(used)).max())

    values = result.select("x", "copies", "deviation", "white")
    common = F.broadcast(values.filter(F.col("copies") > COMMON_SHARE * rows))
    others = scaled.join(common.select("x"), "x", "left_anti").join(values, "x")
    shares = [float(v / np.trace(covariance)) if ok else None for v, ok in zip(variances, has_variance)]
    parts = F.array(
        *[
            F.struct(
                F.lit(k + 1).alias("component"),
                F.get("white", F.lit(k)).alias("whitened"),
                F.lit(share).cast("double").alias("explained"),
            )
            for k, share in enumerate(shares)
        ]
    )
    return (
        scaled.join(common, "x")
        .unionByName(others)
        .select("vec_id", "deviation", F.explode(parts).alias("part"))
        .select(
            "vec_id",
            "part.component",
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "part.whitened",
            "part.explained",
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
