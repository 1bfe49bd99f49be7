"""Size-limited sampling of training data, and logistic regression for estimating probabilities."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, shiftrightunsigned, xxhash64

from clinicstar.llm.support.batches import sanitize_utf8
from clinicstar.llm.support.tables import attach
from clinicstar.sources.scratch import stage


def hash_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def balanced_sample(examples: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``text``, ``label``) pairs, roughly balanced by label.

    ``weight`` is the number of examples that a sampled row represents, and ``draw`` is a hash of
    its text for splitting the sample. Rows with a null label or text are dropped. The sample is
    independent of row order and partitioning.
    """
    df = examples.select(
        sanitize_utf8().alias("text"), col(label_col).alias("label")
    ).dropna()
    label_counts = stage(df.groupBy("label").count())
    rows_per_label = max_rows / max(label_counts.count(), 1)
    weight = greatest(col("count") / rows_per_label, lit(1.0))
    sample = stage(
        attach(df, label_counts, ["label"])
        .filter(hash_uniform("text") * weight < 1)
        .select(
            "text",
            "label",
            weight.alias("weight"),
            xxhash64(lit(1), "text").alias("draw"),
        )
        .distinct()
    )
    # Enforce the row limit on the hashes to avoid collecting the texts in a single task.
    cutoff = sample.select("draw").orderBy("draw").offset(max_rows).first()
    return sample if cutoff is None else sample.filter(col("draw") < cutoff.draw)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a weighted ridge logistic regression using damped Newton steps.

    Returns the coefficients and the intercept.
    """
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    weights = weights * len(weights) / max(weights.sum(), 1)
    penalty = np.append(np.full(features.shape[1], ridge), ridge / 100)

    def loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + penalty @ candidate**2 / 2

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (weights * (probs - labels)) + penalty * coefs
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return coefs[:-1], float(coefs[-1])
