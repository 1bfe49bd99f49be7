"""Document quality scoring with hierarchical empirical Bayes over hosts and their paths.

A classifier scores each text, and the scores are aggregated by path and by host. A host's rate of
high-quality documents is shrunk toward the corpus rate, and a path's toward its host's, each with
a Beta prior whose strength is estimated from the between-group variance. The path's leave-one-out
posterior then replaces the classifier's prior. A borderline text therefore scores lower on a spam
site and higher on a high-quality site, while a site with a single document has no effect.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    tanh,
    try_divide,
)

from clinicstar.llm.support.arrays import (
    changes,
    distinct,
    parent_indices,
    salt_hashes,
    segment_sums,
)
from clinicstar.llm.support.batches import Columns, with_text_columns
from clinicstar.llm.support.learning import balanced_sample, fit_logistic
from clinicstar.llm.support.words import TokenizedTexts, concat_texts, to_utf8_bytes
from clinicstar.operators.skew import lookup
from clinicstar.sources.scratch import stage

_SYMBOLS = "#$%&*+<=>@\\^_|~"
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    _SYMBOLS,
    "\n",
)
_NUM_FEATURES = len(_CHARACTER_KINDS) + 5
# Quantiles used as knots in each feature's piecewise linear response.
_KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Prior strength is a pseudo-count from 1 up to this cap, reached when groups do not differ.
_MAX_PRIOR_STRENGTH = 1e6
# Keeps the site prior away from 0 and 1 so that the text always affects the score.
_SITE_PRIOR_EPSILON = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A piecewise linear logistic classifier; ``prior`` is the positive rate in training."""

    knots: np.ndarray
    slopes: np.ndarray
    intercept: float
    prior: float

    def evidence(self, texts: pa.Array) -> Columns:
        """Return each text's log-likelihood ratio of high versus low quality."""
        log_odds = (
            _piecewise_linear_basis(_extract_features(texts), self.knots) @ self.slopes
            + self.intercept
        )
        return {"evidence": log_odds - _logit(self.prior)}


def train_quality_model(examples: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Train on the ``text`` and binary ``quality`` label of at most ``sample_rows`` rows.

    Rows with a null in either column are ignored, and duplicates count once. With no examples,
    the model is uninformative and every score is 0.5.
    """
    labelled = examples.select(
        "text", (col("quality").cast("int") > 0).alias("quality")
    )
    sample = balanced_sample(labelled, "quality", sample_rows)
    features_df = with_text_columns(
        sample, _extract_feature_batch, "features array<double>"
    )
    rows = sorted(features_df.select("draw", "label", "weight", "features").collect())
    if not rows:
        return QualityModel(
            np.zeros((2, _NUM_FEATURES)), np.zeros(_NUM_FEATURES), 0.0, 0.5
        )
    _, labels, weights, features = map(np.array, zip(*rows, strict=True))
    knots = np.quantile(features, (0, *_KNOT_QUANTILES, 1), axis=0)
    prior = float((weights @ labels + 1) / (weights.sum() + 2))
    return QualityModel(
        knots,
        *fit_logistic(_piecewise_linear_basis(features, knots), labels, weights, 0.03),
        prior,
    )


def url_host(url: Column | str) -> Column:
    """Extract the lowercase URL host without a ``www.`` or ``m.`` prefix, or null if missing."""
    host = regexp_extract(
        lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return nullif(regexp_replace(host, r"^(?:www|m)\.", ""), lit(""))


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return regexp_extract(url, r"://[^/?#]*/([^/?#]*)/", 1)


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column | str, path: Column | str
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, for each row of ``docs``.

    ``text_score`` is that probability from the full text alone. ``host_prior`` and ``path_prior``
    are estimated from the other documents. Null text is treated as empty. A null host falls back
    to the corpus prior, and a null path to the host prior. Duplicate rows are each counted and get
    equal scores. No other column is read, so column names cannot collide.
    """
    inputs = docs.select("doc_id", "text", host, path).toDF(
        "doc_id", "text", "host", "path"
    )
    scored = stage(
        with_text_columns(inputs, model.evidence, "evidence double").select(
            col("doc_id").cast("bigint"),
            col("host").cast("string"),
            col("path").cast("string"),
            "evidence",
            _sigmoid(col("evidence") + _logit(model.prior)).alias("text_score"),
        )
    )
    # Sum as decimals so that the result does not depend on row order.
    positives = F.sum(col("text_score").cast("decimal(10,9)"))
    stats = stage(
        scored.groupBy("host", "path").agg(
            count("*").alias("n"), positives.alias("good")
        )
    )
    corpus_prior = (
        stats.agg(((F.sum("good") + model.prior) / (F.sum("n") + 1))).first()[0]
        or model.prior
    )
    hosts = stage(
        stats.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.sum("n").alias("host_n"),
            F.sum("good").cast("double").alias("host_good"),
        )
    )
    paths = stats.dropna().withColumn("good", col("good").cast("double"))

    host_n, host_positives, n, positives = map(
        col, ("host_n", "host_good", "n", "good")
    )
    host_strength = _estimate_prior_strength(
        hosts, host_n, host_positives, lit(corpus_prior)
    )
    # Each path is compared with, and shrunk toward, the posterior mean of the rest of its host.
    sibling_mean = _posterior_mean(
        host_n - n, host_positives - positives, lit(corpus_prior), host_strength
    )
    path_strength = _estimate_prior_strength(
        lookup(paths, hosts, ["host"]).filter(host_n > n), n, positives, sibling_mean
    )

    text_score = col("text_score")
    host_mean = _posterior_mean(
        host_n - 1, host_positives - text_score, lit(corpus_prior), host_strength
    )
    host_prior = coalesce(host_mean, lit(corpus_prior))
    # Apply less shrinkage when the rest of the host has little data.
    effective_strength = 1 / (1 / path_strength + 1 / (host_strength + host_n - n))
    path_prior = coalesce(
        _posterior_mean(
            n - 1, positives - text_score, sibling_mean, effective_strength
        ),
        host_prior,
    )
    site_log_odds = log(
        (path_prior + _SITE_PRIOR_EPSILON) / (1 - path_prior + _SITE_PRIOR_EPSILON)
    )
    return lookup(
        lookup(scored, hosts, ["host"], "left"), paths, ["host", "path"], "left"
    ).select(
        "doc_id",
        _sigmoid(col("evidence") + site_log_odds).alias("score"),
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _posterior_mean(
    n: Column, positives: Column, prior: Column, strength: Column | float
) -> Column:
    """Return the Beta posterior mean, given a prior pseudo-count of ``strength`` documents."""
    return (positives + strength * prior) / (n + strength)


def _estimate_prior_strength(
    groups: DataFrame, n: Column, positives: Column, prior: Column
) -> float:
    """Estimate Beta-binomial prior strength by the method of moments; overdispersion lowers it."""
    variance = prior * (1 - prior)
    excess_variance = F.sum((positives - n * prior) ** 2 / n - variance)
    max_excess = F.sum((n - 1) * variance)
    correlation = (
        groups.filter(n > 1).agg(try_divide(excess_variance, max_excess)).first()[0]
    )
    return max(1 / max(round(correlation or 0, 9), 1 / _MAX_PRIOR_STRENGTH) - 1, 1.0)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute word count, mean word length, three repetition ratios and character class ratios."""
    raw = to_utf8_bytes(texts)
    words = TokenizedTexts(raw)
    counts = np.maximum(words.counts, 1)
    hashes = words.hashes()
    repeats_previous = ~changes(salt_hashes(hashes, parent_indices(words.bounds)))
    trigrams, trigram_offsets = words.shingles(3)
    repeated_trigrams = np.diff(
        trigram_offsets - distinct(trigrams, trigram_offsets)[1]
    )
    data, text_offsets = concat_texts(raw)
    char_masks = (
        np.frombuffer(
            data.translate(bytes(chr(code) in char_class for code in range(256))), bool
        )
        for char_class in _CHARACTER_KINDS
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(segment_sums(words.ends - words.starts, words.bounds) / counts),
            segment_sums(repeats_previous, words.bounds) / counts,
            np.diff(distinct(hashes, words.bounds)[1]) / counts,
            repeated_trigrams / counts,
            *(
                segment_sums(mask, text_offsets) / np.diff(text_offsets)
                for mask in char_masks
            ),
        ]
    )


def _extract_feature_batch(texts: pa.Array) -> Columns:
    return {"features": _extract_features(texts).tolist()}


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 0.01
    )
    return np.clip(scaled, 0, 1).reshape(len(features), -1)
