"""Language identification with averaged hashed subword embeddings (Joulin et al., EACL 2017).

Each text is represented by the mean of its byte n-gram embeddings and classified by a linear
softmax layer. Both are trained by stochastic gradient descent. A holdout set is then used to
calibrate the confidence, which increases with text length, and two rejection thresholds: one for
low-confidence predictions and one for out-of-distribution texts.
"""

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod

from clinicstar.llm.support.arrays import segment_sums
from clinicstar.llm.support.batches import (
    Columns,
    map_chunks,
    make_text_udf,
    sanitize_utf8,
    with_text_columns,
)
from clinicstar.llm.support.learning import balanced_sample
from clinicstar.llm.support.words import (
    LETTERS,
    SPACE,
    sliding_byte_view,
    concat_texts,
    to_utf8_bytes,
)
from clinicstar.sources.scratch import stage

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_EVIDENCE_SCHEMA = "logits array<double>, subwords long, familiarity double"
_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_LEARNING_RATE = 0.5
_MIN_TRAINING_STEPS = 5_000
# Train on excerpts of several lengths so that the model handles both short and long texts.
_EXCERPT_CHARS = (12, 24, 48, 96, 384)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has shape (hidden units, subword buckets)."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_trust_subwords: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of 4-grams seen in training."""
        buckets, bounds = _hash_subwords(texts)
        counts = [segment_sums(row > 0, bounds) for row in buckets]
        sums = [
            np.add.reduceat(
                sum(unit.take(row) for row in buckets), bounds[:-1], dtype=np.float64
            )
            for unit in self.embeddings
        ]
        hidden = np.column_stack(sums) / np.maximum(sum(counts), 1)[:, None]
        familiarity = (segment_sums(self.seen[buckets[-1]], bounds) + 1) / (
            counts[-1] + 1
        )
        return hidden @ self.weights, sum(counts), familiarity

    def measure(self, texts: pa.Array) -> Columns:
        logits, subword_counts, familiarity = self.evidence(texts)
        return {
            "logits": logits.tolist(),
            "subwords": subword_counts,
            "familiarity": familiarity,
        }

    def chances(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        length_scale = subword_counts / np.maximum(
            subword_counts + self.half_trust_subwords, 1
        )
        return _softmax(self.sharpness * length_scale[:, None] * logits)

    def predict(self, texts: pa.Array) -> Columns:
        logits, subword_counts, familiarity = self.evidence(texts)
        probs = self.chances(logits, subword_counts)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        lang_pred = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(lang_pred == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = (score < self.min_score) | (familiarity < self.min_familiarity)
        return {"lang_pred": lang_pred, "score": score, "rejected": rejected}


def train_language_model(
    examples: DataFrame,
    sample_rows: int = 5_000,
    epochs: int = 2,
    error_cost: float = 1.0,
    excerpt_chars: tuple[int, ...] = _EXCERPT_CHARS,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``sample_rows`` rows, balanced by language.

    The embeddings are trained on one excerpt per text for each length in ``excerpt_chars``. The
    mask of seen subwords is built from the full texts.

    One fifth of the rows is held out, untruncated, to calibrate rejection. ``error_cost`` is the
    cost of accepting a wrong prediction relative to the cost of rejecting a correct one.
    Rows with a null in either column are ignored and duplicates count once. With no training
    examples, the model predicts ``und`` for every text and rejects it.
    """
    labelled = examples.select("text", col("lang").cast("string"))
    sample = balanced_sample(labelled, "lang", sample_rows).filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    # Row numbers start at 1, so a language with fewer than five examples trains on all of them.
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    holdout_keys = stage(
        sample.withColumn("place", row_number).filter("place % 5 = 0")["label", "draw"]
    )
    training = sample.join(holdout_keys, holdout_keys.columns, "anti")
    excerpts = _sample_excerpts(training, excerpt_chars)
    if not excerpts.num_rows:
        zero_embeddings = np.zeros((1, 1 << _BUCKET_BITS), np.float32)
        return LanguageModel(
            (UNDETERMINED,), zero_embeddings, np.zeros((1, 1)), zero_embeddings[0] > 0
        )
    languages, labels = np.unique(excerpts["label"].to_pylist(), return_inverse=True)
    seen_mask = _seen_subword_mask(training)
    model = _fit_sgd(
        excerpts["text"].combine_chunks(), labels, languages.tolist(), epochs, seen_mask
    )
    holdout = sample.join(holdout_keys, holdout_keys.columns).filter(
        col("label").isin(*model.languages)
    )
    scored = (
        with_text_columns(holdout, model.measure, _EVIDENCE_SCHEMA)
        .drop("text")
        .toArrow()
    )
    return (
        _calibrate(model, scored.sort_by("draw"), error_cost)
        if scored.num_rows
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    Reads only ``text``, in full, and does not shuffle. Texts that are null or contain no letters
    are labelled ``und`` with score 0 and rejected. Ties go to the language that sorts first. Returns
    one row per input row, including duplicates, and overwrites existing columns with these names.
    """
    return with_text_columns(docs, model.predict, _PREDICTION_SCHEMA)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving all columns unchanged."""
    return docs.filter(
        ~make_text_udf(model.predict, _PREDICTION_SCHEMA)(sanitize_utf8())["rejected"]
    )


def _hash_subwords(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the byte 2-, 3- and 4-grams at each offset to buckets, or 0 if not within one word.

    A word includes its surrounding spaces, which distinguishes prefixes from suffixes.
    """
    raw, bounds = concat_texts(to_utf8_bytes(texts, fold_case=True))
    data, size = raw.translate(LETTERS), bounds[-1]
    in_word = np.frombuffer(data, np.uint8) != SPACE
    first, second, third = (in_word[offset : offset + size] for offset in range(3))
    windows = sliding_byte_view(data, "<u4")[:size].copy()
    buckets = []
    for length, is_subword in ((2, first | second), (3, second), (4, second & third)):
        ngrams = windows & np.uint32(256**length - 1)
        hashed = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
        buckets.append((hashed * is_subword).astype(np.intp))
    return buckets, bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _longest_subword_buckets(sample: pa.RecordBatch) -> Columns:
    buckets, _ = _hash_subwords(sample["text"])
    return {"bucket": np.flatnonzero(np.bincount(buckets[-1]))}


def _seen_subword_mask(sample: DataFrame) -> np.ndarray:
    """Return a boolean mask of the 4-gram buckets that occur in the sample."""
    buckets = map_chunks(
        sample.select("text"), _longest_subword_buckets, "bucket int"
    ).filter("bucket > 0")
    seen_mask = np.zeros(1 << _BUCKET_BITS, bool)
    seen_mask[buckets.distinct().toArrow()["bucket"].to_numpy()] = True
    return seen_mask


def _sample_excerpts(sample: DataFrame, lengths: tuple[int, ...]) -> pa.Table:
    with_lengths = sample.withColumn("chars", explode(lit(list(lengths))))
    max_start = greatest(F.length("text") - col("chars") + 1, lit(1))
    start = pmod(F.hash("draw", "chars"), max_start) + 1
    excerpts = with_lengths.select(
        col("text").substr(start, col("chars")).alias("text"),
        col("label").cast("string"),
        "draw",
    ).filter(col("text").rlike(_LETTER_PATTERN))
    return excerpts.toArrow().sort_by(
        [(name, "ascending") for name in excerpts.columns]
    )


def _fit_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    languages: list[str],
    epochs: int,
    seen_mask: np.ndarray,
) -> LanguageModel:
    buckets, bounds = _hash_subwords(texts)
    bags = []
    for start, end in pairwise(bounds):
        text_buckets = np.concatenate([row[start:end] for row in buckets])
        subwords, counts = np.unique(text_buckets[text_buckets > 0], return_counts=True)
        bags.append((subwords, (counts / counts.sum()).astype(np.float32)))

    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(_EMBEDDING_DIM, len(languages))).astype(np.float32)
    order = rng.permutation(max(epochs * len(bags), _MIN_TRAINING_STEPS)) % len(bags)
    for step, example_idx in enumerate(order):
        subwords, frequencies = bags[example_idx]
        hidden = frequencies @ embeddings[subwords]
        error = _softmax(hidden @ weights)
        error[labels[example_idx]] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[subwords] -= frequencies[:, None] * (weights @ error)
        weights -= hidden[:, None] * error

    # With fewer languages than hidden units, this change of basis reduces dimensions losslessly.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(tuple(languages), basis.T @ embeddings.T, weights, seen_mask)


def _calibrate(
    model: LanguageModel, holdout: pa.Table, error_cost: float
) -> LanguageModel:
    columns = ("label", "logits", "subwords", "familiarity")
    labels, logits, subword_counts, familiarity = (
        np.array(holdout[c].to_pylist()) for c in columns
    )
    labels = np.searchsorted(model.languages, labels)
    # Label smoothing prevents unbounded confidence when the holdout set has no errors.
    smoothing = 1 / (len(labels) + 2)
    num_classes = len(model.languages)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def log_likelihood(candidate: LanguageModel) -> float:
        return (
            targets * np.log(candidate.chances(logits, subword_counts) + 1e-12)
        ).sum()

    candidates = (
        replace(model, sharpness=sharpness, half_trust_subwords=half_saturation)
        for sharpness, half_saturation in product(
            np.geomspace(0.25, 8, 11), (0, 10, 30, 100, 300)
        )
    )
    model = max(candidates, key=log_likelihood)

    probs = model.chances(logits, subword_counts)
    confidence_order = np.argsort(probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    # Choose the threshold by cost: with label noise, a precision target would reject many good texts.
    rejection_gain = np.append(0, np.cumsum(np.where(is_correct, -1, error_cost)))
    rejected_indices = confidence_order[: rejection_gain.argmax()]
    return replace(
        model,
        min_score=float(
            probs[rejected_indices].max(initial=error_cost / (1 + error_cost))
        ),
        min_familiarity=float(np.quantile(familiarity, 0.01)) / 2,
    )
