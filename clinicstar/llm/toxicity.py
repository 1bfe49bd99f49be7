"""Score toxicity by compression distance: toxic text compresses better with a toxic dictionary.

Most of a toxic document is ordinary text, so a dictionary trained on whole documents would learn
little. One zstandard dictionary is therefore trained on the words that distinguish the toxic
examples, and another on ordinary words, especially non-toxic words that resemble toxic ones.
Every window of a text is compressed with the ordinary dictionary alone, and again with the toxic
one added to it. The bytes saved are compared with a series of thresholds, whose weights are
calibrated on examples held out from dictionary training.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, pmod, when, zeroifnull

from clinicstar.llm.support.batches import Columns, map_chunks, with_text_columns
from clinicstar.llm.support.learning import balanced_sample, fit_logistic, sigmoid
from clinicstar.llm.support.words import ALPHANUMERIC, TokenizedTexts, to_utf8_bytes
from clinicstar.operators.dedup import keep_first

# Longer windows would be entropy-coded, and the resulting rounding masks savings of a few bytes.
_WINDOW_WORDS = 8
# Thresholds on bytes saved. A window is counted once for each threshold that it reaches.
_THRESHOLDS = (1, 2, 3, 5)
_NUM_FOLDS = 4
_MIN_MATCH_LENGTH = 6
_MAX_STEM_LENGTH = 10
_MAX_WORD_LENGTH = 64
# How many times more likely a term must be in toxic than in ordinary text to count as toxic.
_TOXIC_LIFT = 20
# Among ordinary words that share the same toxic n-grams, the most frequent few are sufficient.
_NUM_SIMILAR_WORDS = 8
# Zstandard stores barely compressible blocks uncompressed, which would hide small savings.
_COMPRESSIBLE_TAIL = b" " + b"\1" * 24


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=_MIN_MATCH_LENGTH,
            window_log=20,
            hash_log=18,
            chain_log=19,
            search_log=5,
        )
        compressors = []
        # The baseline zero-fills the toxic section so that ordinary text costs the same in both.
        # The later section is searched first; padding roughly equalises the match cost of the two.
        padding = bytes(len(self.ordinary))
        for toxic in (bytes(len(self.toxic)), self.toxic):
            content = bytes(8) + self.ordinary + toxic + padding
            zstd_dict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=parameters)
            compressor = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=parameters
            )
            compressors.append(compressor.compress)
        return compressors

    def savings(self, texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Yield each text's distinct windows and the bytes the toxic dictionary saves on each."""
        compress_ordinary, compress_toxic = self._compressors
        for words in _tokenize(texts):
            starts = range(0, len(words), _WINDOW_WORDS)
            windows = list(
                dict.fromkeys(b" ".join(words[i : i + _WINDOW_WORDS]) for i in starts)
            )
            padded = (b" " + window + _COMPRESSIBLE_TAIL for window in windows)
            yield windows, np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in padded]
            )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    slopes: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> Columns:
        features, worst_windows = [], []
        for windows, savings in self.dictionaries.savings(texts):
            features.append(_compression_features(savings))
            worst_windows.append(
                windows[savings.argmax()] if savings.max(initial=0) > 0 else None
            )
        return {
            "score": sigmoid(features @ self.slopes + self.intercept),
            "worst_window": worst_windows,
        }


def train_toxicity_model(
    examples: DataFrame,
    sample_rows: int = 10_000,
    vocabulary_words: int = 300_000,
    dictionary_bytes: int = 256 * 1024,
) -> ToxicityModel:
    """Train on the ``text`` and 0/1 label ``toxic`` of at most ``sample_rows`` rows.

    The dictionaries are trained on the sample's top ``vocabulary_words`` words by document
    frequency. Rows with a null in either column are ignored and duplicates count once. Without
    any toxic example every score is close to 0.
    """
    labelled = examples.select("text", (col("toxic").cast("int") > 0).alias("toxic"))
    sample = balanced_sample(labelled, "toxic", sample_rows)
    sample = sample.withColumn("fold", pmod("draw", lit(_NUM_FOLDS)))
    # Drop near-duplicates, or every rare word of a heavily duplicated toxic text would look toxic.
    hashed = with_text_columns(sample, _min_hashes, "min_hash long")
    vocabulary = _Vocabulary(
        keep_first(hashed, ["label", "min_hash"], "draw"), vocabulary_words
    )
    out_of_fold_dicts = [
        vocabulary.dictionaries(np.arange(_NUM_FOLDS) != fold, dictionary_bytes)
        for fold in range(_NUM_FOLDS)
    ]
    schema = "draw long, label boolean, weight double, evidence array<double>"
    feature_rows = map_chunks(
        sample, partial(_extract_fold_features, by_fold=out_of_fold_dicts), schema
    ).collect()
    # Always include an empty text as a non-toxic example.
    feature_rows.append((0, False, 1.0, _compression_features(np.empty(0))))
    _, labels, weights, features = map(
        np.array, zip(*sorted(feature_rows), strict=True)
    )
    final_dicts = vocabulary.dictionaries(np.ones(_NUM_FOLDS, bool), dictionary_bytes)
    return ToxicityModel(
        final_dicts, *fit_logistic(features, labels, weights, ridge=0.1)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its ``worst_window`` for review.

    Scoring uses the full text and no other column, and needs no shuffle. Null and empty texts get
    the baseline score. ``worst_window`` is the first window with the largest saving, or null if
    no window saves any bytes. Each input row, including duplicates, produces one output row.
    Existing columns with these two names are replaced.
    """
    return with_text_columns(docs, model.predict, "score double, worst_window string")


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(ALPHANUMERIC).split()
        for text in to_utf8_bytes(texts, fold_case=True)
    )


def _compression_features(savings: np.ndarray) -> list[float]:
    """Return the fraction of windows reaching each threshold, and the log-scaled window count.

    The fractions are square-rooted to stabilise their variance.
    """
    fractions = (
        np.count_nonzero(savings >= threshold) / (len(savings) + 4)
        for threshold in _THRESHOLDS
    )
    return [
        *(4 * math.sqrt(fraction) for fraction in fractions),
        math.log1p(len(savings)) / 4,
    ]


def _extract_fold_features(
    sample: pa.RecordBatch, by_fold: list[CompressionDictionaries]
) -> Columns:
    features = [
        _compression_features(savings)
        for row, fold in enumerate(sample["fold"].to_pylist())
        for _, savings in by_fold[fold].savings(sample["text"].slice(row, 1))
    ]
    return {name: sample[name] for name in ("draw", "label", "weight")} | {
        "evidence": features
    }


def _min_hashes(texts: pa.Array) -> Columns:
    """Compute one MinHash value per text, which near-duplicates are likely to share."""
    shingles, bounds = TokenizedTexts(to_utf8_bytes(texts)).shingles(3)
    min_hashes = [
        hashes.min(initial=np.iinfo(np.uint64).max)
        for hashes in np.split(shingles, bounds[1:-1])
    ]
    return {"min_hash": np.array(min_hashes)}


def _count_words(sample: pa.RecordBatch) -> Columns:
    cells = 2 * np.asarray(sample["fold"]) + np.asarray(sample["label"])
    counts = Counter(
        (word, cell)
        for words, cell in zip(_tokenize(sample["text"]), cells.tolist(), strict=True)
        for word in set(words)
        if len(word) <= _MAX_WORD_LENGTH
    )
    return {
        "word": [word for word, _ in counts],
        "cell": [cell for _, cell in counts],
        "documents": list(counts.values()),
    }


class _Vocabulary:
    """The sample's space-padded words and their document frequencies by fold and label."""

    def __init__(self, sample: DataFrame, max_words: int):
        cell_counts = (
            when(col("cell") == cell, col("documents"))
            for cell in range(2 * _NUM_FOLDS)
        )
        table = (
            map_chunks(sample, _count_words, "word binary, cell int, documents long")
            .groupBy("word")
            .agg(
                F.sum("documents").alias("documents"),
                array(*(zeroifnull(F.sum(count)) for count in cell_counts)).alias(
                    "counts"
                ),
            )
            .orderBy(desc("documents"), "word")
            .limit(max_words)
            .toArrow()
        )
        self.words = np.array(
            [b" %s " % word for word in table["word"].to_pylist()], np.bytes_
        )
        self.counts = np.asarray(table["counts"].combine_chunks().flatten()).reshape(
            -1, _NUM_FOLDS, 2
        )
        # Inflected forms are too rare to test individually, so words are also grouped by prefix.
        self.stems = [
            np.unique(self.words.astype(f"S{length}"), return_inverse=True)[1]
            for length in (
                *range(_MIN_MATCH_LENGTH - 1, _MAX_STEM_LENGTH + 1),
                _MAX_WORD_LENGTH + 2,
            )
        ]

    def dictionaries(
        self, fold_mask: np.ndarray, max_bytes: int
    ) -> CompressionDictionaries:
        ordinary_counts, toxic_counts = self.counts[:, fold_mask].sum(axis=1).T
        is_toxic = np.zeros(len(self.words), bool)
        for stem_ids in self.stems:
            stem_counts = np.bincount(stem_ids, toxic_counts), np.bincount(
                stem_ids, ordinary_counts
            )
            is_toxic |= _is_significantly_toxic(*stem_counts)[stem_ids]
        is_toxic &= toxic_counts > ordinary_counts
        toxic = self.words[is_toxic].tolist()
        ordinary = self.words[~is_toxic & (ordinary_counts > 0)].tolist()
        toxic_ngrams = frozenset(
            ngram for word in toxic for ngram in _byte_ngrams(word)
        )
        by_shared_ngrams = defaultdict(list)
        for word in ordinary:
            by_shared_ngrams[toxic_ngrams.intersection(_byte_ngrams(word))].append(word)
        hard_negatives = [
            word
            for group in by_shared_ngrams.values()
            for word in group[:_NUM_SIMILAR_WORDS]
        ]
        return CompressionDictionaries(
            _train_dictionary(toxic, max_bytes),
            _train_dictionary(hard_negatives, max_bytes),
        )


def _byte_ngrams(word: bytes) -> Iterator[bytes]:
    return (
        word[i : i + _MIN_MATCH_LENGTH]
        for i in range(len(word) - _MIN_MATCH_LENGTH + 1)
    )


def _is_significantly_toxic(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Flag terms with high toxic lift that are significant after multiple-testing correction."""
    prior_odds = (toxic_counts.sum() + 1) / (ordinary_counts.sum() + 1)
    expected_ordinary = (toxic_counts + ordinary_counts) / (1 + prior_odds)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        for observed, expected in (
            (toxic_counts, prior_odds * expected_ordinary),
            (ordinary_counts, expected_ordinary),
        )
    )
    is_significant = log_likelihood_ratio > math.log1p(np.count_nonzero(toxic_counts))
    return is_significant & (toxic_counts > _TOXIC_LIFT * prior_odds * ordinary_counts)


def _train_dictionary(words: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, or concatenate the words if there are too few to train on."""
    segment_bytes = 256
    if sum(map(len, words)) < 4 * segment_bytes:
        return b"".join(words)
    trained = zstandard.train_dictionary(
        max_bytes, words, k=segment_bytes, d=8, split_point=1.0
    )
    return trained.as_bytes()
