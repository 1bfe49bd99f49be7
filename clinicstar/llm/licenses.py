"""Detect licence statements with ordered regex rules.

Running hundreds of regexes on every text is too slow, so each rule has a keyword and a single
vectorised lookup of the text's words selects the candidate rules. Detections often overlap, such as
"General Public License" within "Lesser General Public License". Nested detections are dropped;
partial overlaps are resolved by highest confidence, then by rule order.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clinicstar.llm.license_rules import RULES, Rule
from clinicstar.llm.support.batches import Columns, with_text_columns
from clinicstar.llm.support.words import (
    ALPHANUMERIC,
    SPACE,
    TokenizedTexts,
    to_utf8_bytes,
)

_PHRASE_CONFIDENCE = 0.9
_DETECTIONS_SCHEMA = (
    "array<struct<label string, start long, end long, confidence double>>"
)


class Detection(NamedTuple):
    """A match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    confidence: float


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan the full ``text`` with ``rules`` and add ``n_words``, ``detections`` and ``phrase_hits``.

    ``phrases`` maps literal phrases to labels. Every occurrence is reported in ``phrase_hits``
    and is never suppressed. Words are runs of letters and digits, with A-Z lower-cased, and their
    offsets are zero-based. Null and empty texts yield zero words and empty lists. Returns one row
    per input row, including duplicates, and overwrites existing columns with these three names.
    """
    schema = f"n_words long, detections {_DETECTIONS_SCHEMA}, phrase_hits {_DETECTIONS_SCHEMA}"
    phrase_rules = [
        _build_phrase_rule(phrase, label) for phrase, label in (phrases or {}).items()
    ]
    rule_set = _RuleSet(rules)
    phrase_rule_set = _RuleSet(phrase_rules)

    def scan_batch(texts: pa.Array) -> Columns:
        words = TokenizedTexts(to_utf8_bytes(texts), ALPHANUMERIC)
        hashes = pa.array(words.hashes())
        return {
            "n_words": words.counts,
            "detections": [
                resolve_overlaps(matches) for matches in rule_set.matches(words, hashes)
            ],
            "phrase_hits": [
                _sort_by_position(matches)
                for matches in phrase_rule_set.matches(words, hashes)
            ],
        }

    return with_text_columns(docs, scan_batch, schema)


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Resolve overlapping detections, then drop unlabelled ones. Input must be in rule order."""
    outermost, max_end = [], 0
    for idx in sorted(
        range(len(detections)), key=lambda i: _detection_sort_key(detections[i])
    ):
        if detections[idx].end > max_end:
            outermost.append(idx)
            max_end = detections[idx].end
    selected, covered_offsets = [], set()
    for idx in sorted(outermost, key=lambda i: (-detections[i].confidence, i)):
        span = range(detections[idx].start, detections[idx].end)
        if covered_offsets.isdisjoint(span):
            covered_offsets.update(span)
            selected.append(detections[idx])
    return _sort_by_position(detection for detection in selected if detection.label)


def _detection_sort_key(detection: Detection) -> tuple:
    return detection.start, -detection.end, -detection.confidence


def _sort_by_position(detections: Iterable[Detection]) -> list[Detection]:
    return sorted(detections, key=_detection_sort_key)


def _build_phrase_rule(phrase: str, label: str) -> Rule:
    words = [word.decode() for word in phrase.encode().translate(ALPHANUMERIC).split()]
    if not words:
        raise ValueError(f"the phrase {phrase!r} has no words")
    return Rule(label, max(words, key=len), " ".join(words), _PHRASE_CONFIDENCE)


class _RuleSet:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            rules_by_keyword[rule.keyword.encode()].append(rule_idx)
        self._keyword_hashes = TokenizedTexts(
            list(rules_by_keyword), ALPHANUMERIC
        ).hashes()
        self._gated_rules = list(rules_by_keyword.values())
        if len(self._keyword_hashes) != len(rules_by_keyword):
            raise ValueError("a keyword must be a single word")

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        """Compiled patterns. Each consumes only the leading space, so matches can overlap."""
        return [re.compile(f" (?=({rule.pattern}) )".encode()) for rule in self._rules]

    def matches(self, words: TokenizedTexts, hashes: pa.Array) -> list[list[Detection]]:
        """Return all detections for each text, in rule order."""
        keyword_indices = pc.index_in(hashes, pa.array(self._keyword_hashes))
        text_indices = (
            np.searchsorted(
                words.bounds, np.flatnonzero(keyword_indices.is_valid()), "right"
            )
            - 1
        )
        candidate_rules = defaultdict(set)
        for text_idx, keyword_idx in zip(
            text_indices.tolist(), keyword_indices.drop_null().to_pylist(), strict=True
        ):
            candidate_rules[text_idx].update(self._gated_rules[keyword_idx])
        detections = [[] for _ in words.counts]
        for text_idx, rule_indices in candidate_rules.items():
            padded_text = b" %s " % words.phrase(
                words.bounds[text_idx], words.counts[text_idx]
            )
            detections[text_idx] = list(self._search(padded_text, sorted(rule_indices)))
        return detections

    def _search(
        self, padded_text: bytes, rule_indices: list[int]
    ) -> Iterator[Detection]:
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == SPACE)
        for rule_idx in rule_indices:
            rule = self._rules[rule_idx]
            for match in self._patterns[rule_idx].finditer(padded_text):
                start, end = space_offsets.searchsorted(
                    [match.start(), match.end(1)]
                ).tolist()
                yield Detection(rule.label, start, end, rule.confidence)
