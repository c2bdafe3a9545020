"""Detect licenses by streaming each text through a suffix automaton of templates and chaining the long matches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    concat,
    lit,
    nvl,
    sort_array,
    transform,
)

from dockcast.llm.license_templates import FAMILY_PHRASES, NOTICES, Template
from dockcast.llm.suffix_automaton import Match, SuffixAutomaton
from dockcast.llm.tasks import CachedBroadcast, map_texts
from dockcast.llm.text import ALPHANUMERIC_TABLE, Words

_SPANS_SCHEMA = "array<struct<label: string, start: bigint, stop: bigint, covered: bigint, coverage: double>>"


class Span(NamedTuple):
    """A word range ``[start, stop)`` matching ``covered`` words of a template, or the fraction ``coverage`` of it."""

    label: str
    start: int
    stop: int
    covered: int
    coverage: float


@dataclass(frozen=True)
class LicenseRules:
    """Templates and matching thresholds. All phrase matches are reported; overlapping notices are resolved by rank.

    Matches of at least ``least_match`` words are chained across gaps of up to ``most_gap`` words. A chain must cover
    ``least_coverage`` of its template. Templates of at most ``exact_up_to`` words must match in full, because every
    word is significant.
    """

    phrases: tuple[Template, ...] = FAMILY_PHRASES
    notices: tuple[Template, ...] = NOTICES
    least_match: int = 4
    most_gap: int = 20
    least_coverage: float = 0.6
    exact_up_to: int = 12


def scan_licenses(
    docs: DataFrame,
    rules: LicenseRules = LicenseRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``mentions`` and ``notices`` spans, their ``labels``, and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The score is the maximum
    of ``coverage * (1 - 0.5 ** (covered / 2))`` over all spans. Texts without spans, including null and empty ones, get
    empty lists and a score of 0. Ties between notices for the same words are broken alphabetically by label. Each row
    is scanned independently and in full, including long and duplicate rows, without a shuffle. Other columns are not
    read, and empty input returns no rows.
    """
    scanner = CachedBroadcast(docs.sparkSession, _LicenseScanner(rules))
    schema = f"n_words bigint, mentions {_SPANS_SCHEMA}, notices {_SPANS_SCHEMA}"
    spans = concat("mentions", "notices")
    scores = transform(
        spans, lambda span: span["coverage"] * (1 - F.pow(0.5, span["covered"] / 2))
    )
    return map_texts(
        docs, lambda texts: scanner.get().scan(texts), schema, keep
    ).withColumns(
        {
            "labels": sort_array(array_distinct(spans["label"])),
            "score": nvl(array_max(scores), lit(0.0)),
        }
    )


class _LicenseScanner:
    """Matches texts against a suffix automaton built from the word ids of all templates."""

    def __init__(self, rules: LicenseRules):
        self._rules = rules
        self._templates = rules.phrases + rules.notices
        tokenized = [
            template.text.encode().translate(ALPHANUMERIC_TABLE).split()
            for template in self._templates
        ]
        self._sizes = list(map(len, tokenized))
        if min([rules.least_match, *self._sizes]) < 2:
            raise ValueError("Templates and matches need at least two words")
        word_to_id: dict[bytes, int] = {}
        sequences = [
            [word_to_id.setdefault(word, len(word_to_id)) for word in words]
            for words in tokenized
        ]
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._automaton = SuffixAutomaton(sequences, rules.least_match)
        self._pairs = [
            left << 32 | right
            for sequence in sequences
            for left, right in zip(sequence, sequence[1:])
        ]

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, mentions and notices of each text."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        word_ids = (
            pc.index_in(words.array(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for row, start, stop in self._stretches(word_ids, words.bounds):
            matches[row] += self._automaton.matches(
                word_ids[start:stop].tolist(), start - int(words.bounds[row])
            )
        return [
            np.diff(words.bounds),
            list(map(self._mentions, matches)),
            list(map(self._notices, matches)),
        ]

    def _stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row, start, stop) for each run of template bigrams. Multi-word matches only occur in these runs."""
        is_known_bigram = np.zeros(len(word_ids) + 1, bool)
        candidates = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        is_known_bigram[candidates + 1] = np.isin(
            word_ids[candidates] << 32 | word_ids[candidates + 1], self._pairs
        )
        is_known_bigram[offsets] = False
        boundaries = np.flatnonzero(np.diff(is_known_bigram))
        starts = boundaries[::2]
        stops = boundaries[1::2] + 1
        return zip(
            (np.searchsorted(offsets, starts, "right") - 1).tolist(),
            starts.tolist(),
            stops.tolist(),
        )

    def _mentions(self, matches: list[Match]) -> list[Span]:
        return [
            Span(self._templates[template_id].label, start, start + length, length, 1.0)
            for template_id, start, _, length in matches
            if template_id < len(self._rules.phrases)
            and length == self._sizes[template_id]
        ]

    def _notices(self, matches: list[Match]) -> list[Span]:
        """Select notice spans using non-maximum suppression.

        Related licenses share most of their wording, so a span is dropped if higher-ranked spans overlap more than
        half of it.
        """
        by_template = defaultdict(list)
        for match in matches:
            if match.source >= len(self._rules.phrases):
                by_template[match.source].append(match)
        candidates = [
            span
            for template_id, group in by_template.items()
            for span in self._chains(template_id, group)
        ]
        covered_positions, notices = set(), []
        for span in sorted(
            candidates, key=lambda span: (-span.covered * span.coverage, span)
        ):
            if (
                2 * len(covered_positions.intersection(range(span.start, span.stop)))
                <= span.stop - span.start
            ):
                covered_positions.update(range(span.start, span.stop))
                notices.append(span)
        return sorted(notices, key=lambda span: span.start)

    def _chains(self, template_id: int, matches: list[Match]) -> Iterator[Span]:
        """Yield the best chain ending at each match, if it meets the coverage threshold.

        Chains are collinear: each match must advance in both the text and the template.
        """
        rules = self._rules
        size = self._sizes[template_id]
        chains: list[tuple[Match, int, int]] = []
        for match in sorted(matches, key=lambda match: match.start + match.length):
            covered, start = match.length, match.start
            for prev_match, prev_covered, prev_start in reversed(chains):
                text_gap = match.start - prev_match.start - prev_match.length
                if text_gap > rules.most_gap:
                    break
                n_added = match.length + min(
                    0, text_gap, match.offset - prev_match.offset - prev_match.length
                )
                if n_added > 0 and prev_covered + n_added > covered:
                    covered = prev_covered + n_added
                    start = prev_start
            chains.append((match, covered, start))
            if covered >= size * (
                1 if size <= rules.exact_up_to else rules.least_coverage
            ):
                yield Span(
                    self._templates[template_id].label,
                    start,
                    match.start + match.length,
                    covered,
                    covered / size,
                )
