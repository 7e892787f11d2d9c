"""Detect short license notices in text using fuzzy matching.

Texts and notices are normalized to words joined by single spaces. A word is a run of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased. A notice that allows k edits is split into
k + 1 *seeds*, so any match must contain at least one seed exactly. One Aho-Corasick automaton finds
all seeds, and fuzzy matching runs only around those hits. No shuffle is required.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import rowwise_arrow_udf
from lousa.llm.documents import unnest_rows, utf8, nest_rows


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Common license names and well-known phrases from their standard notices.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 3),
    LicenseNotice("epl", "eclipse public license", 3),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by", "cc by 4.0", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc-by-sa", "under cc by-sa", 1),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nc", "under cc by-nc", 1),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-nd", "under cc by-nd", 1),
    LicenseNotice("cc0", "cc0 1.0 universal", 2),
    LicenseNotice("unlicense", "free and unencumbered software", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_SCAN_SCHEMA = """n_words bigint, notices array<struct<
    label: string, phrase: string, first_word: bigint, start: bigint, end: bigint,
    edits: int, score: double
>>"""
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_WORD = re.compile("[^ ]+")


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: LicenseNotice


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in the full ``text``, ordered by position.

    Matches cover whole words. Each has the notice's ``label`` and ``phrase``, its ``first_word``
    index, its ``start`` and exclusive ``end`` character offsets in the original text (all
    zero-based), its edit distance (``edits``), and a ``score``: the unedited fraction of the phrase.
    A match is dropped in favor of an overlapping one with fewer edits, so exact matches are always
    reported. Null or empty text has no words and no notices.
    """
    scan_udf = rowwise_arrow_udf(_Scanner(notices).scan, _SCAN_SCHEMA)
    scanned = nest_rows(documents, scan_udf(utf8("text")).alias("scan"))
    return unnest_rows(
        scanned, n_words=F.col("scan.n_words"), notices=F.col("scan.notices")
    )


class _Scanner:
    """Matches notices using a seed automaton and one fuzzy regex per notice and edit distance."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("there are no notices to look for")
        self._phrases, self._patterns = {}, {}
        occurrences_by_seed = defaultdict(list)
        for notice in notices:
            phrase = b" ".join(
                notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
            ).decode()
            n_seeds = notice.max_edits + 1
            if not 1 <= n_seeds <= len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} cannot take {notice.max_edits} edits"
                )
            boundaries = [len(phrase) * n // n_seeds for n in range(n_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                occurrences_by_seed[phrase[start:end]].append((notice, end - 1))
            self._phrases[notice] = phrase
            self._patterns[notice] = [
                regex.compile(rf"(?:{regex.escape(phrase)}){{e<={edits}}}(?<! )(?= )")
                for edits in range(n_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in occurrences_by_seed.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and matched notices, conforming to ``_SCAN_SCHEMA``."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        search_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = _resolve_overlaps(
            sorted(self._verify(search_text, self._locate(search_text)))
        )
        if not matches:
            return len(words), []
        word_starts = [word.start() for word in _WORD.finditer(search_text)]
        word_spans = [
            word.span() for word in _WORD.finditer(normalized.decode(errors="replace"))
        ]
        results = []
        for edits, start, end, notice in sorted(matches, key=lambda match: match.start):
            first_word = bisect_left(word_starts, start)
            last_word = bisect_left(word_starts, end) - 1
            score = 1 - edits / len(self._phrases[notice])
            span = word_spans[first_word][0], word_spans[last_word][1]
            results.append(
                (notice.label, notice.phrase, first_word, *span, edits, score)
            )
        return len(words), results

    def _locate(self, search_text: str) -> set[tuple[LicenseNotice, int]]:
        """Return candidate (notice, start offset) pairs from seed hits, aligned to word starts."""
        return {
            (notice, start)
            for seed_end, occurrences in self._seeds.iter(search_text)
            for notice, offset in occurrences
            for start in range(
                max(seed_end - offset - notice.max_edits, 1),
                min(seed_end - offset + notice.max_edits + 1, len(search_text)),
            )
            if search_text[start - 1] == " "
        }

    def _verify(
        self, search_text: str, candidates: set[tuple[LicenseNotice, int]]
    ) -> Iterator[_Match]:
        for notice, start in candidates:
            max_end = start + len(self._phrases[notice]) + notice.max_edits + 1
            for edits, pattern in enumerate(self._patterns[notice]):
                if match := pattern.match(search_text, start, max_end):
                    yield _Match(edits, start, match.end(), notice)
                    break


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Drop matches that overlap a selected one with fewer edits. Input must be sorted by edits."""
    min_edits_by_offset: dict[int, int] = {}
    selected = []
    for match in matches:
        offsets = range(match.start, match.end)
        if all(
            min_edits_by_offset.get(offset, match.edits) == match.edits
            for offset in offsets
        ):
            min_edits_by_offset.update(dict.fromkeys(offsets, match.edits))
            selected.append(match)
    return selected
