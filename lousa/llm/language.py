"""Language identification using rank-order n-gram profiles.

A *profile* lists the most frequent character n-grams (n = 1 to 3) in the lowercased words of a text
or language, by descending frequency; a space marks a word boundary. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import chunks, rowwise_arrow_udf, find_run_starts
from lousa.llm.documents import unnest_rows, utf8, nest_rows
from lousa.operators.ordering import top_k_per_group
from lousa.session import collect_metadata

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into one integer, using this many bits per code point.
_BITS_PER_CHAR = 21
_CHAR_MASK = (1 << _BITS_PER_CHAR) - 1
_WORD_BOUNDARY = ord(" ")
_CHARS_PER_BATCH = 1 << 20
_TRAINING_CHUNK_BYTES = 8 * 1024 * 1024


def learn_profiles(examples: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Build an n-gram profile for each ``lang`` from the full ``text`` of all its rows.

    Rows with a null ``lang`` or no words are ignored. Frequency ties are broken by n-gram length
    and then by code points.
    """
    word_char_mask = _word_character_mask()

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _TRAINING_CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang)).to_pylist()
                ngrams, counts = _count_ngrams(
                    b" ".join(texts).decode(errors="replace"), word_char_mask
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    ngram_counts = (
        examples.filter("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), utf8("text").alias("text"))
        .mapInArrow(count_partition_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = top_k_per_group(
        ngram_counts, ["lang"], [F.desc("n"), "gram"], size, "rank"
    )
    profiles = top_ngrams.groupBy("lang").agg(
        F.expr("sort_array(collect_list((rank, gram))).gram")
    )
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(collect_metadata(profiles, "languages"))
    }


def identify_language(
    documents: DataFrame, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the top ``size`` n-grams of the full ``text``.

    Also adds ``score``: 1 if every n-gram has the same rank in the language profile, and 0 if none
    appears in it. Ties go to the language that sorts first. The result is ``und`` with score 0 if
    the text is null or has no letters, or if ``profiles`` is empty.
    """
    predictions = nest_rows(documents, _predict_language(profiles, size))
    return unnest_rows(
        predictions, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )


def keep_known_languages(
    documents: DataFrame,
    profiles: Profiles,
    min_score: float,
    size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Return, unchanged, the rows with an identified language scoring at least ``min_score``."""
    is_known = (F.col("guess.lang") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return unnest_rows(
        nest_rows(documents, _predict_language(profiles, size)).filter(is_known)
    )


def _predict_language(profiles: Profiles, size: int) -> Column:
    word_char_mask = _word_character_mask()
    languages = sorted(profiles)
    encoded_profiles = [
        np.array([_encode_ngram(ngram) for ngram in profiles[lang]], int)
        for lang in languages
    ]
    vocabulary = np.unique(np.concatenate([*encoded_profiles, [sys.maxsize]]))
    max_penalty = max([size, *map(len, encoded_profiles)])
    # One row per n-gram, plus a final out-of-vocabulary row. Missing n-grams get the maximum penalty.
    ranks = np.full((len(vocabulary), len(languages)), size + max_penalty, np.int32)
    for lang_index, ngrams in enumerate(encoded_profiles):
        ranks[vocabulary.searchsorted(ngrams), lang_index] = np.arange(len(ngrams))

    def predict(text_bytes: bytes) -> tuple[str, float]:
        text = text_bytes.decode(errors="replace")
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, word_char_mask)
        profile = ngrams[(-counts).argsort(stable=True)[:size]]
        vocab_indices = vocabulary.searchsorted(profile)
        vocab_indices[vocabulary[vocab_indices] != profile] = -1
        rank_diffs = np.abs(ranks[vocab_indices].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, max_penalty).sum(axis=1)
        nearest = distances.argmin()
        return languages[nearest], 1 - distances[nearest] / (max_penalty * len(profile))

    return rowwise_arrow_udf(predict, "lang string, score double")(utf8("text")).alias(
        "guess"
    )


def _count_ngrams(
    text: str, word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct encoded n-grams of ``text`` in ascending order, and their counts.

    Only trigrams are sorted. Shorter n-grams are trigram prefixes, so their counts are rolled up.
    """
    padded = f" {text.lower()}  "
    trigrams = trigram_counts = np.empty(0, np.int64)
    for start in range(0, len(padded) - 2, _CHARS_PER_BATCH):
        batch = padded[start : start + _CHARS_PER_BATCH + 2]
        codes = np.frombuffer(batch.encode("utf-32-le"), "<u4").astype(np.int64)
        codes[~word_char_mask[codes]] = _WORD_BOUNDARY
        encoded = (
            codes[:-2] << 2 * _BITS_PER_CHAR | codes[1:-1] << _BITS_PER_CHAR | codes[2:]
        )
        encoded, counts = _sum_ngram_counts(np.sort(encoded), np.ones_like(encoded))
        if start:
            encoded = np.append(trigrams, encoded)
            counts = np.append(trigram_counts, counts)
            order = encoded.argsort()
            encoded, counts = _sum_ngram_counts(encoded[order], counts[order])
        trigrams, trigram_counts = encoded, counts
    bigrams, bigram_counts = _sum_ngram_counts(
        trigrams >> _BITS_PER_CHAR, trigram_counts
    )
    unigrams, unigram_counts = _sum_ngram_counts(
        bigrams >> _BITS_PER_CHAR, bigram_counts
    )
    is_within_word = np.concatenate(
        [
            unigrams != _WORD_BOUNDARY,
            bigrams != (_WORD_BOUNDARY << _BITS_PER_CHAR | _WORD_BOUNDARY),
            (trigrams >> _BITS_PER_CHAR & _CHAR_MASK) != _WORD_BOUNDARY,
        ]
    )
    return (
        np.concatenate([unigrams, bigrams, trigrams])[is_within_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[is_within_word],
    )


def _sum_ngram_counts(
    sorted_ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(sorted_ngrams)
    return sorted_ngrams[starts], np.add.reduceat(counts, starts)


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _BITS_PER_CHAR * index
        for index, character in enumerate(reversed(ngram))
    )


def _decode_ngram(ngram: int) -> str:
    return (
        _decode_ngram(ngram >> _BITS_PER_CHAR) + chr(ngram & _CHAR_MASK)
        if ngram
        else ""
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of Unicode letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)
