import unicodedata
from collections import Counter

import pytest

from lousa.llm import language, queries
from tests.llm import corpus
from tests.support.compare import assert_same_rows

EXAMPLES = [
    (1, "The weather is rather nice, and the children are outside.", "en"),
    (2, "Where is the other one?", "en"),
    (3, "Das Wetter ist schön und die Kinder spielen draußen.", "de"),
    (4, "Сегодня хорошая погода", "ru"),
    (5, "Unlabelled words teach nothing", None),
    (6, None, "no text"),
    (7, "12 34", "no words"),
]


def reference_profile(text: str, size: int) -> list[str]:
    words = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
    ).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_detect_language(
    text: str | None, profiles, size: int, penalty: int
) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_profile = reference_profile(text, size)
    distance, lang = min(
        (
            sum(
                abs(p.index(g) - rank) if g in p else penalty
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, p in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    return language.learn_profiles(corpus.make_documents_df(spark, EXAMPLES), size=60)


def test_profiles_rank_ngrams_by_frequency_across_labelled_rows(profiles):
    assert profiles == {
        lang: reference_profile(
            " ".join(row[1] for row in EXAMPLES if row[2] == lang), 60
        )
        for lang in ("de", "en", "ru")
    }


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    late_switch_row = (8, "the other " * 110_000 + "хорошая погода " * 400_000)
    rows = [*EXAMPLES, late_switch_row, *corpus.make_edge_case_rows()]
    input_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    result = language.identify_language(input_df, profiles, size=25)
    corpus.assert_preserves_columns(result, "lang_pred", "score")
    expected = [
        (row[0], *reference_detect_language(row[1], profiles, 25, 60)) for row in rows
    ]
    assert expected[len(EXAMPLES)][1] == "ru"
    assert_same_rows(result.select("doc_id", "lang_pred", "score"), expected)


def test_filters_out_unknown_languages(spark, profiles):
    docs = corpus.make_documents_df(
        spark, enumerate(["the other weather", "日本語", "1234", None])
    )
    assert_same_rows(
        language.keep_known_languages(docs, profiles, 0.3).select("doc_id"), [(0,)]
    )
    assert language.keep_known_languages(docs, {}, 0).isEmpty()


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    predictions = predictions.join(queries.read_documents(spark, data_dir), "doc_id")
    n_predictions, accuracy = predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_predictions > 200 and accuracy > 0.98
