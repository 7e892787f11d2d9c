import unicodedata

from lousa.functions import text
from tests.support import plain_tables
from tests.support.builders import apply_column_function


def test_contains_pattern_matches_substrings_ignoring_case_but_not_accents(spark):
    expected = {
        "Colégio Integração": True,
        "INSTITUTO ALAGOAS": True,
        "SÃO JOSÉ": True,
        "ESCOLA ÍNTEGRA": False,
        "SAO JOSE": False,
        "SÃO\xa0JOSÉ": False,
        unicodedata.normalize("NFD", "SÃO JOSÉ"): False,
        None: False,
    }
    actual = apply_column_function(
        spark,
        lambda name: text.contains_pattern(name, "INTEGRA|LAGOA|são josé"),
        expected,
    )
    assert actual == list(expected.values())


def test_contains_pattern_respects_ignore_case_and_if_null(spark):
    def match_case_sensitive(name):
        return text.contains_pattern(name, r"S\wO", ignore_case=False, if_null=True)

    assert apply_column_function(spark, match_case_sensitive, ["SÃO", "são", None]) == [
        True,
        False,
        True,
    ]


def test_fold_matches_unicode_decomposition(spark):
    code_points = [*range(0x500), *range(0x1E00, 0x2200), *range(0xFB00, 0xFB07)]
    names = [f"a{chr(code)}b" for code in code_points] + ["", " - ", " E.M.  São  1º "]
    assert apply_column_function(spark, text.fold, names) == list(
        map(plain_tables.fold, names)
    )


def test_words_returns_distinct_tokens(spark):
    assert apply_column_function(spark, text.words, ["São sao, SÃO 2", "?", None]) == [
        ["SAO", "2"],
        [],
        None,
    ]


def test_fold_case_preserves_accents(spark):
    lower, upper, unaccented = apply_column_function(
        spark, text.fold_case, ["ação ς µ", "AÇÃO Σ Μ", "acao σ μ"]
    )
    assert lower == upper != unaccented


def test_special_characters_are_escaped_in_literals_and_column_names(spark):
    names = ["it's", 'a"b\\', "x.y", "`", "${path}", "ç"]
    df = spark.range(1).select(text.text_array(names).alias("a.`b`"))
    assert df.select(text.quoted("a.`b`")).first()[0] == names
