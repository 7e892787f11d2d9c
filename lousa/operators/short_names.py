"""Exact edit-distance join for names too short to guarantee a shared trigram.

A *pattern* is a name with ``?`` wildcards. A probe name generates the patterns reachable by edits,
with ``?`` for each inserted or substituted character. An indexed name generates patterns by masking
a few of its characters. Two names share a pattern only if they are within the edit distance limit.
"""

from itertools import combinations
from string import ascii_letters

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.session import create_metadata_df

# In a template, the n-th of these letters is a placeholder for the n-th character of a name.
_POSITION_SYMBOLS = ascii_letters


def join_by_edit_pattern(
    probes: DataFrame,
    index: DataFrame,
    max_length: int,
    max_edits: int,
    include_unrelated: bool,
) -> DataFrame:
    """Pair each ``item`` with every ``other_item`` within edit distance ``max_edits``.

    Both sides have ``item``, ``scope``, ``name`` and ``length``. Only probes of up to
    ``max_length`` characters are matched. A pair appears once per shared ``pattern``. Pairs that
    need an edit for every character are excluded unless ``include_unrelated`` is set.
    """
    edit_templates = [
        (length, template)
        for length in range(1, max_length + 1)
        for template, cost in _generate_edit_templates(length, max_edits).items()
        if include_unrelated or cost < max(length, len(template))
    ]
    mask_templates = [
        (
            length,
            "".join(
                "?" if i in masked else _POSITION_SYMBOLS[i] for i in range(length)
            ),
        )
        for length in range(1, max_length + max_edits + 1)
        for n_masked in range(max_edits + 1)
        for masked in combinations(range(length), n_masked)
    ]
    index_patterns = _patterns(index, mask_templates).withColumnRenamed(
        "item", "other_item"
    )
    # Size estimates ignore the pattern fan-out, so force a sort-merge join to prevent a broadcast.
    return _patterns(probes, edit_templates).join(
        index_patterns.hint("merge"), ["scope", "pattern"]
    )


def _generate_edit_templates(length: int, max_edits: int) -> dict[str, int]:
    """Map each template reachable within ``max_edits`` edits to its minimum edit count."""
    costs = {_POSITION_SYMBOLS[:length]: 0}
    for cost in range(1, max_edits + 1):
        for template in list(costs):
            for i in range(len(template) + 1):
                for suffix in (
                    "?" + template[i:],
                    "?" + template[i + 1 :],
                    template[i + 1 :],
                ):
                    costs.setdefault(template[:i] + suffix, cost)
    return costs


def _patterns(names: DataFrame, templates: list[tuple[int, str]]) -> DataFrame:
    """Expand each name into patterns using the data-independent templates for its length."""
    templates_df = create_metadata_df(
        names.sparkSession, templates, "length int, template string"
    )
    return names.join(F.broadcast(templates_df), "length").selectExpr(
        "item", "scope", f"translate(template, '{_POSITION_SYMBOLS}', name) AS pattern"
    )
