"""Pure Python reference implementations of core census logic, used to verify the Spark jobs."""

import re
import unicodedata

from tests.support.compare import read_stored_rows


def get_current_records(data_dir: str, year: int | None = None) -> list[dict]:
    rows = sorted(
        read_stored_rows(data_dir, "schools"), key=lambda row: row["record_id"]
    )
    latest = {(row["co_entidade"], row["nu_ano_censo"]): row for row in rows}
    return [
        row
        for (code, y), row in latest.items()
        if code is not None and year in (None, y)
    ]


def former_names(data_dir: str) -> dict[str, str]:
    rules = read_stored_rows(data_dir, "data_dictionary")
    return {
        alias: rule["column_name"] for rule in rules for alias in rule["former_names"]
    }


def fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.upper())
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return " ".join(re.findall("[A-Z0-9]+", unaccented))


def trigrams(name: str) -> frozenset[str]:
    return frozenset(name[i : i + 3] for i in range(len(name) - 2))


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def levenshtein(left: str, right: str) -> int:
    curr = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, curr = curr, [i]
        for j, right_char in enumerate(right):
            curr.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, curr[j] + 1)
            )
    return curr[-1]
