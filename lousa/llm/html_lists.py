"""Ordered list markers: decimal numbers, letters or Roman numerals."""

from dataclasses import dataclass
from string import ascii_lowercase

# Roman numeral values, including subtractive pairs.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_MAX_ROMAN = 3999


@dataclass
class Numbering:
    """Counter for an ordered list. ``kind`` is its ``type``: ``a``, ``A``, ``i``, ``I`` or decimal."""

    next_number: int
    step: int
    kind: str

    def mark(self, number: int) -> str:
        """Format ``number`` as a marker and continue counting from it. Use decimal if out of range."""
        self.next_number = number + self.step
        if self.kind in ("a", "A") and number > 0:
            marker = _to_letters(number)
        elif self.kind in ("i", "I") and 0 < number <= _MAX_ROMAN:
            marker = _to_roman(number)
        else:
            marker = str(number)
        return marker.upper() if self.kind.isupper() else marker


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    roman = ""
    for numeral, value in _ROMAN_NUMERALS.items():
        n_repeats, number = divmod(number, value)
        roman += numeral * n_repeats
    return roman
