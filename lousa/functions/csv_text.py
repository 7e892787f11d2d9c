"""Column expressions for parsing and formatting the census CSV dialect.

Text is Latin-1, fields are separated by ``;`` and lines end in LF or CRLF. A field that starts
with ``"`` extends to its closing quote, may contain separators and line breaks, and escapes a
quote as ``""``. Any other quote, a bare CR and the backslash are literal characters. Whitespace is
not trimmed. Numbers use a decimal comma and no thousands separator. Use a ``Dialect`` to override
the encoding, field separator and decimal mark.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values parsed as null. Matching is case-sensitive and applies to the whole field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

# Bit flags for the candidate types in schema inference, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The separator and decimal mark must be single ASCII characters.

    ``encoding`` names an ASCII-compatible Python codec. When reading it may be ``None``: each file
    is then decoded as UTF-8, with any BOM stripped, falling back to Latin-1 if any byte is invalid.
    """

    separator: str = ";"
    encoding: str | None = "ISO-8859-1"
    decimal_mark: str = ","

    def __post_init__(self):
        for char in (self.separator, self.decimal_mark):
            if (
                len(char) != 1
                or not char.isascii()
                or char.isalnum()
                or char in '"\r\n'
            ):
                raise ValueError(f"{char!r} cannot separate fields or decimals")

    @property
    def quote_pattern(self) -> str:
        """Regex matching a complete quoted field or a literal quote within a field."""
        field_char = rf"[^{_escape_regex(self.separator)}\n]"
        return rf'(?:"(?<!{field_char}"){_QUOTED_CONTENT_PATTERN}"|(?<={field_char})")'

    @property
    def record_pattern(self) -> str:
        """Regex matching a record, excluding its line ending."""
        return rf'(?:[^"\r\n]++|{self.quote_pattern}|\r(?!\n))++'


CENSUS_DIALECT = Dialect()


def split_records(text: Column | str, dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Split ``text`` into raw records, dropping line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(dialect.record_pattern), 0)


def split_fields(record: Column, dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Split a record into unquoted fields, using a cheaper plain split if it has no quotes."""
    separator = _escape_regex(dialect.separator)
    field_pattern = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{separator}]*+){separator}'
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.separator)), F.lit(field_pattern), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator)
    )


def is_overlong(fields: Column, n_columns: Column) -> Column:
    """Return whether there is a non-empty field after the header's last column."""
    n_extra = F.size(fields) - n_columns
    return (n_extra > 0) & (
        F.array_join(F.slice(fields, n_columns + 1, n_extra), "") != ""
    )


def is_valid_header(header: Column) -> Column:
    """Return whether the header is non-null and has no duplicate names, ignoring case."""
    n_distinct = F.size(F.array_distinct(uppercase_header(header)))
    return header.isNotNull() & (n_distinct == F.size(header))


def uppercase_header(header: Column | str) -> Column:
    """Uppercase the header names for case-insensitive column lookup."""
    return F.transform(header, lambda name: F.upper(name))


def is_null_token(field: Column) -> Column:
    """Return whether a field is one of the ``NULL_TOKENS``."""
    return field.isin(*NULL_TOKENS)


def without_null_token(field: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(~is_null_token(field), field)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and digits as ``bigint``; return null if invalid or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def parse_integers(fields: Column) -> Column:
    """Apply ``parse_integer`` to an array of fields whose missing values are already null.

    A direct cast is equivalent if the array has only digits and signs, so one regex check per
    array is usually enough.
    """
    can_cast = F.array_join(fields, "").rlike(r"\A[0-9+-]*+\z")
    parsed_elementwise = F.transform(fields, parse_integer)
    return F.when(can_cast, fields.try_cast("array<bigint>")).otherwise(
        parsed_elementwise
    )


def parse_decimal(text: Column, dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Parse an integer or decimal as ``double``.

    Invalid values return null, such as 1.5, 1.234,5 and 12F in the census dialect.
    """
    return F.when(
        text.rlike(rf"\A[+-]?[0-9]++{_escape_regex(dialect.decimal_mark)}[0-9]++\z"),
        F.replace(text, F.lit(dialect.decimal_mark), F.lit(".")).try_cast("double"),
    ).otherwise(parse_integer(text).cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as ``boolean``; return null otherwise."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_field(
    field: Column, data_type: str, dialect: Dialect = CENSUS_DIALECT
) -> Column:
    """Parse a field as ``data_type``. Null tokens and invalid values become null."""
    parsers = {
        "bigint": parse_integer,
        "double": lambda text: parse_decimal(text, dialect),
        "boolean": parse_boolean,
        "string": without_null_token,
    }
    return parsers[data_type](field)


def compatible_type_mask(field: Column, dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Return a bitmask of a field's compatible types for ``inferred_type``, or null if missing."""
    return (
        F.when(field.isNull() | is_null_token(field), None)
        .when(
            parse_integer(field).isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(parse_decimal(field, dialect).isNotNull(), _TYPE_BITS["double"])
        .when(parse_boolean(field).isNotNull(), _TYPE_BITS["boolean"])
        .otherwise(0)
    )


def representative_records(
    records: Column | str, dialect: Dialect = CENSUS_DIALECT
) -> Column:
    """Normalize and deduplicate records without changing any column's ``inferred_type``.

    The value of a run of up to 18 digits never affects the type, except in null tokens such as
    ``1.#IND``. Neither does the content of text longer than any null token. Both are replaced
    with placeholders before deduplication.
    """
    short_number = r"(?<![0-9])[0-9]{1,18}+(?![0-9]|\.#)"
    long_text = rf'[A-Za-z][^{_escape_regex(dialect.separator)}"]{{{max(map(len, NULL_TOKENS))},}}+'

    def normalize_record(record: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(record, short_number, "0"), long_text, "x"
        )

    return F.array_distinct(F.transform(records, normalize_record))


def telling_fields(fields: Column) -> Column:
    """Reduce an array of fields to a representative subset with the same ``inferred_type``.

    Up to 18 digits always fit in a ``bigint``, so a column of only such values needs one check.
    """
    concatenated = F.array_join(fields, "")
    are_short = F.array_join(fields, ";").rlike(r"\A(?:[0-9]{0,18}+;)*+[0-9]{0,18}+\z")
    are_integers = are_short & ~concatenated.contains(";")
    return F.when(are_integers, F.array(F.array_max(fields))).otherwise(
        F.array_distinct(fields)
    )


def inferred_type(type_mask: Column | str) -> Column:
    """Infer a column's type by aggregating the ``compatible_type_mask`` of its fields.

    Return the first of bigint, double and boolean that is compatible with every value. Fall back
    to string if there is no common type or the column has no values.
    """
    common_mask = F.bit_and(type_mask)
    candidates = [
        F.when(common_mask.bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def format_field(
    value: Column, data_type: str, dialect: Dialect = CENSUS_DIALECT
) -> Column:
    """Format a value as a CSV field.

    Null becomes an empty string. For Latin-1 output, unencodable characters become ``?``.
    """
    if data_type == "string":
        if dialect.encoding == CENSUS_DIALECT.encoding:
            value = F.regexp_replace(value, r"[^\x00-\xFF]", "?")
        text = _quote_if_needed(value, dialect)
    elif data_type == "double":
        text = F.replace(
            _format_decimal(value), F.lit("."), F.lit(dialect.decimal_mark)
        )
        if dialect.decimal_mark == dialect.separator:
            text = _quote_if_needed(text, dialect)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def _escape_regex(char: str) -> str:
    return "\\" + char


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*+)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _quote_if_needed(text: Column, dialect: Dialect) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(
        text.rlike(rf'[{_escape_regex(dialect.separator)}"\r\n]'), quoted
    ).otherwise(text)


def _format_decimal(value: Column) -> Column:
    """Format a double in fixed-point notation at full precision; NaN and infinities become null."""
    value_str = value.cast("string")
    n_decimals = F.length(
        F.regexp_extract(value_str, r"\.([0-9]+)", 1)
    ) - F.substring_index(value_str, "E", -1).try_cast("int")
    fixed_point = F.printf(
        F.format_string("%%.%df", F.greatest(n_decimals, F.lit(1))), value
    )
    return F.when(value_str.contains("E"), fixed_point).when(
        value_str.contains("."), value_str
    )
