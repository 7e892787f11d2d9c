"""The publisher's data dictionary, and reading census CSV by its rules."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lousa.functions.text import quoted, text_array
from lousa.session import collect_metadata
from lousa.sources import census_csv
from lousa.sources.tables import read_table

# What can be wrong with a record, gravest first.
FAULTS = ("overlong", "bad_type", "missing", "out_of_domain")


@dataclass(frozen=True)
class ColumnRule:
    """What the dictionary says about one column. Limits are inclusive; ``None`` sets none.

    ``labels`` has the allowed codes with their meanings, or is ``None`` if any value is allowed.
    """

    name: str
    data_type: str
    is_required: bool = False
    min_value: float | None = None
    max_value: float | None = None
    former_names: tuple[str, ...] = ()
    labels: dict[int, str | None] | None = None

    def tests(self, value: str) -> Iterator[tuple[str, str]]:
        """The name of each test that applies, and the SQL under which ``value`` fails it.

        Text is held to limits where it spells a number, and to the plain spelling of codes.
        """
        if self.is_required:
            yield "not_null", f"{value} IS NULL"
        number, codes = value, map(str, self.labels or ())
        if self.data_type == "string":
            number, codes = f"try_cast(replace({value}, ',', '.') AS DOUBLE)", map(
                repr, codes
            )
        limits = {"<": self.min_value, ">": self.max_value}
        if beyond := [
            f"{number} {s} double('{n}')" for s, n in limits.items() if n is not None
        ]:
            yield "in_range", " OR ".join(beyond)
        if self.labels:
            yield "accepted_values", f"{value} NOT IN ({', '.join(codes)})"
        elif self.labels is not None:
            yield "accepted_values", f"{value} IS NOT NULL"


@dataclass(frozen=True)
class Dictionary:
    """The rules of all census columns. There is one per column, so they become part of the plan."""

    rules: Sequence[ColumnRule]

    @classmethod
    def from_table(cls, data_dictionary: DataFrame) -> "Dictionary":
        """Read the ``data_dictionary`` table."""
        return cls(
            [
                _parse_column_rule(row)
                for row in collect_metadata(data_dictionary, "dictionary columns")
            ]
        )

    @property
    def names(self) -> list[str]:
        """Today's column names, in upper case."""
        return [rule.name for rule in self.rules]

    @property
    def columns(self) -> list[str]:
        """The identifiers of the typed columns that ``read`` gives."""
        return [quoted(name.lower()) for name in self.names]

    def present_name(self, header_name: Column) -> Column:
        """A header name in upper case, or today's name for it if it is a former one."""
        renamed = {
            former: rule.name
            for rule in self.rules
            for former in rule.former_names
            if former not in self.names
        }
        name = F.upper(header_name)
        return F.coalesce(_lookup_value(name, renamed), name)

    def label(self, column: str) -> Column:
        """The label of the code in ``column``; null for a null or unlisted code."""
        labels = next(
            (rule.labels for rule in self.rules if rule.name == column.upper()), None
        )
        return _lookup_value(F.col(column), labels or {})

    def read(
        self, blocks: DataFrame, keep: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Every record with the ``keep`` columns and all dictionary ``columns``, typed.

        A header name stands for the column that has or had it; the leftmost wins. Types are always
        checked; required columns and the limits and codes of numbers only if ``strict``.
        ``findings`` has one ``(fault, column_name, value)`` per failed check, and ``fault`` is the
        first of ``FAULTS`` that applies, or null. A record with a fault keeps its ``original``
        header and fields.
        """
        rows, values = census_csv.prepare_typed_records(
            census_csv.with_lookup_names(blocks, self.present_name),
            {rule.name: rule.data_type for rule in self.rules},
        )
        findings = F.transform(
            "ill_typed",
            lambda at: _build_fault_struct("bad_type", F.element_at("names", at)),
        )
        if strict:
            findings = F.concat(
                findings,
                self._failures(values, "missing", {"not_null"}),
                self._failures(
                    values, "out_of_domain", {"in_range", "accepted_values"}
                ),
            )
        return (
            rows.withColumn("findings", census_csv.evaluate_once(findings))
            .withColumn(
                "fault", F.expr("IF(is_overlong, 'overlong', get(findings, 0).fault)")
            )
            .selectExpr(
                *keep,
                *(
                    f"{value} AS {quoted(name.lower())}"
                    for name, value in values.items()
                ),
                "fault",
                "findings",
                "IF(fault IS NULL, NULL, struct(header, fields)) AS original",
            )
        )

    def _failures(
        self, values: Mapping[str, str], fault: str, test_names: set[str]
    ) -> Column:
        """A finding for each column whose value fails one of the named tests."""
        failed_rules = [
            f"IF({condition}, {index}, NULL)"
            for index, rule in enumerate(self.rules)
            for test_name, condition in rule.tests(values[rule.name])
            if test_name in test_names
            and (fault == "missing" or rule.data_type != "string")
        ]
        indexes = F.expr(
            f"array_compact(CAST(array({', '.join(failed_rules)}) AS ARRAY<INT>))"
        )
        names = text_array(self.names)
        return F.transform(
            indexes, lambda index: _build_fault_struct(fault, names[index])
        )


def read_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """The dictionary of a data folder."""
    return Dictionary.from_table(read_table(spark, data_dir, "data_dictionary"))


def _parse_column_rule(row: Row) -> ColumnRule:
    labels = None
    if row.codes is not None:
        listed = [
            entry for entry in row.codes if entry is not None and entry.code is not None
        ]
        labels = {entry.code: entry.label for entry in reversed(listed)}
    return ColumnRule(
        name=row.column_name.upper(),
        data_type=row.data_type,
        is_required=row.is_required,
        min_value=row.min_value,
        max_value=row.max_value,
        former_names=tuple(
            name.upper() for name in row.former_names if name is not None
        ),
        labels=labels,
    )


def _build_fault_struct(fault: str, column_name: Column) -> Column:
    as_written = F.get(
        "fields", (F.array_position("names", column_name) - 1).cast("int")
    )
    return F.struct(
        F.lit(fault).alias("fault"),
        column_name.alias("column_name"),
        as_written.alias("value"),
    )


def _lookup_value(value: Column, table: Mapping[object, str | None]) -> Column:
    """What a small table gives for ``value``, or null."""
    if not table:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(table.items()))), value
    )
