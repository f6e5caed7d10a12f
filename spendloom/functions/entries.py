"""Column expressions for the key-value arrays of a line item: labels, tags and ancestors."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_SEPARATOR = ":::"
ENTRY_SEPARATOR = ", "


@dataclass(frozen=True)
class EntryList:
    """A key-value array column of the flattened cost data, with placeholders for null keys and values."""

    column: str
    export_field: str
    no_key: str
    no_value: str
    key_field: str = "key"
    value_field: str = "value"

    @property
    def text_column(self) -> str:
        return f"all_{self.column}"

    @property
    def data_type(self) -> str:
        return f"array<struct<{self.key_field}: string, {self.value_field}: string>>"

    def key_of(self, entry: Column) -> Column:
        return F.coalesce(entry[self.key_field], F.lit(self.no_key))

    def value_of(self, entry: Column) -> Column:
        return F.coalesce(entry[self.value_field], F.lit(self.no_value))

    def as_text(self, entries: Column) -> Column:
        """Serialize ``entries`` in order as ``key:::value, key:::value``. A null or empty array yields ``''``."""
        pairs = F.transform(
            entries,
            lambda entry: F.concat(
                self.key_of(entry), F.lit(PAIR_SEPARATOR), self.value_of(entry)
            ),
        )
        return F.concat_ws(ENTRY_SEPARATOR, pairs)

    @cached_property
    def abridged(self) -> Column:
        """The array column, set to null where it can be parsed losslessly from the text column.

        This requires that no key or value is null or could be mistaken for a separator.
        """
        entries = F.col(self.column)
        keys = entries[self.key_field]
        values = entries[self.value_field]

        def is_safe(parts: Column, delimiter: str) -> Column:
            return ~F.array_join(parts, "|", null_replacement=delimiter).contains(
                delimiter
            )

        is_lossless = (
            is_safe(keys, PAIR_SEPARATOR[0])
            & is_safe(keys, ENTRY_SEPARATOR)
            & is_safe(values, ENTRY_SEPARATOR)
        )
        return F.when(
            ~((F.size(entries) > 0) & is_lossless & F.is_valid_utf8(self.text_column)),
            entries,
        )

    @cached_property
    def restored(self) -> Column:
        """The original array, parsed from the text column where `abridged` nulled it. Other arrays are unchanged."""

        def parse_entry(pair: Column) -> Column:
            value = F.substr(pair, F.instr(pair, PAIR_SEPARATOR) + len(PAIR_SEPARATOR))
            key = F.substring_index(pair, PAIR_SEPARATOR, 1)
            return F.struct(key.alias(self.key_field), value.alias(self.value_field))

        text = F.col(self.text_column)
        return F.coalesce(
            self.column,
            F.when(
                text != "", F.transform(F.split(text, ENTRY_SEPARATOR), parse_entry)
            ),
        )

    def first_position(self, keys: Sequence[str]) -> Column:
        """Return the 1-based position of the first entry matching any of ``keys``; 0 or null if there is none.

        Using ``array_position`` instead of a higher-order function keeps the lookup eligible for codegen.
        """
        positions = [
            F.array_position(F.col(self.column)[self.key_field], key) for key in keys
        ]
        if len(positions) > 1:
            positions = [F.when(position > 0, position) for position in positions]
        return reduce(F.least, positions).cast("int")

    def value_at(self, position: Column) -> Column:
        """Return the value at a `first_position`: null for a missing entry, the placeholder for a null value."""
        return F.when(position > 0, self.value_of(F.get(self.column, position - 1)))

    def raw_value(self, key: str) -> Column:
        """Return the value of the first entry with ``key``, or null if the key is missing or its value is null."""
        return F.get(self.column, self.first_position([key]) - 1)[self.value_field]


LABELS = EntryList("labels", "labels", "No Label Key", "No Label Value")
SYSTEM_LABELS = EntryList(
    "system_labels", "system_labels", "No System Label Key", "No System Label Value"
)
TAGS = EntryList("tags", "tags", "No Tag Key", "No Tag Value")
PROJECT_LABELS = EntryList(
    "project_labels", "project.labels", "No Project Label Key", "No Project Label Value"
)
ANCESTORS = EntryList(
    "project_ancestors",
    "project.ancestors",
    "No Resource Name",
    "No Display Name",
    key_field="resource_name",
    value_field="display_name",
)

LABEL_LISTS = (LABELS, SYSTEM_LABELS, TAGS, PROJECT_LABELS)
ENTRY_LISTS = (*LABEL_LISTS, ANCESTORS)


def compact_lists(df: DataFrame, entry_lists: Collection[EntryList]) -> DataFrame:
    """Null out arrays that can be rebuilt from their text columns. ``df`` must have both columns for each list."""
    return (
        df.withColumns({spec.column: spec.abridged for spec in entry_lists})
        if entry_lists
        else df
    )


def restore_lists(df: DataFrame, entry_lists: Collection[EntryList]) -> DataFrame:
    """Losslessly restore the arrays nulled out by `compact_lists`."""
    return (
        df.withColumns({spec.column: spec.restored for spec in entry_lists})
        if entry_lists
        else df
    )
