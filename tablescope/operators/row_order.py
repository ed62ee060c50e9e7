"""Row ordering specifications. DataFrames are unordered, so order-dependent operators take an explicit ordering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from tablescope.functions.names import as_name_list, column, quoted


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort first in ascending order and last in descending order."""

    name: str
    ascending: bool = True

    def reversed(self) -> "SortKey":
        """Return a key for the same column with the opposite sort direction."""
        return SortKey(self.name, not self.ascending)


SortKeys = str | SortKey | Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Return a descending sort key for column `name`."""
    return SortKey(name, ascending=False)


def sort_keys(keys: SortKeys) -> list[SortKey]:
    """Normalize one or more keys to a list of `SortKey`; plain column names sort ascending."""
    key_list = [keys] if isinstance(keys, str | SortKey) else keys
    return [SortKey(key) if isinstance(key, str) else key for key in key_list]


def sort_columns(keys: SortKeys) -> list[Column]:
    """Convert sort keys to column expressions for `orderBy`."""
    return [
        column(key.name).asc() if key.ascending else column(key.name).desc()
        for key in sort_keys(keys)
    ]


def comes_after_sql(
    keys: Sequence[SortKey], left_prefix: str, right_prefix: str
) -> str:
    """Return a SQL predicate that is true when the left row sorts strictly after the right row.

    `left_prefix` and `right_prefix` qualify the key names, such as `a.` for the fields of a struct.
    """
    predicate = "false"
    for key in reversed(keys):
        high, low = (
            prefix + quoted(key.name)
            for prefix in (
                (left_prefix, right_prefix)
                if key.ascending
                else (right_prefix, left_prefix)
            )
        )
        predicate = f"(coalesce({high} > {low}, {high} IS NOT NULL) OR {high} <=> {low} AND {predicate})"
    return predicate


class RowOrder:
    """A total ordering by `order_by`, within each `partition_by` group or across the whole table.

    Groups may be arbitrarily large. Set `small_groups` when their size is inherently bounded, such as one row
    per calendar day. Operators then use a plain window and skip the extra passes that split large groups.
    """

    def __init__(
        self,
        order_by: SortKeys,
        partition_by: str | Sequence[str] = (),
        small_groups: bool = False,
    ):
        self.order_by = sort_keys(order_by)
        self.partition_by = as_name_list(partition_by)
        self.small_groups = small_groups
        if not self.order_by:
            raise ValueError("An order needs at least one column")

    @property
    def keys(self) -> list[SortKey]:
        """Sort keys for the `partition_by` columns, followed by the `order_by` keys."""
        return [*sort_keys(self.partition_by), *self.order_by]

    def reversed(self) -> "RowOrder":
        """Return an ordering with the same partitioning and every sort direction reversed."""
        return RowOrder(
            [key.reversed() for key in self.order_by],
            self.partition_by,
            self.small_groups,
        )
