"""The billing office's ordered rule lists and lookup dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Manually maintained lists, grouped by use case. They are treated as configuration: a job loads only the groups it
# needs, and each list is inlined as a single literal.
RULE_LISTS = (
    ("facility_override",),
    ("feed_field", "feed_header", "service_field"),
    ("foreign_city", "foreign_street"),
    ("name_substring", "name_word"),
    ("response_contains", "response_equals"),
    ("street_suffix",),
)


class LookupLists:
    """Named lists stored in one table of (entry_id, list_name, term, value, lat, lon), ordered by ``entry_id``."""

    def __init__(self, lookup_df: DataFrame) -> None:
        self.table = lookup_df
        self._loaded: dict[str, list[tuple[str, str]]] = {}

    def entries(self, name: str) -> DataFrame:
        """Return a list of any size, such as the diagnosis dictionary, as a DataFrame for joins."""
        return self.table.filter(F.col("list_name") == name).drop("list_name")

    def rules(self, name: str) -> list[tuple[str, str]]:
        """Return the (term, value) pairs of a rule list, in order."""
        group = next((names for names in RULE_LISTS if name in names), None)
        if group is None:
            raise KeyError(f"{name!r} is no rule list; join its entries instead")
        if name not in self._loaded:
            group_df = self.table.filter(F.col("list_name").isin(*group)).select(
                "entry_id", "list_name", "term", "value"
            )
            rows = sorted(group_df.collect())
            for list_name in group:
                self._loaded[list_name] = [
                    (row.term, row.value) for row in rows if row.list_name == list_name
                ]
        return self._loaded[name]

    def terms(self, name: str) -> list[str]:
        """Return the terms of a rule list, in order."""
        return [term for term, _ in self.rules(name)]
