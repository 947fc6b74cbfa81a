"""Registry of the library's named queries."""

from __future__ import annotations

import inspect
from pathlib import Path

from claimyard.queries import (
    bills,
    counties,
    exchange,
    feeds,
    forms,
    outbound,
    records,
    remittances,
    worklogs,
)

QUERIES = {
    name: query
    for module in (
        feeds,
        bills,
        remittances,
        records,
        outbound,
        worklogs,
        forms,
        exchange,
        counties,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]
