"""Billing office configuration: settings for the named queries and defaults for the CLI options."""

from __future__ import annotations

import datetime

from claimyard.operators.addresses import PostalIndex
from claimyard.operators.feeds import FeedSpec
from claimyard.operators.forms import RemitAddress
from claimyard.operators.remittances import ResponseRules
from claimyard.operators.repairs import ReferenceData
from claimyard.sources.warehouse import Warehouse

# The as-of date that the named queries use to compute the age of bills.
RUN_DATE = datetime.date(2024, 6, 30)

FEED_CUSTOMER = 1001
OWN_PAYER = "QUILLBROOK"
REMIT_TO = RemitAddress(
    box="550123", city="VELMORA", state="GA", zip5="00714", zip4="0123"
)

# Responses from this channel record the office's own calls, so they need no further action.
OWN_CHANNEL = "OUTBOUND_CALL"


def load_feed_spec(
    warehouse: Warehouse, customer: int = FEED_CUSTOMER, own_payer: str = OWN_PAYER
) -> FeedSpec:
    """Load the account feed specification."""
    return FeedSpec.from_lists(warehouse.lists, customer, own_payer)


def load_response_rules(
    warehouse: Warehouse, own_channel: str = OWN_CHANNEL
) -> ResponseRules:
    """Load the rules that identify actionable payer responses."""
    return ResponseRules.from_lists(warehouse.lists, own_channel)


def load_postal_index(warehouse: Warehouse) -> PostalIndex:
    """Load the postal directory and index it for lookups."""
    return PostalIndex.of(warehouse.table("address_directory"))


def load_directories(warehouse: Warehouse) -> ReferenceData:
    """Load the reference data: the postal index, the provider registry and the lookup lists."""
    return ReferenceData(
        load_postal_index(warehouse),
        warehouse.table("provider_registry"),
        warehouse.lists,
    )
