"""Code-to-label columns of the trip feeds.

The label texts below are the published meanings of the feed codes; they must
match the codes exactly, so they are listed here in code order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Technology provider of the record (VendorID). Code 7 exists in the green feed only.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
}
GREEN_VENDOR_NAMES = {**VENDOR_NAMES, 7: "Helix"}

# How the passenger paid (payment_type); any other code has no label.
PAYMENT_TYPE_NAMES = {
    0: "Flex Fare Trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Final rate code in effect at the end of the trip (RatecodeID).
RATE_CODE_DESCRIPTIONS = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau_Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}

# Green trip type: street hail or dispatched.
TRIP_TYPE_NAMES = {1: "Street_hail", 2: "Dispatch"}

# Store-and-forward flag, compared exactly (case and blanks matter).
STORE_AND_FORWARD_DESCRIPTIONS = {"Y": "Yes", "N": "No"}

# Labels of the legacy green summary: vendor and payment type, 'Other' for the rest.
LEGACY_VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
LEGACY_PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}


def code_label(code: Column, labels: dict, otherwise: str | None = None) -> Column:
    """CASE WHEN chain mapping ``code`` to its label; unmatched codes get ``otherwise``.

    A chain of ``when`` stays inside generated code and needs no join or map
    literal; a null code matches nothing and gets ``otherwise``.
    """
    items = list(labels.items())
    first_key, first_label = items[0]
    expr = F.when(code == F.lit(first_key), F.lit(first_label))
    expr = reduce(lambda acc, kv: acc.when(code == F.lit(kv[0]), F.lit(kv[1])), items[1:], expr)
    if otherwise is None:
        return expr
    return expr.otherwise(F.lit(otherwise))
