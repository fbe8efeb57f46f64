"""Service-desk code mappings and a decoder.

Any code outside a mapping, and NULL, decodes to ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket status codes -> labels.
STATUS_LABELS = {2: "Open", 3: "Pending", 4: "Resolved", 5: "Closed"}

# Ticket priority codes -> labels.
PRIORITY_LABELS = {1: "Low", 2: "Medium", 3: "High", 4: "Urgent"}

# Ticket source (channel) codes -> labels.
SOURCE_LABELS = {1: "Email", 2: "Portal", 3: "Phone", 7: "Chat", 9: "Feedback Widget", 10: "Yammer"}

OPEN_LABELS = ("Open", "Pending")
FINISHED_LABELS = ("Resolved", "Closed")
KNOWN_STATUS_LABELS = ("Open", "Pending", "Resolved", "Closed")


def decode(c: Column, mapping: dict, default: str = "Unknown") -> Column:
    """Map codes to labels with a CASE expression; unmatched or NULL gives ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))
