"""Product of an order: monthly loan, anywhere card or short-term instalments.

Tests apply in order and match text exactly (case and spaces matter):
``payment_type = 'PCL'`` is the monthly loan; else an anywhere-card source is
the card; else an order with both a payment type and a source is BNPL; else
the product is unknown (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY_LOAN = "PCL"
ANYWHERE_CARD = "ANYWHERE_CARD"
BNPL = "BNPL"

# Order sources of the pay-anywhere card.
ANYWHERE_CARD_SOURCES = ("ANYWHERE_CARD", "ANYWHERE_CARD_ONLINE")
# Order sources that count as card orders for first-order milestones.
CARD_SOURCES = ("POS_CARD", "POS_CARD_ONLINE", "ANYWHERE_CARD", "ANYWHERE_CARD_ONLINE")


def product_of(payment_type: Column | None = None, source: Column | None = None) -> Column:
    pt = F.col("payment_type") if payment_type is None else payment_type
    src = F.col("source") if source is None else source
    return (
        F.when(pt == MONTHLY_LOAN, F.lit(MONTHLY_LOAN))
        .when(src.isin(*ANYWHERE_CARD_SOURCES), F.lit(ANYWHERE_CARD))
        .when(pt.isNotNull() & src.isNotNull(), F.lit(BNPL))
    )


def is_product(product: str, payment_type: Column | None = None, source: Column | None = None) -> Column:
    """Predicate: the order is of ``product``; NULL products never match."""
    return F.coalesce(product_of(payment_type, source) == F.lit(product), F.lit(False))
