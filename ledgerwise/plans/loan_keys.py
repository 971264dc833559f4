"""Keys between the loan ledger and the order ledger.

A monthly loan names its order in ``loan_events.external_ref``: the order id as
text, sometimes with stray spaces.  The id is read by trimming and casting to a
long; references that do not parse give no order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.columns import ref_to_order_id


def loan_versions_with_order(loan_events: DataFrame) -> DataFrame:
    """Every loan version with ``order_id`` read from its external reference (may be NULL)."""
    return loan_events.withColumn("order_id", ref_to_order_id(F.col("external_ref")))


def loan_references(loan_events: DataFrame) -> DataFrame:
    """Distinct (loan_id, order_id) pairs; a missing or unparsable reference is a pair with a NULL order."""
    return loan_events.select("loan_id", ref_to_order_id(F.col("external_ref")).alias("order_id")).distinct()


def loan_order_pairs(loan_events: DataFrame, order_ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """Distinct (loan_id, order_id) pairs; loans whose reference does not parse have none."""
    pairs = loan_references(loan_events.filter(ref_to_order_id(F.col("external_ref")).isNotNull()))
    return restrict_orders(pairs, order_ids)


def restrict_orders(df: DataFrame, order_ids: Sequence[int] | DataFrame | None) -> DataFrame:
    """Keep rows of the given orders: None keeps all, a list filters, a DataFrame semi-joins."""
    if order_ids is None:
        return df
    if isinstance(order_ids, DataFrame):
        return df.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    return df.filter(F.col("order_id").isin(list(order_ids)))
