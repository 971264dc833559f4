"""Paying debts in order: which payment pays how much of which debt.

Payments and debts of a key are laid end to end on one line of money each.  Where a payment lies over a
debt, it pays it.  The ends of both are sorted together, and each stretch between two ends
belongs to the payment and the debt that end next, so payments are never paired with every debt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import wide_shuffle


def _ends(rows: DataFrame, keys: Sequence[str], what: str, order: Sequence[Column]) -> DataFrame:
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    positive = rows.filter(F.col("amount") > 0).repartition(wide_shuffle(rows.sparkSession), *keys)
    return positive.select(*keys, what, F.sum("amount").over(so_far).cast("decimal(38,2)").alias("_end"))


def pay_in_order(
    debts: DataFrame, payments: DataFrame, keys: Sequence[str], debt_order: Sequence[Column], payment_order: Sequence[Column]
) -> DataFrame:
    """(keys, payment, debt, applied): each payment fills the first debts that earlier ones left unpaid.

    ``debts`` has a column ``debt`` and ``payments`` a column ``payment`` that names the row (any type, not NULL), both
    have ``amount``, and the orders are total.  What is left of payments has a NULL debt; unpaid debts have no
    rows, nor have amounts that aren't positive.
    """
    ends = _ends(debts, keys, "debt", debt_order).unionByName(_ends(payments, keys, "payment", payment_order), allowMissingColumns=True)
    # Read from the far end, the last payment and debt seen are those that end next.
    back = Window.partitionBy(*keys).orderBy(F.col("_end").desc())
    level = back.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marks = ends.groupBy(*keys, "_end").agg(F.min("debt").alias("debt"), F.min("payment").alias("payment"))
    return marks.select(
        *keys,
        F.last("payment", ignorenulls=True).over(level).alias("payment"),
        F.last("debt", ignorenulls=True).over(level).alias("debt"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).alias("applied"),
    ).filter(F.col("payment").isNotNull())
