"""Interest rates implied by payment schedules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Newton steps; random schedules of 1 to 400 very uneven payments settled within 10.
STEPS = 40


def monthly_rate(payments: Column) -> Column:
    """Rate a month at which ``payments`` are worth exactly the amount lent.

    ``payments`` is an array of (month, share): months after the start, 1 or more, and the payment as a positive
    share of the amount lent.  The rate is above -1; an empty array gives NULL.

    With t = -ln(1 + rate), the payments are worth S(t) = sum of share * exp(month * t).  ln S rises with t and
    is convex, so Newton's method runs down to its only root from any point above it.  Such a point is the
    smallest t at which one payment alone is worth the whole amount.
    """

    def nearer(t: Column, _: Column) -> Column:
        def add(worth: Column, payment: Column) -> Column:
            now = payment["share"] * F.exp(payment["month"] * t)
            return F.struct((worth["total"] + now).alias("total"), (worth["slope"] + payment["month"] * now).alias("slope"))

        nothing = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("slope"))
        return F.aggregate(payments, nothing, add, lambda worth: t - F.ln(worth["total"]) * worth["total"] / worth["slope"])

    above = F.array_min(F.transform(payments, lambda payment: -F.ln(payment["share"]) / payment["month"]))
    return F.expm1(-F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), above, nearer))
