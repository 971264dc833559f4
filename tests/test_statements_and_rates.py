"""Hand-computed and brute-force cases for statements, loss allowance, disclosed rates and self-exclusion.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from decimal import localcontext

from pyspark.sql import functions as F

from ledgerwise.functions.rates import monthly_rate
from ledgerwise.plans import accounts, allowance, disclosures, statements
from tests.test_rules import table

d, t = dt.date, dt.datetime


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def rate_by_halving(payments: list[tuple[int, float]]) -> float:
    """The rate with 40 digits, by halving an interval of 1 / (1 + rate)."""
    with localcontext() as c:
        c.prec = 40
        low, high = D(0), D(1)

        def worth(x: D) -> D:
            return sum(D(share) * x**month for month, share in payments)

        while worth(high) < 1:
            high *= 2
        for _ in range(130):
            middle = (low + high) / 2
            low, high = (middle, high) if worth(middle) < 1 else (low, middle)
        return float(1 / high - 1)


def test_monthly_rate_equals_halving_on_random_schedules(spark):
    rng = random.Random(5)
    cases = [[(1, 1.0)], [(1, 2.5)], [(12, 0.4)], [(360, 1e-6), (1, 1e-9)], [(m, 1 / 360) for m in range(1, 361)], [(1, 1e-7), (2, 1e-3), (500, 40.0)]]
    for _ in range(60):
        months = rng.sample(range(1, rng.choice([4, 13, 61, 400])), rng.choice([1, 2, 3]))
        cases.append([(m, 10 ** rng.uniform(-4, 1)) for m in months])
    df = spark.createDataFrame([(i, p) for i, p in enumerate(cases)], "i int, p array<struct<month:int,share:double>>")
    for i, rate in df.select("i", monthly_rate(F.col("p"))).collect():
        want = rate_by_halving(cases[i])
        assert abs(rate - want) <= 1e-12 * max(1, abs(want)), (cases[i], rate, want)


def test_disclosed_rates_are_checked_against_the_first_schedule(spark):
    loans = table(spark, "loan_events", [
        dict(loan_id="A", event_epoch_s=1, effective_apr=None, originated_principal=D("500.00")),
        dict(loan_id="A", event_epoch_s=1, effective_apr=D("0.121250"), originated_principal=D("90.00")),
        dict(loan_id="A", event_epoch_s=1, effective_apr=D("0.121250"), originated_principal=D("100.00")),  # tied: the greatest
        dict(loan_id="A", event_epoch_s=2, effective_apr=D("0.900000"), originated_principal=D("100.00")),
        *[dict(loan_id=x, event_epoch_s=1, effective_apr=D("0.121251"), originated_principal=D("100.00")) for x in "BCDEF"],
        dict(loan_id="G", event_epoch_s=1, effective_apr=D("0.100000"), originated_principal=D("0.00")),
        dict(loan_id="H", event_epoch_s=1, effective_apr=None, originated_principal=D("100.00")),
    ])
    due = [  # loan, instalment, sequence, principal, interest
        ("A", 1, 1, "100.00", "1.00"), ("B", 2, 1, "100.00", "1.00"), ("C", 3, 0, "100.00", "1.00"), ("D", 4, 1, "101.00", None), ("D", 5, 1, "-1.00", None),
        ("E", 6, 2, "0.00", None), ("G", 7, 1, "1.00", None), ("H", 8, 1, "50.00", None), ("H", 9, 2, "50.00", None), ("H", 10, 3, None, None),
    ]
    first = [dict(row_id=10 * i, loan_instalment_id=i, loan_id=x, sequence=s, principal=D(p) if p else None, interest=D(r) if r else None, event_epoch_s=5)
             for x, i, s, p, r in due]
    later = [first[0] | dict(row_id=11, principal=D("70.00")), first[0] | dict(row_id=9, event_epoch_s=6, principal=D("80.00")), first[1]]
    got = rows(disclosures.apr_disclosure_check(loans, table(spark, "loan_instalment_events", first + later)))
    off = D("0.121251")
    assert got == Counter([
        ("A", D("0.121250"), D("0.120000"), True), ("B", off, D("0.120000"), False), ("C", off, None, None), ("D", off, None, None),
        ("E", off, None, None), ("F", off, None, None), ("G", D("0.100000"), None, None), ("H", None, D(0), None),
    ])


def test_statements_go_on_while_a_balance_stands(spark):
    orders = table(spark, "credit_orders", [dict(order_id=1, consumer_id=7, currency="USD"), dict(order_id=2, consumer_id=7, currency="USD"), dict(order_id=3, consumer_id=7)])

    def row(order, day, kind, instalment=1, **amounts):
        return dict(order_id=order, instalment_id=instalment, event_date=day, event_type=kind, **{k: D(v) for k, v in amounts.items()})

    paid = row(1, d(2025, 3, 31), "PAYMENT", amount_paid="4.00")
    ledger = table(spark, "instalment_events", [
        row(1, d(2025, 1, 31), "INVOICED", amount_invoiced="10.00"), row(2, d(2025, 1, 1), "LATE_FEE", amount_invoiced="2.00"),
        paid, paid,  # repeated rows count each time
        row(2, d(2025, 3, 1), "Write Off", amount_written_off="4.00"), row(1, d(2025, 6, 30), "PAYMENT"),
        row(1, d(2025, 2, 1), "INVOICED", instalment=None, amount_invoiced="99.00"), row(1, d(2025, 2, 1), "DISCOUNT", amount_invoiced="99.00"),
        row(1, d(2025, 7, 1), "INVOICED", amount_invoiced="99.00"), row(9, d(2025, 1, 1), "INVOICED", amount_invoiced="99.00"),
        row(3, d(2025, 5, 5), "INVOICED", amount_invoiced="3.00"), row(3, d(2025, 6, 1), "REFUNDED", refunded_before_payment="5.00"),
    ])
    want = [("USD", 1, 0, 12, 0, 0, 0, 12), ("USD", 2, 12, 0, 0, 0, 0, 12), ("USD", 3, 12, 0, 8, 0, 4, 0), ("USD", 6, 0, 0, 0, 0, 0, 0),
            (None, 5, 0, 3, 0, 0, 0, 3), (None, 6, 3, 0, 0, 5, 0, -2)]
    assert rows(statements.consumer_statements(orders, ledger)) == Counter((7, c, d(2025, m, 1), *map(D, amounts)) for c, m, *amounts in want)


def test_allowance_uses_the_share_of_past_balances_lost_within_a_year(spark):
    orders = table(spark, "credit_orders", [dict(order_id=i, currency="USD", payment_type="PCL") for i in range(1, 6)])

    def owes(order, day, amount, due):
        return dict(order_id=order, instalment_id=order, event_date=day, due_date=due, event_type="INVOICED", amount_invoiced=D(amount))

    def lost(order, day, amount):
        return dict(order_id=order, instalment_id=order, event_date=day, event_type="Write Off", amount_written_off=D(amount))

    far = d(2030, 1, 1)
    ledger = table(spark, "instalment_events", [
        owes(1, d(2024, 5, 2), "100.00", far), lost(1, d(2025, 5, 31), "30.00"),  # the last day that counts
        owes(2, d(2024, 5, 2), "50.00", far), lost(2, d(2025, 6, 1), "50.00"),  # too late to count
        owes(3, d(2024, 5, 2), "50.00", far), lost(3, d(2024, 6, 1), "80.00"),  # no more than the balance
        owes(4, d(2025, 5, 31), "10.00", far),
        owes(5, d(2025, 1, 1), "7.00", d(2025, 1, 1)),  # a band without a past
    ])
    assert rows(allowance.credit_loss_allowance(orders, ledger)) == Counter([
        ("PCL", "USD", "CURRENT", 2, D("60.00"), 0.4, 24.0), ("PCL", "USD", "91+", 1, D("7.00"), None, None),
    ])


def test_orders_during_self_exclusion_equal_brute_force(spark):
    rng = random.Random(3)
    events = [(f"u{rng.randrange(4)}", t(2024, 1, rng.randrange(1, 29), rng.choice([0, 9, 9, 23])), rng.choice(["EXCLUDED", "REACTIVATED"])) for _ in range(45)]
    people = {i: f"u{i % 5}" for i in range(6)}  # consumers 0 and 5 share an id
    placed = [(i, rng.randrange(6), d(2024, 1, 1) + dt.timedelta(days=rng.randrange(35))) for i in range(250)]
    want = []
    for order, consumer, day in placed:
        covering = []
        for who, start, kind in events:
            if who == people[consumer] and kind == "EXCLUDED" and start.date() < day:
                end = min((x for w, x, k in events if w == who and k == "REACTIVATED" and x > start), default=None)
                if end is None or day < end.date():
                    covering.append((start, end))
        if covering:
            want.append((order, consumer, day, None, *min(covering, key=lambda span: span[0])))
    feed = [dict(event_id=str(i), consumer_uuid=u, event_ts=at, event_type=kind, event_source="SELF_EXCLUSION") for i, (u, at, kind) in enumerate(events)]
    feed += [feed[0], feed[1], dict(event_id="other", consumer_uuid="u4", event_ts=t(2020, 1, 1), event_type="EXCLUDED", event_source="SUBSCRIPTION")]
    orders = [dict(order_id=o, consumer_id=c, order_date=day, status="Approved") for o, c, day in placed]
    orders.append(dict(order_id=999, consumer_id=0, order_date=d(2024, 1, 15), status="Declined"))
    got = accounts.self_exclusion_breaches(
        table(spark, "account_events", feed), table(spark, "consumers", [dict(consumer_id=i, consumer_uuid=u) for i, u in people.items()]), table(spark, "credit_orders", orders)
    )
    assert want and rows(got) == Counter(want)
