"""Hand-computed cases for reconciliations, audits, delinquency and credit reporting.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerwise.functions.columns import pacific_midnight_epoch
from ledgerwise.operators.groups import smallest_in_group
from ledgerwise.operators.joins import join_routed
from ledgerwise.operators.waterfall import pay_in_order
from ledgerwise.plans import collections, credit_file, delinquency, identity, interest_audit, losses, waterfall
from ledgerwise.streaming import feeds
from tests.test_rules import table

d, t = dt.date, dt.datetime


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_routed_join_uses_each_rows_own_key(spark):
    left = spark.createDataFrame(
        [(1, "A", "x", 7), (2, "B", "x", 7), (3, "B", None, None), (4, None, "x", 7), (5, "C", "x", 7)], "id long, via string, name string, number long"
    )
    right = spark.createDataFrame([("x", 8, "by name"), ("y", 7, "by number"), ("x", None, "twice"), (None, None, "never")], "other string, no long, hit string")
    keys = {"A": ("name", "other"), "B": ("number", "no")}
    found = join_routed(left, right, F.col("via"), keys, spread="id").select("id", "hit")
    assert rows(found) == Counter([(1, "by name"), (1, "twice"), (2, "by number"), (3, None), (4, None), (5, None)])


def test_groups_equal_brute_force_on_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)] + [("s0", f"s{i}") for i in range(1, 90)]
    links += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)] + [("é", "z"), ("z", "é"), ("own", "own"), (None, "z")]
    rng.shuffle(links)
    root: dict[str, str] = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a and b and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    want = {k: find(k) for k in root if find(k) != k}
    assert {r["key"]: r["group"] for r in smallest_in_group(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()} == want
    assert smallest_in_group(spark.createDataFrame([("x", "x")], "a string, b string"), "a", "b").count() == 0


def test_applicants_linked_by_shared_tax_numbers(spark):
    held = [("A", "123-45-6789"), ("B", "123456789"), ("B", "987 65 4321"), ("C", "987654321"), ("D", "999-99-9999"), ("E", "999999999"),
            ("F", "12345678"), ("G", None), ("C", "987654321")]
    applications = table(spark, "applications", [dict(application_id=str(i), customer_ref=c, tax_id=n) for i, (c, n) in enumerate(held)])
    assert rows(identity.applicant_identity_groups(applications)) == Counter(
        [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), *((x, x, 1, 0) for x in "DEFG")]
    )


def test_interest_is_compared_with_the_rate_in_force(spark):
    loans = table(spark, "loan_events", [
        dict(loan_id="L", event_epoch_s=100, target_apr=D("0.365000")),
        dict(loan_id="L", event_epoch_s=200, target_apr=D("0.100000")), dict(loan_id="L", event_epoch_s=200, target_apr=D("0.730000")),  # tied: the higher
        dict(loan_id="L", event_epoch_s=300, target_apr=None),
    ])
    day = dict(loan_id="L", outstanding_principal=D("100.00"), single_day_interest=D("0.150000"))
    accruals = table(spark, "loan_accruals", [
        day | dict(row_id=1, event_epoch_s=99),  # before any version
        day | dict(row_id=2, event_epoch_s=100), day | dict(row_id=2, event_epoch_s=100),  # a copy
        day | dict(row_id=3, event_epoch_s=250), day | dict(row_id=4, event_epoch_s=250, single_day_interest=None),
        day | dict(row_id=5, event_epoch_s=300),  # the version in force has no rate
        dict(row_id=6, loan_id="M", event_epoch_s=1, outstanding_principal=D("5.00")),
    ])
    assert rows(interest_audit.interest_charge_audit(accruals, loans)) == Counter([
        ("L", 5, 2, D("0.300000"), D("0.500000"), D("-0.200000")), ("M", 1, 1, D(0), D(0), D(0)),
    ])


def test_interest_rounds_half_up_once(spark):
    # 0.0001825 / 365 is 5.0e-7, exactly half a millionth; a little less rounds down.
    sums = spark.createDataFrame([(D("0.00018250"),), (D("0.00018249"),), (D("-0.00018250"),)], "x decimal(38,8)")
    assert [r[0] for r in sums.select(interest_audit.one_day_of(F.col("x"))).collect()] == [D("0.000001"), D(0), D("-0.000001")]


def test_servicemembers_get_interest_above_the_cap_back(spark):
    relief = spark.createDataFrame([(1, "SCRA Status: applied"), (1, "SCRA Status applied again"), (2, "SCRA Status: denied")], "order_id long, note string")
    loans = table(spark, "loan_events", [dict(loan_id=x, external_ref=r) for x, r in [("L", " 1 "), ("L", "1"), ("K", "1"), ("M", "2")]])
    accruals = table(spark, "loan_accruals", [
        dict(row_id=i, loan_id=x, outstanding_principal=D("365.00"), single_day_interest=D(n)) for i, x, n in
        [(1, "L", "0.100000"), (1, "L", "0.100000"), (2, "L", "-0.010000"), (3, "K", "0.500000"), (4, "M", "9.000000")]
    ])
    assert rows(interest_audit.servicemember_interest_refunds(relief, loans, accruals)) == Counter([
        (1, "L", D("0.090000"), D("0.120000"), D(0)), (1, "K", D("0.500000"), D("0.060000"), D("0.440000")),
    ])


def test_collections_feed_against_own_payments(spark):
    agency = dict(source="COLLECTIONS_SERVICE", currency="USD", status="Successful", completed_date=d(2024, 1, 5))
    payments = table(spark, "payments", [
        agency | dict(payment_id=1, external_id="R1"), agency | dict(payment_id=2, external_id="R2"), agency | dict(payment_id=3, external_id="R3"),
        agency | dict(payment_id=4, external_id="R4", completed_date=d(2023, 10, 16)),  # before the feed
        dict(payment_id=5, external_id="R5", source="WEB", status="Failed", currency="USD"),
        dict(payment_id=6, external_id="R1", source="WEB", status="Successful", currency="USD"),  # the same receipt
    ])
    ledger = table(spark, "instalment_events", [
        dict(payment_id=1, instalment_id=i, event_type="PAYMENT", amount_paid=D("10.00"), currency="USD", part_region=r) for i, r in [(1, "US"), (2, "EU"), (2, "EU")]
    ] + [dict(payment_id=3, instalment_id=3, event_type="PAYMENT", amount_paid=D("7.00"), currency="USD")])
    feed = dict(record_type="PAYMENT", currency="USD", amount=D("20.00"))
    records = table(spark, "collection_records", [
        feed | dict(record_id=1, source="COLLECTIONS_SERVICE", receipt_id="R1"), feed | dict(record_id=1, source="COLLECTIONS_SERVICE", receipt_id="R1"),
        feed | dict(record_id=2, source="COLLECTIONS_SERVICE", receipt_id="R2", payment_id=1), feed | dict(record_id=3, source="WEB", payment_id=5, receipt_id="R1"),
        feed | dict(record_id=4, source="WEB", payment_id=1, amount=D("19.00")), feed | dict(record_id=5, source=None, payment_id=1),
        feed | dict(record_id=6, record_type="REFERRAL", source="WEB", payment_id=1),
    ])
    assert rows(collections.collections_payment_reconciliation(records, payments, ledger)) == Counter([
        (1, 1, "AG", D("20.00"), D("20.00"), "MATCHED"), (1, 6, "AG", D("20.00"), None, "NOT ALLOCATED"), (2, 2, "AG", D("20.00"), None, "NOT ALLOCATED"),
        (3, 5, "AP", D("20.00"), None, "NOT SUCCESSFUL"), (4, 1, "AP", D("19.00"), D("20.00"), "AMOUNT DIFFERS"), (5, None, None, D("20.00"), None, "NO PAYMENT"),
        (None, 3, None, None, D("7.00"), "MISSING FROM FEED"),
    ])


def test_bands_change_without_ledger_rows(spark):
    orders = table(spark, "credit_orders", [dict(order_id=o, payment_type="PCL", currency="USD") for o in (1, 2)])
    ledger = table(spark, "instalment_events", [
        # Order 1 owes 30 from January, due on 1 January; 10 are paid in March and the rest is written off in May.
        dict(order_id=1, instalment_id=1, event_type="INVOICED", amount_invoiced=D("30.00"), due_date=d(2023, 1, 1), event_date=d(2023, 1, 1)),
        dict(order_id=1, instalment_id=1, event_type="PAYMENT", amount_paid=D("10.00"), due_date=d(2023, 1, 9), event_date=d(2023, 3, 9)),
        dict(order_id=1, instalment_id=1, event_type="Write Off", amount_written_off=D("20.00"), event_date=d(2023, 5, 2)),
        # An overpaid instalment doesn't lower the balance.
        dict(order_id=1, instalment_id=2, event_type="PAYMENT", amount_paid=D("5.00"), event_date=d(2023, 1, 9)),
        # Order 2 is paid at once; suspense rows don't count.
        dict(order_id=2, instalment_id=3, event_type="INVOICED", amount_invoiced=D("8.00"), due_date=d(2023, 4, 1), event_date=d(2023, 4, 1)),
        dict(order_id=2, instalment_id=3, event_type="PAYMENT", amount_paid=D("8.00"), event_date=d(2023, 4, 2)),
        dict(order_id=2, instalment_id=None, event_type="INVOICED", amount_invoiced=D("8.00"), due_date=d(2020, 4, 1), event_date=d(2020, 4, 1)),
    ])
    found = delinquency.delinquency_roll_rates(orders, ledger, "2022-12-31", "2023-05-31")
    same = ("PCL", "USD")
    assert rows(found) == Counter([
        (d(2023, 1, 31), *same, "1-30", "31-60", 1, D("30.00")), (d(2023, 2, 28), *same, "31-60", "61-90", 1, D("30.00")),
        (d(2023, 3, 31), *same, "61-90", "91+", 1, D("20.00")), (d(2023, 4, 30), *same, "91+", "WRITTEN OFF", 1, D("20.00")),
        (d(2023, 4, 30), *same, "CURRENT", "CURRENT", 1, D("0.00")), (d(2023, 5, 31), *same, "WRITTEN OFF", "WRITTEN OFF", 1, D("0.00")),
        (d(2023, 5, 31), *same, "CURRENT", "CURRENT", 1, D("0.00")),
    ])


def test_bands_with_repeated_rows_and_missing_values(spark):
    orders = table(spark, "credit_orders", [dict(order_id=1), dict(order_id=2, payment_type="PCL", currency="USD")])
    invoice = dict(event_type="INVOICED", amount_invoiced=D("10.00"), event_date=d(2023, 1, 5))
    ledger = table(spark, "instalment_events", [
        *[invoice | dict(order_id=1, instalment_id=1, due_date=d(2023, 1, 30))] * 3,  # repeated rows count each time
        invoice | dict(order_id=2, instalment_id=2, due_date=None),  # never due
        invoice | dict(order_id=2, instalment_id=2, amount_invoiced=None), invoice | dict(order_id=2, instalment_id=2, event_type=None),
        invoice | dict(order_id=3, instalment_id=3), invoice | dict(order_id=None, instalment_id=4),  # not on an order
    ])
    assert rows(delinquency.delinquency_roll_rates(orders, ledger, "2023-01-31", "2023-01-31")) == Counter([
        (d(2023, 1, 31), None, None, "1-30", "1-30", 1, D("30.00")), (d(2023, 1, 31), "PCL", "USD", "CURRENT", "CURRENT", 1, D("10.00")),
    ])


def test_payment_history_of_a_loan(spark):
    def at(year, month, second=0):  # just after a month begins in Pacific time
        return pacific_midnight_epoch(d(year, month, 1)) + second

    version = dict(data_region="US", loan_id="L", principal=D("10.00"), interest=D("1.00"))
    versions = table(spark, "loan_instalment_events", [
        version | dict(row_id=1, loan_instalment_id=1, status="OWED", event_epoch_s=at(2024, 2)),
        version | dict(row_id=2, loan_instalment_id=1, status="OVERDUE", event_epoch_s=at(2024, 3)),
        version | dict(row_id=3, loan_instalment_id=1, status="PAID", event_epoch_s=at(2024, 5, -1)),  # the last second of April
        version | dict(row_id=4, loan_instalment_id=2, status="OVERDUE", event_epoch_s=at(2024, 4)),
        version | dict(row_id=4, loan_instalment_id=2, status="OVERDUE", event_epoch_s=at(2024, 4)),  # a copy
        version | dict(row_id=5, loan_instalment_id=3, status="CANCELED", event_epoch_s=at(2024, 3)),
        version | dict(row_id=6, loan_instalment_id=3, status="OVERDUE", event_epoch_s=at(2024, 4)),  # stays cancelled
        version | dict(row_id=7, loan_instalment_id=4, status="OWED", event_epoch_s=at(2024, 6), interest=None),
        version | dict(row_id=8, loan_instalment_id=4, status="PAID", event_epoch_s=at(2024, 7)),  # after the month end
    ])
    loans = table(spark, "loan_events", [
        dict(loan_id="L", origination_date=d(2024, 2, 1), originated_principal=D("30.00"), close_date=d(2024, 7, 1)),
        dict(loan_id="L", origination_date=d(2024, 1, 31), originated_principal=D("40.00")),
    ])
    # From May back: one overdue; one (the other was paid in time); one in March; none in February; nothing before.
    assert rows(credit_file.credit_bureau_file(versions, loans, "2024-06-30")) == Counter([
        ("L", d(2024, 1, 31), None, D("40.00"), D("21.00"), D("11.00"), 1, "1110" + "B" * 20)
    ])


def test_vintages_have_every_month_on_book(spark):
    order = dict(status="Approved", payment_type="PCL", currency="USD", order_date=d(2025, 3, 20))
    orders = table(spark, "credit_orders", [
        order | dict(order_id=1, order_amt=D("60.00")), order | dict(order_id=2, order_amt=D("40.00")), order | dict(order_id=3, status="Declined", order_amt=D("9.00")),
        order | dict(order_id=4, order_date=d(2025, 6, 30), order_amt=D("0.00"), currency=None), order | dict(order_id=5, order_date=d(2025, 7, 1), order_amt=D("1.00")),
    ])
    loss = dict(event_type="Write Off", amount_written_off=D("10.00"))
    ledger = table(spark, "instalment_events", [
        loss | dict(order_id=1, event_date=d(2025, 2, 28)), loss | dict(order_id=2, event_date=d(2025, 5, 31)), loss | dict(order_id=2, event_date=d(2025, 5, 31)),
        loss | dict(order_id=2, event_date=d(2025, 7, 1)), loss | dict(order_id=3, event_date=d(2025, 5, 1)), loss | dict(order_id=1, event_date=d(2025, 6, 1), event_type="PAYMENT"),
    ])
    march = (d(2025, 3, 1), "PCL", "USD")
    assert rows(losses.vintage_loss_curves(orders, ledger)) == Counter([
        (*march, 0, 2, D("100.00"), D("10.00"), 0.1), (*march, 1, 2, D("100.00"), D("10.00"), 0.1), (*march, 2, 2, D("100.00"), D("30.00"), 0.3),
        (*march, 3, 2, D("100.00"), D("30.00"), 0.3), (d(2025, 6, 1), "PCL", None, 0, 1, D("0.00"), D("0.00"), None),
    ])


def test_pay_in_order_equals_a_loop(spark):
    rng = random.Random(6)
    debts = [(k, i, D(rng.randrange(0, 9))) for k in "abc" for i in range(rng.randrange(9))]
    payments = [(k, i, D(rng.randrange(-1, 12))) for k in "abcd" for i in range(rng.randrange(8))]
    want = Counter()
    for key in "abcd":
        open_debts = [[i, a] for k, i, a in debts if k == key]
        for i, amount in ((i, a) for k, i, a in payments if k == key and a > 0):
            for debt in open_debts:
                if (part := min(amount, debt[1])) > 0:
                    want[key, i, debt[0], part] += 1
                    amount, debt[1] = amount - part, debt[1] - part
            if amount:
                want[key, i, None, amount] += 1
    found = pay_in_order(
        spark.createDataFrame(debts, "k string, debt int, amount decimal(18,2)"), spark.createDataFrame(payments, "k string, payment int, amount decimal(18,2)"),
        ["k"], [F.col("debt")], [F.col("payment")],
    )
    assert rows(found) == want


def test_payments_should_go_to_the_oldest_instalment(spark):
    bill, pay = dict(order_id=1, event_type="INVOICED", amount_invoiced=D("10.00")), dict(order_id=1, event_type="PAYMENT", amount_paid=D("10.00"))
    ledger = table(spark, "instalment_events", [
        bill | dict(instalment_id=1, due_date=d(2024, 2, 1)), bill | dict(instalment_id=2, due_date=d(2024, 1, 1)), bill | dict(instalment_id=2, due_date=d(2024, 1, 1)),
        pay | dict(instalment_id=1, payment_id=5, event_date=d(2024, 1, 1)),  # booked to the younger one
        pay | dict(instalment_id=1, payment_id=6, event_date=d(2024, 1, 2), amount_paid=D("13.00")),
        pay | dict(instalment_id=2, payment_id=7, event_date=d(2024, 1, 3), amount_paid=D("-2.00")),
    ])
    zero = D("0.00")
    assert rows(waterfall.payment_waterfall_check(ledger)) == Counter([
        (1, 5, 2, D("10.00"), zero, False), (1, 5, 1, zero, D("10.00"), False), (1, 6, 1, D("10.00"), D("13.00"), False),
        (1, 6, None, D("3.00"), zero, False), (1, 7, None, D("-2.00"), zero, False), (1, 7, 2, zero, D("-2.00"), False),
    ])


def test_suspense_payments_pay_the_payers_own_debts(spark):
    payments = table(spark, "payments", [
        dict(payment_id=1, consumer_id=7, currency="USD", status="Successful"), dict(payment_id=2, consumer_id=8, currency="USD", status="Failed"),
    ])
    orders = table(spark, "credit_orders", [dict(order_id=o, consumer_id=c, currency=m) for o, c, m in [(1, 7, "USD"), (2, 7, "CAD"), (3, 8, "USD")]])
    bill, open_payment = dict(event_type="INVOICED", amount_invoiced=D("10.00")), dict(order_id=99, event_type="PAYMENT", amount_paid=D("15.00"))
    ledger = table(spark, "instalment_events", [bill | dict(order_id=o, instalment_id=o * 10) for o in (1, 2, 3)] + [open_payment | dict(payment_id=p) for p in (1, 2, 3)])
    assert rows(waterfall.suspense_clearing(ledger, payments, orders)) == Counter([(7, "USD", 1, 1, 10, D("10.00")), (7, "USD", 1, None, None, D("5.00"))])


def test_missed_notices(spark):
    us = dict(part_region="US", order_id=1, status="OPEN")
    opened = t(2024, 1, 1)
    events = table(spark, "dispute_events", [us | dict(case_id=i, action="CREATE", action_ts=opened) for i in (1, 2, 3)] + [
        us | dict(case_id=1, action="UPDATE", intent="PENDING_CONSUMER_RESPONSE", action_ts=t(2024, 1, 31)),  # on the deadline
        us | dict(case_id=2, action="CLOSE", status="CLOSE", action_ts=t(2024, 1, 31, 0, 0, 1)),
        us | dict(case_id=4, action="CREATE", action_ts=t(2024, 1, 2)), us | dict(case_id=5, action="UPDATE", action_ts=opened),
        us | dict(case_id=6, action="CREATE", action_ts=t(2023, 1, 1), part_region="EU"), us | dict(case_id=4, action="UPDATE", action_ts=t(2050, 1, 1), part_region="EU"),
    ])
    assert rows(feeds.missed_notices(feeds.case_answers(events))) == Counter([
        (2, opened, t(2024, 1, 31), t(2024, 1, 31, 0, 0, 1)), (3, opened, t(2024, 1, 31), None),
    ])


def test_duplicate_consumers_equal_comparing_all(spark):
    """Made-up people with up to three typing errors in short and long names."""
    rng = random.Random(9)

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    names = ["a", "ab", "lee", "anna", "marta ruiz", "josé-maría o'neill", "ana-sofia", ""]
    people = []
    for i in range(260):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "a"])
        people.append((i, "".join(name), rng.choice([d(1990, 1, 12), d(1990, 1, 13), d(1991, 1, 12), d(1990, 2, 12), d(1991, 2, 12), None])))
    want = Counter()
    for i, name, born in people:
        for j, other, day in people[i + 1 :]:
            a, b = ("".join(c for c in x.lower() if c.isalpha()) for x in (name, other))
            if a and b and born and day:
                digits = sum(x != y for x, y in zip(f"{born:%Y%m%d}", f"{day:%Y%m%d}"))
                if digits <= 1 and edits(a, b) <= 2:
                    want[i, j, edits(a, b), digits] += 1
    half = table(spark, "consumers", [dict(consumer_id=i, given_names=n[:3], surname=n[3:].upper() + " ", date_of_birth=b) for i, n, b in people])
    assert rows(identity.duplicate_consumers(half)) == want and len(want) > 500


def test_duplicate_consumers_with_repeated_ids_and_missing_values(spark):
    born = d(1990, 1, 12)
    found = identity.duplicate_consumers(table(spark, "consumers", [
        dict(consumer_id=1, given_names="Ann", surname="Ruiz", date_of_birth=born), dict(consumer_id=1, given_names="Ann", surname="Ruiz", date_of_birth=born),
        dict(consumer_id=1, given_names="Anne", surname="Ruiz", date_of_birth=born),  # the same id never pairs with itself
        dict(consumer_id=2, given_names=None, surname="Annruiz", date_of_birth=d(1990, 1, 13)), dict(consumer_id=3, given_names="Ann", surname="Ruiz", date_of_birth=None),
        dict(consumer_id=4, given_names=None, surname="-", date_of_birth=born), dict(consumer_id=5, given_names=None, surname=None, date_of_birth=born),
    ]))
    assert rows(found) == Counter([(1, 2, 0, 1), (1, 2, 1, 1)])
