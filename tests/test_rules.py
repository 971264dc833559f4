"""Hand-computed cases for the business rules, on rows built by the tests.

Each case states its expected answer directly, so a rule misread the same way
in a report and in its reference SQL is still caught.  All rows are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.functions.columns import pacific_midnight_epoch
from ledgerwise.plans import autopay, consent, loan_balances, loan_master, orders, receivables
from ledgerwise.sources.schemas import SCHEMAS
from ledgerwise.sources.sinks import read_committed

D = Decimal
t = dt.datetime
d = dt.date


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``name``; unspecified columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_loan_balance_cancel_wins_and_pacific_cutoff(spark):
    cutoff = pacific_midnight_epoch(d(2024, 7, 1))  # first instant after 2024-06-30 in Pacific time
    versions = table(spark, "loan_instalment_events", [
        # instalment 1: OWED, then CANCELED, then OWED again later - cancellation wins
        dict(row_id=1, loan_instalment_id=1, loan_id="L1", status="OWED", principal=D("10.00"), interest=D("1.00"),
             event_epoch_s=cutoff - 300, data_region="US", sequence=1, process_date=d(2024, 6, 1)),
        dict(row_id=2, loan_instalment_id=1, loan_id="L1", status="CANCELED", principal=D("10.00"),
             interest=D("1.00"), event_epoch_s=cutoff - 200, data_region="US", sequence=1, process_date=d(2024, 6, 1)),
        dict(row_id=3, loan_instalment_id=1, loan_id="L1", status="OWED", principal=D("10.00"), interest=D("1.00"),
             event_epoch_s=cutoff - 100, data_region="US", sequence=1, process_date=d(2024, 6, 1)),
        # instalment 2: latest version before the cut-off is OVERDUE; the PAID one is after it
        dict(row_id=4, loan_instalment_id=2, loan_id="L1", status="OVERDUE", principal=D("20.00"),
             interest=D("2.00"), event_epoch_s=cutoff - 1, data_region="US", sequence=2, process_date=d(2024, 6, 1)),
        dict(row_id=5, loan_instalment_id=2, loan_id="L1", status="PAID", principal=D("20.00"), interest=D("2.00"),
             event_epoch_s=cutoff, data_region="US", sequence=2, process_date=d(2024, 7, 1)),
        # instalment 3 of another loan: owed, interest unknown
        dict(row_id=6, loan_instalment_id=3, loan_id="L2", status="OWED", principal=D("7.00"), interest=None,
             event_epoch_s=cutoff - 10, data_region="US", sequence=1, process_date=d(2024, 6, 1)),
    ])
    loans = table(spark, "loan_events", [
        dict(loan_id="L1", external_ref=" 42 ", event_epoch_s=1, status="IN_PROGRESS", currency="USD",
             originated_principal=D("30.00"), origination_date=d(2024, 1, 1), part_region="US", term=3),
        dict(loan_id="L1", external_ref="43", event_epoch_s=2, status="IN_PROGRESS", currency="USD",
             originated_principal=D("30.00"), origination_date=d(2024, 1, 1), part_region="US", term=3),
    ])
    got = sorted(map(tuple, loan_balances.loan_balance(versions, loans, as_of="2024-06-30").collect()), key=repr)
    assert got == sorted([
        ("L1", 42, D("22.00"), D("2.00"), D("20.00")),
        ("L1", 43, D("22.00"), D("2.00"), D("20.00")),  # a loan on two orders gives two rows
        ("L2", None, None, None, D("7.00")),  # unknown interest makes the balance unknown
    ], key=repr)


def test_receivable_adds_back_interest_refunds_and_ignores_untyped(spark):
    orders = table(spark, "credit_orders", [
        dict(order_id=1, payment_type="PCL", country_code="US", order_date=d(2024, 1, 1), consumer_id=1,
             order_token="x", merchant_id=1, order_amt=D("100.00"), order_ts=t(2024, 1, 1), status="Approved",
             data_region="US", part_region="US"),
    ])
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, event_type="INVOICED", amount_invoiced=D("100.00"), event_date=d(2024, 2, 1)),
        dict(order_id=1, event_type="PAYMENT", amount_paid=D("30.00"), event_date=d(2024, 3, 1)),
        dict(order_id=1, event_type="REFUNDED", refund_id=7, refunded_before_payment=D("5.00"),
             event_date=d(2024, 3, 2), data_region="US"),  # ordinary refund: subtracted
        dict(order_id=1, event_type="REFUNDED", refund_id=8, refunded_before_payment=D("2.00"),
             event_date=d(2024, 3, 3), data_region="US"),  # interest refund: added back
        dict(order_id=1, event_type="REFUNDED", refund_id=9, refunded_before_payment=D("50.00"),
             event_date=d(2024, 3, 4), data_region="US"),  # refund without a type: ignored
        dict(order_id=1, event_type="REFUNDED", refund_id=7, refunded_before_payment=D("40.00"),
             event_date=d(2024, 3, 9), data_region="US"),  # date differs from the refund's: unmatched
        dict(order_id=1, event_type="PAYMENT", amount_paid=D("10.00"), event_date=d(2024, 8, 1)),  # after as_of
    ])
    ledger = ledger.withColumn("data_region", F.lit("US")).withColumn("part_region", F.lit("US"))
    refunds = table(spark, "refunds", [
        dict(refund_id=7, order_id=1, refund_type="MERCHANT", created_date=d(2024, 3, 2), data_region="US",
             amount=D("5.00"), status_id=3, created_ts=t(2024, 3, 2)),
        dict(refund_id=8, order_id=1, refund_type="InterestAccrual", created_date=d(2024, 3, 3), data_region="US",
             amount=D("2.00"), status_id=3, created_ts=t(2024, 3, 3)),
        dict(refund_id=9, order_id=1, refund_type=None, created_date=d(2024, 3, 4), data_region="US",
             amount=D("50.00"), status_id=3, created_ts=t(2024, 3, 4)),
    ])
    got = receivables.receivable_balance(ledger, refunds, orders, as_of="2024-07-31").collect()
    assert [tuple(r) for r in got] == [("PCL", 1, d(2024, 1, 1), D("67.00"))]  # 100 - 30 - 5 + 2


def test_autopay_checkout_state_and_first_enabled_time(spark):
    orders = table(spark, "credit_orders", [
        dict(order_id=o, status="Approved", order_date=d(2024, 3, 1), order_ts=t(2024, 3, 1, 12), autopay_disabled=flag,
             consumer_id=1, order_token=str(o), merchant_id=1, order_amt=D("1.00"), data_region="US", part_region="US")
        for o, flag in [(1, False), (2, True), (3, True), (4, None), (5, False)]
    ])
    notes = table(spark, "order_notes", [
        dict(row_id=10, order_id=1, note="Consumer Autopay enabled", created_ts=t(2024, 3, 2), author="a",
             created_date=d(2024, 3, 2)),  # first toggle 'on': autopay was disabled at checkout
        dict(row_id=11, order_id=1, note="Agent toggled Autopay off", created_ts=t(2024, 3, 3), author="a",
             created_date=d(2024, 3, 3)),
        dict(row_id=12, order_id=5, note="Agent toggled Autopay off", created_ts=t(2024, 3, 2), author="a",
             created_date=d(2024, 3, 2)),  # first toggle 'off': it was enabled at checkout
    ])
    got = {r.order_id: (r.disabled_at_checkout, r.first_enabled_ts)
           for r in autopay.autopay_at_checkout(orders, notes).collect()}
    assert got == {
        1: (True, t(2024, 3, 2)),  # disabled, first enabled by the toggle
        2: (True, None),  # disabled by the stored flag, never toggled
        3: (True, None),
        4: (None, t(9999, 1, 1)),  # unknown state
        5: (False, t(2024, 3, 1, 12)),  # enabled at checkout: the order time
    }


def test_earliest_consent_treats_missing_time_as_latest(spark):
    new = spark.createDataFrame(
        [(1, "u1", d(2024, 9, 1), None), (2, "u2", d(2024, 9, 1), t(2024, 9, 1, 8))],
        "consumer_id long, consumer_uuid string, first_order_date date, first_online_ts timestamp_ntz",
    )
    empty = spark.createDataFrame([], consent.CONSENT_COLUMNS)
    card = spark.createDataFrame(
        [(1, "u1", "PLUS_CARD_ADDED", t(2024, 10, 1)), (2, "u2", "PLUS_CARD_ADDED", t(2024, 10, 1))],
        consent.CONSENT_COLUMNS,
    )
    got = {r.consumer_uuid: (r.consent_source, r.consent_ts) for r in consent.earliest_consent(new, card, empty, empty).collect()}
    assert got == {
        "u1": ("PLUS_CARD_ADDED", t(2024, 10, 1)),  # the online candidate has no time, so it loses
        "u2": ("BNPL_ONLINE", t(2024, 9, 1, 8)),
    }


def test_cards_count_from_the_day_after_the_cutover_in_their_zone(spark):
    new = spark.createDataFrame(
        [(i, f"u{i}", home, first) for i, home, first in [
            (1, "US", d(2024, 9, 1)), (2, "AU", d(2024, 9, 1)), (3, "US", d(2024, 9, 1)), (4, "US", d(2024, 9, 1)), (5, "US", None), (6, "GB", d(2024, 9, 1)),
        ]],
        "consumer_id long, consumer_uuid string, country_code string, first_card_date date",
    )
    created = dict(event_type="CREATE_CARD", card_type="ANYWHERE", event_ts=t(2024, 9, 1))
    events = table(spark, "account_events", [
        created | dict(consumer_uuid="u1", country_code="AU"),  # an Australian card of a US consumer is left out
        created | dict(consumer_uuid="u2", country_code="AU", event_ts=t(2024, 7, 31, 14)),  # 1 August in Sydney
        created | dict(consumer_uuid="u2", country_code="US", event_ts=t(2024, 7, 31, 13), card_type="INSTORE"),  # 31 July in Los Angeles
        created | dict(consumer_uuid="u3", country_code="CA", event_ts=t(2024, 8, 1, 7), card_type=None),  # midnight in Los Angeles
        created | dict(consumer_uuid="u4", country_code="US"),  # has added a card
        created | dict(consumer_uuid="u5", country_code="US"),  # never ordered by card
        created | dict(consumer_uuid="u6", country_code=None),
    ])
    added = spark.createDataFrame([(4, "u4", "PLUS_CARD_ADDED", t(2024, 9, 1)), (3, "u3", "PLUS_CARD_ADDED", None)], consent.CONSENT_COLUMNS)
    assert sorted(map(tuple, consent.consent_card_created(events, new, added).collect())) == [
        (2, "u2", "PLUS_CARD_CREATED", t(2024, 8, 1)), (3, "u3", "INSTORE_CARD_CREATED", t(2024, 8, 1)), (6, "u6", "PLUS_CARD_CREATED", t(2024, 9, 1, 1)),
    ]


def test_autopay_at_cutoff_excludes_orders_later_on_the_end_day(spark):
    orders = table(spark, "credit_orders", [
        dict(order_id=o, status="Approved", order_date=ts.date(), order_ts=ts, autopay_disabled=False, consumer_id=1,
             order_token=str(o), merchant_id=1, order_amt=D("1.00"), data_region="US", part_region="US")
        for o, ts in [(1, t(2024, 7, 31, 0, 0)), (2, t(2024, 7, 31, 0, 0, 1)), (3, t(2024, 1, 1, 9))]
    ])
    notes = table(spark, "order_notes", [
        dict(row_id=1, order_id=3, note="Agent toggled Autopay off", created_ts=t(2024, 2, 1), created_date=d(2024, 2, 1),
             author="a"),
        dict(row_id=2, order_id=3, note="Consumer Autopay enabled", created_ts=t(2024, 8, 5), created_date=d(2024, 8, 5),
             author="a"),  # after the range: not the setting at the cut-off
    ])
    got = {r.order_id: r.autopay_at_cutoff for r in autopay.autopay_at_cutoff(orders, notes).collect()}
    assert got == {1: "autopay_enabled", 3: "autopay_disabled"}  # order 2 is after 00:00 on the end day
    whole = {r.order_id for r in autopay.autopay_at_cutoff(orders, notes, whole_end_day=True).collect()}
    assert whole == {1, 2, 3}


def test_consent_status_labels_and_outliers(spark):
    consumers = table(spark, "consumers", [
        dict(consumer_id=i, consumer_uuid=f"u{i}", country_code="US", account_id=i, part_region="US", surname="s",
             created_ts=t(2020, 1, 1))
        for i in range(1, 8)
    ])
    m = spark.createDataFrame(
        [
            (2, "u2", None, None, None, None, None, d(2024, 5, 1)),  # ordered before the cutover
            (4, "u4", None, t(2024, 9, 1), d(2024, 9, 1), None, None, d(2024, 9, 1)),  # card only
            (5, "u5", None, None, None, t(2024, 9, 2), d(2024, 9, 2), d(2024, 9, 2)),  # agreement only
            (6, "u6", None, t(2024, 9, 1), d(2024, 9, 1), t(2024, 9, 3), d(2024, 9, 3), d(2024, 9, 1)),  # both
            (7, "u7", t(2024, 9, 1), None, None, None, None, d(2024, 9, 1)),  # online only, no consent
        ],
        consent.MILESTONE_COLUMNS,
    )
    earliest = spark.createDataFrame([(1, "u1", "PLUS_CARD_ADDED", t(2024, 8, 2))], consent.CONSENT_COLUMNS)
    got = {r.consumer_id: (r.consent_status, r.outlier_scenario) for r in consent.consent_status(consumers, m, earliest).collect()}
    assert got == {
        1: ("CONSENT COLLECTED", None),
        2: ("PRE-EXISTING CUSTOMER", None),
        3: ("AWAITING CONSENT - NO ACTIVITY", None),
        4: ("AWAITING CONSENT - TRANSACTING", "TRANSACTING INSTORE"),
        5: ("AWAITING CONSENT - TRANSACTING", "TRANSACTING UNDER BA"),
        6: ("AWAITING CONSENT - TRANSACTING", "TRANSACTING INSTORE and under BA"),
        7: ("UNKNOWN", None),
    }


def test_loan_terms_snapshot_closed_versions_and_not_in(spark):
    def version(loan, ref, epoch, status, start=d(2023, 1, 2), rate="0.100000"):
        return dict(loan_id=loan, external_ref=ref, event_epoch_s=epoch, status=status, start_date=start,
                    origination_date=d(2023, 1, 1), term=3, currency="USD", originated_principal=D("100.00"),
                    part_region="US", effective_rate=D(rate))

    rows = [
        version("A", "1", 10, "IN_PROGRESS"), version("A", "1", 20, "IN_PROGRESS", rate="0.200000"),
        version("A", "1", 20, "IN_PROGRESS", rate="0.300000"),  # tie at the latest time: both kept
        version("B", "2", 30, "CLOSED"),  # reference 2 never in progress: kept, relabelled
        version("C", "3", 40, "CLOSED"), version("D", "3", 5, "IN_PROGRESS"),  # reference 3 was in progress
        version("E", "4", 50, "CLOSED", start=None),  # not started: ignored
    ]
    got = sorted(
        (r.loan_id, r.status, str(r.effective_rate))
        for r in loan_master.loan_terms_snapshot(table(spark, "loan_events", rows), run_date="2024-01-01").collect()
    )
    assert got == [
        ("A", "IN_PROGRESS", "0.200000"), ("A", "IN_PROGRESS", "0.300000"),
        ("B", "IN_PROGRESS", "0.100000"),
        ("D", "IN_PROGRESS", "0.100000"),
    ]
    # A started in-progress version with no reference makes NOT IN exclude every closed version.
    with_null = rows + [version("F", None, 60, "IN_PROGRESS")]
    got = sorted(
        r.loan_id
        for r in loan_master.loan_terms_snapshot(table(spark, "loan_events", with_null), run_date="2024-01-01").collect()
    )
    assert got == ["A", "A", "D", "F"]


def test_ledger_ingest_rules_first_match_and_duplicates(spark):
    import os
    import tempfile

    from ledgerwise.plans import ingest

    base = dict(order_id=1, event_date=d(2024, 1, 1), part_region="US", data_region="US", loaded_ts=t(2024, 1, 1),
                currency="USD")
    rows = [
        dict(base, event_type="TELEPORT", amount_paid=D("1.00")),  # unknown type
        dict(base, event_type=None, currency=None),  # unknown type wins over missing currency
        dict(base, event_type="PAYMENT", amount_paid=None),  # missing amount
        dict(base, event_type="REFUNDED", refunded_after_payment=D("2.00")),  # one refund column is enough
        dict(base, event_type="REFUNDED"),  # both refund columns empty: missing amount
        dict(base, event_type="INVOICED", amount_invoiced=D("9.00"), currency=None),  # missing currency
        dict(base, event_type="INVOICED", amount_invoiced=D("5.00")),  # clean, then two exact copies
        dict(base, event_type="INVOICED", amount_invoiced=D("5.00")),
        dict(base, event_type="INVOICED", amount_invoiced=D("5.00")),
        dict(base, event_type="Write Off", amount_written_off=None, currency=None),  # missing amount first
        dict(base, event_type="Write Off", amount_written_off=None, currency=None),  # ... every copy of it
    ]
    folder = tempfile.mkdtemp(prefix="ledgerwise-ingest-")
    table(spark, "instalment_events", rows).coalesce(1).write.parquet(os.path.join(folder, "instalment_events.parquet"))
    previous = spark.conf.get("ledgerwise.output.dir")
    spark.conf.set("ledgerwise.output.dir", os.path.join(folder, "out"))
    try:
        for _ in range(2):  # a rerun replaces both tables
            got = {r.rule: r.rows for r in ingest.ledger_ingest(spark, folder, slices=2).collect()}
        clean = read_committed(spark, os.path.join(folder, "out", "ledger_clean"))
        quarantined = read_committed(spark, os.path.join(folder, "out", "ledger_quarantine"))
    finally:
        spark.conf.set("ledgerwise.output.dir", previous)
    assert got == {"unknown_type": 2, "missing_amount": 4, "missing_currency": 1, "duplicate": 2, "clean": 2}
    assert sum(got.values()) == len(rows)
    assert sorted((r.event_type, r.copies) for r in clean.collect()) == [("INVOICED", 1), ("REFUNDED", 1)]
    assert {r.rule for r in quarantined.collect()} == {"unknown_type", "missing_amount", "missing_currency", "duplicate"}


def test_restatement_from_a_late_row(spark):
    orders = table(spark, "credit_orders", [
        dict(order_id=1, payment_type="PCL", country_code="US", order_date=d(2023, 1, 5), consumer_id=1,
             order_token="x", merchant_id=1, order_amt=D("100.00"), order_ts=t(2023, 1, 5), status="Approved",
             data_region="US", part_region="US"),
    ])
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, event_type="INVOICED", amount_invoiced=D("100.00"), event_date=d(2023, 1, 10),
             loaded_ts=t(2023, 1, 10, 5), data_region="US", part_region="US"),
        # a payment dated in February that only arrived on 3 April
        dict(order_id=1, event_type="PAYMENT", amount_paid=D("40.00"), event_date=d(2023, 2, 14),
             loaded_ts=t(2023, 4, 3, 9), data_region="US", part_region="US"),
    ])
    refunds = table(spark, "refunds", [])
    got = [
        tuple(r)
        for r in receivables.receivable_restatement(ledger, refunds, orders, "2023-01-31", "2023-05-31")
        .orderBy("month_end").collect()
    ]
    # known at the end of February and March: 100 (the payment had not arrived); final: 60
    assert got == [
        (d(2023, 2, 28), 1, D("100.00"), D("60.00"), D("-40.00")),
        (d(2023, 3, 31), 1, D("100.00"), D("60.00"), D("-40.00")),
    ]


def test_card_decline_dates_are_pacific(spark):
    from ledgerwise.plans import declines

    june_first = pacific_midnight_epoch(d(2024, 6, 1)) * 1000  # 07:00 UTC
    rows = [
        dict(event_id=e, consumer_uuid="u", event_source="CARD", event_type="CARD_TRANSACTION",
             event_ts=t(2024, 6, 1), event_epoch_ms=ms, card_type="ANYWHERE", country_code="US", txn_type="AUTH",
             processing_status="DONE", txn_state="DECL", amount=D("10.00"), reason_code="FRAUD_SCORE_HIGH",
             loaded_ts=t(2024, 6, 1))
        for e, ms in [("before", june_first - 1), ("at", june_first), ("pending", june_first + 5)]
    ]
    rows[2]["processing_status"] = "PEND"
    got = {r.attempt_id: r.attempt_date for r in declines.declined_card_loans(table(spark, "account_events", rows)).collect()}
    assert got == {"at": d(2024, 6, 1)}  # one millisecond earlier is still 31 May in Pacific time


def test_payment_allocation_counts_identical_parts_once(spark):
    from ledgerwise.plans import collections

    base = dict(order_id=1, event_date=d(2024, 1, 1), part_region="US", data_region="US", loaded_ts=t(2024, 1, 1),
                currency="USD", payment_id=9)
    ledger = table(spark, "instalment_events", [
        dict(base, event_type="PAYMENT", instalment_id=11, amount_paid=D("10.00")),
        dict(base, event_type="PAYMENT", instalment_id=11, amount_paid=D("10.00")),  # same part from the other feed
        dict(base, event_type="LATE_FEE_PAYMENT", instalment_id=11, amount_paid=D("10.00"), late_fee_id=5),
        dict(base, event_type="PAYMENT", instalment_id=None, amount_paid=D("3.00")),  # unallocated part
        dict(base, event_type="PAYMENT", instalment_id=12, amount_paid=D("4.00"), part_region="AU"),  # other region
    ])
    got = {(r.payment_id, r.instalment_id): r.amount_paid for r in collections.payment_allocation(ledger).collect()}
    assert got == {(9, 11): D("20.00"), (9, None): D("3.00")}


def test_write_off_monthly_filters_and_distinct_orders(spark):
    from ledgerwise.plans import losses

    def order(oid, payment_type="PBI", source="ONLINE", country="US", region="US"):
        return dict(order_id=oid, payment_type=payment_type, source=source, country_code=country, part_region=region,
                    order_date=d(2022, 1, 1), consumer_id=1, order_token=str(oid), merchant_id=1,
                    order_amt=D("1.00"), order_ts=t(2022, 1, 1), status="Declined", data_region=region)

    orders = table(spark, "credit_orders", [
        order(1), order(2), order(3, payment_type="PCL"), order(4, source="ANYWHERE_CARD"), order(5, country="CA"),
        order(6, source=None),
    ])

    def write_off(oid, day, amount, source="Payment", region="US"):
        return dict(order_id=oid, event_type="Write Off", event_source=source, event_date=day,
                    amount_written_off=D(amount), part_region=region, data_region=region, loaded_ts=t(2024, 1, 1))

    ledger = table(spark, "instalment_events", [
        write_off(1, d(2023, 3, 1), "10.00"), write_off(1, d(2023, 3, 9), "5.00"),  # one order twice in March
        write_off(2, d(2023, 3, 31), "1.00"), write_off(2, d(2023, 4, 1), "2.00"),
        write_off(1, d(2023, 3, 2), "99.00", source="Manual"),  # other source
        write_off(1, d(2023, 3, 3), "99.00", region="EU"),  # partition region differs from the order's
        write_off(3, d(2023, 3, 1), "99.00"), write_off(4, d(2023, 3, 1), "99.00"),  # not BNPL
        write_off(5, d(2023, 3, 1), "99.00"), write_off(6, d(2023, 3, 1), "99.00"),  # not US / unknown product
        write_off(2, d(2021, 12, 31), "99.00"),  # before the range
    ])
    got = [tuple(r) for r in losses.write_off_monthly(ledger, orders, spark).collect()]
    assert got == [(d(2023, 3, 1), D("16.00"), 2), (d(2023, 4, 1), D("2.00"), 1)]


def test_refund_split_excludes_reversed_refunds(spark):
    master = spark.createDataFrame(
        [(7, "L", d(2023, 11, 1), "GA", D("900.00"))],
        "order_id long, loan_id string, settlement_date date, state string, originated_principal decimal(18,2)",
    )
    allocation = "struct<allocation_id:bigint,loan_instalment_id:bigint,principal:decimal(18,2),interest:decimal(18,2),waived_interest:decimal(18,2),status:string,money_back:boolean>"
    payments = spark.createDataFrame(
        [
            (1, "L", "REFUND", D("50.00"), t(2023, 11, 5), [(1, 1, D("20.00"), D("3.00"), None, "x", False)]),
            (2, "L", "REFUND", D("30.00"), t(2023, 11, 6), []),  # no allocation: all before payment
            (3, "L", "REFUND", D("70.00"), t(2023, 11, 7), []),
            (3, "L", "REVERSAL", D("70.00"), t(2024, 2, 1), []),  # reversed later: excluded
            (4, "L", "REFUND", D("11.00"), t(2024, 1, 2), []),  # outside the quarter
        ],
        f"loan_payment_id long, loan_id string, type string, principal decimal(18,2), payment_ts timestamp_ntz, "
        f"allocations array<{allocation}>",
    )
    split = loan_master.loan_refund_split(
        loan_master.loan_total_refunds(master, payments), loan_master.loan_refunds_after_payment(master, payments)
    ).collect()
    assert [tuple(r) for r in split] == [(D("80.00"), D("57.00"), D("3.00"), D("20.00"), 7, "L")]


def test_subscription_days_are_new_york_times_dated_in_pacific(spark):
    from ledgerwise.plans import accounts

    def event(eid, uuid, ts, kind):
        return dict(event_id=eid, consumer_uuid=uuid, event_source="SUBSCRIPTION", event_type=kind, event_ts=ts,
                    loaded_ts=ts, start_date=d(2024, 1, 1), end_date=d(2024, 12, 31))

    events = table(spark, "account_events", [
        event("a", "u1", t(2024, 3, 2, 1, 30), "RENEWED"),  # 01:30 New York is 22:30 on 1 March in Pacific
        event("b", "u1", t(2024, 3, 1, 12), "SUBSCRIBED"),
        event("c", "u1", t(2024, 3, 1, 12), "SUBSCRIBED"),  # exact repeat collapses
        event("d", "u2", t(2024, 3, 2, 4), "CANCELLED"),  # 04:00 New York is 01:00 on 2 March in Pacific
        event("e", "u2", t(2024, 3, 1, 4), "SUBSCRIBED"),
    ])
    got = sorted((r.consumer_uuid, r.event_type, r.event_date, r.max_date)
                 for r in accounts.subscription_latest(events).collect())
    assert got == [
        ("u1", "RENEWED", d(2024, 3, 1), d(2024, 3, 1)),
        ("u1", "SUBSCRIBED", d(2024, 3, 1), d(2024, 3, 1)),
        ("u2", "CANCELLED", d(2024, 3, 2), d(2024, 3, 2)),
    ]


def test_down_payment_needs_first_instalment_checkout_source_and_same_day(spark):
    cohort = spark.createDataFrame(
        [(1, 1, True, 1, "m", d(2021, 1, 1), D("100.00")), (2, 1, False, 1, "m", d(2021, 1, 1), D("100.00"))],
        "order_id long, consumer_id long, first_payment_up_front boolean, merchant_id long, merchant_name string, "
        "order_date date, order_amt decimal(18,2)",
    )

    def row(oid, inst, kind, day, pid=None, paid=None, due=None):
        return dict(order_id=oid, instalment_id=inst, event_type=kind, event_date=day, payment_id=pid, amount_paid=paid,
                    due_date=due, data_region="US", part_region="US", currency="USD", loaded_ts=t(2021, 1, 1))

    ledger = table(spark, "instalment_events", [
        row(1, 11, "INVOICED", d(2021, 1, 1), due=d(2021, 1, 1)), row(1, 12, "INVOICED", d(2021, 1, 1), due=d(2021, 2, 1)),
        row(2, 21, "INVOICED", d(2021, 1, 1), due=d(2021, 1, 1)),
        row(1, 11, "PAYMENT", d(2021, 1, 1), pid=1, paid=D("25.00")),  # counts
        row(1, 11, "PAYMENT", d(2021, 1, 1), pid=2, paid=D("7.00")),  # autopay source: no
        row(1, 11, "PAYMENT", d(2021, 1, 1), pid=3, paid=D("8.00")),  # completed another day: no
        row(1, 12, "PAYMENT", d(2021, 1, 1), pid=4, paid=D("9.00")),  # second instalment: no
        row(2, 21, "PAYMENT", d(2021, 1, 1), pid=5, paid=D("6.00")),  # order not paid up front: no
    ])
    payments = table(spark, "payments", [
        dict(payment_id=p, source=s, completed_date=c, data_region="US", consumer_id=1, status="Successful",
             currency="USD", part_region="US", created_ts=t(2021, 1, 1))
        for p, s, c in [(1, "Charge at ship", d(2021, 1, 1)), (2, "AUTOPAY", d(2021, 1, 1)),
                        (3, "POS", d(2021, 1, 2)), (4, "POS", d(2021, 1, 1)), (5, "POS", d(2021, 1, 1))]
    ])
    got = [tuple(r) for r in orders.order_down_payment(ledger, payments, cohort).collect()]
    assert got == [(1, D("25.00"))]


def test_card_consent_dates_by_card_country_and_reports_consumer_time(spark):
    consumers = table(spark, "consumers", [
        dict(consumer_id=1, consumer_uuid="u1", account_id=1, country_code="AU", part_region="AU", surname="s",
             created_ts=t(2024, 1, 1)),
    ])
    new = consent.new_consumers(consumers, spark.createDataFrame([], consent.MILESTONE_COLUMNS))
    events = table(spark, "account_events", [
        # 2024-08-01 02:00 UTC: already 1 August in Sydney but still 31 July in Pacific (the card is a US card)
        dict(event_id="a", consumer_uuid="u1", event_source="CARD", event_type="ADD_TO_WALLET",
             event_ts=t(2024, 8, 1, 2), card_type="ANYWHERE", country_code="US", loaded_ts=t(2024, 8, 1, 2)),
        # 2024-08-01 09:00 UTC: 1 August in Pacific; reported in the consumer's Sydney time
        dict(event_id="b", consumer_uuid="u1", event_source="CARD", event_type="ADD_TO_WALLET",
             event_ts=t(2024, 8, 1, 9), card_type="INSTORE", country_code="US", loaded_ts=t(2024, 8, 1, 9)),
    ])
    got = {r.consent_source: r.consent_ts for r in consent.consent_card_added(events, new).collect()}
    assert got == {"INSTORE_CARD_ADDED": t(2024, 8, 1, 19)}  # 09:00 UTC is 19:00 in Sydney (AEST)


def test_declined_applications_drop_missing_status_reasons(spark):
    from ledgerwise.plans import declines

    orders = table(spark, "credit_orders", [
        dict(order_id=o, order_token=f"tok{o}", payment_type="PCL", merchant_country="US", order_date=d(2023, 7, 15),
             decline_reason=reason, status_reason=status, consumer_id=1, merchant_id=1, order_amt=D("1.00"),
             order_ts=t(2023, 7, 15), status="Declined", data_region="US", part_region="US")
        for o, reason, status in [
            (1, "Insufficient Funds", "SOFT_DECLINE"),
            (2, "Insufficient Funds", None),  # missing status reason: dropped
            (3, "Insufficient Funds", "TEST_TRANSACTION"),  # excluded status reason
            (4, "insufficient funds", "SOFT_DECLINE"),  # exact text only
            (5, "Risk - Fraud", "HARD_DECLINE"),
        ]
    ])
    got = sorted(r.transaction_token for r in declines.declined_monthly_applications(orders).collect())
    assert got == ["tok1", "tok5"]


def _loan(loan, ref, epoch, status="IN_PROGRESS", state=None, settled=None):
    return dict(loan_id=loan, external_ref=ref, event_epoch_s=epoch, status=status, state=state,
                settlement_date=settled, currency="USD", originated_principal=D("100.00"),
                origination_date=d(2023, 2, 1), part_region="US", term=3)


def _pcl_order(oid, day=d(2023, 2, 1)):
    return dict(order_id=oid, payment_type="PCL", status_id=1, country_code="US", part_region="US", order_date=day,
                consumer_id=oid * 10, order_token=str(oid), merchant_id=1, order_amt=D("100.00"),
                order_ts=t(2023, 2, 1), status="Approved", data_region="US")


def test_first_settlement_keeps_unsettled_loans(spark):
    loans = table(spark, "loan_events", [
        _loan("A", "1", 1), _loan("A", "1", 2, settled=d(2023, 6, 1)), _loan("A", "1", 3, settled=d(2023, 5, 1)),
        _loan("B", " 2 ", 1),  # never settled
        _loan("C", "999", 1, settled=d(2023, 1, 1)),  # no such order
    ])
    orders = table(spark, "credit_orders", [_pcl_order(1), _pcl_order(2)])
    got = sorted(tuple(r) for r in loan_master.loan_first_settlement(loans, orders).collect())
    assert got == [("A", 10, 1, d(2023, 5, 1)), ("B", 20, 2, None)]


def test_account_ingest_counts_and_earliest_arrival(spark):
    import os
    import tempfile

    from ledgerwise.plans import ingest

    def event(eid, uuid, source, ts, loaded):
        return dict(event_id=eid, consumer_uuid=uuid, event_source=source, event_type="X", event_ts=ts, loaded_ts=loaded)

    rows = [
        event("e1", "u1", "CARD", t(2024, 1, 1), t(2024, 1, 1, 1)),
        event("e1", "u1", "CARD", t(2024, 1, 1), t(2024, 1, 5)),  # a later copy: a duplicate
        event("e2", "u1", "CARD", t(2024, 1, 1), t(2024, 1, 2, 1)),  # more than a day late
        event("e3", "ghost", "BILLING", t(2024, 1, 1), t(2024, 1, 1)),  # unknown consumer
        event("e4", "u1", None, t(2024, 1, 1), t(2024, 1, 1)),  # no source: its own group
    ]
    folder = tempfile.mkdtemp(prefix="ledgerwise-feed-")
    table(spark, "account_events", rows).coalesce(1).write.parquet(os.path.join(folder, "account_events.parquet"))
    table(spark, "consumers", [dict(consumer_id=1, consumer_uuid="u1", account_id=1, part_region="US", surname="s",
                                    created_ts=t(2020, 1, 1))]).write.parquet(os.path.join(folder, "consumers.parquet"))
    previous = spark.conf.get("ledgerwise.output.dir")
    spark.conf.set("ledgerwise.output.dir", os.path.join(folder, "out"))
    try:
        got = {r.event_source: tuple(r)[1:] for r in ingest.account_events_ingest(spark, folder, slices=2).collect()}
    finally:
        spark.conf.set("ledgerwise.output.dir", previous)
    # received, duplicates, late, orphans, kept
    assert got == {"CARD": (3, 1, 1, 0, 2), "BILLING": (1, 0, 0, 1, 1), None: (1, 0, 0, 0, 1)}


def test_account_events_with_differing_copies_and_missing_values(spark):
    from ledgerwise.plans import ingest

    def event(eid, uuid, source, ts, loaded):
        return dict(event_id=eid, consumer_uuid=uuid, event_source=source, event_ts=ts, loaded_ts=loaded)

    early, late = t(2024, 1, 31), t(2024, 2, 1)
    events = table(spark, "account_events", [
        event("e1", "ghost", "CARD", early, late), event("e1", "u1", "BILLING", late, early),  # the earlier arrival has another consumer, source and month
        event("e2", "u1", "CARD", early, late), event("e2", "ghost", "CARD", early, early),
        event("e3", None, "CARD", early, early), event("e4", "ghost", None, None, early), event("e5", "u1", None, None, early),
        event(None, "u1", "CARD", early, early), event(None, "u1", "CARD", early, early),
    ])
    consumers = table(spark, "consumers", [dict(consumer_uuid=u) for u in ("u1", "u1", None)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for most in ("-1", threshold):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            found = ingest.deduplicate_account_events(events, consumers, slices=2).collect()
            assert {(r.event_id, r.event_source, r.event_month, r.copies, r.orphan) for r in found} == {
                ("e1", "BILLING", "2024-02", 2, False), ("e2", "CARD", "2024-01", 2, True), ("e3", "CARD", "2024-01", 1, True),
                ("e4", None, None, 1, True), ("e5", None, None, 1, False), (None, "CARD", "2024-01", 2, False),
            } and len(found) == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _collections_orders(spark):
    return table(spark, "credit_orders", [
        dict(order_id=o, consumer_id=c, payment_type=kind, order_token=str(o), merchant_id=1, order_amt=D("1.00"),
             order_date=d(2023, 1, 1), order_ts=t(2023, 1, 1), status="Approved", data_region="US", part_region="US")
        for o, c, kind in [(1, 10, "PBI"), (2, 20, "PBI"), (3, 10, "PCL")]
    ])


def _collections_ledger(spark):
    return table(spark, "instalment_events", [
        dict(order_id=i // 10, instalment_id=i, payment_id=p, event_type=kind, amount_paid=paid and D(paid), due_date=d(2023, 2, 1),
             event_date=d(2023, 3, 1), currency="USD", part_region="US", data_region="US", loaded_ts=t(2023, 1, 1))
        for i, p, kind, paid in [(11, None, "INVOICED", None), (12, None, "INVOICED", None), (21, None, "INVOICED", None),
                                 (31, None, "INVOICED", None), (11, 1, "PAYMENT", "5.00"), (12, 1, "PAYMENT", "6.00"),
                                 (12, 2, "LATE_FEE_PAYMENT", "7.00"), (21, 3, "PAYMENT", "8.00")]
    ])


def test_legacy_referrals_are_overdue_and_have_an_agency(spark):
    from ledgerwise.plans import collections

    def record(i, kind, **more):
        return dict(record_id=i, record_type=kind, data_region="US") | more

    records = table(spark, "collection_records", [
        record(1, "LEGACY_SCHEDULE", order_id=1, instalment_id=11, amount_overdue=D("20.00"), late_fee_overdue=D("3.00"), currency="USD"),
        record(2, "LEGACY_SCHEDULE", order_id=1, instalment_id=11, amount_overdue=D("25.00"), currency="USD"),  # listed twice
        record(3, "LEGACY_SCHEDULE", order_id=1, instalment_id=12, amount_overdue=D("0.00"), currency="USD"),  # not overdue
        record(4, "LEGACY_SCHEDULE", order_id=2, instalment_id=21, amount_overdue=D("9.00"), currency="USD"),  # no agency
        record(5, "LEGACY_JOB", consumer_id=10, opened_ts=t(2023, 5, 2)),
        record(6, "LEGACY_JOB", consumer_id=10, opened_ts=t(2023, 5, 1)),
        record(7, "LEGACY_JOB", consumer_id=20, opened_ts=t(2023, 5, 1)),
        record(8, "LEGACY_AGENCY_LINK", consumer_id=10, agency="North AGENCY"),
        record(9, "LEGACY_AGENCY_LINK", consumer_id=10, agency="north agency"),
    ])
    rows = collections.legacy_referrals(records, _collections_ledger(spark), _collections_orders(spark)).collect()
    assert [(r.instalment_id, r.agency, r.referral_ts, r.referral_principal, r.referral_balance) for r in rows] == [
        (11, "north agency", t(2023, 5, 1), D("25.00"), D("25.00"))]


def test_current_referrals_leave_out_exclusions_early_ones_and_monthly_loans(spark):
    from ledgerwise.plans import collections

    records = table(spark, "collection_records", [
        dict(record_id=i, record_type="REFERRAL", consumer_id=10, order_id=o, instalment_id=n, currency="USD", agency="a",
             consumer_status="REFERRED", referral_ts=t(2023, m, 8), principal_amt=D("5.00"), balance_amt=D("6.00"), exclusion_reason=x)
        for i, o, n, m, x in [(1, 1, 11, 9, None), (1, 1, 11, 9, None), (2, 1, 12, 9, "DECEASED"), (3, 1, 12, 8, None), (4, 3, 31, 9, None)]
    ])
    rows = collections.current_referrals(records, _collections_ledger(spark), _collections_orders(spark)).collect()
    assert [(r.instalment_id, r.consumer_status, r.referral_balance) for r in rows] == [(11, "REFERRED", D("6.00"))]


def test_legacy_payments_match_receipts_and_split_over_instalments(spark):
    from ledgerwise.plans import collections

    records = table(spark, "collection_records", [
        dict(record_id=1, record_type="LEGACY_DIRECT_PAYMENT", payment_id=1, consumer_id=10, payment_date=d(2023, 3, 1), currency="USD", part_region="US"),
        dict(record_id=2, record_type="LEGACY_DIRECT_PAYMENT", payment_id=3, consumer_id=20, payment_date=d(2022, 3, 1), currency="USD", part_region="US"),
        dict(record_id=3, record_type="LEGACY_AGENCY_PAYMENT", receipt_id="r2", consumer_ref='10"', payment_date=d(2022, 3, 1), part_region="US"),
        dict(record_id=4, record_type="LEGACY_AGENCY_PAYMENT", receipt_id="r2", consumer_ref="10", payment_date=d(2022, 3, 1), part_region="US"),
    ])
    payments = table(spark, "payments", [
        dict(payment_id=2, external_id="r2", source="Collections Service", status="Successful", consumer_id=10, currency="USD",
             created_ts=t(2022, 3, 1), part_region="US", data_region="US")
    ])
    rows = collections.legacy_collection_payments(records, payments, _collections_ledger(spark)).collect()
    assert sorted((r.payment_id, r.channel, r.instalment_id, r.amount_paid) for r in rows) == [
        (1, "AP", 11, D("5.00")), (1, "AP", 12, D("6.00")), (2, "AG", 12, D("7.00"))]


def test_loan_with_a_good_and_a_missing_reference_has_two_balance_rows(spark):
    versions = table(spark, "loan_instalment_events", [
        dict(row_id=1, loan_instalment_id=1, loan_id="L", sequence=1, status="OWED", principal=D("10.00"), interest=D("1.00"),
             event_epoch_s=1_700_000_000, process_date=d(2023, 11, 14), data_region="US")
    ])
    loans = table(spark, "loan_events", [
        dict(loan_id="L", external_ref=ref, event_epoch_s=1, status="IN_PROGRESS", origination_date=d(2023, 1, 1), term=6,
             originated_principal=D("10.00"), currency="USD", part_region="US") for ref in ("7 ", None, "7")
    ])
    rows = loan_balances.loan_balance(versions, loans).collect()
    assert sorted((str(r.order_id), r.order_bal) for r in rows) == [("7", D("11.00")), ("None", D("11.00"))]


def test_current_agency_payments_start_at_launch(spark):
    from ledgerwise.plans import collections

    payments = table(spark, "payments", [
        dict(payment_id=p, source="COLLECTIONS_SERVICE", status=st, completed_date=c, currency=cur, consumer_id=1,
             created_ts=t(2023, 1, 1), part_region="US", data_region="US")
        for p, st, c, cur in [
            (1, "Successful", d(2023, 10, 17), "USD"),  # on the launch day
            (2, "Successful", d(2023, 10, 16), "USD"),  # before it
            (3, "Successful", d(2023, 11, 1), "AUD"),  # other currency
            (4, "successful", d(2023, 11, 1), "USD"),  # status text must match exactly
            (5, "Successful", d(2023, 11, 1), "CAD"),
        ]
    ])
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, instalment_id=10 + p, payment_id=p, event_type="PAYMENT", amount_paid=D("5.00"),
             event_date=d(2023, 11, 1), currency=cur, part_region="US", data_region="US", loaded_ts=t(2023, 11, 1))
        for p, cur in [(1, "USD"), (2, "USD"), (3, "AUD"), (4, "USD"), (5, "CAD")]
    ])
    got = sorted((r.payment_id, r.channel, r.instalment_id)
                 for r in collections.current_collection_payments(payments, ledger).collect())
    assert got == [(1, "AG", 11), (5, "AG", 15)]


def test_loan_milestones_keep_ties_and_split_fields(spark):
    def version(loan, epoch, status, close=None, start=d(2023, 1, 2), state=None):
        return dict(loan_id=loan, external_ref="1", event_epoch_s=epoch, status=status, close_date=close,
                    start_date=start, origination_date=d(2023, 1, 1), term=3, currency="USD", state=state,
                    originated_principal=D("100.00"), part_region="US")

    loans = table(spark, "loan_events", [
        version("A", 10, "CLOSED", close=d(2023, 6, 1)),
        version("A", 20, "CLOSED", close=d(2023, 7, 1), state="GA"),
        version("A", 20, "CLOSED", close=d(2023, 7, 2), state="NY"),  # tied latest close: both kept
        version("A", 5, "ORIGINATED"),
        version("B", 30, "CLOSED", close=None),  # no close date: no milestone
        version("B", 3, "ORIGINATED", start=None),  # not started: no milestone
    ])
    got = sorted((r.loan_id, r.milestone, r.close_date, r.status, r.origination_date)
                 for r in loan_master.loan_milestones(loans).collect())
    assert got == [
        ("A", "CLOSED", d(2023, 7, 1), "CLOSED", None),
        ("A", "CLOSED", d(2023, 7, 2), "CLOSED", None),
        ("A", "ORIGINATED", None, None, d(2023, 1, 1)),
    ]


def test_collections_recovery_horizons_and_cap(spark):
    from ledgerwise.plans import collections

    referrals = spark.createDataFrame(
        [(11, "USD", D("100.00"), t(2023, 10, 1, 8)), (12, "USD", D("10.00"), t(2023, 10, 20, 8))],
        "instalment_id long, currency string, referral_balance decimal(38,2), referral_ts timestamp_ntz",
    )
    payments = table(spark, "payments", [
        dict(payment_id=p, status="Successful", completed_date=c, consumer_id=1, currency="USD",
             created_ts=t(2023, 1, 1), part_region="US", data_region="US")
        for p, c in [(1, d(2023, 10, 1)), (2, d(2023, 10, 20)), (3, d(2023, 11, 25)), (4, d(2023, 12, 20)),
                     (5, d(2023, 10, 25))]
    ])
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, instalment_id=i, payment_id=p, event_type="PAYMENT", amount_paid=D(a),
             event_date=d(2023, 10, 1), currency="USD", part_region="US", data_region="US", loaded_ts=t(2023, 1, 1))
        for i, p, a in [
            (11, 1, "50.00"),  # on the referral day: not a recovery
            (11, 2, "20.00"),  # day 19: within 30
            (11, 3, "30.00"),  # day 55: within 60
            (11, 4, "40.00"),  # day 80: within 90
            (12, 5, "25.00"),  # more than the balance: capped at 10
        ]
    ])
    row = collections.collections_recovery(referrals, payments, ledger).first()
    assert (row.referred_instalments, row.referred_balance) == (2, D("110.00"))
    assert (row.recovered_30, row.recovered_60, row.recovered_90) == (D("30.00"), D("60.00"), D("100.00"))
    assert row.share_90 == D("0.9091")


def test_loan_balance_by_state_counts_each_loan_once(spark):
    cutoff = pacific_midnight_epoch(d(2024, 7, 1))
    versions = table(spark, "loan_instalment_events", [
        dict(row_id=r, loan_instalment_id=r, loan_id=loan, status="OWED", principal=D(p), interest=i,
             event_epoch_s=cutoff - 10, data_region="US", sequence=1, process_date=d(2024, 6, 1))
        for r, loan, p, i in [(1, "A", "10.00", D("1.00")), (2, "B", "20.00", None), (3, "C", "5.00", D("0.50"))]
    ])
    loans = table(spark, "loan_events", [
        _loan("A", "1", 1, state="GA"), _loan("A", "2", 2, state="GA"),  # two orders, counted once
        _loan("B", "3", 1, state="GA"),
        _loan("C", "4", 1, state=None),
    ])
    got = [tuple(r) for r in loan_balances.loan_balance_by_state(versions, loans, as_of="2024-06-30").collect()]
    assert got == [
        ("GA", 2, D("30.00"), D("1.00"), D("31.00")),  # B's interest is unknown: its principal only
        ("UNKNOWN", 1, D("5.00"), D("0.50"), D("5.50")),
    ]


def test_receivable_history_starts_at_first_counted_month(spark):
    orders = table(spark, "credit_orders", [_pcl_order(1)])
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, event_type=k, amount_invoiced=inv, amount_paid=paid, event_date=day, part_region="US",
             data_region="US", loaded_ts=t(2023, 1, 1))
        for k, inv, paid, day in [
            ("INVOICED", D("100.00"), None, d(2023, 2, 10)),
            ("PAYMENT", None, D("25.00"), d(2023, 4, 3)),
        ]
    ])
    refunds = table(spark, "refunds", [])
    got = [tuple(r) for r in receivables.receivable_balance_history(ledger, refunds, orders, "2023-01-01", "2023-05-01")
           .orderBy("month_end").collect()]
    assert got == [
        (d(2023, 2, 28), 1, D("100.00")),  # first month end at or after the first counted row
        (d(2023, 3, 31), 1, D("100.00")),  # no new rows: the balance carries
        (d(2023, 4, 30), 1, D("75.00")),
        (d(2023, 5, 31), 1, D("75.00")),
    ]


def test_loan_master_matches_text_references_and_takes_closed_status(spark):
    orders = table(spark, "credit_orders", [_pcl_order(1), _pcl_order(2)])

    def version(loan, ref, epoch, status, close=None, settled=None):
        return dict(loan_id=loan, external_ref=ref, event_epoch_s=epoch, status=status, start_date=d(2023, 2, 2),
                    origination_date=d(2023, 2, 1), close_date=close, settlement_date=settled, term=3,
                    currency="USD", originated_principal=D("100.00"), part_region="US", state="GA")

    loans = table(spark, "loan_events", [
        version("A", " 1 ", 10, "IN_PROGRESS"), version("A", " 1 ", 20, "CLOSED", close=d(2023, 9, 1),
                                                         settled=d(2023, 9, 2)),
        version("B", "02", 10, "IN_PROGRESS"),  # '02' is not the text of order 2
    ])
    got = sorted((r.order_id, r.loan_id, r.status, r.close_date, r.settlement_date)
                 for r in loan_master.loan_order_master(orders, loans, run_date="2024-01-01").collect())
    assert got == [(1, "A", "CLOSED", d(2023, 9, 1), d(2023, 9, 2)), (2, None, None, None, None)]


def test_order_discount_sums_discount_rows_of_cohort_orders(spark):
    ledger = table(spark, "instalment_events", [
        dict(order_id=1, event_type="DISCOUNT", amount_paid=D("2.50")),
        dict(order_id=1, event_type="DISCOUNT", amount_paid=D("1.25")),
        dict(order_id=1, event_type="PAYMENT", amount_paid=D("9.00")),
        dict(order_id=2, event_type="PAYMENT", amount_paid=D("9.00")),  # no discount: no row
        dict(order_id=3, event_type="DISCOUNT", amount_paid=D("4.00")),  # not in the cohort
    ])
    cohort = spark.createDataFrame([(1,), (2,)], "order_id long")
    assert [tuple(r) for r in orders.order_discount(ledger, cohort).collect()] == [(1, D("3.75"))]


def test_loan_interest_paid_is_in_new_york_time_without_repeats(spark):
    payment = dict(loan_id="L", type="PAYMENT", interest=D("1.10"), payment_ts=t(2024, 7, 1, 3))
    payments = table(spark, "loan_payments", [payment, payment, payment | dict(type="REFUND", interest=D("5.00"))])
    got = [tuple(r) for r in loan_master.loan_interest_paid(payments).collect()]
    assert got == [("L", D("1.10"), t(2024, 6, 30, 23))]
