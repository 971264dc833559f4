"""Declared schemas of the input tables.

Reports never infer schemas: every read names its columns and types, so a
feed that drops or retypes a column fails loudly at load time instead of
producing a silently different report.  Money is decimal(18,2), daily interest
decimal(18,6), rates decimal(9,6); timestamps carry no zone (UTC unless the
column is documented as local wall time).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STR = StringType()
BOOL = BooleanType()
DATE = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)
DAILY = DecimalType(18, 6)
RATE = DecimalType(9, 6)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ALLOCATION = _struct(
    ("allocation_id", LONG),
    ("loan_instalment_id", LONG),
    ("principal", MONEY),
    ("interest", MONEY),
    ("waived_interest", MONEY),
    ("status", STR),
    ("money_back", BOOL),
)

SCHEMAS: dict[str, StructType] = {
    "consumers": _struct(
        ("consumer_id", LONG), ("consumer_uuid", STR), ("account_id", LONG), ("country_code", STR),
        ("state", STR), ("part_region", STR), ("given_names", STR), ("surname", STR),
        ("date_of_birth", DATE), ("address1", STR), ("address2", STR), ("created_ts", TS),
    ),
    "credit_orders": _struct(
        ("order_id", LONG), ("order_token", STR), ("consumer_id", LONG), ("merchant_id", LONG),
        ("merchant_name", STR), ("merchant_country", STR), ("order_date", DATE), ("order_ts", TS),
        ("order_amt", MONEY), ("currency", STR), ("payment_type", STR), ("status", STR),
        ("status_id", INT), ("source", STR), ("agreement_id", LONG), ("first_payment_up_front", BOOL),
        ("autopay_disabled", BOOL), ("country_code", STR), ("part_region", STR), ("data_region", STR),
        ("decline_reason", STR), ("status_reason", STR),
    ),
    "instalment_events": _struct(
        ("order_id", LONG), ("instalment_id", LONG), ("due_date", DATE), ("payment_id", LONG),
        ("refund_id", LONG), ("late_fee_id", LONG), ("event_type", STR), ("event_source", STR),
        ("event_date", DATE), ("amount_invoiced", MONEY), ("amount_paid", MONEY),
        ("refunded_before_payment", MONEY), ("refunded_after_payment", MONEY),
        ("amount_written_off", MONEY), ("currency", STR), ("part_region", STR), ("data_region", STR),
        ("loaded_ts", TS),
    ),
    "payments": _struct(
        ("payment_id", LONG), ("consumer_id", LONG), ("external_id", STR), ("status", STR),
        ("source", STR), ("currency", STR), ("purpose", STR), ("completed_date", DATE),
        ("created_ts", TS), ("part_region", STR), ("data_region", STR),
    ),
    "refunds": _struct(
        ("refund_id", LONG), ("order_id", LONG), ("request_id", STR), ("refund_type", STR),
        ("status_id", INT), ("amount", MONEY), ("cash_amount", MONEY), ("created_date", DATE),
        ("created_ts", TS), ("data_region", STR), ("loan_ref", STR), ("requested_ts", TS),
    ),
    "order_notes": _struct(
        ("row_id", LONG), ("order_id", LONG), ("note", STR), ("author", STR), ("created_ts", TS),
        ("created_date", DATE),
    ),
    "dispute_events": _struct(
        ("row_id", LONG), ("case_id", LONG), ("order_id", LONG), ("consumer_uuid", STR),
        ("external_id", STR), ("action", STR), ("action_ts", TS), ("status", STR), ("intent", STR),
        ("amount", MONEY), ("source", STR), ("ticket_id", LONG), ("reason", STR), ("reason_detail", STR),
        ("subject", STR), ("part_region", STR),
    ),
    "loan_events": _struct(
        ("loan_id", STR), ("external_ref", STR), ("event_epoch_s", LONG), ("status", STR),
        ("start_date", DATE), ("origination_date", DATE), ("close_date", DATE), ("settlement_date", DATE),
        ("term", INT), ("period", STR), ("target_apr", RATE), ("effective_rate", RATE),
        ("effective_apr", RATE), ("originated_principal", MONEY), ("interest_cap", MONEY),
        ("currency", STR), ("country_code", STR), ("state", STR), ("time_zone", STR),
        ("order_source", STR), ("part_region", STR),
    ),
    "loan_instalment_events": _struct(
        ("row_id", LONG), ("loan_instalment_id", LONG), ("loan_id", STR), ("instalment_id", LONG),
        ("sequence", INT), ("status", STR), ("principal", MONEY), ("interest", MONEY),
        ("event_epoch_s", LONG), ("process_date", DATE), ("data_region", STR),
    ),
    "loan_accruals": _struct(
        ("row_id", LONG), ("loan_id", STR), ("calculation_date", DATE), ("event_epoch_s", LONG),
        ("outstanding_principal", MONEY), ("total_interest", DAILY), ("single_day_interest", DAILY),
        ("accrued_interest", DAILY), ("data_region", STR),
    ),
    "loan_payments": _struct(
        ("loan_payment_id", LONG), ("loan_id", STR), ("type", STR), ("status", STR),
        ("principal", MONEY), ("interest", MONEY), ("payment_ts", TS), ("source_ref", STR),
        ("event_epoch_s", LONG), ("allocations", ArrayType(ALLOCATION, True)),
    ),
    "account_events": _struct(
        ("event_id", STR), ("consumer_uuid", STR), ("account_id", LONG), ("event_source", STR),
        ("event_type", STR), ("event_ts", TS), ("event_epoch_ms", LONG), ("card_type", STR),
        ("country_code", STR), ("txn_type", STR), ("processing_status", STR), ("txn_state", STR),
        ("amount", MONEY), ("reason_code", STR), ("start_date", DATE), ("end_date", DATE),
        ("loaded_ts", TS),
    ),
}

SCHEMAS |= {
    "applications": _struct(
        ("application_id", STR), ("customer_ref", STR), ("partner_code", STR), ("loan_id", STR), ("disposition", STR),
        ("given_names", STR), ("surname", STR), ("tax_id", STR), ("date_of_birth", DATE), ("address1", STR),
        ("address2", STR), ("city", STR), ("state", STR), ("postcode", STR), ("application_date", DATE),
        ("decision_date", DATE), ("approved_amt", MONEY), ("acceptance_date", DATE), ("merchant_name", STR),
        ("product", STR), ("identity_match", STR), ("sanctions_soft_hit", STR), ("sanctions_check_date", DATE),
        ("pend_reason", STR), ("pend_date", DATE), ("pend_clear_date", DATE),
    ),
    "lending_decisions": _struct(
        ("decision_id", LONG), ("order_token", STR), ("step", INT), ("check_type", STR), ("outcome", STR),
        ("reason_code", STR), ("score", INT), ("decided_ts", TS),
    ),
    "collection_records": _struct(
        ("record_id", LONG), ("record_type", STR), ("order_id", LONG), ("instalment_id", LONG),
        ("amount_overdue", MONEY), ("late_fee_overdue", MONEY), ("currency", STR), ("data_region", STR),
        ("consumer_id", LONG), ("opened_ts", TS), ("status", STR), ("agency", STR), ("payment_id", LONG),
        ("amount", MONEY), ("payment_date", DATE), ("part_region", STR), ("receipt_id", STR), ("consumer_ref", STR),
        ("consumer_status", STR), ("referral_ts", TS), ("principal_amt", MONEY), ("balance_amt", MONEY),
        ("exclusion_reason", STR), ("source", STR),
    ),
    "support_tickets": _struct(("ticket_id", LONG), ("created_ts", TS), ("complaint_tier", STR), ("channel", STR)),
}

TABLE_NAMES = tuple(SCHEMAS)


def conform(df, columns: str):
    """Select and cast ``df`` to a declared output schema ("name type, name type, ...").

    Reports declare their output columns so that results keep one stable schema
    whatever Spark infers for intermediate sums and differences.
    """
    from pyspark.sql import functions as F

    parsed = StructType.fromDDL(columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in parsed.fields])
