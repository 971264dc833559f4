"""Every report job by name, for the command-line runner and schedulers.

Each job takes ``(spark, source_dir)``, reads the input tables it needs with
their declared schemas, and returns the report as a DataFrame; stored reports
also commit a new table version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.plans import (
    accounts,
    allowance,
    autopay,
    collections,
    compliance,
    consent,
    credit_file,
    declines,
    delinquency,
    disclosures,
    disputes,
    identity,
    ingest,
    interest,
    interest_audit,
    loan_balances,
    loan_master,
    loan_tracing,
    losses,
    month_end,
    orders,
    receivables,
    reconciliation,
    statements,
    waterfall,
)
from ledgerwise.streaming import feeds

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # orders and principal
    "order_product_segment": orders.order_product_segment_job,
    "order_cohort": orders.order_cohort_job,
    "instalment_sequence": orders.instalment_sequence_job,
    "order_discount": orders.order_discount_job,
    "order_down_payment": orders.order_down_payment_job,
    "financed_principal": orders.financed_principal_job,
    # balances, interest and losses
    "write_off_monthly": losses.write_off_monthly_job,
    "write_off_orders_approx": losses.write_off_orders_approx_job,
    "receivable_balance": receivables.receivable_balance_job,
    "receivable_balance_history": receivables.receivable_balance_history_job,
    "receivable_restatement": receivables.receivable_restatement_job,
    "loan_balance": loan_balances.loan_balance_job,
    "portfolio_balance": loan_balances.portfolio_balance_job,
    "loan_balance_history": loan_balances.loan_balance_history_job,
    "loan_balance_by_state": loan_balances.loan_balance_by_state_job,
    "order_origination_state": interest.order_origination_state_job,
    "accrued_interest_by_order": interest.accrued_interest_by_order_job,
    "accrued_interest_by_state": interest.accrued_interest_by_state_job,
    "month_end_close": month_end.month_end_close,
    # audits, delinquency and credit reporting
    "collections_payment_reconciliation": collections.collections_payment_reconciliation_job,
    "applicant_identity_groups": identity.applicant_identity_groups_job,
    "interest_charge_audit": interest_audit.interest_charge_audit_job,
    "servicemember_interest_refunds": interest_audit.servicemember_interest_refunds_job,
    "delinquency_roll_rates": delinquency.delinquency_roll_rates_job,
    "credit_bureau_file": credit_file.credit_bureau_file_job,
    "vintage_loss_curves": losses.vintage_loss_curves_job,
    "payment_waterfall_check": waterfall.payment_waterfall_check_job,
    "suspense_clearing": waterfall.suspense_clearing_job,
    "dispute_resolution_times": disputes.dispute_resolution_times_job,
    "missed_dispute_notices": feeds.missed_dispute_notices,
    "duplicate_consumers": identity.duplicate_consumers_job,
    "apr_disclosure_check": disclosures.apr_disclosure_check_job,
    "consumer_statements": statements.consumer_statements_job,
    "credit_loss_allowance": allowance.credit_loss_allowance_job,
    "self_exclusion_breaches": accounts.self_exclusion_breaches_job,
    # autopay and account state
    "autopay_toggles": autopay.autopay_toggles_job,
    "autopay_at_checkout": autopay.autopay_at_checkout_job,
    "autopay_at_cutoff": autopay.autopay_at_cutoff_job,
    "subscription_latest": accounts.subscription_latest_job,
    "self_exclusion_reactivations": accounts.self_exclusion_reactivations_job,
    # disputes
    "dispute_intake": disputes.dispute_intake_job,
    "dispute_resolution": disputes.dispute_resolution_job,
    "dispute_consumer_notice": disputes.dispute_consumer_notice_job,
    "dispute_linked_refunds": disputes.dispute_linked_refunds_job,
    "dispute_window_refunds": disputes.dispute_window_refunds_job,
    "dispute_repeats": disputes.dispute_repeats_job,
    "dispute_register": disputes.dispute_register_job,
    "dispute_aging": disputes.dispute_aging_job,
    # collections
    "payment_allocation": collections.payment_allocation_job,
    "current_collection_payments": collections.current_collection_payments_job,
    "legacy_referrals": collections.legacy_referrals_job,
    "current_referrals": collections.current_referrals_job,
    "legacy_collection_payments": collections.legacy_collection_payments_job,
    "collections_recovery": collections.collections_recovery_job,
    # declines and compliance extracts
    "declined_monthly_applications": declines.declined_monthly_applications_job,
    "declined_card_loans": declines.declined_card_loans_job,
    "application_audit_extract": compliance.application_audit_extract_job,
    "application_decision_trail": compliance.application_decision_trail_job,
    "consumer_identity_extract": compliance.consumer_identity_extract_job,
    "identity_check_dates": compliance.identity_check_dates_job,
    "servicemember_relief": compliance.servicemember_relief_job,
    # account-opening disclosure consent
    "first_order_milestones": consent.first_order_milestones_job,
    "consent_card_added": consent.consent_card_added_job,
    "consent_card_created": consent.consent_card_created_job,
    "consent_billing_agreement": consent.consent_billing_agreement_job,
    "earliest_consent": consent.earliest_consent_job,
    "consent_status": consent.consent_status_job,
    # loan tracing
    "loan_instalment_history": loan_tracing.loan_instalment_history_job,
    "loan_accrual_history": loan_tracing.loan_accrual_history_job,
    "loan_order_crosswalk": loan_tracing.loan_order_crosswalk_job,
    "loan_record_extract": loan_tracing.loan_record_extract_job,
    "refund_ledger_events": loan_tracing.refund_ledger_events_job,
    "mixed_refund_days": loan_tracing.mixed_refund_days_job,
    "waived_interest_statuses": loan_tracing.waived_interest_statuses_job,
    "recent_loan_refunds": loan_tracing.recent_loan_refunds_job,
    "refund_trace": loan_tracing.refund_trace_job,
    "refund_instalment_allocation": loan_tracing.refund_instalment_allocation_job,
    # loan master and refund split
    "loan_terms_snapshot": loan_master.loan_terms_snapshot_job,
    "loan_milestones": loan_master.loan_milestones_job,
    "loan_first_settlement": loan_master.loan_first_settlement_job,
    "loan_interest_paid": loan_master.loan_interest_paid_job,
    "loan_order_master": loan_master.loan_order_master_job,
    "loan_total_refunds": loan_master.loan_total_refunds_job,
    "loan_refunds_after_payment": loan_master.loan_refunds_after_payment_job,
    "loan_refund_split": loan_master.loan_refund_split_job,
    "refund_breakdown_reconciliation": reconciliation.refund_breakdown_reconciliation_job,
    # ingest and streams
    "ledger_ingest": ingest.ledger_ingest,
    "account_events_ingest": ingest.account_events_ingest,
    "ledger_order_totals_stream": feeds.ledger_order_totals_stream,
    "dispute_intake_stream": feeds.dispute_intake_stream,
    "card_decline_stream": feeds.card_decline_stream,
}
