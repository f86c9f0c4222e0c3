"""Declared schemas of the input tables and the business constants shared by all jobs.

Every table is read with its schema spelled out here, never inferred, so a drifting source
fails loudly instead of changing types under the jobs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
TOTAL = DecimalType(38, 2)

# Net amount at or above which an invoice qualifies for an advance.
ELIGIBILITY_THRESHOLD = 10000

# Request codes and labels written by the eligibility check.
REQUEST_CODE = 0
REQUEST_LABEL = "Request"
REQUESTED_CODE = 1
NOT_ELIGIBLE_CODE = 6
NOT_ELIGIBLE_LABEL = "Not Eligible"
CLOSED_CODE = 9

# Simple interest: 24 percent a year on a 365-day year.
ANNUAL_INTEREST_PERCENT = 24.0
DAYS_PER_YEAR = 365.0

# Funder decisions announced to the requester, by funder request code.
FUNDER_DECISION_WORDS = {1: "Approved", 2: "on Hold", 3: "Rejected"}

# The five sizes that get their own columns on the invoice document, in print order.
DOCUMENT_SIZES = ["S", "M", "L", "XL", "XXL"]

# Credit periods (days) reported by the credit period statistics.
REPORTED_CREDIT_PERIODS = [30, 45, 60, 90]


def _schema(spec: str) -> StructType:
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "ts": TimestampNTZType(),
        "money": MONEY,
        "pct": PERCENT,
        "double": DoubleType(),
        "bool": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


REQUESTER_LINES = _schema(
    "id bigint, invoice_no string, branch_name string, seller_gst_no string, seller_state string,"
    "party_branch_name string, party_gst_no string, party_state string, party_address string,"
    "party_emailid string, party_phone string, invoice_date ts, credit_period int, category string,"
    "item_name string, item_code string, hsn_code string, fit string, shade_name string, size string,"
    "sales_quantity int, mrp money, gross_amount money, taxable_amount money, igst_percentage pct,"
    "igst_amount money, cgst_percentage pct, sgst_percentage pct, request_id int, request_label string,"
    "funder_request_id int, funder_request_label string, request_status_id int, request_status string,"
    "payment_status_id int, payment_status string, advance_percentage pct, advance_amount money,"
    "balance_amount money, request_date ts, adv_paid_date ts, closing_date ts, closing_amt money,"
    "interest_amt double, interest_days int, comment string, is_read bool"
)

FUNDER_LINES = _schema(
    "id bigint, requester_invoice_no string, funder_invoice_no string, branch_name string,"
    "party_branch_name string, party_gst_no string, invoice_date ts, credit_period int, category string,"
    "item_name string, item_code string, hsn_code string, size string, sales_quantity int, mrp money,"
    "gross_amount money, taxable_amount money, igst_percentage pct, igst_amount money, cgst_amount money,"
    "sgst_amount money, request_id int, request_label string, funder_request_id int,"
    "funder_request_label string, funder_status_id int, funder_status string, payment_status_id int,"
    "payment_status string, advance_percentage pct, advance_amount money, balance_amount money,"
    "rerequest_percentage double, rerequest_amount money, request_date ts, adv_paid_date ts,"
    "closing_date ts, closing_amt money, interest_amt double, interest_days int, debit_no string,"
    "debit_date ts, comment string, is_read bool"
)

_OUTLET_COLUMNS = (
    "id bigint, requester_invoice_no string, funder_invoice_no string, branch_name string,"
    "party_branch_name string, invoice_date ts, credit_period int, item_code string, hsn_code string,"
    "sales_quantity int, mrp money, gross_amount money, igst_amount money, request_id int,"
    "request_label string, funder_request_id int, funder_request_label string, advance_percentage pct,"
    "advance_amount money, balance_amount money, payment_status_id int, payment_status string,"
    "request_date ts, adv_paid_date ts, interest_amt double, interest_days int, comment string"
)
OUTLET_BILL_LINES = _schema(_OUTLET_COLUMNS)
DEBIT_NOTE_LINES = _schema(_OUTLET_COLUMNS + ", debit_no string, debit_date ts")

_PAYMENT_COLUMNS = (
    "transaction_id string, transaction_date ts, from_bank_details string, to_bank_details string,"
    "transaction_amt money, remarks string"
)
INFLOW_TRANSACTIONS = _schema("invoice_no string, " + _PAYMENT_COLUMNS)
OUTLET_TRANSACTIONS = _schema("funder_invoice_no string, " + _PAYMENT_COLUMNS)

NOTIFICATIONS = _schema(
    "notification_id bigint, audience string, invoice_no string, notification_type string,"
    "notification_date ts, message string, is_read bool, created_at ts, updated_at ts"
)

INVOICE_CHANGES = _schema(
    "change_seq bigint, received_at ts, kind string, invoice_no string, funder_invoice_no string,"
    "request_id int, request_label string, funder_request_id int, funder_request_label string,"
    "request_status_id int, request_status string, funder_status_id int, funder_status string,"
    "payment_status_id int, payment_status string, advance_percentage pct, advance_amount money,"
    "balance_amount money, credit_period int, rerequest_percentage double, rerequest_amount money,"
    "comment string, transaction_id string, transaction_date ts, from_bank_details string,"
    "to_bank_details string, transaction_amt money, remarks string, closing_date ts, closing_amt money"
)

# Which change each published table already holds.
PUBLISHED_CHANGES = _schema("change_seq bigint, table_name string, published_at ts")

READ_MARKS = _schema("mark_seq bigint, marked_at ts, target string, target_key string, is_read bool")

OUTLET_REMARKS = _schema(
    "remark_seq bigint, funder_invoice_no string, item_code string, comments string, image string,"
    "submitted_at ts"
)

_ACCOUNT_FIELDS = (
    "acc_holder_name string, acc_no string, bank_name string, ifsc_code string, branch_name string,"
    "acc_type string"
)
BANK_ACCOUNTS = _schema("acc_id bigint, owner string, " + _ACCOUNT_FIELDS)
ACCOUNT_CHANGES = _schema(
    "change_seq bigint, received_at ts, op string, acc_id bigint, owner string, " + _ACCOUNT_FIELDS
)
ACCOUNT_FIELDS = [f.split()[0] for f in _ACCOUNT_FIELDS.split(",")]

TABLE_SCHEMAS: dict[str, StructType] = {
    "requester_lines": REQUESTER_LINES,
    "funder_lines": FUNDER_LINES,
    "outlet_bill_lines": OUTLET_BILL_LINES,
    "debit_note_lines": DEBIT_NOTE_LINES,
    "inflow_transactions": INFLOW_TRANSACTIONS,
    "outlet_transactions": OUTLET_TRANSACTIONS,
    "notifications": NOTIFICATIONS,
    "invoice_changes": INVOICE_CHANGES,
    "published_changes": PUBLISHED_CHANGES,
    "read_marks": READ_MARKS,
    "outlet_remarks": OUTLET_REMARKS,
    "bank_accounts": BANK_ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
}
