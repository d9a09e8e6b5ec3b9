"""Schemas and constraints for the bank's tables: types, keys, length limits, allowed values and defaults."""

from collections.abc import Mapping
from decimal import Decimal

CUSTOMER = {
    "customer_id": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
    "country": "string",
    "risk_score": "decimal(5,2)",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
MERCHANT = {
    "merchant_id": "string",
    "name": "string",
    "category": "string",
    "country": "string",
    "city": "string",
    "risk_tier": "string",
    "created_at": "timestamp",
}
ACCOUNT = {
    "account_id": "string",
    "customer_id": "string",
    "account_type": "string",
    "currency": "string",
    "balance": "decimal(15,2)",
    "status": "string",
    "opened_at": "timestamp",
    "closed_at": "timestamp",
}
TRANSACTION = {
    "txn_id": "string",
    "from_account_id": "string",
    "to_account_id": "string",
    "merchant_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "txn_timestamp": "timestamp",
    "channel": "string",
    "txn_type": "string",
    "is_flagged": "boolean",
    "flag_reason": "string",
}
_CHANGE_COLUMNS = {"change_id": "bigint", "extract_date": "date"}
_REPLY_COLUMNS = {"http_status": "int", "response": "string"}

COLUMNS = {
    "dim_customer": CUSTOMER,
    "dim_merchant": MERCHANT,
    "dim_account": ACCOUNT,
    "fact_transaction": TRANSACTION,
    "customer_updates": {**_CHANGE_COLUMNS, **CUSTOMER, "address": "string"},
    "txn_updates": {**_CHANGE_COLUMNS, **TRANSACTION},
    "txn_feed": {
        "message_id": "bigint",
        "enqueued_at": "timestamp",
        "payload": "string",
    },
    "question_log": {
        "request_id": "bigint",
        "asked_at": "timestamp",
        "question": "string",
        **_REPLY_COLUMNS,
    },
    "graph_replies": {
        "request_id": "bigint",
        "received_at": "timestamp",
        **_REPLY_COLUMNS,
    },
    "graph_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "statement": "string",
    },
}

# Primary keys of the four core tables, with parent tables listed before their children.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_merchant": "merchant_id",
    "dim_account": "account_id",
    "fact_transaction": "txn_id",
}
CORE_TABLES = tuple(PRIMARY_KEYS)

# Columns with a unique constraint, excluding the primary key.
UNIQUE_COLUMNS = {"dim_customer": ("email",)}

# Nullable columns. All others are required.
OPTIONAL_COLUMNS = {
    "dim_customer": ("phone",),
    "dim_merchant": ("city",),
    "dim_account": ("closed_at",),
    "fact_transaction": ("to_account_id", "merchant_id", "flag_reason"),
}

# Maximum string length per column, in code points. Applies to all tables.
MAX_LENGTHS = {
    "name": 200,
    "email": 255,
    "phone": 20,
    "country": 3,
    "currency": 3,
    "category": 50,
    "city": 100,
    "risk_tier": 10,
    "account_type": 20,
    "status": 15,
    "channel": 20,
    "txn_type": 20,
    "flag_reason": 100,
}

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "risk_tier": ("low", "medium", "high"),
    "account_type": ("current", "savings", "credit"),
    "status": ("active", "suspended", "closed"),
    "channel": ("online", "mobile", "atm", "branch", "pos"),
    "txn_type": ("payment", "transfer", "withdrawal", "deposit"),
}
POSITIVE_COLUMNS = ("amount",)

# Default values for columns missing from the input.
DEFAULTS = {
    "risk_score": Decimal("0.00"),
    "risk_tier": "medium",
    "currency": "GBP",
    "balance": Decimal("0.00"),
    "status": "active",
    "is_flagged": False,
}
DEFAULTS_TO_NOW = ("created_at", "updated_at", "opened_at")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
