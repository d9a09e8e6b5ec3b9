"""Builders for small banking test datasets. All people, addresses and amounts are synthetic."""

import itertools
import uuid
from datetime import UTC, datetime
from decimal import Decimal

from ledgersift.ledger import DEFAULT_AS_OF, Ledger
from ledgersift.operators.frames import literal_frame
from ledgersift.sources import schemas

_id_counter = itertools.count()


def at(text):
    """Parse text like "03-30 22:15" as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


LONG_AGO = datetime(2020, 1, 1, tzinfo=UTC)
NOON = at("03-10 12:00")


def deterministic_uuid(name):
    """Return a deterministic UUID derived from `name`."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def customer(customer_id, **values):
    defaults = {
        "name": f"Name {customer_id}",
        "email": f"{customer_id}@{customer_id}.example",
        "country": "GBR",
    }
    return {
        "customer_id": customer_id,
        **defaults,
        "created_at": LONG_AGO,
        "updated_at": LONG_AGO,
        **values,
    }


def merchant(merchant_id, **values):
    defaults = {
        "name": f"Shop {merchant_id}",
        "category": "books",
        "country": "GBR",
        "risk_tier": "low",
    }
    return {"merchant_id": merchant_id, **defaults, "created_at": LONG_AGO, **values}


def account(account_id, customer_id, **values):
    defaults = {
        "account_type": "current",
        "currency": "GBP",
        "balance": 0,
        "status": "active",
        "opened_at": LONG_AGO,
    }
    return {"account_id": account_id, "customer_id": customer_id, **defaults, **values}


def txn(sender, amount=10, when=NOON, to=None, shop=None, **values):
    return {
        "txn_id": f"t{next(_id_counter):06d}",
        "from_account_id": sender,
        "to_account_id": to,
        "merchant_id": shop,
        "amount": amount,
        "currency": "GBP",
        "txn_timestamp": when,
        "channel": "online",
        "txn_type": "transfer" if to else "payment",
        "is_flagged": False,
        **values,
    }


def frame(spark, table, rows):
    """Build a DataFrame from `rows` with the declared schema of `table`. Missing fields are null."""

    def coerce_value(value, dtype):
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    data = [
        [
            coerce_value(row.get(name), dtype)
            for name, dtype in schemas.COLUMNS[table].items()
        ]
        for row in rows
    ]
    return literal_frame(spark, data, schemas.to_ddl(schemas.COLUMNS[table]))


def make_core_tables(txns=(), customers=None, accounts=None, merchants=None):
    """Build core table rows. Omitted dimensions are generated to cover every sender, account owner and merchant."""
    if accounts is None:
        accounts = [
            account(account_id, f"owner-{account_id}")
            for account_id in sorted({row["from_account_id"] for row in txns})
        ]
    if customers is None:
        customers = [
            customer(customer_id)
            for customer_id in sorted({row["customer_id"] for row in accounts})
        ]
    if merchants is None:
        merchants = [
            merchant(merchant_id)
            for merchant_id in sorted({row["merchant_id"] for row in txns} - {None})
        ]
    return dict(
        zip(schemas.CORE_TABLES, (customers, merchants, accounts, txns), strict=True)
    )


def make_ledger(spark, txns=(), as_of=DEFAULT_AS_OF, **dimensions):
    dfs = {
        table: frame(spark, table, rows)
        for table, rows in make_core_tables(txns, **dimensions).items()
    }
    return Ledger(dfs.__getitem__, as_of)


def make_two_hub_edges(num_paths):
    """Build the edges of an acyclic graph from `num_paths` paths that pass through the same two hubs."""
    paths = [
        (f"s{n}", f"in{n}", "first", f"between{n}", "second", f"out{n}", f"t{n}")
        for n in range(num_paths)
    ]
    return [edge for path in paths for edge in itertools.pairwise(path)]
