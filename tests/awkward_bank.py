"""A small, randomized banking dataset that combines edge cases. All data is synthetic."""

import random
from datetime import date, timedelta

from tests.bank import LONG_AGO, NOON, account, at, customer, frame, merchant, txn


def write_edge_case_extracts(spark, output_dir, seed=0):
    """Write core table and update extracts with nulls, duplicates, ties, boundary values and a hot account key."""
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def sample_skewed_id(prefix, count):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"

    def random_customer(customer_id):
        return customer(
            customer_id,
            name=maybe_edge_case(f"Name {customer_id}", None, "", "Zoë 🙂"),
            email=maybe_edge_case(
                f"{customer_id}@d{rng.randrange(20)}.example",
                None,
                "broken",
                "two@x.example",
                "a@ D1.Example",
            ),
            phone=maybe_edge_case(f"+44 {rng.randrange(30)}", None, "n/a"),
            country=maybe_edge_case(
                rng.choice(["GBR", " gbr", "USA"]), None, "", "\tGBR"
            ),
            risk_score=maybe_edge_case(rng.randrange(100), None, -3, 999.99),
            updated_at=maybe_edge_case(LONG_AGO, NOON),
        )

    def random_account(account_id):
        status = maybe_edge_case("active", None, "Closed", "frozen")
        return account(
            account_id,
            sample_skewed_id("c", 40),
            status=status,
            opened_at=maybe_edge_case(LONG_AGO, NOON),
        )

    def random_txn(**overrides):
        boundaries = [
            at("03-01"),
            at("03-24"),
            at("03-30"),
            at("02-29 12:00"),
            at("03-26 12:00"),
            at("03-31 12:00"),
        ]
        timestamp = maybe_edge_case(
            NOON + rng.randrange(200) * timedelta(minutes=30),
            *boundaries,
            NOON.replace(year=1969),
        )
        amount = maybe_edge_case(
            rng.choice([50, 49.99, 500, 3000, 9500, 9600, 10000]),
            None,
            0,
            -1,
            0.01,
            99999999999.99,
        )
        has_recipient, has_merchant = rng.choice(
            [(True, False), (False, True)] * 3 + [(True, True), (False, False)]
        )
        row = txn(
            sample_skewed_id("a", 60),
            amount,
            timestamp,
            sample_skewed_id("a", 60) if has_recipient else None,
            sample_skewed_id("m", 15) if has_merchant else None,
        )
        labels = {
            "is_flagged": rng.random() < 0.15,
            "flag_reason": maybe_edge_case("structuring", None, "", "circular_ring"),
        }
        return {
            **row,
            **labels,
            "currency": maybe_edge_case("GBP", "gbp", "EURO"),
            **overrides,
        }

    def to_change_record(change_id, row):
        return {
            **row,
            "change_id": change_id,
            "extract_date": date(2024, 4, rng.randint(1, 3)),
        }

    txns = [random_txn() for _ in range(700)] + [
        random_txn(from_account_id="a0", txn_timestamp=NOON) for _ in range(15)
    ]
    updated_ids = [
        rng.choice(txns[:60])["txn_id"] + maybe_edge_case("", "-new")
        for _ in range(120)
    ]
    tables = {
        "dim_customer": [
            customer("c0"),
            *(random_customer(f"c{n}") for n in range(1, 40)),
        ],
        "dim_merchant": [
            merchant(
                f"m{n}",
                name=maybe_edge_case(f"Shop {n}", "Twice"),
                category=rng.choice(["books", " BOOKS", "Café"]),
                country=rng.choice(["GBR", "nga "]),
                risk_tier=maybe_edge_case("low", None, " HIGH", "critical"),
            )
            for n in range(15)
        ],
        "dim_account": [
            account("a0", "c0", opened_at=NOON),
            *(random_account(f"a{n}") for n in range(1, 60)),
        ],
        "fact_transaction": txns + rng.sample(txns, 50) + txns[:1] * 300,
        "customer_updates": [
            to_change_record(
                n,
                {**random_customer(sample_skewed_id("c", 45)), "address": f"{n} Road"},
            )
            for n in range(40)
        ]
        * 2,
        "txn_updates": [
            to_change_record(n, random_txn(txn_id=txn_id))
            for n, txn_id in enumerate(updated_ids)
        ]
        * 2,
        "txn_feed": [],
        "question_log": [],
        "graph_replies": [],
    }
    for table, rows in tables.items():
        frame(spark, table, rng.sample(rows, len(rows))).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
