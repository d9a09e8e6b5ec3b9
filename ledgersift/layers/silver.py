"""Silver layer: validated, deduplicated and enriched customers, merchants, accounts and transactions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, dayofweek, lit, when

from ledgersift.functions.times import utc_date, utc_hour
from ledgersift.layers.bronze import drop_lineage
from ledgersift.operators import cleaning
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.joins import SkewProfile, is_small, lookup
from ledgersift.sources.schemas import ALLOWED_VALUES

REQUIRED_CUSTOMER_FIELDS = ("name", "email", "country")
PAYEE_IDS = ("to_account_id", "merchant_id")

# Exclusive upper bound of each amount bucket. Larger amounts are "xlarge".
AMOUNT_BUCKETS = {"micro": 50, "small": 500, "medium": 5_000, "large": 10_000}

# Sender, recipient and merchant attributes joined onto transactions, as {output column: dimension column}.
SENDER_FIELDS = {
    "from_customer_id": "customer_id",
    "from_customer_name": "customer_name",
    "from_country": "customer_country",
    "from_account_type": "account_type",
}
RECIPIENT_FIELDS = {"to_country": "customer_country"}
MERCHANT_FIELDS = {
    f"merchant_{name}": name for name in ("name", "category", "country", "risk_tier")
}
DERIVED_FIELDS = {
    "hour_of_day": "int",
    "day_of_week": "int",
    "txn_date": "date",
    "is_international": "boolean",
    "amount_bucket": "string",
}

# Names and types of all columns the silver layer adds to transactions.
ADDED_FIELDS = (
    dict.fromkeys([*SENDER_FIELDS, *RECIPIENT_FIELDS, *MERCHANT_FIELDS], "string")
    | DERIVED_FIELDS
)


def silver_customer(raw: DataFrame) -> DataFrame:
    """Return one complete customer record per valid email, with a normalized country and clamped risk score.

    Deduplication runs before the required-field check, so an incomplete latest record is dropped
    without falling back to an older one.
    """
    return (
        deduplicate_by_email(drop_lineage(raw))
        .transform(cleaning.require_not_null, REQUIRED_CUSTOMER_FIELDS)
        .transform(cleaning.normalize_codes, upper=["country"])
        .transform(cleaning.clamp_range, "risk_score")
    )


def deduplicate_by_email(customers: DataFrame) -> DataFrame:
    """Keep the most recently created customer for each valid email address."""
    return cleaning.dedup_latest(
        cleaning.validate_email(customers), ["email"], "created_at", "customer_id"
    )


def silver_merchant(raw: DataFrame) -> DataFrame:
    """Return the latest merchant record with a valid risk tier for each name and country."""
    return (
        drop_lineage(raw)
        .transform(
            cleaning.normalize_codes, upper=["country"], lower=["category", "risk_tier"]
        )
        .transform(cleaning.filter_enum, "risk_tier", ALLOWED_VALUES["risk_tier"])
        .transform(
            cleaning.dedup_latest, ["name", "country"], "created_at", "merchant_id"
        )
    )


def silver_account(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Return accounts with a valid status and an owner in the silver `customers` table."""
    return (
        drop_lineage(raw)
        .transform(cleaning.normalize_codes, lower=["status"])
        .transform(cleaning.filter_enum, "status", ALLOWED_VALUES["status"])
        .transform(repair_account_status)
        .transform(join_account_owner, customers)
    )


def repair_account_status(accounts: DataFrame) -> DataFrame:
    """Reset the status to active for accounts marked closed without a closing date."""
    closed_without_date = col("closed_at").isNull() & (col("status") == "closed")
    return accounts.withColumn(
        "status", when(closed_without_date, "active").otherwise(col("status"))
    )


def join_account_owner(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the owner's name and country, dropping accounts with no matching customer."""
    fields = {"customer_name": "name", "customer_country": "country"}
    owners = _select_and_rename(customers, customer_id="customer_id", **fields)
    return lookup(accounts, owners, "customer_id", spread_by="account_id").select(
        *accounts.columns, *fields
    )


def silver_transaction(
    raw: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Deduplicate and enrich transactions, keeping those with a positive amount and a known sender.

    With large dimensions, this costs one scan to detect hot keys and two shuffles, by payee and by sender.
    Only transactions with both a recipient and a merchant need a third shuffle.
    """
    return with_packed_ids(_enrich_transactions, drop_lineage(raw), accounts, merchants)


def _enrich_transactions(
    raw: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    txns = cleaning.filter_positive_amount(raw)
    profile = SkewProfile(_with_payee_key(raw), "from_account_id", *PAYEE_IDS, "_payee")
    return (
        txns.transform(join_counterparties, accounts, merchants, profile)
        .transform(join_sender, accounts, profile)
        .transform(derive_time_parts)
        .transform(derive_is_international)
        .transform(derive_amount_bucket)
        .select(*txns.columns, *ADDED_FIELDS)
    )


def get_valid_transactions(raw: DataFrame) -> DataFrame:
    """Return deduplicated transactions with a positive amount, without validating senders."""
    return cleaning.dedup_by_key(
        cleaning.filter_positive_amount(drop_lineage(raw)), _ids(raw)
    )


def join_sender(
    txns: DataFrame, accounts: DataFrame, profile: DataFrame | SkewProfile | None = None
) -> DataFrame:
    """Add the sending account's attributes, dropping transactions with unknown senders."""
    senders = _select_and_rename(
        accounts, from_account_id="account_id", **SENDER_FIELDS
    )
    return lookup(txns, senders, "from_account_id", spread_by="txn_id", profile=profile)


def join_counterparties(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Deduplicate transactions and left join recipient and merchant attributes.

    Unmatched recipients and merchants keep their IDs and get null attributes.
    """
    recipients = _select_and_rename(
        accounts, to_account_id="account_id", **RECIPIENT_FIELDS
    )
    merchant_dim = _select_and_rename(
        merchants, merchant_id="merchant_id", **MERCHANT_FIELDS
    )
    if not is_small(recipients) and not is_small(merchant_dim):
        return _join_payees(txns, recipients, merchant_dim, profile)
    deduped = lookup(
        txns,
        recipients,
        "to_account_id",
        "left",
        spread_by="txn_id",
        profile=profile,
        once_per=_ids(txns),
    )
    return lookup(
        deduped,
        merchant_dim,
        "merchant_id",
        "left",
        spread_by="txn_id",
        profile=profile,
    )


def _join_payees(
    txns: DataFrame,
    recipients: DataFrame,
    merchants: DataFrame,
    profile: SkewProfile | None,
) -> DataFrame:
    """Join recipients and merchants as one dimension. Transactions with both IDs join their recipient first."""
    has_both_ids = col("to_account_id").isNotNull() & col("merchant_id").isNotNull()
    temp_names = {name: f"_early_{name}" for name in RECIPIENT_FIELDS}
    prejoined = lookup(
        txns.filter(has_both_ids),
        recipients,
        "to_account_id",
        "left",
        spread_by="txn_id",
        profile=profile,
    )
    keyed = _with_payee_key(
        union_by_name(
            [txns.filter(~has_both_ids), prejoined.withColumnsRenamed(temp_names)]
        )
    )
    dimensions = zip((recipients, merchants), PAYEE_IDS, strict=True)
    payees = union_by_name(
        dim.withColumn("_payee", _payee_join_key(key)).drop(key)
        for dim, key in dimensions
    )
    deduped = lookup(
        keyed,
        payees,
        "_payee",
        "left",
        spread_by="txn_id",
        profile=profile,
        once_per=[*_ids(txns), "_payee"],
    )
    enriched = deduped.withColumns(
        {name: coalesce(name, temp_name) for name, temp_name in temp_names.items()}
    )
    return enriched.drop("_payee", *temp_names.values())


def _with_payee_key(txns: DataFrame) -> DataFrame:
    return txns.withColumn(
        "_payee",
        coalesce(_payee_join_key("merchant_id"), _payee_join_key("to_account_id")),
    )


def _payee_join_key(key: str) -> Column:
    """Build a join key from an ID and a type tag, since account and merchant IDs can collide."""
    return concat(col(key).cast("binary"), lit(bytes([PAYEE_IDS.index(key)])))


def derive_time_parts(txns: DataFrame, timestamp: str = "txn_timestamp") -> DataFrame:
    """Add the UTC hour, day of week (1 is Sunday) and date."""
    day = utc_date(timestamp)
    return txns.withColumns(
        {
            "hour_of_day": utc_hour(timestamp),
            "day_of_week": dayofweek(day),
            "txn_date": day,
        }
    )


def derive_is_international(txns: DataFrame) -> DataFrame:
    """Flag cross-border transactions. The merchant's country takes precedence over the recipient's."""
    dest_country = coalesce("merchant_country", "to_country", "from_country")
    return txns.withColumn(
        "is_international", coalesce(dest_country != col("from_country"), lit(False))
    )


def derive_amount_bucket(
    txns: DataFrame, bounds: Mapping[str, int] = AMOUNT_BUCKETS, beyond: str = "xlarge"
) -> DataFrame:
    """Assign the first bucket whose upper bound exceeds the amount, else `beyond`. `bounds` must be ascending."""
    candidates = [when(col("amount") < bound, label) for label, bound in bounds.items()]
    return txns.withColumn("amount_bucket", coalesce(*candidates, lit(beyond)))


def _ids(txns: DataFrame) -> list[str]:
    """Return the deduplication key columns. Duplicates are assumed to be identical in every column.

    Grouping by all ID columns leaves no strings to aggregate in most jobs, so Spark uses hash, not sort, aggregation.
    """
    return [
        name
        for name in ("txn_id", "from_account_id", *PAYEE_IDS)
        if name in txns.columns
    ]


def _select_and_rename(df: DataFrame, **columns: str) -> DataFrame:
    return df.select(*(col(old).alias(new) for new, old in columns.items()))
