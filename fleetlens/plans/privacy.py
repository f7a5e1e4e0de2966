"""Jobs that erase, export, encrypt and redact personal data."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, min_by, struct

from fleetlens.functions.columns import all_of
from fleetlens.operators import privacy
from fleetlens.operators.cleaning import update_where
from fleetlens.session import checkpoint
from fleetlens.sinks.exports import write_csv
from fleetlens.sinks.named_files import write_lines_per_file
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import require_empty
from fleetlens.sources.flat_files import read_csv
from fleetlens.sources.tables import load_table, load_tables
from fleetlens.sources.text_files import load_collected_files


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delete_rows: bool = False,
) -> DataFrame:
    """Apply erasure requests by overwriting PII fields or by deleting the customers' orders.

    The new version is published only if it contains no PII for any requesting customer. The input
    and older versions still contain that data, so purge them to complete the erasure.
    """
    messages = load_table(spark, data_dir, "order_messages")
    requests = messages.where(col("routing_key") == "customers.erased")
    placeholders = {
        "email": format_string("deleted-%d@deleted.invalid", "customer_id"),
        "note": lit("[DELETED]"),
        "attrs_json": lit(None),
    }

    def flag_for_erasure(orders: DataFrame) -> DataFrame:
        return privacy.with_erasure_flag(orders, requests, "customer_id")

    def validate_erasure(df: DataFrame) -> None:
        is_redacted = all_of(
            col(name).eqNullSafe(value) for name, value in placeholders.items()
        )
        require_empty(
            flag_for_erasure(df).where(col("erased") & ~is_redacted),
            "personal data is left",
        )

    orders = flag_for_erasure(load_table(spark, data_dir, "shop_orders"))
    if delete_rows:
        sanitized = orders.where(~col("erased"))
    else:
        sanitized = update_where(orders, col("erased"), placeholders)
    published = (
        JobOutput(spark, out_dir)
        .table("shop_orders")
        .publish(sanitized, check=validate_erasure)
    )
    return published.select("order_id", "customer_id", "erased", *placeholders, "total")


def tenant_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tenant: int | None = None,
    table_pattern: str = "^shop_orders",
) -> DataFrame:
    """Export one customer's rows from all matching tables to CSV and return the rows read back.

    ``table_pattern`` is a regex matched against table names. ``tenant`` defaults to the customer
    with the most orders.
    """
    output = JobOutput(spark, out_dir)
    if tenant is None:
        order_counts = (
            load_table(spark, data_dir, "shop_orders").groupBy("customer_id").count()
        )
        top_customer = min_by("customer_id", struct(-col("count"), "customer_id"))
        tenant = order_counts.select(top_customer).first()[0]

    def export_table(name: str, df: DataFrame) -> DataFrame:
        tenant_rows = df.where(col("customer_id") == lit(tenant))
        export_dir = output.table(name).publish_files(partial(write_csv, tenant_rows))
        output_columns = (
            "order_id",
            "customer_id",
            "total",
            "status",
            "created_at",
            "note",
            "attrs_json",
        )
        reloaded = read_csv(spark, export_dir, df.schema)
        return reloaded.select(lit(name).alias("source_table"), *output_columns)

    exports = [
        export_table(*item)
        for item in load_tables(spark, data_dir, table_pattern).items()
    ]
    return reduce(DataFrame.unionByName, exports)


def protect_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Publish the orders with encrypted and masked emails.

    The returned DataFrame also includes the decrypted emails to demonstrate the round trip.

    ``key`` must be 16, 24 or 32 bytes. It may be omitted only for a trial run without ``out_dir``,
    which uses a random key that is never persisted.
    """
    if key is None and out_dir is not None:
        raise ValueError("a table that is to be kept needs a key that is kept too")
    key = key or secrets.token_bytes(32)
    encrypted = privacy.encrypt_and_mask(
        load_table(spark, data_dir, "shop_orders"), "email", key
    )
    published = JobOutput(spark, out_dir).table("shop_orders").publish(encrypted)
    decrypted_email = privacy.decrypt_column("email_cipher", key).alias(
        "email_restored"
    )
    return published.select("order_id", "email_cipher", "email_masked", decrypted_email)


def log_redaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extra_statement_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Write copies of the node logs with query literals, hostnames and addresses redacted.

    SQL statements are detected by their leading keywords. To redact statement types beyond the
    defaults, such as ``DELETE FROM`` or ``GRANT``, list them in ``extra_statement_prefixes``.
    """
    entries = checkpoint(
        privacy.redact_log(
            load_collected_files(spark, data_dir, "cluster"), extra_statement_prefixes
        )
    )
    table = JobOutput(spark, out_dir).table("redacted_logs")
    table.publish_files(partial(write_lines_per_file, entries, "redacted"))
    return entries
