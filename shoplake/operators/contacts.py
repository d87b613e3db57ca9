"""Field values of CRM contacts, before and after queued actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS_FIELD = ["create_field", "update_field", "set_field"]


def stored_fields(contacts: DataFrame) -> DataFrame:
    """(contact_id, field, stored) of every field a contact holds; of a repeated field the last entry."""
    last = F.filter("fields", lambda f, i: ~F.exists(F.slice("fields", i + 2, F.size("fields")), lambda later: later["field"] == f["field"]))
    return contacts.select("contact_id", F.explode(last).alias("f")).select("contact_id", "f.field", F.col("f.value").alias("stored"))


def field_actions(outbox: DataFrame) -> DataFrame:
    """(contact_id, field, value): what the queued actions set each field to; of several the latest micro-batch counts."""
    sent = F.from_json("payload", "contact_id bigint, field int, value string")
    sets = outbox.filter((F.col("channel") == "crm") & F.col("action").isin(SETS_FIELD)).select("batch", F.explode(F.array(sent)).alias("sent"))
    return sets.groupBy("sent.contact_id", "sent.field").agg(F.max_by("sent.value", "batch").alias("value"))


def apply_fields(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Every stored or created field with its text before (null if new) and after.

    Actions carry whole values, so applying them again changes nothing.
    """
    joined = stored.join(actions.withColumn("sent", F.lit(True)), ["contact_id", "field"], "full")
    return joined.select("contact_id", "field", "stored", F.when(F.col("sent"), F.col("value")).otherwise(F.col("stored")).alias("value"))
