"""Classify the processing outcome of each message, from ingestion to scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.operators.quota import apply_quota

# The terminal states of a message, in pipeline order.
OUTCOMES = ("invalid", "refused", "unknown_id", "unscorable", "scored")


def admit_messages(parsed: DataFrame, quota: int) -> DataFrame:
    """Add ``admitted`` to parsed messages. Invalid messages get null and consume no quota."""
    is_request = F.col("id").isNotNull()
    decisions = apply_quota(parsed.filter(is_request), quota)
    return decisions.unionByName(parsed.filter(~is_request), allowMissingColumns=True)


def classify_outcome() -> Column:
    """Map ``admitted`` and ``scorable`` (null if no record matched) to one of ``OUTCOMES``."""
    return (
        F.when(F.col("admitted").isNull(), "invalid")
        .when(~F.col("admitted"), "refused")
        .when(F.col("scorable").isNull(), "unknown_id")
        .when(~F.col("scorable"), "unscorable")
        .otherwise("scored")
    )
