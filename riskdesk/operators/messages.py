"""Encode records as messages and parse messages into requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.functions.payloads import (
    decode_payload,
    encode_payload,
    payload_error_reason,
)

REQUEST_SCHEMA = "msg_offset long, id long, client_id long, sent_at timestamp"
INVALID_MESSAGE_SCHEMA = (
    "msg_offset long, payload binary, sent_at timestamp, problem string"
)


def build_insert_messages(records: DataFrame, offset_col: str = "id") -> DataFrame:
    """Build one message per inserted record, using the unique ``offset_col`` as its offset."""
    return records.select(
        F.col(offset_col).alias("msg_offset"),
        encode_payload(F.col("id"), F.col("client_id")).alias("payload"),
        F.col("inserted_at").alias("sent_at"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``client_id`` and ``problem`` to raw messages. Malformed payloads never raise.

    A message is a valid request if and only if its ``id`` is not null.
    """
    decoded = messages.withColumn("_ids", decode_payload(F.col("payload")))
    # The generator blocks predicate pushdown, so each payload is decoded only once.
    flattened = decoded.selectExpr("* EXCEPT (_ids)", "inline(array(_ids))")
    return flattened.withColumn(
        "problem", payload_error_reason(F.col("payload"), F.col("id"))
    )


def drop_request_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the payloads of valid requests to save storage. Invalid messages keep theirs."""
    return parsed.withColumn("payload", F.when(F.col("id").isNull(), F.col("payload")))


def select_requests(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that contain a record id."""
    return parsed.filter(F.col("id").isNotNull()).select(
        "msg_offset", "id", "client_id", "sent_at"
    )


def select_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their original payloads, for quarantine."""
    return parsed.filter(F.col("id").isNull()).select(
        "msg_offset", "payload", "sent_at", "problem"
    )


def parse_requests(messages: DataFrame) -> DataFrame:
    """Parse raw messages and return the valid requests."""
    return select_requests(parse_messages(messages))
