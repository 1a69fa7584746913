"""Encode and decode message payloads: UTF-8 JSON with a record id and the requesting client id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskdesk import schemas

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Nearly every message has this format: the two ids and no other fields. Eighteen digits
# always fit in 64 bits.
_SIMPLE_PAYLOAD_PATTERN = (
    r'\A\{"id" ?: ?[1-9][0-9]{0,17}, ?"client_id" ?: ?[1-9][0-9]{0,17}\}\z'
)

# Non-standard field names that some producers use for the record id.
MISNAMED_ID_FIELDS = ("row_id", "ID")


def encode_payload(record_id: Column, client_id: Column) -> Column:
    """Serialize a record id and client id as a binary JSON payload."""
    ids = F.struct(record_id.alias("id"), client_id.alias("client_id"))
    return F.to_json(ids, {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(payload: Column) -> Column:
    """Parse a payload into an (id, client_id) struct; a field is null unless it is a 64-bit integer.

    Payloads in the simple format take a string-splitting fast path, which is a third
    cheaper than the JSON parser used for all other payloads.
    """
    text = payload.cast("string")
    record_id = F.substring_index(F.substring_index(text, ",", 1), ":", -1)
    client_id = F.substring_index(F.substring_index(text, ":", -1), "}", 1)
    fast_parsed = F.struct(
        record_id.cast("long").alias("id"), client_id.cast("long").alias("client_id")
    )
    json_parsed = F.from_json(text, schemas.PAYLOAD, _STRICT_JSON_OPTIONS)
    return F.when(text.rlike(_SIMPLE_PAYLOAD_PATTERN), fast_parsed).otherwise(
        json_parsed
    )


def payload_error_reason(payload: Column, record_id: Column) -> Column:
    """Classify a decoding failure as 'empty', 'malformed' or 'no_id'; null if an id was decoded."""
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    parsed = F.from_json(payload.cast("string"), "unreadable string", options)
    return (
        F.when(record_id.isNotNull(), F.lit(None))
        .when(payload.isNull() | (F.length(payload) == 0), "empty")
        .when(parsed.isNull() | parsed["unreadable"].isNotNull(), "malformed")
        .otherwise("no_id")
    )


def parse_payload_fields(payload: Column) -> Column:
    """Parse a payload's top-level fields into a string map; null if it is not a JSON object."""
    return F.from_json(
        payload.cast("string"), "map<string, string>", _STRICT_JSON_OPTIONS
    )


def parse_id_lenient(text: Column) -> Column:
    """Parse a field value as a 64-bit integer, whether or not it was quoted in the JSON."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
