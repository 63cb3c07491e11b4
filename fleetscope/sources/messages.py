"""Wire messages: decode JSON telemetry records, reject the ones that cannot be keyed.

Spark's JSON functions are lenient where the wire format is strict: they accept text after the
object and rewrite numbers (``1e2`` becomes ``100.0``). Decoding therefore runs Python's standard
JSON parser in an Arrow-batched pandas UDF, one call per batch of records, keeping each number's
text exactly as written. Everything around it (deduplication, filtering, keying) stays in Spark.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.schema import MESSAGE_FIELDS

DECODE_TYPE = T.StructType(
    [T.StructField("reason", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])

# Reasons a record is rejected, first match wins.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_ASSET = "no_asset"


class _Number(str):
    """A JSON number, kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_WS = " \t\n\r"


# An escape can name half of a surrogate pair, which is no character and cannot be stored as UTF-8.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def decode_one(value, decoder: json.JSONDecoder | None = None):
    """(reason, fields) for one record; reason is None for a kept record."""
    decoder = decoder or _decoder()
    if value is None:
        return NULL_VALUE, None
    text = value.strip(_WS)
    try:
        obj, end = decoder.raw_decode(text)
    except (ValueError, RecursionError):
        return NOT_JSON, None
    if end != len(text):
        return NOT_JSON, None
    if not isinstance(obj, dict):
        return NOT_OBJECT, None
    asset = obj.get("Asset_ID")
    if not isinstance(asset, str) or isinstance(asset, _Number):
        return NO_ASSET, None
    fields = {}
    for name in MESSAGE_FIELDS:
        v = obj.get(name)
        fields[name] = _LONE_SURROGATE.sub("\ufffd", v) if isinstance(v, str) else None
    return None, fields


def decode_batch(values: pd.Series) -> pd.DataFrame:
    """The reason for rejection, or null, and the fields of every record."""
    decoder = _decoder()
    reasons = []
    columns = {name: [] for name in MESSAGE_FIELDS}
    for value in values:
        reason, fields = decode_one(value, decoder)
        reasons.append(reason)
        for name in MESSAGE_FIELDS:
            columns[name].append(fields[name] if fields else None)
    data = {"reason": pd.Series(reasons, dtype=object)}
    data.update({name: pd.Series(col, dtype=object) for name, col in columns.items()})
    return pd.DataFrame(data)


# Marked nondeterministic so the optimizer neither duplicates the decoder into pushed-down filters
# nor moves the decode filter below a watermark: each record is decoded exactly once.
decode_json = F.pandas_udf(decode_batch, DECODE_TYPE).asNondeterministic()


def unique_offsets(messages: DataFrame) -> DataFrame:
    """Keep one record per offset. The topic guarantees that records sharing an offset are equal in
    every column, so a hash-based ``distinct`` is exact here and avoids the sort that keeping the
    first value of each text column per offset would need."""
    return messages.distinct()


def with_decoded(messages: DataFrame, out: str = "decoded") -> DataFrame:
    return messages.withColumn(out, decode_json(F.col("value")))


def decode_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Kept records as text fields: offset, arrival_ts, timestamp_ms and the eleven fields."""
    rows = unique_offsets(messages) if deduplicate else messages
    decoded = with_decoded(rows)
    return decoded.where(F.col("decoded.reason").isNull()).select(
        "offset", "arrival_ts", "timestamp_ms", *[F.col("decoded")[n].alias(n) for n in MESSAGE_FIELDS])


def message_rejects(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Dropped records with the reason, for the dead-letter table."""
    rows = unique_offsets(messages) if deduplicate else messages
    decoded = with_decoded(rows)
    return decoded.where(F.col("decoded.reason").isNotNull()).select(
        "offset", F.col("decoded.reason").alias("reason"), "value")

