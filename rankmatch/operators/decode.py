"""Decoding queue messages into typed join requests, the way the matcher reads them.

A message decodes when its payload is a JSON object whose fields are all player
fields, ``id`` is a JSON integer or a string of an optional minus and digits that
fits 32 bits, ``mmr`` is absent, null, a number or a decimal string (truncated
toward zero), and ``region`` is a string, null or absent. Everything else goes to
a rejects table with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..functions.buckets import DEFAULT_BANDS, BandModel, band_of

# The nine field names of a player record; a payload with any other field is rejected.
PLAYER_FIELDS = ["id", "mmr", "region", "churnLikelihood", "winCount", "lossCount",
                 "tieCount", "lastGameResult", "streak"]

QUEUE_PARTITIONS = 10

INT_MAX = 2147483647


def with_seq(queue: DataFrame, partitions: int = QUEUE_PARTITIONS) -> DataFrame:
    """Add ``seq = msg_offset * partitions + msg_partition``: unique per queue position."""
    return queue.withColumn("seq", F.col("msg_offset") * F.lit(partitions) + F.col("msg_partition"))


def _staged(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse once and extract each field's JSON type once, as columns, so that the
    checks below reuse them instead of re-parsing the payload per condition."""
    text = F.col(payload)
    df = df.withColumn("_v", J.parsed(text))
    v = F.col("_v")
    return (df.withColumn("_keys", F.when(J.is_object(v), F.json_object_keys(text)))
              .withColumn("_id_kind", J.kind(J.field(v, "id")))
              .withColumn("_mmr_kind", J.kind(J.field(v, "mmr")))
              .withColumn("_region_kind", J.kind(J.field(v, "region")))
              .withColumn("_id_str", F.try_variant_get(v, "$.id", "string"))
              .withColumn("_mmr_num", F.try_variant_get(v, "$.mmr", "double"))
              .withColumn("_mmr_str", F.try_variant_get(v, "$.mmr", "string")))


def _decoded_values(payload: str = "payload") -> dict:
    """Expressions over the staged columns for id, mmr, region and the reason."""
    text = F.col(payload)
    v = F.col("_v")
    id_kind, mmr_kind, region_kind = F.col("_id_kind"), F.col("_mmr_kind"), F.col("_region_kind")
    id_str, mmr_num, mmr_str = F.col("_id_str"), F.col("_mmr_num"), F.col("_mmr_str")
    unknown = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in PLAYER_FIELDS]))) > 0
    id_value = (F.when(J.is_integer_kind(id_kind), F.try_variant_get(v, "$.id", "int"))
                 .when((id_kind == "STRING") & id_str.rlike(r"^-?[0-9]+$"), id_str.try_cast("int")))
    mmr_value = (F.when(mmr_kind.isNull() | (mmr_kind == "VOID"), F.lit(0))
                  .when(J.is_number_kind(mmr_kind) & (F.abs(mmr_num) < F.lit(float(INT_MAX) + 1.0)),
                        mmr_num.cast("int"))
                  .when((mmr_kind == "STRING") & mmr_str.rlike(r"^-?[0-9]+(\.[0-9]+)?$"),
                        F.regexp_extract(mmr_str, r"^(-?[0-9]+)", 1).try_cast("int")))
    region_ok = region_kind.isNull() | (region_kind == "VOID") | (region_kind == "STRING")
    region_value = F.when(region_kind == "STRING", F.try_variant_get(v, "$.region", "string"))
    reason = (F.when(text.isNull(), F.lit("null_payload"))
               .when(F.col("_keys").isNull(), F.lit("not_object"))
               .when(unknown, F.lit("unknown_field"))
               .when(F.col("id").isNull(), F.lit("bad_id"))
               .when(F.col("mmr").isNull(), F.lit("bad_mmr"))
               .when(~region_ok, F.lit("bad_region")))
    return {"id": id_value, "mmr": mmr_value, "region": region_value, "reason": reason}


def decode_messages(queue: DataFrame, partitions: int = QUEUE_PARTITIONS,
                    bands: BandModel = DEFAULT_BANDS) -> DataFrame:
    """Every queue row with seq, decoded fields, bucket and ``reason`` (null when it decodes).

    Narrow: no shuffle. Copies of a position decode identically, so callers
    deduplicate on ``seq`` after projecting away the payload.
    """
    cols = _decoded_values()
    staged = _staged(with_seq(queue, partitions))
    decoded = (staged.withColumns({"id": cols["id"], "mmr": cols["mmr"], "region": cols["region"]})
               .withColumn("reason", cols["reason"]))
    ok = F.col("reason").isNull()
    return (decoded.withColumns({"id": F.when(ok, F.col("id")), "mmr": F.when(ok, F.col("mmr")),
                                 "region": F.when(ok, F.col("region"))})
            .withColumn("bucket", band_of(F.col("mmr"), bands))
            .drop("_v", "_keys", "_id_kind", "_mmr_kind", "_region_kind", "_id_str", "_mmr_num", "_mmr_str"))


DECODED_COLUMNS = ["seq", "msg_partition", "id", "mmr", "region", "bucket", "enqueued_at"]


def decoded_requests(queue: DataFrame, partitions: int = QUEUE_PARTITIONS,
                     bands: BandModel = DEFAULT_BANDS) -> DataFrame:
    """Typed join requests: one row per distinct queue position whose payload decodes."""
    # Deduplicate before filtering on the reason: a filter above the aggregate is
    # not pushed into the decoding projection, so each payload is parsed once.
    return (decode_messages(queue, partitions, bands)
            .select(*DECODED_COLUMNS, "reason")
            .dropDuplicates(["seq"])
            .filter(F.col("reason").isNull())
            .drop("reason"))


def rejected_messages(queue: DataFrame, partitions: int = QUEUE_PARTITIONS) -> DataFrame:
    """Undecodable messages, one row per position, with reason, payload and position."""
    return (decode_messages(queue, partitions)
            .select("seq", "msg_partition", "msg_offset", "reason", "payload", "enqueued_at")
            .dropDuplicates(["seq"])
            .filter(F.col("reason").isNotNull()))
