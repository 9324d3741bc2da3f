"""Deduplication of already processed feed lines, for both batch and streaming ingestion.

Each line has a bitmap position: one bit in one block of its batch. A block covers 64 consecutive
line IDs, so receipts stay far smaller than the feed. Lines from a text file have no IDs and share
one position, derived from a hash of the file's name and full contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.joins import look_up


def with_bitmap_position(lines: DataFrame) -> DataFrame:
    """Add the ``block`` and ``bit`` columns that locate each line in the receipt bitmap."""
    fallback_block = F.xxhash64("received_at", "payload")
    if "file" in lines.columns:
        content_checksum = F.sum(F.xxhash64("payload").cast("decimal(20,0)"))
        file_hashes = lines.groupBy("file").agg(
            F.xxhash64("file", content_checksum).alias("_delivery")
        )
        lines = look_up(lines, file_hashes, ["file"])
        fallback_block = F.col("_delivery")
    position_columns = {
        "block": F.coalesce(F.shiftright("line_id", 6), fallback_block),
        "bit": F.expr("shiftleft(1L, int(nvl(line_id & 63, 0)))"),
    }
    return lines.withColumns(position_columns).drop("_delivery")


def filter_unprocessed_lines(
    lines: DataFrame, receipts: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Keep lines that have no receipt and no exact match in the quarantine.

    ``lines`` must have the columns added by :func:`with_bitmap_position`. A rejected line that is
    corrected and resent is kept, whether it has its original ID or a new one.
    """
    has_receipt = """line.batch_id <=> known.batch_id AND line.block = known.block
        AND line.bit & known.taken != 0"""
    is_rejected = """line.line_id = known.line_id AND line.batch_id <=> known.batch_id
        AND line.received_at <=> known.received_at AND line.payload <=> known.payload"""
    return (
        lines.alias("line")
        .join(receipts.alias("known"), F.expr(has_receipt), "anti")
        .join(rejected.alias("known"), F.expr(is_rejected), "anti")
    )


def build_receipts(
    validated_lines: DataFrame, line_count: Column, invalid_count: Column
) -> DataFrame:
    """Aggregate validation results into one receipt per batch and block.

    ``line_count`` and ``invalid_count`` give each line's contribution to its batch's counts.
    """
    return validated_lines.groupBy("batch_id", "block").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(invalid_count).alias("invalid_lines"),
        F.expr("count_if(reason IS NULL) AS inserted"),
        F.expr("bit_or(bit) FILTER (WHERE reason IS NULL OR line_id IS NULL) AS taken"),
    )
