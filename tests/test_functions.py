"""Tests for the time and hashing functions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shoptide.functions.hashing import visitor_bit_index
from shoptide.functions.time import (
    day_start,
    hour_end_ms,
    local_day,
    local_hour,
    format_utc,
)
from tests.support import MIDNIGHT


def evaluate(spark, expr, input_col, values):
    df = spark.createDataFrame([(value,) for value in values], f"{input_col} bigint")
    return [result for (result,) in df.select(expr).collect()]


@pytest.mark.parametrize("size_log2", [1, 16, 29, 48])
def test_visitor_bit_index_matches_polynomial_hash(spark, size_log2):
    def hash_user_id(user_id):
        bit_index = 0
        for character in str(user_id):
            bit_index = (bit_index * 61 + ord(character)) % 2**size_log2
        return bit_index

    boundary_ids = [
        sign * (10**power + offset)
        for sign in (1, -1)
        for power in range(19)
        for offset in (-1, 0)
    ]
    ids = [*boundary_ids, 543462, 2**63 - 1, -(2**63)]
    assert evaluate(spark, visitor_bit_index(size_log2), "user_id", ids) == list(
        map(hash_user_id, ids)
    )


def test_visitor_bit_indices_can_collide(spark):
    bit_indices = evaluate(
        spark, visitor_bit_index(), "user_id", [1, 17001730, 90090009, None]
    )
    assert bit_indices == [49, 387459391, 387459391, None]


def test_rejects_invalid_bitmap_size():
    with pytest.raises(ValueError, match="size_log2"):
        visitor_bit_index(60)


def test_hour_end_is_exclusive_before_and_after_epoch(spark):
    hour_ends = evaluate(spark, hour_end_ms(), "ts", [-3601, -1, 0, 3599, 3600])
    assert hour_ends == [-3_600_000, 0, 3_600_000, 3_600_000, 7_200_000]


def test_day_rolls_over_at_local_midnight(spark):
    timestamps = [MIDNIGHT - 1, MIDNIGHT]
    assert evaluate(spark, local_day(), "ts", timestamps) == [
        date(2025, 3, 3),
        date(2025, 3, 4),
    ]
    assert evaluate(spark, local_day("UTC"), "ts", timestamps) == [date(2025, 3, 3)] * 2
    assert evaluate(spark, local_hour("Asia/Shanghai"), "ts", timestamps) == [23, 0]
    assert evaluate(spark, day_start(local_day()), "ts", timestamps) == [
        MIDNIGHT - 86400,
        MIDNIGHT,
    ]


def test_format_utc_ignores_dst_gap_in_session_time_zone(spark):
    assert evaluate(spark, format_utc(col("ts")), "ts", [1_741_487_400]) == [
        "2025-03-09 02:30:00"
    ]
