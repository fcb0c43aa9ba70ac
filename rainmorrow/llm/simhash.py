"""SimHash fingerprints (Charikar, 2002) over sliding windows of hashes, as SQL expressions.

A fingerprint bit is set when it is set in more than half of the window's hashes. To count all 64
bits at once, counters are packed into 64-bit integers (SWAR). A *segment* of up to 8 hashes needs
four integers of 4-bit counters, and a *window* of up to 6 segments needs eight integers of 8-bit
counters. The most significant counter in each integer counts down to prevent overflow.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

STRIDES = (1, 2, 4, 8)
MAX_SEGMENTS = 6
LANES = range(4)


def _signed_long_literal(bit_pattern: int) -> str:
    return f"{bit_pattern - 2**64 if bit_pattern >= 2**63 else bit_pattern}L"


NIBBLE_HIGH_BITS = _signed_long_literal(0x8888888888888888)
BYTE_HIGH_BITS = _signed_long_literal(0x8080808080808080)
LOW_NIBBLES = _signed_long_literal(0x0F0F0F0F0F0F0F0F)
LOW_NIBBLES_AND_SIGN = _signed_long_literal(0xFF0F0F0F0F0F0F0F)
LOWER_BYTES = _signed_long_literal(0x0001010101010101)
TOP_BYTE = _signed_long_literal(0x0100000000000000)


def window_fingerprints(
    df: DataFrame, sizes_by_stride: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Explode ``hashes`` into one row per window, with ``place``, ``width`` and ``fingerprint``.

    ``sizes_by_stride`` maps each stride (one of ``STRIDES``) to its window sizes, in strides.
    A window starts at every multiple of its stride. Partial windows are dropped.
    """
    passthrough_cols = [name for name in df.columns if name != "hashes"]
    padding = f"array_repeat(0L, {MAX_SEGMENTS})"
    stride_structs = ", ".join(
        f"struct({stride} AS stride, array({', '.join(map(str, sizes))}) AS sizes, "
        + ", ".join(
            f"concat(by_{stride}_{lane}, {padding}) AS lane_{lane}" for lane in LANES
        )
        + ")"
        for stride, sizes in sizes_by_stride.items()
    )
    segment_offsets = range(max(max(sizes) for sizes in sizes_by_stride.values()))
    count_exprs = [
        f"coalesce(lane_{lane}[segment + {offset}], 0L) AS counts_{lane}_{offset}"
        for lane in LANES
        for offset in segment_offsets
    ]
    return (
        _segment_counts(df, passthrough_cols, sizes_by_stride)
        .selectExpr(*passthrough_cols, "n_hashes", f"inline(array({stride_structs}))")
        .selectExpr("*", "explode(sequence(0, int(n_hashes div stride))) AS segment")
        .selectExpr(
            *passthrough_cols, "n_hashes", "stride", "sizes", "segment", *count_exprs
        )
        .selectExpr("*", "explode(sizes) AS size")
        .filter("(segment + size) * stride <= n_hashes")
        .selectExpr("*", "shiftright(size * stride, 1) AS half")
        .selectExpr(
            *passthrough_cols,
            "segment * stride AS place",
            "size * stride AS width",
            f"{_majority_bits_sql(segment_offsets)} AS fingerprint",
        )
    )


def _segment_counts(
    df: DataFrame, passthrough_cols: Sequence[str], strides: Sequence[int]
) -> DataFrame:
    """Build ``by_<stride>_<lane>`` count arrays. Lane ``j`` counts bits ``j``, ``j + 4``, etc."""

    def lane_bits_sql(word_hash: str, lane: int) -> str:
        return f"shiftright(shiftleft({word_hash}, {3 - lane}) & {NIBBLE_HIGH_BITS}, 3)"

    def sum_pairs_sql(array: str, template: str = "{}") -> str:
        pair_sum = (
            f"{template.format(f'{array}[i]')} + {template.format(f'{array}[i + 1]')}"
        )
        return f"transform(sequence(0, size({array}) - 2, 2), i -> {pair_sum})"

    padded_hashes = f"concat(hashes, array_repeat(0L, {STRIDES[-1]})) AS hashes"
    counts_df = df.selectExpr(
        *passthrough_cols, "size(hashes) AS n_hashes", padded_hashes
    ).selectExpr(
        "*",
        *(
            f"transform(hashes, one -> {lane_bits_sql('one', lane)}) AS by_1_{lane}"
            for lane in LANES
        ),
        *(
            f"{sum_pairs_sql('hashes', lane_bits_sql('{}', lane))} AS by_2_{lane}"
            for lane in LANES
        ),
    )
    for stride in (4, 8):
        sum_exprs = (
            sum_pairs_sql(f"by_{stride // 2}_{lane}") + f" AS by_{stride}_{lane}"
            for lane in LANES
        )
        counts_df = counts_df.selectExpr("*", *sum_exprs)
    count_cols = [f"by_{stride}_{lane}" for stride in strides for lane in LANES]
    return counts_df.select(*passthrough_cols, "n_hashes", *count_cols)


def _majority_bits_sql(segment_offsets: range) -> str:
    """Build the majority-vote SQL. A bias sets a counter's high bit when it exceeds ``half``."""
    lower_bytes_bias = f"(127 - half) * {LOWER_BYTES}"
    low_nibble_spec = (
        0,
        "{} & " + LOW_NIBBLES,
        f"{lower_bytes_bias} - (half + 1) * {TOP_BYTE}",
    )
    high_nibble_spec = (
        4,
        "shiftright({}, 4) & " + LOW_NIBBLES_AND_SIGN,
        f"{lower_bytes_bias} + half * {TOP_BYTE}",
    )
    bit_exprs = []
    for lane in LANES:
        window_counts = [
            f"if(size > {offset}, counts_{lane}_{offset}, 0L)"
            for offset in segment_offsets
        ]
        for first_bit, widen_template, bias in (low_nibble_spec, high_nibble_spec):
            total = " + ".join(
                f"({widen_template.format(counts)})" for counts in window_counts
            )
            high_bits = f"({total} + ({bias})) & {BYTE_HIGH_BITS}"
            bit_exprs.append(f"shiftrightunsigned({high_bits}, {7 - first_bit - lane})")
    # The top low-nibble counters count up from a negative bias, so their bits need flipping.
    return f"({' | '.join(bit_exprs)}) ^ {_signed_long_literal(0x0F << 56)}"
