"""Column expressions: payload access, wide-integer decoding and rescaling."""

from ledgerflow.functions.words import (
    array_field,
    decode_signed,
    decode_uint256,
    event_date,
    from_fixed_point,
    net_position,
    scale_by_decimals,
    selector,
    stamp_extracted_at,
    to_fixed18,
    uint256_to_double,
    word_status,
)

__all__ = [
    "array_field",
    "decode_signed",
    "decode_uint256",
    "event_date",
    "from_fixed_point",
    "net_position",
    "scale_by_decimals",
    "selector",
    "stamp_extracted_at",
    "to_fixed18",
    "uint256_to_double",
    "word_status",
]
