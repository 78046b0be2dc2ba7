"""Column expressions over payload words.

Event payloads are arrays of 32-byte big-endian words. Spark's decimals stop
at 38 digits, so a word is decoded into ``decimal(38,0)`` when it fits and to
NULL otherwise; everything stays a JVM expression inside whole-stage codegen
(no Python UDF).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# 2^64, as text: too wide for a Spark integer literal.
_TWO_64 = "18446744073709551616"
_ZERO_HIGH_HALF = bytes(16)


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_field(arr: ColumnLike, pos: int) -> Column:
    """Element ``pos`` (1-based) of an array; NULL past the end or for NULL."""
    return F.try_element_at(_col(arr), F.lit(pos))


def selector(keys: ColumnLike = "keys") -> Column:
    """The event selector, ``keys[1]``; NULL for empty or NULL keys."""
    return array_field(keys, 1)


def _limb(word: Column, start: int) -> Column:
    """Unsigned value of the 8 bytes starting at 1-based byte ``start``."""
    return F.conv(F.hex(F.substring(word, start, 8)), 16, 10).cast("decimal(20,0)")


def decode_uint256(word: ColumnLike) -> Column:
    """Unsigned big-endian 32-byte word as ``decimal(38,0)``.

    NULL when the word is NULL, is not exactly 32 bytes, or exceeds
    10^38 - 1 (the widest value a Spark decimal holds).
    """
    w = _col(word)
    fits = (F.length(w) == 32) & (F.substring(w, 1, 16) == F.lit(_ZERO_HIGH_HALF))
    value = F.try_add(F.try_multiply(_limb(w, 17), F.lit(_TWO_64).cast("decimal(20,0)")), _limb(w, 25))
    return F.when(fits, value).cast("decimal(38,0)")


def uint256_to_double(word: ColumnLike) -> Column:
    """A 32-byte word as a double over its full 256-bit range.

    Values that fit 38 digits are converted exactly-rounded from the decimal;
    wider ones are summed from four 64-bit limbs. NULL for NULL or for a word
    that is not 32 bytes.
    """
    w = _col(word)
    limbs = [_limb(w, 1 + 8 * i).cast("double") for i in range(4)]
    wide = ((limbs[0] * 2.0**64 + limbs[1]) * 2.0**64 + limbs[2]) * 2.0**64 + limbs[3]
    return F.when(F.length(w) == 32, F.coalesce(decode_uint256(w).cast("double"), wide))


def word_status(word: ColumnLike) -> Column:
    """'ok', 'overflow' (32 bytes but above 10^38 - 1) or 'bad_length'."""
    w = _col(word)
    return (
        F.when(w.isNull(), F.lit(None).cast("string"))
        .when(F.length(w) != 32, F.lit("bad_length"))
        .when(decode_uint256(w).isNull(), F.lit("overflow"))
        .otherwise(F.lit("ok"))
    )


def decode_signed(data: ColumnLike, value_pos: int, sign_pos: int) -> Column:
    """``-data[value_pos]`` when ``data[sign_pos]`` decodes to 1, else the value.

    NULL when the array is shorter than ``sign_pos``. Negation is written as
    ``0 - x``, which keeps all 38 digits.
    """
    arr = _col(data)
    magnitude = decode_uint256(array_field(arr, value_pos))
    sign = decode_uint256(array_field(arr, sign_pos))
    signed = F.when(sign == 1, F.lit(0).cast("decimal(38,0)") - magnitude).otherwise(magnitude)
    return F.when(F.size(arr) >= sign_pos, signed).cast("decimal(38,0)")


def from_fixed_point(x: ColumnLike, scale: float = 1e18) -> Column:
    """A fixed-point integer divided by ``scale`` (10^18 by default), as double."""
    return _col(x).cast("double") / F.lit(scale)


def scale_by_decimals(x: ColumnLike, decimals: ColumnLike, default: int | None = None) -> Column:
    """``x / 10^decimals`` as double; NULL decimals use ``default`` (or give NULL)."""
    d = _col(decimals)
    if default is not None:
        d = F.coalesce(d, F.lit(default))
    return _col(x).cast("double") / F.pow(F.lit(10.0), d.cast("double"))


def event_date(ts: ColumnLike = "block_time") -> Column:
    return F.to_date(_col(ts))


def on_or_after(ts: ColumnLike, day: dt.date) -> Column:
    """``date(ts) >= day``, written on the raw timestamp so Parquet can skip row groups."""
    return _col(ts) >= F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def to_fixed18(x: ColumnLike) -> Column:
    """A double as ``decimal(38,18)``: its shortest decimal text, rounded half up.

    Values of magnitude 10^20 or more do not fit and become NULL.
    """
    value = _col(x)
    rounded = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    # The formatter rounds digits that are rounded already, so the cut-off digits are tried as well.
    cut = [F.regexp_replace(rounded[2], digits + "e", "e") for digits in (r"\d\d", r"\d")]
    forms = [rounded[0], cut[0], rounded[1], cut[1], rounded[2]]
    # Large values are whole numbers, which a bigint holds exactly: drop as many digits as the double allows.
    whole = F.when(F.abs(value).between(2.0**53, 9.2e18), value.try_cast("bigint").cast("decimal(38,0)"))
    forms = [F.round(whole, -k).cast("string") for k in range(5, -1, -1)] + forms
    shortest = F.coalesce(*[F.when(form.try_cast("double") == value, form) for form in forms], value.cast("string"))
    return shortest.try_cast("decimal(38,18)")


def _unscaled18(x: Column) -> Column:
    """The unscaled integer of a ``decimal(38,18)`` (value times 10^18), exactly."""
    return F.regexp_replace(x.cast("string"), r"\.", "").cast("decimal(38,0)")


def _rescale18(unscaled: Column) -> Column:
    """Inverse of ``_unscaled18``: an integer of 10^-18 units as ``decimal(38,18)``."""
    text = unscaled.cast("string")
    negative = F.startswith(text, F.lit("-"))
    bare = F.regexp_replace(text, "-", "")
    digits = F.when(F.length(bare) < 19, F.lpad(bare, 19, "0")).otherwise(bare)
    n = F.length(digits)
    plain = F.concat(F.substr(digits, F.lit(1), n - 18), F.lit("."), F.substr(digits, F.lit(-18), F.lit(18)))
    signed = F.when(negative, F.concat(F.lit("-"), plain)).otherwise(plain)
    return signed.try_cast("decimal(38,18)")


def net_position(supplied: ColumnLike, borrowed: ColumnLike) -> Column:
    """``coalesce(supplied, 0) - coalesce(borrowed, 0)`` as ``decimal(38,18)``; NULL on overflow.

    Spark types the difference of two ``decimal(38,18)`` values as
    ``decimal(38,17)`` and would round the last digit, so the subtraction runs
    on the unscaled integers and is rescaled afterwards: every digit is kept.
    """
    zero = F.lit(0).cast("decimal(38,18)")
    a = _unscaled18(F.coalesce(_col(supplied), zero))
    b = _unscaled18(F.coalesce(_col(borrowed), zero))
    return _rescale18(F.try_subtract(a, b))


def stamp_extracted_at(at: dt.datetime | None = None) -> Column:
    """The load time: a fixed time when given (UTC unless it names a zone), else the query start time."""
    if at is None:
        return F.current_timestamp()
    utc = at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at
    return F.timestamp_micros(F.lit((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def length_or_zero(arr: ColumnLike) -> Column:
    """Number of array elements, 0 for a NULL array (whatever the session's NULL-size rule)."""
    a = _col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
