"""Parsers for metrics that arrive as strings, and small numeric helpers.

Spark's built-in casts are both too lenient (`5d` and `NaN` parse as numbers) and too strict
(`12.0` is not a valid BIGINT), so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,18}+\z"


def to_amount(text: Column | str) -> Column:
    """Parse a decimal string column as DOUBLE, returning null for invalid or non-finite values."""
    text = F.col(text) if isinstance(text, str) else text
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def to_counter(text: str) -> Column:
    """Parse a decimal string column as BIGINT, returning null on invalid input or overflow.

    Halves round away from zero. Values are cast through DECIMAL to stay exact beyond 2**53. The
    magnitude is checked first, because even `try_cast` fails on an exponent such as `1e-999999999`.
    Binding the magnitude in a lambda also makes Spark codegen split the projection into small
    methods. A single method with nine counters exceeds the JVM's JIT compilation size limit and
    takes about 50% longer.
    """
    return F.expr(f"""
        CASE WHEN `{text}` RLIKE r'{_SHORT_INTEGER_PATTERN}' THEN try_cast(`{text}` AS BIGINT)
             WHEN `{text}` RLIKE r'{_DECIMAL_PATTERN}' THEN transform(
                 array(abs(try_cast(`{text}` AS DOUBLE))),
                 magnitude -> CASE
                     WHEN magnitude < 0.25 THEN 0
                     WHEN magnitude < 1e19
                         THEN try_cast(try_cast(`{text}` AS DECIMAL(19, 0)) AS BIGINT)
                 END
             )[0]
        END
    """)


def has_fraction(text: str) -> Column:
    """Check whether a decimal string has a fractional part, using its digits to avoid rounding."""
    mantissa = F.regexp_extract(text, r"[0-9.]+", 0)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    point_pos = F.length(F.substring_index(mantissa, ".", 1))
    shifted_point_pos = point_pos + F.when(exponent == "", 0).otherwise(
        exponent.try_cast("double")
    )
    last_nonzero_pos = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    return ~F.col(text).rlike(_SHORT_INTEGER_PATTERN) & (
        last_nonzero_pos > F.greatest(shifted_point_pos, F.lit(0))
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the column's numeric type."""
    return F.coalesce(value, F.lit(0))


def bit_mask(position: Column) -> Column:
    """Return a BIGINT with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array, or null if it is empty.

    For an even-length array, this is the mean of the two middle elements.
    """
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def format_with_thousands(value: Column | str, decimals: int = 0) -> Column:
    """Format a DOUBLE with comma thousands separators, rounding its exact value half to even.

    The JVM zero-pads integers beyond 17 digits, so such values, up to 10**37, are rebuilt as a
    DECIMAL from their exact high and low parts.
    """
    value = F.col(value) if isinstance(value, str) else value
    high, low = (part.try_cast("bigint") for part in (value / 2**62, value % 2**62))
    exact_decimal = high.cast("decimal(19,0)") * 2**62 + low
    needs_decimal = F.abs(value).between(2**53, 1e37)
    return F.when(needs_decimal, F.format_number(exact_decimal, decimals)).otherwise(
        F.format_number(value, decimals)
    )
