"""Safe casts from staged strings to integers, decimals and booleans. Invalid values become null.

Spark's casts are more permissive than the delivery format (for example, they allow control
characters around a number), so each cast is guarded by a regex for that format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
)

from starmart.functions.text import trim_to_null

# Accepted input formats for each data type.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TRUE_PATTERN = r"(?i:true|t|yes|y|1)"
FALSE = r"(?i:false|f|no|n|0)"

_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"{name} RLIKE r'\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z'"


def to_integer(name: str) -> Column:
    """Cast optionally signed ASCII digits to a 32-bit integer; return null for anything else."""
    return expr(
        f"CASE WHEN {_full_match_sql(name, INTEGER_PATTERN)} THEN try_cast({name} AS INT) END"
    )


def to_decimal(name: str, target_type: DecimalType) -> Column:
    """Cast to ``target_type``, rounding half away from zero; null if invalid or out of range."""
    # Zero out values far below the target scale, or the cast would expand exponents like e-99999999.
    return expr(f"""CASE WHEN {_full_match_sql(name, DECIMAL_PATTERN)} THEN try_cast(
                if(abs(try_cast({name} AS DOUBLE)) < 1e-{target_type.scale + 1}, '0', {name})
                AS {target_type.simpleString()})
            END""")


def to_boolean(name: str) -> Column:
    """Parse any accepted boolean string, ignoring case; return null for anything else."""
    return expr(
        f"CASE WHEN {_full_match_sql(name, FALSE)} THEN false WHEN {_full_match_sql(name, TRUE_PATTERN)} THEN true END"
    )


def convert(name: str, target_type: DataType) -> Column:
    """Convert a string column to ``target_type``, returning null for blank or invalid values."""
    match target_type:
        case IntegerType():
            return to_integer(name)
        case DecimalType():
            return to_decimal(name, target_type)
        case BooleanType():
            return to_boolean(name)
        case StringType():
            return trim_to_null(name)
    raise TypeError(f"Staged text has no conversion to {target_type.simpleString()}")


def failure_reason(name: str, target_type: DataType) -> Column:
    """Classify the failed conversion of a non-blank value as 'overflow' or 'not_convertible'."""
    pattern = {IntegerType: INTEGER_PATTERN, DecimalType: DECIMAL_PATTERN}.get(
        type(target_type)
    )
    is_number = _full_match_sql(name, pattern) if pattern else "false"
    return expr(f"if({is_number}, 'overflow', 'not_convertible')")


def is_decimal(name: str) -> Column:
    """Check whether the string is a decimal of any magnitude. Null input returns null."""
    return expr(_full_match_sql(name, DECIMAL_PATTERN))


def is_negative_decimal(name: str) -> Column:
    """Check whether the string is a negative decimal of any magnitude. Null input returns null."""
    return expr(_full_match_sql(name, f"(?=-[0.]*+[1-9]){DECIMAL_PATTERN}"))
