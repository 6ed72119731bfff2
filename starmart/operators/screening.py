"""Convert text columns to their target fields and record the rules that each row violates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType

from starmart.functions.conversion import convert, failure_reason
from starmart.functions.logic import timestamp_ntz_literal
from starmart.sources.scratch import BucketSpec, materialize, materialize_in_buckets
from starmart.spec import Default, Field, Table

VIOLATED_RULES = "broken_rules"
IS_VALID = "is_valid"

_ORIGINAL_PREFIX = "original_"
_REJECTED = "rejected"

# Maps each source text column name to its target field.
FieldMapping = Mapping[str, Field]


def original(name: str) -> str:
    """Return the name of the column that preserves an input's raw value after conversion."""
    return f"{_ORIGINAL_PREFIX}{name}"


def convert_columns(
    raw: DataFrame, mapping: FieldMapping, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the converted fields, the :func:`original` of every input column, and ``keep``.

    Values that are blank or fail to convert become null.
    """
    converted = (
        convert(name, field.type).alias(field.name) for name, field in mapping.items()
    )
    originals = (expr(f"{name} AS {original(name)}") for name in raw.columns)
    # Spark infers a constraint for every combination of an expression's inputs and their later
    # aliases, so an expression over many columns has to come last.
    return raw.select(*converted, *originals, *keep)


def domain_errors(mapping: FieldMapping) -> dict[str, Column]:
    """Return a conversion error expression per source column, to evaluate on converted rows.

    Each yields 'not_convertible', 'overflow' or 'too_long', or null if the text is valid or blank.
    Unconstrained string columns are omitted.
    """
    errors = {}
    for name, field in mapping.items():
        if not isinstance(field.type, StringType):
            failed = expr(f"{field.name} IS NULL AND trim({original(name)}) != ''")
            errors[name] = when(failed, failure_reason(original(name), field.type))
        elif field.max_length:
            errors[name] = _label_if(
                f"length({field.name}) > {field.max_length}", "too_long"
            )
    return errors


def validate_rows(
    converted: DataFrame,
    mapping: FieldMapping,
    extra_errors: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Validate converted rows against their field rules; see :func:`valid_rows` for the result.

    Each column reports its first error in this order: domain error, 'missing', 'out_of_range',
    then its entry in ``extra_errors``. Only invalid rows retain their original text.
    """
    error_maps = (
        domain_errors(mapping),
        _missing_value_errors(mapping),
        _range_errors(mapping),
        extra_errors or {},
    )
    names = dict.fromkeys(name for error_map in error_maps for name in error_map)
    errors = {
        name: coalesce(*(m[name] for m in error_maps if name in m)) for name in names
    }

    # Use a separate projection, which Spark won't collapse into those that reference it repeatedly.
    labels = (concat(lit(f"{name}:"), error) for name, error in errors.items())
    checked = converted.withColumn(VIOLATED_RULES, concat_ws(",", *labels))
    is_valid = col(VIOLATED_RULES) == ""

    originals = [
        name for name in converted.columns if name.startswith(_ORIGINAL_PREFIX)
    ]
    rejected = struct(
        *(
            expr(f"{name} AS {name.removeprefix(_ORIGINAL_PREFIX)}")
            for name in originals
        ),
        split(VIOLATED_RULES, ",").alias(VIOLATED_RULES),
    )
    result_cols = {_REJECTED: when(~is_valid, rejected), IS_VALID: is_valid}
    return checked.withColumns(result_cols).drop(*originals, VIOLATED_RULES)


def materialize_validated(
    validated: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Materialize validated rows, in ``buckets`` for later joins or else partitioned by validity.

    Filtering before materializing would repeat the text conversion.
    """
    if buckets:
        return materialize_in_buckets(validated, "screened", buckets)
    return materialize(validated, "screened", partition_by=[IS_VALID])


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the converted rows that pass every rule."""
    return validated.filter(IS_VALID).drop(_REJECTED, IS_VALID)


def invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the raw values of rejected rows, with ``VIOLATED_RULES`` as column:error entries."""
    return validated.filter(~col(IS_VALID)).select(f"{_REJECTED}.*")


def violated_rules() -> Column:
    """Return the ``VIOLATED_RULES`` column of validated rows, which is null for valid ones."""
    return col(f"{_REJECTED}.{VIOLATED_RULES}")


def with_defaults(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Fill nulls with the table's default values. ``load_time`` defaults to the current time."""
    defaults = {
        Default.FALSE: lit(False),
        Default.LOAD_TIME: timestamp_ntz_literal(load_time or datetime.now()),
    }
    fields = (field for field in table.fields if field.default)
    return df.withColumns(
        {f.name: coalesce(f.name, defaults[f.default]) for f in fields}
    )


def _missing_value_errors(mapping: FieldMapping) -> dict[str, Column]:
    required = {
        name: field
        for name, field in mapping.items()
        if field.required and not field.default
    }
    return {
        name: _label_if(f"{field.name} IS NULL", "missing")
        for name, field in required.items()
    }


def _range_errors(mapping: FieldMapping) -> dict[str, Column]:
    checks = {name: field.check for name, field in mapping.items() if field.check}
    return {
        name: _label_if(f"NOT ({check})", "out_of_range")
        for name, check in checks.items()
    }


def _label_if(condition: str, label: str) -> Column:
    return expr(f"if({condition}, '{label}', NULL)")
