"""Schema and form validation rules. Each predicate is true for a violating row and is never null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import MIN_WORKING_AGE, Field, FormField


def _violates(condition: str | None) -> Column:
    return F.expr(f"({condition}) IS FALSE") if condition else F.lit(False)


def is_missing_required(field: Field) -> Column:
    return _violates(f"{field.name} IS NOT NULL" if field.required else None)


def exceeds_max_length(field: Field) -> Column:
    return _violates(
        f"length({field.name}) <= {field.max_length}" if field.max_length else None
    )


def violates_check(field: Field) -> Column:
    return _violates(field.check)


def violates_any_rule(field: Field) -> Column:
    return (
        is_missing_required(field) | exceeds_max_length(field) | violates_check(field)
    )


def is_invalid_form_value(field: FormField) -> Column:
    """Check whether a form value is non-null but outside the field's limits or allowed options."""
    value = F.col(field.name)
    is_valid = (
        value.between(*field.limits) if field.limits else value.isin(*field.options)
    )
    return is_valid.eqNullSafe(False)


def employment_exceeds_working_years(
    age_col: str = "age", emp_length_col: str = "emp_length"
) -> Column:
    """Check whether the employment length implies a start before the minimum working age."""
    return _violates(f"{emp_length_col} <= {age_col} - {MIN_WORKING_AGE}")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
