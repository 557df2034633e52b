"""Validate nodes and ways against the schema of the relational tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from tallymill.functions.tags import POSTCODE_KEY

FieldValidator = Callable[[Column], Column]


class InvalidElementError(ValueError):
    """Raised when an element violates the schema under strict validation."""


def with_violations(elements: DataFrame) -> DataFrame:
    """Add a ``violations`` array, which is empty unless the row is an invalid node or way.

    Each violation has ``field``, ``list_index`` (-1 for scalars), ``error`` and ``bad_value``.
    """
    is_node = F.col("kind") == "node"

    def validate_attributes(validator: FieldValidator, *names: str) -> Column:
        return F.array(
            *[
                _build_violation(name, F.lit(-1), F.col(name), validator)
                for name in names
            ]
        )

    def validate_tag(tag: Column, index: Column) -> Column:
        def validate_tag_value(v: Column) -> Column:
            return _text_error(v).when(
                (tag.k == POSTCODE_KEY) & (v == ""), "empty_postcode"
            )

        return F.array(
            _build_violation("tags.k", index, tag.k, _text_error),
            _build_violation("tags.v", index, tag.v, validate_tag_value),
        )

    def validate_node_ref(ref: Column, index: Column) -> Column:
        return _build_violation("nd_refs", index, ref, _integer_error)

    checks = F.array(
        validate_attributes(_integer_error, "id", "uid", "version"),
        validate_attributes(_text_error, "user_name", "changeset", "edited_at"),
        F.when(is_node, validate_attributes(_decimal_error, "lat", "lon")),
        F.when(~is_node, F.transform("nd_refs", validate_node_ref)),
        F.flatten(F.transform("tags", validate_tag)),
    )
    violations = F.array_compact(F.flatten(F.array_compact(checks)))
    is_node_or_way = F.col("kind").isin("node", "way")
    return elements.withColumn(
        "violations", F.when(is_node_or_way, violations).otherwise(F.array())
    )


def list_violations(validated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode the output of ``with_violations`` into one row per violation."""
    # An inner explode would make Spark run every check a second time, as a filter.
    return validated.select(*keep, F.inline_outer("violations")).where(
        F.col("error").isNotNull()
    )


def require_valid(validated: DataFrame) -> None:
    """Raise ``InvalidElementError`` if the output of ``with_violations`` has any violation."""
    violation = list_violations(validated, ["kind", "id"]).first()
    if violation:
        raise InvalidElementError(
            f"{violation.kind} {violation.id}: field {violation.field} is {violation.error} ({violation.bad_value!r})"
        )


def _build_violation(
    field: str, index: Column, text: Column, validator: FieldValidator
) -> Column:
    error = validator(text)
    violation = F.struct(
        F.lit(field).alias("field"),
        index.alias("list_index"),
        error.alias("error"),
        text.alias("bad_value"),
    )
    return F.when(error.isNotNull(), violation)


def _text_error(text: Column) -> Column:
    return F.when(text.isNull(), "missing")


def _integer_error(text: Column) -> Column:
    return _text_error(text).when(~text.rlike(INTEGER_PATTERN), "not_integer")


def _decimal_error(text: Column) -> Column:
    return _text_error(text).when(~text.rlike(DECIMAL_PATTERN), "not_decimal")
