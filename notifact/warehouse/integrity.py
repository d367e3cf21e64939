"""Integrity checks that run before new facts are published."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, to_json

from notifact.model import DIMENSIONS, FACT, REQUIRED_COLUMNS, Dimension
from notifact.operators.constraints import repeated_values
from notifact.operators.frames import union_by_name
from notifact.operators.joins import is_small
from notifact.quality.star_checks import declared_keys, foreign_key_violations
from notifact.session import run_concurrently
from notifact.warehouse.star import Star

log = logging.getLogger(__name__)

_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when a star schema violates a unique, foreign key or not-null constraint."""


def require_integrity(
    star: Star, existing_members: Mapping[Dimension, DataFrame] | None = None
) -> None:
    """Validate unique, foreign key and not-null constraints, raising with violation counts and examples.

    Loads pass their pre-load dimensions as `existing_members`. Natural keys already duplicated there are
    only logged, since lookups resolve to the lowest surrogate key.
    """
    duplicate_keys = _find_duplicate_keys(star.all_members())
    invalid_members = union_by_name(
        [
            duplicate_keys,
            *(
                _find_not_null_violations(star, dimension.name)
                for dimension in DIMENSIONS
            ),
        ]
    )
    if not any(
        run_concurrently(
            star.facts.sparkSession,
            [invalid_members.count, partial(_may_have_invalid_facts, star)],
        )
    ):
        return

    if existing_members:
        existing_duplicates = _find_duplicate_keys(existing_members).filter(
            col("key_name") == "natural"
        )
        if message := _describe_violations(
            "natural key that was already repeated", existing_duplicates
        ):
            log.warning("%s", message)
        duplicate_keys = duplicate_keys.subtract(existing_duplicates)
    require_no_violations(
        {
            "repeated key": duplicate_keys,
            "key without a member": foreign_key_violations(star),
            "null in a required column": union_by_name(
                _find_not_null_violations(star, name) for name in REQUIRED_COLUMNS
            ),
        }
    )


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` if any of the violation DataFrames is non-empty."""
    messages = [
        message
        for kind, df in violations.items()
        if (message := _describe_violations(kind, df))
    ]
    if messages:
        raise IntegrityError("\n".join(messages))


def _describe_violations(kind: str, violations: DataFrame) -> str | None:
    count = violations.count()
    if not count:
        return None
    examples = [
        row.asDict() for row in violations.orderBy(violations.columns).take(_EXAMPLES)
    ]
    return f"{kind}: {count} in all, such as {examples}"


def _may_have_invalid_facts(star: Star) -> bool:
    """Pre-check the facts in one pass without a shuffle. Always True if a dimension is too large to broadcast."""
    members = star.all_members()
    if not all(map(is_small, members.values())):
        return True
    facts = star.facts
    violation_predicates = [f"{column} IS NULL" for column in REQUIRED_COLUMNS[FACT]]
    for dimension, dim_df in members.items():
        keys = dim_df.select(dimension.key, lit(True).alias(dimension.name))
        facts = facts.join(broadcast(keys), dimension.key, "left")
        violation_predicates.append(
            f"{dimension.key} IS NOT NULL AND {dimension.name} IS NULL"
        )
    return facts.filter(" OR ".join(violation_predicates)).count() > 0


def _find_duplicate_keys(members: Mapping[Dimension, DataFrame]) -> DataFrame:
    key_values = union_by_name(
        _serialize_rows(dimension.name, dim_df.select(*key_columns)).withColumn(
            "key_name", lit(key_name)
        )
        for dimension, dim_df in members.items()
        for key_name, key_columns in declared_keys(dimension).items()
    )
    return repeated_values(key_values, key_values.columns)


def _find_not_null_violations(star: Star, table_name: str) -> DataFrame:
    has_null = " OR ".join(
        f"{column} IS NULL" for column in REQUIRED_COLUMNS[table_name]
    )
    return _serialize_rows(table_name, star.table(table_name).filter(has_null))


def _serialize_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Serialize rows to JSON so that tables with different schemas can be checked in one job."""
    return df.select(
        lit(table_name).alias("table_name"), to_json(struct("*")).alias("values")
    )
