"""Publish validated rows to a clean table and a quarantine table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.session import map_concurrently, stage
from mostrador.sinks.published import publish, resolve_target

REASON_COLUMN = "reason"


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def quarantine_table_name(name: str) -> str:
    return f"{name}_quarantine"


def publish_with_quarantine(
    df: DataFrame,
    target: str | None,
    name: str,
    accepted_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> ValidationResult:
    """Overwrite table `name` with rows whose `reason` is null, `<name>_quarantine` with the rest.

    Validation is evaluated once, so every row ends up in exactly one of the two tables.
    """
    target = resolve_target(df.sparkSession, target)
    staged_df = stage(df)
    is_accepted = F.col(REASON_COLUMN).isNull()
    outputs = {
        name: staged_df.filter(is_accepted).select(*accepted_columns),
        quarantine_table_name(name): staged_df.filter(~is_accepted).select(
            *rejected_columns, REASON_COLUMN
        ),
    }
    published = map_concurrently(
        df.sparkSession, lambda table: publish(outputs[table], target, table), outputs
    )
    return ValidationResult(*published)
