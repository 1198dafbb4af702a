"""Quarantine invalid rows instead of failing a load or dropping them silently.

A screened DataFrame has three extra reject columns, all null for accepted rows. A table that retains rejects stores
accepted and rejected rows in a single write, so raw input is parsed only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = {
    "reject_reason": "string",
    "reject_file": "string",
    "reject_record": "string",
}

# Reject reason for blank lines, which are neither loaded nor reported but still count toward line numbers.
BLANK_REASON = "blank"


def reject_columns(
    reason: Column, record: Column, file_path: Column | None = None
) -> list[Column]:
    """Build the three reject columns, populated only where ``reason`` is not null."""
    file_path = F.lit(None).cast("string") if file_path is None else file_path
    return [
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), file_path).alias("reject_file"),
        F.when(reason.isNotNull(), record).alias("reject_record"),
    ]


def flag_missing_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Flag rows with a null in a required column as rejected, recording the row as JSON and any ``file_path``."""
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing:{name}") for name in required_cols)
    )
    record = F.to_json(F.struct(*df.drop("file_path").columns))
    file_path = F.col("file_path") if "file_path" in df.columns else None
    return df.select("*", *reject_columns(reason, record, file_path))


def is_rejected() -> Column:
    return F.col("reject_reason").isNotNull()


def accepted(screened: DataFrame) -> DataFrame:
    return screened.where(~is_rejected()).drop(*REJECT_COLUMNS)


def is_reportable_reject() -> Column:
    return F.col("reject_reason") != BLANK_REASON


def rejected(screened: DataFrame) -> DataFrame:
    return screened.where(is_reportable_reject()).select(*REJECT_COLUMNS)
