"""Split a backlog into batches that can be merged and persisted incrementally."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.sampling import sample_rows

_SAMPLE_ROWS_PER_BATCH = 100


def split_by_month(df: DataFrame, date_column: str) -> list[DataFrame]:
    """Return one batch per calendar month of a non-null date column, oldest first. Filters push down to the scan."""
    date = F.col(date_column)
    month_starts = sorted(
        start for (start,) in df.select(F.trunc(date, "month")).distinct().collect()
    )
    return [
        df.where((date >= start) & (date < (start + timedelta(days=31)).replace(day=1)))
        for start in month_starts
    ]


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Return up to ``num_batches`` batches of roughly equal size, covering ascending ranges of a non-null column."""
    sample = (
        sample_rows(df.select(column), _SAMPLE_ROWS_PER_BATCH * num_batches)
        .orderBy(column)
        .collect()
    )
    boundaries = dict.fromkeys(
        sample[len(sample) * i // num_batches][0]
        for i in range(1, num_batches)
        if sample
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.where(F.col(column) < boundary))
        df = df.where(F.col(column) >= boundary)
    return [*batches, df]
