"""Reports on a parsed access log. Malformed lines are ignored, and lines are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.ranking import most_frequent, top_k
from starlathe.operators.sketches import find_frequent_values


def top_k_by_requests(log_df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the top ``k`` values of a column, such as host or endpoint, by request count."""
    return most_frequent(log_df.where("is_valid"), group_col, "requests", k)


def largest_responses(log_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` responses by content size. An endpoint can appear more than once."""
    return top_k(
        log_df.select("endpoint", "content_size").dropna(),
        [F.desc("content_size"), "endpoint"],
        k,
    )


def find_frequent_endpoints(log_df: DataFrame, share: float) -> DataFrame:
    """Find endpoints with at least the given ``share`` of requests when cardinality is too high for exact counts."""
    return find_frequent_values(log_df, "endpoint", share, "estimated_requests")
