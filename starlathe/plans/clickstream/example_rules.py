"""Example row rules for analysts. Copy one to derive a column that no built-in function provides."""

from starlathe.operators.rules import RowRule


def utc_hour(ts: int | None) -> int | None:
    return None if ts is None else ts // 3_600_000 % 24


def is_downgrade(page: str | None) -> int:
    return int(page == "Submit Downgrade")


def lower_case(text: str | None) -> str | None:
    return None if text is None else text.lower()


EXAMPLE_RULES = (
    RowRule("hour_text", utc_hour, ["ts"]),
    RowRule("hour_number", utc_hour, ["ts"], "int"),
    RowRule("downgraded", is_downgrade, ["page"], "int"),
    RowRule("song_lower", lower_case, ["song"]),
)
