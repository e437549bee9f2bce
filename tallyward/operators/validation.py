"""Schema validation that does not scan the data."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` lists them in sorted order."""

    def __init__(self, source: str, missing: Iterable[str]) -> None:
        self.missing = sorted(missing)
        super().__init__(
            f"The {source} lacks required columns: {', '.join(self.missing)}"
        )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    missing = set(required) - set(columns)
    if missing:
        raise MissingColumnsError(source, missing)
