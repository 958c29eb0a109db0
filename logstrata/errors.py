"""The exception that jobs raise when a data validation check fails."""


class DataCheckError(RuntimeError):
    """Raised when stored data fails a consistency check and the job must abort."""


def check_row_count(label: str, actual: int, expected: int) -> None:
    """Raise ``DataCheckError`` if the row counts differ. ``label`` identifies the dataset in the error message."""
    if actual != expected:
        raise DataCheckError(f"{label}: found {actual} rows, expected {expected}")
