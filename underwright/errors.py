"""Exception raised for invalid input data or stored models."""


class DataError(ValueError):
    """Raised when a job's input is invalid. The message identifies the offending columns, rows or files."""
