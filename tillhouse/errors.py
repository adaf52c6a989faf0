"""Exceptions for expected job failures. The CLI reports them without a stack trace."""


class JobFailedError(RuntimeError):
    """A job failed for a reason that the user can act on."""


class MissingCredentialsError(JobFailedError):
    """Database connection settings or credentials are missing from the environment."""


class RowCountMismatchError(JobFailedError):
    """The row count of a copied table doesn't match its source."""


class InvalidOptionError(ValueError):
    """An option has an invalid value, such as a rate above 1 or an unknown table name."""
