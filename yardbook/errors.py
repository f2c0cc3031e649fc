"""Exception types that let a scheduler or caller distinguish between failures."""


class YardbookError(Exception):
    """Base class for all yardbook errors."""


class SchemaError(YardbookError):
    """A required column is missing or has the wrong data type."""


class MissingExportError(YardbookError):
    """A required export is missing for the job's period."""


class NotFoundError(YardbookError):
    """A folder or table passed to a job does not exist."""


class ConcurrentWriteError(YardbookError):
    """Another job modified a table while this job was preparing its own write."""


class StreamProgressError(YardbookError):
    """A stream's checkpoint was lost or reset while its output tables still exist."""


class PublishError(YardbookError):
    """A database did not receive exactly the rows that were sent to it."""


class ConvergenceError(YardbookError):
    """An iterative method did not converge within its tolerance."""
