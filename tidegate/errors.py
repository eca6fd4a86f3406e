"""Exceptions that fail a job. Messages include column and rule names, never source values."""


class TidegateError(Exception):
    """Base class for errors whose messages are safe to print."""


class SchemaDriftError(TidegateError):
    """The source schema does not match the contract."""


class EmptySourceError(TidegateError):
    """The source has no sync timestamp to use as the extraction window's upper bound."""


class ReversedWindowError(TidegateError):
    """The extraction window would start after it ends."""


class ActiveRunError(TidegateError):
    """Another run for the same source is in progress or was recently left in the running state."""


class QualityGateError(TidegateError):
    """A quality rule with severity ``error`` failed, so the batch was blocked."""


class ReconciliationError(TidegateError):
    """The output row counts do not reconcile with the input row count."""


class InvalidResultError(TidegateError):
    """A quality result does not conform to the shared result schema."""


class ConcurrentLoadError(TidegateError):
    """Another load replaced a table while this load was using its previous snapshot."""
