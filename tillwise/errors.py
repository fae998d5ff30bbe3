"""User-facing exceptions that describe what to fix before rerunning a job."""


class TillwiseError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class SettingError(TillwiseError, ValueError):
    """A threshold, option or Spark setting is out of range or missing."""


class InputError(TillwiseError):
    """A purchase dataset is missing or empty, lacks required columns or has no valid lines."""


class MissingResultsError(TillwiseError):
    """Saved results that a job depends on are missing, incomplete or empty."""
