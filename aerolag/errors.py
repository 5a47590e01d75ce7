"""Exceptions for job failures that an operator can act on."""


class JobError(Exception):
    """Base class for actionable job failures."""


class ConfigurationError(JobError):
    """The Spark session is missing a required setting."""


class InputError(JobError):
    """An input does not exist, is missing a required column or fails strict validation."""


class OutputError(JobError):
    """An output path contains data that the job did not write and must not overwrite."""


class MissingPredictionError(JobError):
    """A label or prediction is missing, so error metrics and results would be misleading."""
