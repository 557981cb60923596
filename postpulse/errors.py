"""Exceptions for invalid input or configuration, as opposed to Spark failures."""


class PostpulseError(ValueError):
    """Base class for postpulse exceptions."""


class SchemaError(PostpulseError):
    """A table is missing, or a required column is missing or has the wrong type."""


class InvalidKeyError(PostpulseError):
    """A key column contains null or duplicate values."""


class TrainingDataError(PostpulseError):
    """The training data cannot be used to fit a model."""


class NothingToLearnError(TrainingDataError):
    """The training data is well-formed, but is empty or contains only one class."""


class ConvergenceError(PostpulseError):
    """A fit did not converge within the maximum number of iterations."""


class ModelMismatchError(PostpulseError):
    """A saved model's features or label do not match those of the examples."""


class ConfigurationError(PostpulseError):
    """A session setting is missing, or an output directory was written from a different input."""
