"""Exceptions raised when a job's preconditions are not met."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions that Spark raises when a read or write fails.
SPARK_ERRORS = (Py4JJavaError, PySparkException)


class JobRefused(Exception):
    """A job precondition is not met; the message explains what to fix."""


class MissingInputError(JobRefused):
    """Required tables, models or saved state do not exist."""


class MissingColumnsError(JobRefused):
    """An input is missing required columns."""


class NotEnoughDataError(JobRefused):
    """The inputs exist but contain too little data for a meaningful result."""


class InvalidSettingError(JobRefused, ValueError):
    """A parameter or session setting is out of range."""
