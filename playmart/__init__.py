"""A star-schema warehouse for music listening data, built and queried with Spark."""

__version__ = "0.1.0"
