"""Exceptions for errors that users can fix."""


class SpendloomError(Exception):
    """A job cannot run with the given settings, inputs or stored state."""


class SchemaError(SpendloomError):
    """A required source field is missing or has the wrong data type."""


class SettingsError(SpendloomError):
    """A setting is missing, unknown or invalid."""
