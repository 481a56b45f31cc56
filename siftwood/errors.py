"""Exceptions and warnings that callers may want to handle."""


class NoTrainingDataError(ValueError):
    """The table has no target column, no labelled training rows, or no usable feature columns."""


class InvalidTargetError(NoTrainingDataError):
    """The target is continuous or has too many distinct values to be used as a class label."""


class InvalidSettingsError(ValueError):
    """A setting is mistyped or out of range, or refers to a column or label that is not in the table."""


class UnstratifiedSplitWarning(UserWarning):
    """A split could not be stratified to preserve class proportions."""
