"""Validation errors raised by scheduled jobs to stop bad data from reaching downstream consumers."""


class FeedError(ValueError):
    """An input feed is unusable because a column, a tab or most of its rows are missing."""


class PublishRefused(RuntimeError):
    """A new table snapshot failed validation, so the last valid snapshot remains published."""
