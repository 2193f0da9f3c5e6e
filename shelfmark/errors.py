"""Exceptions that jobs raise for expected failures."""


class RejectedInput(ValueError):
    """The input failed validation; nothing was written."""


class CatalogError(RuntimeError):
    """The catalog's current state does not allow the requested change."""
