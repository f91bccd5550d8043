"""Intermediate tables of the corpus jobs."""

from motorlot.steps import discard, shuffles_removed, stored

__all__ = ["discard", "shuffles_removed", "stored"]
