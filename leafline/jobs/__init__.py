"""A configurable end-to-end job that reads delimited files, then trains and evaluates a tree."""

from leafline.jobs.presets import PRESETS

__all__ = [
    "PRESETS",
]
