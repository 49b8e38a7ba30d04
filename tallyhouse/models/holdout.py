"""Holdout split: listings excluded from training to allow unbiased model evaluation."""

from tallyhouse.sources.schemas import SEQUENCE

HOLDOUT_EVERY = 5

IS_HOLDOUT = f"({SEQUENCE} % {HOLDOUT_EVERY} = 0)"
