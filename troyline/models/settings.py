"""Hyperparameters for gradient-boosted tree models."""

from dataclasses import dataclass, fields

from pyspark.sql import Column


def is_valid_setting(name: str, value: float | Column) -> bool | Column:
    """Check whether ``value``, a scalar or a Column, is in the valid range for the setting ``name``."""
    if "sample" in name:
        return (value > 0) & (value <= 1)
    return (value >= (1 if name == "max_depth" else 0)) & (value < float("inf"))


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults apply no sampling or split constraints; invalid values raise ValueError.

    ``min_child_weight`` is the minimum row count per leaf, ``subsample`` the fraction of rows sampled per tree, and
    the two ``colsample`` settings the fractions of features sampled. ``reg_alpha`` and ``reg_lambda`` are the L1 and
    L2 penalties on leaf values, and ``gamma`` is the minimum reduction in regularized squared error required to split.
    """

    max_depth: int = 6
    learning_rate: float = 0.3
    n_estimators: int = 100
    min_child_weight: int = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    gamma: float = 0.0

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not is_valid_setting(name, value):
                raise ValueError(f"the learner can't honor {name}={value}")


SETTING_NAMES = tuple(field.name for field in fields(BoostingSettings))
SETTINGS_SCHEMA = ", ".join(
    f"{field.name} {'int' if field.type is int else 'double'}"
    for field in fields(BoostingSettings)
)

# Tuned hyperparameters for the daily valuation.
PRODUCTION_SETTINGS = BoostingSettings(
    max_depth=2,
    learning_rate=0.1,
    n_estimators=100,
    min_child_weight=1,
    subsample=0.7,
    colsample_bytree=0.9,
    colsample_bylevel=0.9,
    reg_alpha=0.1,
    reg_lambda=0.5,
)
