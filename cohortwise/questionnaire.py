"""Survey variable definitions and their validation rules."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from cohortwise.errors import InvalidParameterError, MissingColumnError

BINARY = "binary"
ORDINAL = "ordinal"
DISCRETE = "discrete_numeric"
CONTINUOUS = "continuous"


@dataclass(frozen=True)
class Variable:
    """An answer column and its validation rules. Rules set to ``None`` are not enforced."""

    name: str
    kind: str = CONTINUOUS
    allowed: tuple[int, ...] | None = None
    minimum: float | None = None
    minimum_excluded: bool = False
    maximum: float | None = None
    integer_only: bool = False

    def __post_init__(self) -> None:
        if not (self.name.isidentifier() and self.name.isascii()):
            raise InvalidParameterError(f"{self.name!r} is not a plain column name.")

    @property
    def span(self) -> tuple[int, int] | None:
        """The minimum and maximum valid values of a bounded integer variable, else ``None``."""
        if self.allowed:
            return min(self.allowed), max(self.allowed)
        bounds = (self.minimum, self.maximum)
        if self.integer_only and None not in bounds and all(map(math.isfinite, bounds)):
            return int(self.minimum), int(self.maximum)
        return None


def binary(name: str) -> Variable:
    """Create a binary variable coded 0 (no) or 1 (yes)."""
    return Variable(name, BINARY, allowed=(0, 1))


def ordinal(name: str, num_levels: int) -> Variable:
    """Create an ordinal variable coded from 1 to ``num_levels``."""
    return Variable(name, ORDINAL, allowed=tuple(range(1, num_levels + 1)))


def count(name: str, maximum: int) -> Variable:
    """Create an integer variable ranging from 0 to ``maximum``."""
    return Variable(name, DISCRETE, minimum=0, maximum=maximum, integer_only=True)


@dataclass(frozen=True)
class Questionnaire:
    """A survey's features, its binary target, and the features required in a scoring request."""

    features: tuple[Variable, ...]
    target: str
    required_inputs: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = self.feature_names
        if not names:
            raise InvalidParameterError("At least one feature is needed.")
        if len(set(names)) < len(names):
            raise InvalidParameterError(f"A feature is named twice in {names}.")
        if self.target in names:
            raise InvalidParameterError(
                f"The target {self.target!r} cannot also be a feature."
            )

    @property
    def answers(self) -> tuple[Variable, ...]:
        return (*self.features, binary(self.target))

    @property
    def feature_names(self) -> list[str]:
        return [variable.name for variable in self.features]

    @property
    def answer_names(self) -> list[str]:
        return [*self.feature_names, self.target]

    @property
    def coded(self) -> list[str]:
        """Names of the categorical (binary and ordinal) features."""
        return self.of_kind(BINARY, ORDINAL)

    @property
    def numeric(self) -> list[str]:
        """Names of the numeric (discrete and continuous) features."""
        return self.of_kind(DISCRETE, CONTINUOUS)

    def of_kind(self, *kinds: str) -> list[str]:
        return [variable.name for variable in self.features if variable.kind in kinds]

    def __getitem__(self, name: str) -> Variable:
        for variable in self.answers:
            if variable.name == name:
                return variable
        raise MissingColumnError(f"The questionnaire has no variable {name!r}.")

    def select(self, features: Iterable[str]) -> Questionnaire:
        """Return a copy of the questionnaire with only the given features."""
        selected = tuple(self[name] for name in features)
        required = tuple(v.name for v in selected if v.name in self.required_inputs)
        return Questionnaire(selected, self.target, required)


# The health survey: its 21 features in column order with their valid values, and its target.
HEALTH_SURVEY = Questionnaire(
    features=(
        binary("high_bp"),
        binary("high_chol"),
        binary("chol_check"),
        Variable("bmi", CONTINUOUS, minimum=0, minimum_excluded=True),
        binary("smoker"),
        binary("stroke"),
        binary("heart_disease_or_attack"),
        binary("phys_activity"),
        binary("fruits"),
        binary("veggies"),
        binary("hvy_alcohol_consump"),
        binary("any_healthcare"),
        binary("no_docbc_cost"),
        ordinal("gen_hlth", 5),
        count("ment_hlth", 30),
        count("phys_hlth", 30),
        binary("diff_walk"),
        binary("sex"),
        ordinal("age", 13),
        ordinal("education", 6),
        ordinal("income", 8),
    ),
    target="diabetes_binary",
    required_inputs=(
        "high_bp",
        "high_chol",
        "bmi",
        "smoker",
        "phys_activity",
        "gen_hlth",
        "sex",
        "age",
    ),
)
