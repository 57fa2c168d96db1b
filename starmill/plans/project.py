"""Warehouse project definitions. Jobs take a project, so extending one needs only declarations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from starmill.datasets import DATASETS, Dataset
from starmill.models.definitions import (
    INCREMENTAL,
    INCREMENTAL_FACT,
    LAYERS,
    MODELS,
    Model,
)
from starmill.quality.checks import Check, Measure
from starmill.quality.suite import COMPLETED_REVENUE, MART_SIZES, SUITE


@dataclass(frozen=True)
class Project:
    """A warehouse's datasets (in load order), models, data quality checks and measures."""

    datasets: Sequence[Dataset] = ()
    models: Sequence[Model] = ()
    checks: Sequence[Check] = ()
    measures: Sequence[Measure] = ()

    def __post_init__(self):
        known_models: set[str] = set()
        for layer in LAYERS:
            for model in self.models_in(layer):
                if missing := set(model.parents) - known_models:
                    raise ValueError(
                        f"{model.name} needs {sorted(missing)} in an earlier layer."
                    )
                if model.materialization == INCREMENTAL and model != INCREMENTAL_FACT:
                    raise ValueError(
                        f"{model.name} cannot be merged; declare it as a table."
                    )
            known_models.update(model.name for model in self.models_in(layer))
        if len(known_models) < len(self.models):
            raise ValueError(
                "Every model needs a name of its own and one of the known layers."
            )
        for check in self.checks:
            if missing := check.reads - known_models:
                raise ValueError(
                    f"The check {check} reads the unknown {sorted(missing)}."
                )

    def __add__(self, other: Project) -> Project:
        """Merge two projects. If both define a model name, the left operand takes precedence."""
        return Project(
            tuple(dict.fromkeys([*self.datasets, *other.datasets])),
            (
                *self.models,
                *(model for model in other.models if model.name not in self.by_name),
            ),
            tuple(dict.fromkeys([*self.checks, *other.checks])),
            tuple(dict.fromkeys([*self.measures, *other.measures])),
        )

    @cached_property
    def by_name(self) -> dict[str, Model]:
        return {model.name: model for model in self.models}

    def models_in(self, layer: str) -> list[Model]:
        """A model depends only on earlier layers, so those of one layer can be built together."""
        return [model for model in self.models if model.layer == layer]


SHOP_PROJECT = Project(
    DATASETS, tuple(MODELS.values()), SUITE, (*MART_SIZES, COMPLETED_REVENUE)
)
