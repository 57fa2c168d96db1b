"""Scheduled jobs: the regular refresh, the CI build, deployment and release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.ingestion.loader import LoadReport, ingest_folder
from starmill.models.definitions import INTERMEDIATE, LAYERS
from starmill.models.star import Star
from starmill.plans.environment import Environment
from starmill.plans.project import SHOP_PROJECT, Project
from starmill.quality.checks import (
    Check,
    Measure,
    QualityReport,
    RowLevelCheck,
    run_checks,
)
from starmill.quality.deliveries import DeliveryReport, validate_folder
from starmill.reports import Report
from starmill.session import Scratch
from starmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport(Report):
    """Per-stage reports of a refresh, with None for stages that did not run."""

    delivery: DeliveryReport | None = None
    ingestion: LoadReport | None = None
    quality: QualityReport | None = None

    @property
    def outcome(self) -> str:
        return next(iter(self._failures()), "succeeded")

    @property
    def error(self) -> str | None:
        return next(iter(self._failures().values()), None)

    def details(self) -> list[str]:
        stages = filter(None, (self.delivery, self.ingestion, self.quality))
        return [line for stage in stages for line in stage.details()]

    def _failures(self) -> dict[str, str]:
        stages = {
            "delivery_rejected": self.delivery,
            "ingest_failed": self.ingestion,
            "checks_failed": self.quality,
        }
        return {
            outcome: stage.error
            for outcome, stage in stages.items()
            if stage and stage.error
        }


@dataclass(frozen=True)
class GatedBuildReport(QualityReport):
    """Check results plus ``built`` and ``skipped`` models. ``failures`` omits skipped checks."""

    built: tuple[str, ...]
    skipped: tuple[str, ...]

    def details(self) -> list[str]:
        return [
            *(f"{name}: built" for name in self.built),
            *(f"{name}: skipped" for name in self.skipped),
            *super().details(),
        ]


@dataclass(frozen=True)
class ReleaseReport(Report):
    """The CI build report, plus the production check results unless CI blocked the release."""

    ci: GatedBuildReport
    production: QualityReport | None = None

    @property
    def deployed(self) -> bool:
        return self.production is not None

    @property
    def outcome(self) -> str:
        return "deployed" if self.deployed else "blocked"

    @property
    def error(self) -> str | None:
        return (self.production or self.ci).error

    def details(self) -> list[str]:
        production_details = self.production.details() if self.deployed else []
        return [*self.ci.details(), f"release {self.outcome}", *production_details]


def refresh(
    warehouse: Warehouse,
    folder: str,
    target: str = "dev",
    project: Project = SHOP_PROJECT,
    *,
    validate: bool = False,
) -> RefreshReport:
    """Run the main pipeline: ingest a drop, build every model for ``target``, then run the checks.

    A failed stage skips the remaining stages and rolls nothing back. With ``validate``, the drop
    must pass delivery validation before anything is loaded.
    """
    delivery = validate_folder(warehouse.spark, folder) if validate else None
    if delivery and not delivery.succeeded:
        return RefreshReport(delivery)
    ingestion = ingest_folder(warehouse, folder, datasets=project.datasets)
    if not ingestion.succeeded:
        warehouse.publish_raw()
        return RefreshReport(delivery, ingestion)
    environment = Environment(warehouse, target, project)
    environment.build()
    quality = check_environment(environment, measures=project.measures)
    return RefreshReport(delivery, ingestion, quality)


def check_environment(
    environment: Environment,
    checks: Sequence[Check] | None = None,
    measures: Sequence[Measure] = (),
) -> QualityReport:
    """Run ``checks`` (default: all project checks) on a built environment without modifying it.

    A current-state view is expensive to compute in full. If it has only row-level checks, it is
    computed only for the keys that could violate them.
    """
    project = environment.project
    checks = project.checks if checks is None else checks

    def read_model(name: str) -> DataFrame:
        model, consumers = project.by_name[name], [
            check for check in checks if name in check.reads
        ]
        consumers += [measure for measure in measures if measure.model == name]
        if model.layer != INTERMEDIATE or not all(
            isinstance(consumer, RowLevelCheck) for consumer in consumers
        ):
            return environment.read(name)
        violation_predicate = " OR ".join(f"({check.offending})" for check in consumers)
        star = Star(environment.warehouse.history)
        return model.rows(
            star.focused_on(model.dataset, violation_predicate, scratch.store)
        )

    with Scratch(environment.spark) as scratch:
        return run_checks(checks, read_model, measures)


def run_gated_build(
    warehouse: Warehouse, target: str = "ci", project: Project = SHOP_PROJECT
) -> GatedBuildReport:
    """Run a CI-style build from scratch, checking each layer before building the next.

    Models downstream of a failed check are skipped. Unrelated models are still built.
    """
    environment = Environment(warehouse, target, project)
    star = Star(warehouse.history)
    environment.prepare()
    built, failures = [], {}
    for layer in LAYERS:
        passed = set(built) - {
            check.model for check, count in failures.items() if count
        }
        ready_models = [
            model
            for model in project.models_in(layer)
            if passed.issuperset(model.parents)
        ]
        environment.build_models(ready_models, star, full_refresh=True)
        built += [model.name for model in ready_models]
        ready_checks = [
            check
            for check in project.checks
            if check.reads.issubset(built) and check not in failures
        ]
        failures |= check_environment(environment, ready_checks).failures
    skipped = tuple(name for name in project.by_name if name not in built)
    return GatedBuildReport(failures, tuple(built), skipped)


def deploy(
    warehouse: Warehouse,
    target: str = "prod",
    project: Project = SHOP_PROJECT,
    full_refresh: bool = False,
) -> QualityReport:
    """Build over the existing marts and check the result. There is no rollback on failure."""
    environment = Environment(warehouse, target, project)
    environment.build(full_refresh=full_refresh)
    return check_environment(environment)


def release(
    warehouse: Warehouse, project: Project = SHOP_PROJECT, full_refresh: bool = False
) -> ReleaseReport:
    """Deploy to production if the CI build passes. Otherwise leave production untouched."""
    ci_report = run_gated_build(warehouse, project=project)
    if not ci_report.succeeded:
        return ReleaseReport(ci_report)
    return ReleaseReport(
        ci_report, deploy(warehouse, project=project, full_refresh=full_refresh)
    )
