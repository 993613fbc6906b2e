"""Monitor many workspaces in one job, each as an environment of its own.

An environment sees only its workspace's rows, for baselines too, and has its own output tables, resume
points and failures.  Running one alone gives the same rows for it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..state import ResumePoints
from .jobs import SURFACE_TABLES, Inputs, RunConfig, SurfaceResult, choose_surfaces, run_rows, run_surfaces
from .side_by_side import run_side_by_side

log = logging.getLogger(__name__)

# Surfaces whose tables tell the workspace of each row.
WORKSPACE_SURFACES = ("audit", "api_usage", "lineage", "outbound_network")


@dataclass(frozen=True)
class Environment:
    """A workspace and the folder that holds its output tables and resume points."""

    workspace_id: int
    folder: str


def find_environments(inputs: Inputs, folder: str, folders: dict[int, str] | None = None) -> list[Environment]:
    """One environment per workspace in any of the tables, at any time, in a folder of its own.

    ``folders`` names other places for some.  Rows without a workspace belong to none.  The driver receives
    the distinct ids alone.
    """
    tables = [t.select("workspace_id") for t in (inputs.audit, inputs.lineage, inputs.network) if t is not None]
    ids = reduce(DataFrame.unionByName, [t.distinct() for t in tables]).distinct().where(F.col("workspace_id").isNotNull())
    places = folders or {}
    return [Environment(i, places.get(i, f"{folder.rstrip('/')}/workspace-{i}")) for i in sorted(r[0] for r in ids.collect())]


def rows_of_workspace(inputs: Inputs, workspace_id: int) -> Inputs:
    def own(table: DataFrame | None) -> DataFrame | None:
        return None if table is None else table.where(F.col("workspace_id") == workspace_id)

    return Inputs(audit=own(inputs.audit), lineage=own(inputs.lineage), network=own(inputs.network))


def run_environment(
    spark: SparkSession, inputs: Inputs, cfg: RunConfig, environment: Environment, surfaces: list[str] | None = None
) -> list[SurfaceResult]:
    """Run one workspace's surfaces; ``extra`` of the usage result holds the number of ``spikes`` written."""
    own = replace(
        cfg,
        warehouse=environment.folder,
        at_once=1,
        csv_dir=cfg.csv_dir and f"{cfg.csv_dir.rstrip('/')}/workspace-{environment.workspace_id}",
        claims=cfg.claims and replace(cfg.claims, folder=f"{environment.folder}/claims"),
    )
    store = ResumePoints(spark, f"{environment.folder}/resume_points")
    results = run_surfaces(spark, rows_of_workspace(inputs, environment.workspace_id), own, store, surfaces or list(WORKSPACE_SURFACES))
    for r in results:
        if r.surface == "api_usage" and not r.error:
            r.extra["spikes"] = run_rows(spark, own.warehouse, r.table, own.run_id, own.fmt).where("is_spike").count()
    return results


def run_environments(
    spark: SparkSession, inputs: Inputs, cfg: RunConfig, environments: list[Environment], surfaces: list[str] | None = None
) -> dict[Environment, list[SurfaceResult]]:
    """Run every environment, ``cfg.at_once`` of them at a time; one that fails as a whole fails in each of its surfaces."""
    names = choose_surfaces(surfaces or list(WORKSPACE_SURFACES))
    if not set(names) <= set(WORKSPACE_SURFACES) or cfg.database:
        raise ValueError(f"environments have the surfaces {', '.join(WORKSPACE_SURFACES)} and keep their tables in folders")

    def job(environment: Environment) -> Callable[[], list[SurfaceResult]]:
        def run() -> list[SurfaceResult]:
            try:
                return run_environment(spark, inputs, cfg, environment, names)
            except Exception as exc:
                log.error("workspace %s failed: %s", environment.workspace_id, exc)
                return [SurfaceResult(n, SURFACE_TABLES[n], None, f"{type(exc).__name__}: {exc}") for n in names]

        return run

    jobs = {f"workspace {e.workspace_id}": job(e) for e in environments}
    return dict(zip(environments, run_side_by_side(spark, jobs, cfg.at_once)))


def environments_outcome(spark: SparkSession, results: dict[Environment, list[SurfaceResult]]) -> DataFrame:
    """One row per environment and surface: rows and spikes written, the stored resume point, and the error."""
    rows = [
        (e.workspace_id, r.surface, r.rows_written, r.extra.get("spikes"), r.new_point, r.error) for e, ran in results.items() for r in ran
    ]
    return spark.createDataFrame(
        rows, "workspace_id bigint, surface string, rows_written bigint, spikes bigint, last_event_time timestamp, error string"
    )
