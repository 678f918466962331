"""Convergence reporting for iterative model fits."""

import logging

from tillbook.distributed.frames import create_small_df
from tillbook.sources.releases import Release

log = logging.getLogger(__name__)


def report_fit(release: Release, iterations: int, max_iterations: int) -> None:
    """Write the `fit` table, and log a warning if the fit reached the iteration limit."""
    converged = iterations < max_iterations
    if not converged:
        log.warning(
            "the fit in %s was stopped after %d passes and may not have converged",
            release.path,
            iterations,
        )
    release.write(
        "fit",
        create_small_df(
            release.spark, [(iterations, converged)], "passes INT, converged BOOLEAN"
        ),
    )
