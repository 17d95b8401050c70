"""Registry of jobs that run on a data directory. Every public function in the modules listed here is a job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recallkit.models import queries as models
from recallkit.plans import queries as plans
from recallkit.plans import steps
from recallkit.quality import queries as quality
from recallkit.reports import queries as reports
from recallkit.sources import queries as sources
from recallkit.streaming import queries as streaming

type Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in (plans, sources, quality, reports, streaming, models, steps)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
