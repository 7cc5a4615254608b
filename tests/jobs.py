"""The built-in jobs and the reference SQL that defines their expected results."""

from __future__ import annotations

from importlib import import_module

from rollcall.plans.index import Job, discover_jobs


def get_reference_sql(job: Job) -> str | None:
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


JOBS = list(discover_jobs().values())
EXACT_JOBS = [job for job in JOBS if get_reference_sql(job)]
