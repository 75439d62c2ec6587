"""Name-to-job lookup for tests, built from the job modules themselves."""

from __future__ import annotations

import inspect

from skillgrid.jobs import accounts, analytics, loads, marts, plans, recovery

JOBS = {}
for module in (marts, analytics, accounts, loads, plans, recovery,):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn
