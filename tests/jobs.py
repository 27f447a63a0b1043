"""Finding a query's job function in the library by its name."""

from __future__ import annotations

import importlib
import pkgutil

import freightlens.plans
import freightlens.streaming


def job_for(name: str):
    for pkg in (freightlens.plans, freightlens.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            fn = getattr(mod, f"{name}_job", None)
            if fn is not None:
                return fn
    raise KeyError(name)
