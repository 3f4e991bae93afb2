"""Discovery of jobs and their reference SQL constants in ``rivulet.plans``."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "app_events",
    "bids",
    "broker",
    "clicks",
    "goods",
    "moves",
    "nested",
    "order_flow",
    "orders",
    "payments",
    "server_log",
    "ticks",
    "topic_quality",
    "visits",
]


def jobs_with_sql() -> list[tuple[str, object, str]]:
    found = []
    for name in PLAN_MODULES:
        module = importlib.import_module(f"rivulet.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    found.append((attr[: -len("_SQL")].lower(), fn, getattr(module, attr)))
    return sorted(found, key=lambda x: x[0])
