"""Column expressions, default catalogs and grading helpers shared by the operators."""

from telemetry_dq.functions import catalog, grading, params

__all__ = ["catalog", "grading", "params"]
