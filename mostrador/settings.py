"""Run settings, loaded from a TOML file.

Reporting periods are business decisions that change every year, so each job takes them as
parameters; the values here are only the defaults.
"""

import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

# Years shown on the dashboard, and the exclusive start date of the retail detail.
ACTIVE_YEARS = (2025, 2026)
DETAIL_AFTER = date(2024, 12, 31)

# Snapshot date (end of day) for customer and debt metrics.
AS_OF = date(2026, 12, 31)

# Rows that arrived in the database at or after this timestamp are merged or backfilled.
ARRIVAL_CUTOFF = datetime(2026, 7, 1)

# Exclusive training cutoffs for the customer models and the forecast.
HOLDOUT_START = date(2026, 7, 1)
FORECAST_START = date(2026, 10, 5)


@dataclass(frozen=True)
class Settings:
    """Source and target locations, job parameters and extra Spark configuration.

    Top-level keys in the file apply to every job that has a parameter of that name. A
    `[jobs.<name>]` table applies to one job and takes precedence.
    """

    shared: dict[str, Any] = field(default_factory=dict)
    jobs: dict[str, dict[str, Any]] = field(default_factory=dict)
    spark: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            config = tomllib.load(file)
        jobs = config.pop("jobs", {})
        spark_conf = config.pop("spark", {})
        return cls(shared=config, jobs=jobs, spark=spark_conf)

    def arguments(self, job_name: str, param_names: Iterable[str]) -> dict[str, Any]:
        """Return the shared settings matching `param_names`, merged with the job's overrides."""
        shared_args = {
            name: self.shared[name] for name in param_names if name in self.shared
        }
        return shared_args | self.jobs.get(job_name, {})
