"""Where each stage of a run keeps its output.

Every zone is a directory tree under one root, with one sub-directory per
run date (``run_date=YYYY-MM-DD``). A stage writing a date replaces exactly
that directory, so re-running a date replaces it and leaves other dates
alone, and a stage killed halfway leaves nothing a re-run would keep.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

ROLLUPS = ("by_region", "top_products", "by_region_product")


def iso(run_date: str | dt.date) -> str:
    return run_date.isoformat() if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date).isoformat()


@dataclass(frozen=True)
class Zones:
    root: str

    def _dated(self, zone: str, run_date: str | dt.date, *rest: str) -> str:
        return "/".join([self.root.rstrip("/"), zone, f"run_date={iso(run_date)}", *rest])

    def raw(self, channel: str, run_date: str | dt.date) -> str:
        return self._dated("raw", run_date, channel)

    def classified(self, channel: str, run_date: str | dt.date) -> str:
        return self._dated("classified", run_date, channel)

    def gate(self, run_date: str | dt.date) -> str:
        return self._dated("gate", run_date)

    def run_log(self, run_date: str | dt.date) -> str:
        return self._dated("run_log", run_date)

    def validated(self, channel: str, run_date: str | dt.date) -> str:
        return self._dated("validated", run_date, channel)

    def rejected(self, channel: str, run_date: str | dt.date) -> str:
        return f"{self.rejected_root(channel)}/run_date={iso(run_date)}"

    def rejected_root(self, channel: str) -> str:
        """The quarantine of one channel, every run date as a ``run_date=`` sub-directory."""
        return f"{self.root.rstrip('/')}/rejected/{channel}"

    def transformed(self, run_date: str | dt.date) -> str:
        return self._dated("transformed", run_date)

    def aggregated(self, rollup: str, run_date: str | dt.date) -> str:
        return self._dated("aggregated", run_date, rollup)

    def report(self, run_date: str | dt.date, rollup: str = "top_products") -> str:
        return self._dated("reports", run_date, rollup)

    def zone(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"
