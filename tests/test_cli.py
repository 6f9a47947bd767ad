"""The command line lists every job of portolan.jobs."""

from __future__ import annotations

from portolan.__main__ import available_jobs


def test_cli_lists_jobs():
    names = set(available_jobs())
    assert {"climate_by_destination", "build_warehouse", "profile_sources", "load_code_lists"} <= names
    assert not any(name.startswith("_") for name in names)
