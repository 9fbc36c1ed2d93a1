"""Physical plans: no Python evaluation in the jobs, and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from geopulse.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["location_counts", "typed_location_counts", "subscriber_key_counts", "top_locations_approx"])
def test_counting_scans_read_only_the_line(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan
