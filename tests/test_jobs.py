"""Every job runs over the small tables with nulls, repeated rows and repeated keys.

Jobs are the public functions of ``fieldsales.plans.jobs`` that take a
session and a data folder.  Each must run to the end and give each of its
output columns a name and a type.
"""

import inspect

import pytest

from fieldsales.plans import jobs
from tests.conftest import data_root


def _jobs():
    found = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and len(params) == 2:
            found.append(name)
    return found


@pytest.mark.parametrize("name", _jobs())
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "odd"))
    assert df.columns and len(set(df.columns)) == len(df.columns)
    df.write.format("noop").mode("overwrite").save()
