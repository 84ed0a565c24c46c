"""Each job that has reference SQL returns exactly the rows the SQL returns.

The SQL runs in DuckDB straight over the landed Parquet files, so it shares
no code with the Spark plans.  Both the regular tables and the small copy
with nulls, repeated rows and repeated keys are checked.
"""

import pytest

from fieldsales.plans import jobs
from fieldsales.plans.reference_sql import available
from tests.conftest import data_root
from tests.helpers import assert_same, reference_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = reference_rows(data_dir, name)
    assert_same(got, want)
