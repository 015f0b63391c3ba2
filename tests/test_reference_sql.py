"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from tableflow import jobs
from tableflow.plans.reference_sql import reference_sql

from .compare import duck, rows_of_duck, rows_of_spark, same_rows

NAMES = sorted(reference_sql())

# DuckDB type names and the Spark types that carry the same values.
SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}
ORDERED = {"popular_songs_sorted"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    source = data_root / folder
    if not source.exists():
        pytest.skip(f"{source} missing")
    result = getattr(jobs, name)(spark, str(source))
    expected = duck(str(source)).sql(reference_sql()[name])
    assert result.columns == expected.columns
    assert [t for _, t in result.dtypes] == [SPARK_TYPE.get(str(t), str(t)) for t in expected.types]
    ok, why = same_rows(rows_of_spark(result), rows_of_duck(expected))
    assert ok, why
