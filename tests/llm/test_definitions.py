"""Compare job output with the reference SQL definitions on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from riskloom.llm import definitions, jobs
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.dedup_passages, definitions.WORDS_OUTSIDE_REPEATS),
        (jobs.find_near_duplicates, definitions.NEAR_DUPLICATE_GROUPS),
        (jobs.filter_urls, definitions.URL_VERDICTS),
    ],
    ids=["passages", "near duplicates", "addresses"],
)
def test_job_matches_reference_sql(spark, medium, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, medium).toArrow(), pa.table(connection.sql(sql)))
