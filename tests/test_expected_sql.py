"""Each job against the DuckDB statement of the same rules, on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.  The SQL lists
every reply pair, so the reply aggregates are also checked against brute
force here.
"""

import pytest

from mailflow.plans import archive, archive_sql, feed, header_values
from tests.compare import duckdb_rows, multiset_diff, rows_of_spark

_NOT_QUERIES = {"PARSED_CTES", "ARCHIVE_FILES", "FEED_FILES", "ON_TIME", "ALL_ACCEPTED"}
STATEMENTS = sorted(
    name for name in dir(archive_sql) if name.isupper() and not name.startswith("_") and name not in _NOT_QUERIES
)
# Job names whose function name differs from the statement name.
RENAMED = {"replies": "reply_deliveries"}


def job_for(statement: str):
    name = RENAMED.get(statement.lower(), statement.lower())
    for module in (archive, feed, header_values):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("statement", STATEMENTS)
def test_job_matches_expected_sql(spark, odd_tables, statement):
    df = job_for(statement)(spark, odd_tables)
    got = rows_of_spark(df)
    expected = duckdb_rows(getattr(archive_sql, statement), odd_tables, df.columns)
    extra, missing = multiset_diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


@pytest.mark.parametrize("statement", ["INGEST_MESSAGES", "DAILY_COUNTS", "REPLY_PAIRS", "FASTEST_RESPONSES", "STREAM_REPLY_PAIRS"])
def test_job_matches_expected_sql_small(spark, small_tables, statement):
    df = job_for(statement)(spark, small_tables)
    extra, missing = multiset_diff(rows_of_spark(df), duckdb_rows(getattr(archive_sql, statement), small_tables, df.columns))
    assert not extra and not missing
