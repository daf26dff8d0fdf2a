"""Every job that states its result as SQL returns the same rows as DuckDB over the same tables.

Jobs and their SQL live side by side in the plan modules: the constant ``NAME_SQL`` states what the
job ``name`` returns. The check runs on the regular tables and on the odd copy, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from spreadledger.plans import market_jobs, model_jobs, warehouse_reports
from tests.conftest import data_dir, duck
from tests.sql_compare import assert_same_rows

MODULES = [warehouse_reports, model_jobs, market_jobs]
# Facts that write a partitioned copy are checked once, on the regular tables, to keep the run short.
WRITING_JOBS = {"deposit_fact", "withdrawal_fact", "event_fact", "login_fact"}

DIMENSIONS = ("currency_dimension", "status_dimension")


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                yield module, name, getattr(module, attr)


PAIRS = sorted(_pairs(), key=lambda p: p[1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, module, name, sql, folder):
    if folder == "odd" and name in WRITING_JOBS:
        pytest.skip("written facts are checked on the regular tables")
    sf_dir = f"{data_dir()}/{folder}"
    result = getattr(module, name)(spark, sf_dir)
    con = duck(sf_dir)
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    assert result.columns == columns
    rows = expected.fetchall()
    if name in DIMENSIONS and not rows:
        # The statement gives no rows where a key is NULL; the job says so.
        with pytest.raises(Exception, match="cannot be a key"):
            result.collect()
    else:
        assert_same_rows(result.collect(), rows, name)
