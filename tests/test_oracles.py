"""Each query with a DuckDB statement returns exactly that statement's rows."""

import pytest

from lifelog.catalog import QUERIES
from lifelog.sql_statements import statements
from tests.conftest import data_root
from tests.frames import assert_same, duck

STATEMENTS = statements()
NAMES = sorted(n for n in STATEMENTS if n in QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, name, scale):
    root = data_root(scale)
    assert_same(QUERIES[name](spark, root), duck(root), STATEMENTS[name])
