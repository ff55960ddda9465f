"""Each query with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from autolot.plans import cleaning, pages, registry, training
from autolot.plans.oracle import reference_sql
from tests.compare import assert_same

QUERIES = {
    **{n: getattr(cleaning, n) for n in cleaning.REFERENCE_SQL},
    **{n: getattr(pages, n) for n in getattr(pages, "REFERENCE_SQL", {})},
    **{n: getattr(registry, n) for n in getattr(registry, "REFERENCE_SQL", {})},
    **{n: getattr(training, n) for n in getattr(training, "REFERENCE_SQL", {})},
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, folder), folder, reference_sql()[name])
