"""Tests that merges are idempotent and preserve unchanged rows."""

from recallkit.plans import steps
from recallkit.sources.tables import read_table
from tests.support.folders import inspection, product
from tests.support.results import assert_same_rows, rows


def test_successive_loads_get_consecutive_id_ranges(spark, awkward_dir):
    stored_rows = sorted(rows(steps.append_with_ids(spark, awkward_dir)))
    prior_rows = rows(read_table(spark, awkward_dir, "prior_product"))
    assert [row[0] for row in stored_rows] == list(range(1, len(stored_rows) + 1))
    assert_same_rows([row[1:-1] for row in stored_rows[: len(prior_rows)]], prior_rows)
    assert_same_rows(
        [row[1:-1] for row in stored_rows[len(prior_rows) :]],
        read_table(spark, awkward_dir, "recall_product"),
    )
