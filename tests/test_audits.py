"""Star audits against plain SQL on DuckDB."""

from __future__ import annotations

import pytest

from salesmart.plans import audits
from tests.oracle import assert_same, data_dir

CASES = [
    ("dimension_key_duplicates", audits.dimension_key_duplicates, audits.DIMENSION_KEY_DUPLICATES_SQL),
    ("star_orphan_keys", audits.star_orphan_keys, audits.STAR_ORPHAN_KEYS_SQL),
    ("calendar_gaps", audits.calendar_gaps, audits.CALENDAR_GAPS_SQL),
    ("duplicate_fact_lines", audits.duplicate_fact_lines, audits.DUPLICATE_FACT_LINES_SQL),
    ("cost_profit_mismatch", audits.cost_profit_mismatch, audits.COST_PROFIT_MISMATCH_SQL),
    ("customer_id_conflicts", audits.customer_id_conflicts, audits.CUSTOMER_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)
