"""Audits and data-quality reports against their reference DuckDB statements."""

import pytest

from fuelstar.plans import quality as q
from tests.compare import assert_same

CASES = [
    ("audit_primary_keys", q.audit_primary_keys, q.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_foreign_keys", q.audit_foreign_keys, q.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_descriptions", q.audit_descriptions, q.AUDIT_DESCRIPTIONS_SQL),
    ("gold_audit_report", q.gold_audit_report, q.GOLD_AUDIT_REPORT_SQL),
    ("gold_table_counts", q.gold_table_counts, q.GOLD_TABLE_COUNTS_SQL),
    ("fact_preview", q.fact_preview, q.FACT_PREVIEW_SQL),
    ("unmatched_lookups", q.unmatched_lookups, q.UNMATCHED_LOOKUPS_SQL),
    ("duplicate_observations", q.duplicate_observations, q.DUPLICATE_OBSERVATIONS_SQL),
    ("normalize_text", q.normalize_text_report, q.NORMALIZE_TEXT_SQL),
    ("capital_flag", q.capital_flag_report, q.CAPITAL_FLAG_SQL),
    ("measure_consistency", q.measure_consistency, q.MEASURE_CONSISTENCY_SQL),
    ("namesake_municipalities", q.namesake_municipalities, q.NAMESAKE_MUNICIPALITIES_SQL),
    ("state_region_conflicts", q.state_region_conflicts, q.STATE_REGION_CONFLICTS_SQL),
    ("product_unit_pairs", q.product_unit_pairs, q.PRODUCT_UNIT_PAIRS_SQL),
    ("spelling_variants", q.spelling_variants, q.SPELLING_VARIANTS_SQL),
    ("missing_weeks", q.missing_weeks, q.MISSING_WEEKS_SQL),
    ("coverage_gaps", q.coverage_gaps, q.COVERAGE_GAPS_SQL),
    ("sheet_reconciliation", q.sheet_reconciliation, q.SHEET_RECONCILIATION_SQL),
    ("complete_key_rows", q.complete_key_rows, q.COMPLETE_KEY_ROWS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), data_dir, sql)
