"""Documentation, tag, lineage and outlier jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from skyledger.plans import analysis_jobs as A
from skyledger.plans import flight_sql as FS
from skyledger.plans import governance_jobs as G
from skyledger.plans import governance_sql as GS
from tests.compare import assert_same_rows

CASES = [
    ("documentation_coverage", G.documentation_coverage, GS.DOCUMENTATION_COVERAGE_SQL),
    ("undocumented_columns_list", G.undocumented_columns_list, GS.UNDOCUMENTED_COLUMNS_LIST_SQL),
    ("tag_listing", G.tag_listing, GS.TAG_LISTING_SQL),
    ("lineage_edges", G.lineage_edges, GS.LINEAGE_EDGES_SQL),
    ("table_last_lineage_activity", G.table_last_lineage_activity, GS.TABLE_LAST_LINEAGE_ACTIVITY_SQL),
    ("lineage_downstream_impact", G.lineage_downstream_impact, GS.LINEAGE_DOWNSTREAM_IMPACT_SQL),
    ("lineage_upstream_origins", G.lineage_upstream_origins, GS.LINEAGE_UPSTREAM_ORIGINS_SQL),
    ("route_delay_outliers", A.route_delay_outliers, FS.ROUTE_DELAY_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, duck_medium, name, job, sql):
    assert_same_rows(job(spark, medium_dir), duck_medium, sql)
