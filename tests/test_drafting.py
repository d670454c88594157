"""Description drafts: one per undocumented project column, spelled out from the
column name, with the raw flight table's value profile where it applies."""

from __future__ import annotations

from skyledger.operators import governance as G
from skyledger.operators.drafting import draft_descriptions, value_profiles
from skyledger.plans import governance_jobs
from skyledger.sources.tables import RawTables


def test_one_draft_per_gap_all_for_review(spark, medium_dir):
    drafts = governance_jobs.column_description_drafts(spark, medium_dir).collect()
    gaps = G.undocumented_columns(RawTables(spark, medium_dir).catalog_columns).collect()
    assert sorted((d.table_schema, d.table_name, d.column_name) for d in drafts) == sorted(
        (g.table_schema, g.table_name, g.column_name) for g in gaps
    )
    assert all(d.needs_review and d.draft_description for d in drafts)


def test_names_are_spelled_out_and_profiled(spark):
    # Made-up catalog gap and flight rows.
    gaps = spark.createDataFrame(
        [("silver", "flights", "sched_dep_hhmm", "STRING"), ("gold", "x", "other_col", "INT")],
        "table_schema string, table_name string, column_name string, data_type string",
    )
    legs = spark.createDataFrame([("10:05",), ("11:30",), (None,)], "sched_dep_hhmm string")
    drafts = {r.column_name: r.draft_description for r in draft_descriptions(gaps, value_profiles(legs)).collect()}
    assert drafts["sched_dep_hhmm"].startswith("Scheduled departure clock time (HH:mm) (string).")
    assert "2 values" in drafts["sched_dep_hhmm"] and "'10:05' to '11:30'" in drafts["sched_dep_hhmm"]
    assert drafts["other_col"] == "Other col (int)."
