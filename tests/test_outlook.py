"""Test per-member trajectory totals for normal and oversized forecast files."""

from fluxweave.operators import outlook
from fluxweave.session import GROUP_ROWS_KEY
from fluxweave.workspace import materialize
from tests.support import assert_same_rows, physical_plan


def test_member_totals_shuffle_once_and_match_with_skew_handling(spark, set_conf):
    members_df = spark.sql(
        """SELECT 'm' model_id, DATE '2024-07-01' origin, string(id < 100) site_id,
        string(id % 3) parameter, id % 7 lead_time, sin(id) prediction FROM range(600)"""
    )
    members_df = materialize(members_df, "members")
    totals_df = outlook._member_totals(members_df, [3, 7, 8], tasks=4)
    assert physical_plan(totals_df).count("- Exchange") == 1 and totals_df.count() == 12
    set_conf(GROUP_ROWS_KEY, 200)
    assert_same_rows(outlook._member_totals(members_df, [3, 7, 8], tasks=4), totals_df)
