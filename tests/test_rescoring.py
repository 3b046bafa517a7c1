"""Test that rescoring shuffles only the ensemble members for revised days."""

from fluxweave.operators import revisions, scoring
from tests.support import physical_plan


def test_rescore_uses_broadcast_semi_join_when_auto_broadcast_is_disabled(
    tables, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    changed_days_df = revisions.changed_days(tables.targets, tables.target_revisions)
    plan = physical_plan(scoring.rescore(tables.model_forecasts, changed_days_df))
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan
