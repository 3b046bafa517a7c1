"""Tests that MLlib training partitions get smaller as the number of trees increases."""

from pyspark.sql import functions as F
from pyspark.sql.functions import sin, spark_partition_id

from fluxweave.config import FEATURES, ForestSettings
from fluxweave.operators import forests


def test_row_tree_pairs_per_partition_are_bounded(spark, monkeypatch):
    def max_partition_rows(_, df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    monkeypatch.setattr(forests.RandomForestRegressor, "fit", max_partition_rows)
    train = spark.range(40_000).withColumns(
        dict.fromkeys((*FEATURES, "observation"), sin("id"))
    )
    assert (
        forests.fit_forest(train, ForestSettings(trees=5_000), 1).model * 5_000
        < 12_000_000
    )
