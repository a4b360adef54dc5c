import pytest
from pyspark.sql.functions import count, spark_partition_id

from driftset.operators import joins
from driftset.operators.joins import (
    BROADCAST_BYTES_KEY,
    LookupTable,
    join_salted,
    union_by_name,
)
from driftset.operators.objects import filter_by_samples
from driftset.runtime import configured
from driftset.streaming.sinks import append_sink
from tests.support import explain_plan, collect_sorted, table

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key_expr = "case id % 3 when 0 then 7 when 1 then null else id % 500 end"
    return spark.range(12_000).selectExpr("id as objid", f"{key_expr} as txo_id")


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr(
        "int(id) as txo_id", "concat('taxon ', id) as name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, names, how):
    assert collect_sorted(
        join_salted(skewed, names, ["txo_id"], how)
    ) == collect_sorted(skewed.join(names, "txo_id", how))


def test_salted_join_spreads_hot_keys_across_partitions(skewed, names):
    joined_df = join_salted(skewed, names, ["txo_id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = joined_df.groupBy("task").agg(count("*"), count("name"))
    assert max(size for _, size, _ in partition_sizes.collect()) < 12_000 / 6


def test_salted_join_rejects_join_types_that_duplicate_replicated_rows(skewed, names):
    with pytest.raises(ValueError, match="full"):
        join_salted(skewed, names, ["txo_id"], "full")


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, names, capsys):
    with configured(spark, {BROADCAST_BYTES_KEY: "30000"}):
        broadcast_df = LookupTable(names, ["txo_id"]).join_to(skewed)
    with configured(spark, {BROADCAST_BYTES_KEY: "29000"}):
        key_subset_df = LookupTable(names, ["txo_id"]).join_to(
            skewed.filter("txo_id < 10")
        )
        shuffled_df = LookupTable(names, ["txo_id"]).join_to(skewed)
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        assert "hashpartitioning" not in explain_plan(broadcast_df, capsys)
        assert "Broadcast" not in explain_plan(shuffled_df, capsys)
        assert "hashpartitioning" not in explain_plan(key_subset_df, capsys)
    assert collect_sorted(broadcast_df) == collect_sorted(shuffled_df)
    assert collect_sorted(key_subset_df) == collect_sorted(
        broadcast_df.filter("txo_id < 10")
    )


def test_filter_by_samples_avoids_shuffle_with_many_samples(spark, capsys):
    samples = spark.range(200_000).selectExpr("id as sample_id", "id % 7 as project_id")
    objects = spark.range(0, 400_000, 100).selectExpr(
        "id as objid", "id as sample_id", "id % 7 as project_id"
    )
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        filtered_df = filter_by_samples(objects, samples)
        assert "hashpartitioning" not in explain_plan(filtered_df, capsys)
        assert filtered_df.count() == 2_000


def test_lookup_checks_size_before_collecting_large_rows(spark, skewed, monkeypatch):
    collected = []
    original_to_arrow = type(skewed).toArrow
    monkeypatch.setattr(
        type(skewed),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    notes = spark.range(20).selectExpr("id as txo_id", "repeat('x', 100000) as note")
    with configured(spark, {BROADCAST_BYTES_KEY: "1000000"}):
        joined_df = LookupTable(notes, ["txo_id"]).join_to(skewed, "left_semi")
    assert sum(arrow_table.nbytes for arrow_table in collected) < 10_000
    assert joined_df.count() == skewed.filter("txo_id < 20").count()


def test_stream_static_join_with_large_lookup_is_salted(spark, skewed, names, folder):
    skewed.write.parquet((folder / "arrivals").uri)
    stream_df = spark.readStream.schema(skewed.schema).parquet(
        (folder / "arrivals").uri
    )
    conf = {BROADCAST_BYTES_KEY: "0", "spark.sql.adaptive.enabled": "false"}
    with configured(spark, conf | NO_AUTOMATIC_BROADCAST):
        joined_df = LookupTable(names, ["txo_id"]).join_to(stream_df)
        output_df = append_sink(
            joined_df.withColumn("task", spark_partition_id()), folder
        ).catch_up()
    assert collect_sorted(output_df.drop("task")) == collect_sorted(
        skewed.join(names, "txo_id", "left")
    )
    assert output_df.filter("txo_id = 7").select("task").distinct().count() > 4


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first = table(spark, "a int, b int", [(1, 2)])
    second = table(spark, "c int, a int", [(3, 4)])
    assert collect_sorted(union_by_name([first, second, first])) == [
        (1, 2, None)
    ] * 2 + [(4, None, 3)]


def test_salts_are_allocated_to_hot_keys_by_row_count(spark):
    key_counts = spark.range(500).selectExpr(
        "id as key", "if(id = 0, 1000000, 2000) as count"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        salt_count_expr = joins._salt_count_sql(key_counts, ["key"])
    hottest_key_salts, *other_key_salts = (
        salts for _, salts in collect_sorted(key_counts, "key", salt_count_expr)
    )
    assert hottest_key_salts >= 4 * 500 and min(other_key_salts) > 1
    assert hottest_key_salts + sum(other_key_salts) <= 16 * 500


def test_salted_join_matches_each_row_once_with_varying_salt_counts(spark):
    left_df = spark.range(20_000).selectExpr(
        "id as objid", "nullif(int(log2(id + 1)), 12) as key"
    )
    right_df = spark.range(14).selectExpr("int(id) as key", "-id as partner")
    joined_df = joins.join_salted(left_df, right_df, ["key"])
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key", "left")
    )
