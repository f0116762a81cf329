"""Test the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from firmlake.models.registry import FACT
from firmlake.operators.checks import build_check_report
from firmlake.operators.dedup import get_latest_per_key
from firmlake.operators.incremental import watermark_filter_sql, upsert
from firmlake.operators.joins import lookup_join, with_group_aggregates, bloom_semi_join
from firmlake.plans.build import build_fact_batch, store_sites
from firmlake.quality.suite import CHECKS, prune_columns_for_checks
from firmlake.queries import estimates, extraction, quality, reports, staging
from firmlake.queries.inputs import models
from firmlake.sources.dumps import DumpFolder
from firmlake.sources.layouts import COMPANIES, LOAD_TIME
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.scratch import Scratch
from tests.compare import assert_rows_equal, assert_tables_equal, queries_with_sql
from tests.tables import company, make_in_memory_reader, make_run, site, write_dump


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def plan_of(capsys, configure, as_if_large):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_fact_shuffles_only_for_deduplication_and_aggregation(
    spark, dirty_dir, plan_of
):
    plan = plan_of(models(spark, dirty_dir)[FACT])
    assert plan.count("Exchange hashpartitioning") == 6
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "cnae_fiscal_principal" in read_schemas
    assert not re.search(
        "logradouro|correio_eletronico|nome_socio|ente_federativo", read_schemas
    )


def test_all_checks_scan_each_raw_table_once(spark, dirty_dir, plan_of):
    plan = plan_of(
        build_check_report(CHECKS, prune_columns_for_checks(models(spark, dirty_dir)))
    )
    assert plan.count("FileScan parquet") == 7


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(9).selectExpr("id % 2 AS key", "id AS time")
    post_shuffle, pre_shuffle = plan_of(get_latest_per_key(df, ["key"], "time")).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .*Partial", pre_shuffle)
    assert re.search("WindowGroupLimit .*Final", post_shuffle)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_even_with_aggregated_lookup(
    spark, configure, as_if_large, how
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) key", "id"
    )
    lookup_df = df.groupBy("key").count()
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("id"))
        .collect()
    )
    partition_sizes = [row[1] for row in partition_stats]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    ("query", "sql"), queries_with_sql(staging, extraction, reports, estimates)
)
def test_queries_avoid_python_udfs_and_cross_joins(
    spark, dirty_dir, plan_of, query, sql
):
    plan = plan_of(query(spark, str(dirty_dir)))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_range_checks_build_the_fact_once(spark, dirty_dir, plan_of):
    assert (
        plan_of(quality.check_range(spark, str(dirty_dir))).count("SortMergeJoin") == 3
    )


def test_upsert_adds_no_shuffle_for_copartitioned_inputs(spark, plan_of):
    stored_df, batch_df = (
        spark.range(*bounds).repartition(4, "id") for bounds in ((0, 50), (40, 60))
    )
    merged_df = upsert(stored_df, batch_df, ["id"])
    assert "ENSURE_REQUIREMENTS" not in plan_of(merged_df) and merged_df.count() == 60


@pytest.mark.parametrize(
    "combine",
    [
        pytest.param(
            lambda stored_df, batch_df: upsert(stored_df, batch_df, ["id"]),
            id="merge join",
        ),
        pytest.param(
            lambda stored_df, batch_df: upsert(
                stored_df, batch_df, ["id"], "shuffle_hash"
            ),
            id="hash join",
        ),
        pytest.param(
            lambda stored_df, batch_df: stored_df.union(batch_df).distinct(),
            id="grouping",
        ),
    ],
)
def test_rewrite_shuffles_only_the_batch(spark, warehouse, plan_of, combine):
    def check_plan_and_combine(stored_df, batch_df):
        assert "Exchange" not in plan_of(stored_df)
        assert "ENSURE_REQUIREMENTS" not in plan_of(combine(stored_df, batch_df))
        return combine(stored_df, batch_df)

    keyed_table = KeyedTable(warehouse.sites, ("id",))
    keyed_table.rebuild(spark.range(200), {})
    with Scratch(spark) as scratch:
        keyed_table.rewrite(
            keyed_table.stage(spark.range(150, 300), scratch),
            check_plan_and_combine,
            {},
        )
    assert_tables_equal(keyed_table.table.read(), spark.range(300))
    assert (
        len(keyed_table.table.read().inputFiles()) == keyed_table.table.notes["buckets"]
    )


def test_fact_batch_preaggregates_stored_sites_before_shuffle(
    spark, warehouse, plan_of
):
    sites = [site("quiet"), site("grows"), site("grows", 2, month=2)]
    read_raw = make_in_memory_reader(
        spark, empresas=[company("quiet"), company("grows")], estabelecimentos=sites
    )
    store_sites(warehouse, read_raw, make_run(2))
    is_new = watermark_filter_sql(LOAD_TIME, make_run(1).position)
    batch_df = build_fact_batch(warehouse.sites.read(), read_raw, make_run(2), is_new)
    plan_above_scan, _ = re.split(
        r"FileScan parquet .*cod_matriz_filial", plan_of(batch_df)
    )
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]
    assert_rows_equal(
        batch_df.select("cnpj_basico", "qtd_estabelecimentos"), [("grows", 2)]
    )


@pytest.mark.parametrize(("words", "most_keys"), [(1, 1000), (64, 120)])
def test_bloom_filter_keeps_whole_groups_regardless_of_saturation(
    spark, words, most_keys
):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key")
    filtered_df = bloom_semi_join(
        df, df.where("key IS NULL OR key < 100"), ["key"], words
    )
    group_sizes = dict(filtered_df.groupBy("key").count().collect())
    assert {None, *range(1, 100)} <= set(group_sizes) and set(group_sizes.values()) == {
        3
    }
    assert len(group_sizes) <= most_keys


def test_skewed_group_is_distributed_without_adaptive_execution(
    spark, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(40_000).selectExpr("IF(id % 2 = 0, 0, id) AS network", "id")
    result_df = with_group_aggregates(df, "network", "id", {"size": ("sum", "1")})
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 8_000 and {
        row[2] for row in partition_stats
    } == {20_000}


def test_raw_dump_lines_are_parsed_once_and_not_shuffled(spark, tmp_path, plan_of):
    delivery = DumpFolder(spark, write_dump(tmp_path, {"A.EMPRECSV": [company("1")]}))
    plan = plan_of(delivery.accepted(COMPANIES))
    assert plan.count("FileScan text") == 2 and plan.count("from_csv") == 1
    assert "Exchange" not in plan.partition("FileScan")[0]
