"""Physical plans stay JVM-side and prune; operators keep totals and ignore partitioning."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tally.operators.aggregates import collapse_to_other, top_k_per_group
from tally.plans import coverage, population
from tally.sources.tables import TableFolder
from tests.helpers import data_dir, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, data_dir("sf0.001"))


def test_flag_report_reads_three_columns_and_aggregates_before_joining(tables):
    plan = _plan(coverage.coverage_by_flags(tables.beneficiaries, tables.state_regions))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<TP_SEXO:string,DT_NASCIMENTO:string,SG_UF:string>" in schemas
    assert "SortMergeJoin" not in plan
    # The only join meets the aggregated rows: a partial aggregate sits below it on the big side.
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_top_k_runs_as_a_group_limit(tables):
    counts = tables.beneficiaries.groupBy("SG_UF", "CD_OPERADORA").agg(F.count(F.lit(1)).alias("rows"))
    top = top_k_per_group(counts, ["SG_UF"], [F.desc("rows"), F.asc("CD_OPERADORA")], 3)
    assert "WindowGroupLimit" in _plan(top)


def test_distinct_people_aggregate_without_collecting_groups(tables):
    plan = _plan(population.distinct_beneficiaries_by_state(tables.beneficiaries, tables.state_regions))
    assert "collect_list" not in plan and "collect_set" not in plan


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", "D", ""]), st.integers(min_value=0, max_value=1000)),
        min_size=0,
        max_size=12,
    ),
    st.sets(st.sampled_from(["A", "B", "C", "Z"])),
)
def test_collapse_to_other_keeps_the_total(spark, rows, keep):
    data = [(1, label, n, i) for i, (label, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, label string, n long, pos int")
    seed = spark.createDataFrame([(1,)], "g long")
    out = collapse_to_other(df, ["g"], "label", "n", "pos", F.col("label").isin(*sorted(keep)) if keep
                            else F.lit(False), seed=seed).collect()
    assert sum(r["n"] for r in out) == sum(n for _, n in rows)
    assert [r["pos"] for r in out if r["label"] == "OUTRA"] == [-1]
    assert {r["label"] for r in out} - {"OUTRA"} <= keep


@pytest.mark.parametrize("parts", [1, 7])
def test_reports_do_not_depend_on_input_partitioning(spark, tables, parts):
    rows = tables.beneficiaries
    base = spark_rows(coverage.coverage_by_flags(rows, tables.state_regions))
    shuffled = rows.repartition(parts, F.rand(seed=parts))
    assert spark_rows(coverage.coverage_by_flags(shuffled, tables.state_regions)) == base
    churn = spark_rows(population.beneficiary_churn(rows))
    assert spark_rows(population.beneficiary_churn(shuffled)) == churn


def test_line_dedup_keeps_one_row_per_line_before_the_shuffle(tables):
    from tally.plans.ingest import beneficiary_ingest

    lines = _plan(beneficiary_ingest(tables.beneficiaries)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(source_file" in line)
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit [source_file" in line and "Partial" in line]
    # Lower in the printed tree means earlier in execution: the partial limit feeds the shuffle.
    assert partial and partial[0] > exchange


def test_latest_month_jobs_prune_a_month_partitioned_table(spark, tables):
    from tests.helpers import scratch_dir

    folder = scratch_dir() + "/by-month"
    tables.beneficiaries.write.partitionBy("ref_month").parquet(f"{folder}/beneficiaries.parquet")
    partitioned = spark.read.parquet(f"{folder}/beneficiaries.parquet")
    plan = _plan(coverage.coverage_by_state_active_persons(partitioned, tables.state_regions))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "TP_SITUACAO" in line]
    assert scans and all(re.search(r"PartitionFilters: \[[^\]]*ref_month#\d+ = Subquery", s) for s in scans)


def test_lines_written_by_file_are_shuffled_once(tables):
    from tally.plans.ingest import latest_lines_by_file

    assert _plan(latest_lines_by_file(tables.beneficiaries)).count("Exchange hashpartitioning") == 1


def test_more_lines_are_sorted_by_more_tasks(tables):
    from tally.plans.ingest import latest_lines_by_file

    rows = tables.beneficiaries
    tasks = -(-rows.count() // 100)
    assert re.search(rf"hashpartitioning\(source_file#\d+, _block#\d+L?, {tasks}\)", _plan(latest_lines_by_file(rows, task_lines=100)))


def test_many_lines_go_to_no_more_tasks_than_are_written_to_directly(spark):
    from tally.plans.ingest import latest_lines_by_file

    lines = spark.range(5000).selectExpr("concat(id % 3, '.csv') AS source_file", "id AS line_no", "now() AS loaded_at")
    assert re.search(r"hashpartitioning\(source_file#\d+, _block#\d+L?, 200\)", _plan(latest_lines_by_file(lines, task_lines=10)))
    # Tasks four times as large would not do here, so there have to be more of them.
    assert re.search(r"hashpartitioning\(source_file#\d+, _block#\d+L?, 250\)", _plan(latest_lines_by_file(lines, task_lines=5)))


def test_file_inventory_keeps_no_row_for_every_line(tables):
    from tally.plans.files import file_inventory

    assert not re.search(r"hashpartitioning\([^)]*line_no#\d+L?,", _plan(file_inventory(tables.beneficiaries)))


def test_churn_across_spans_of_months(spark):
    """A made-up person is active in every month of eleven years but one."""
    from tally.plans.population import beneficiary_churn

    months = [f"{year}{month:02}" for year in range(2010, 2021) for month in range(1, 13)]
    rows = [("a", m, "INATIVO" if m == "201501" else "ATIVO") for m in months]
    found = beneficiary_churn(spark.createDataFrame(rows, "ID_BENEFICIARIO string, ref_month string, TP_SITUACAO string"))
    changes = {"201501": (0, 1, 0), "201502": (0, 0, 1)}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {m: changes.get(m, (1, 0, 0)) for m in months[1:]}
