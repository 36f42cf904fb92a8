"""Cases at the edges: no trip loaded, emptied partitions, NULL lists, signed zeros, long chains."""

from datetime import datetime

from starmart.operators.graph import connected_components
from starmart.operators.quality import column_profile
from starmart.plans import completions, reports
from starmart.plans.warehouse import Warehouse, create_tables, table_row_counts
from starmart.sources.payloads import flatten_payloads, rejected_payloads
from starmart.sources.raw import WEATHER_PAYLOADS
from starmart.sources.store import TableStore


def test_reports_on_an_empty_fact(spark, scratch):
    wh = Warehouse(TableStore(spark, scratch))
    create_tables(spark, wh.store)
    assert completions.completion_progress(wh.fact()).first().asDict() == {"total_rows": 0, "completed": 0, "pending": 0}
    assert wh.table("fact_trip").count() == 0
    assert reports.score_summary(wh).count() == 1
    assert reports.headline_metrics(wh).first()[0] == 0


def test_replaced_partitions_without_rows_are_empty(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, 10), (2, 20)], "id int, part int")
    store.write_partitions("t", rows, "part")
    store.write_partitions("t", rows.filter("part = 10"), "part", replace=True, replaced=[10, 20])
    assert [r.id for r in store.read_partitions("t", "part").collect()] == [1]
    store.write_partitions("t", rows.filter("part = 20"), "part")
    assert sorted(r.id for r in store.read_partitions("t", "part").collect()) == [1, 2]


def test_payload_with_a_null_list_is_rejected(spark):
    hourly = (["2024-01-01T00:00"], None, [0.0], [1.0], [0])  # made up for the test
    payloads = spark.createDataFrame([(1, datetime(2024, 1, 2), 0.0, 0.0, "UTC", hourly)], WEATHER_PAYLOADS)
    assert [r.reason for r in rejected_payloads(payloads).collect()] == ["list_length_mismatch"]
    assert flatten_payloads(payloads).count() == 0


def test_profile_counts_signed_zeros_once(spark):
    row = column_profile("t", spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")).first()
    assert (row.row_count, row.null_count, row.distinct_count) == (3, 1, 1)


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(f"S{k:04}", f"S{k + 1:04}") for k in range(400)], "src string, dst string")
    assert [tuple(r) for r in connected_components(chain).select("component", "component_size").distinct().collect()] == [("S0000", 401)]
