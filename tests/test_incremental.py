"""Test that merges and backfills recover from interruptions and are idempotent."""

from collections import Counter
from datetime import datetime

import pytest

from mostrador.incremental.backfill import retail_detail_backfill
from mostrador.incremental.merges import active_sales_merge, line_staging_merge
from mostrador.sinks.published import PublishedTable
from tests.compare import assert_matches_statement, sorted_tuples
from tests.made_up import append_source_files, write_source

EARLY = "2026-06-30 23:59:59"
LATE = "2026-07-01 00:00:00"


@pytest.mark.parametrize(
    ("merge", "name", "stopped_load"),
    [
        (active_sales_merge, "active_sales_merged", 1),
        (active_sales_merge, "active_sales_merged", 2),
        (line_staging_merge, "posted_lines_merged", 1),
    ],
)
def test_merge_is_restartable_and_idempotent(
    spark, awkward, target, stop_load, merge, name, stopped_load
):
    table = PublishedTable(spark, target, name)
    with stop_load(name, version=stopped_load):
        merge(spark, awkward, target)
    committed_actions = (
        {row.merge_action for row in table.read().collect()}
        if table.current()
        else None
    )
    assert committed_actions == ({"unchanged"} if stopped_load == 2 else None)

    merged_df = merge(spark, awkward, target)
    assert_matches_statement(merged_df, awkward, merge.__name__)
    action_counts = Counter(row.merge_action for row in merged_df.collect())
    assert table.current().counts == {
        action: action_counts[action] for action in ("inserted", "updated")
    }

    assert sorted_tuples(merge(spark, awkward, target)) == sorted_tuples(merged_df)
    assert table.current().counts == {"inserted": 0, "updated": 0}


def test_merge_matches_payments_to_sales_in_any_arrival_order(spark, tmp_path):
    sale_arrival_times = {1: EARLY, 2: EARLY, 3: LATE}
    payments = [(1, 5, EARLY), (1, 6, LATE), (2, 5, EARLY), (2, 4, LATE), (3, 3, EARLY)]
    source = write_source(
        tmp_path,
        ventas=[
            {"id": sale_id, "fecha_venta": "2026-06-01", "fecha_registro": arrived_at}
            for sale_id, arrived_at in sale_arrival_times.items()
        ],
        pagos_referenciados=[
            {
                "idventa": sale_id,
                "fecha_autorizacion": f"2026-06-0{day}",
                "fecha_registro": arrived_at,
            }
            for sale_id, day, arrived_at in payments
        ],
    )
    merged_df = active_sales_merge(spark, source)
    result_df = merged_df.selectExpr(
        "idventa", "day(fecha_autorizacion)", "merge_action"
    )
    assert sorted_tuples(result_df) == [
        (1, 5, "unchanged"),
        (2, 4, "updated"),
        (3, 3, "inserted"),
    ]


def test_line_update_rewrites_only_affected_bucket(spark, tmp_path, target):
    posted_lines = [{"id": key, "cantidad": 1} for key in (1, 10**9)]
    source = append_source_files(
        tmp_path / "source", detalle_venta_menudeo=posted_lines
    )
    line_staging_merge(spark, source, target)
    table = PublishedTable(spark, target, "posted_lines_merged")
    low_bucket_path, high_bucket_path = table.paths()

    append_source_files(
        tmp_path / "source", detalle_venta_menudeo_temp=[posted_lines[0], {"id": 10**9}]
    )
    merged_df = line_staging_merge(spark, source, target).select(
        "id", "cantidad", "merge_action"
    )
    assert sorted_tuples(merged_df) == [(1, 1, "unchanged"), (10**9, None, "updated")]
    assert low_bucket_path in table.paths()
    assert high_bucket_path not in table.paths()


def test_backfill_rewrites_only_affected_month_partitions(
    spark, tmp_path, target, stop_load
):
    source = write_source(
        tmp_path,
        ventas=[
            {"id": 1, "fecha_venta": "2026-05-31"},
            {"id": 2, "fecha_venta": "2026-06-01"},
        ],
        ventas_menudeo=[{"id": 1, "idventa": 1}, {"id": 2, "idventa": 2}],
        detalle_venta_menudeo_temp=[
            {
                "id": 1,
                "idventa_menudeo": sub_sale_id,
                "importe": "10",
                "fecha_registro": arrived_at,
            }
            for sub_sale_id, arrived_at in [
                (1, EARLY),
                (2, EARLY),
                (2, LATE),
                (2, LATE),
            ]
        ],
    )
    table = PublishedTable(spark, target, "retail_lines_by_month")
    with stop_load(table.name, version=2):
        retail_detail_backfill(spark, source, target)
    may_path, june_path = table.paths()
    assert table.read().count() == 2

    loads = []
    for _ in range(2):
        monthly_rows = sorted_tuples(
            retail_detail_backfill(spark, source, target).drop("month_start")
        )
        assert monthly_rows == [(1, 10, 0, False), (3, 30, 2, True)]
        assert may_path in table.paths()
        assert june_path not in table.paths()
        loads.append(table.current())
    assert loads[0] == loads[1]


def test_backfill_includes_lines_of_late_arriving_sale(spark, tmp_path, target):
    source = append_source_files(
        tmp_path,
        ventas_menudeo=[{"id": 1, "idventa": 1}],
        detalle_venta_menudeo_temp=[
            {"id": 1, "idventa_menudeo": 1, "fecha_registro": LATE}
        ],
    )
    assert retail_detail_backfill(spark, source, target).isEmpty()
    append_source_files(
        tmp_path,
        ventas=[{"id": 1, "fecha_venta": "2026-05-31", "fecha_registro": LATE}],
    )
    assert sorted_tuples(
        retail_detail_backfill(spark, source, target).select("line_count")
    ) == [(1,)]


def test_merge_resumes_from_previous_run(spark, tmp_path, target):
    def append_and_merge(sales: dict[int, str], cutoff: datetime) -> list[tuple]:
        rows = [
            {"id": key, "fecha_venta": LATE, "fecha_registro": arrived_at}
            for key, arrived_at in sales.items()
        ]
        merged_df = active_sales_merge(
            spark, append_source_files(tmp_path, ventas=rows), target, [2026], cutoff
        )
        return sorted_tuples(merged_df.select("idventa"))

    assert append_and_merge({1: EARLY, 2: LATE}, datetime(2026, 7, 1)) == [(1,), (2,)]
    assert len(append_and_merge({3: LATE, 4: "2026-07-10"}, datetime(2026, 8, 1))) == 4
    table = PublishedTable(spark, target, "active_sales_merged")
    paths = table.paths()
    assert len(append_and_merge({}, datetime(2026, 7, 1))) == 4
    assert table.paths() == paths
