"""Tests that streams produce the same table regardless of row order, batching and restarts."""

import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mostrador.jobs import JOBS
from mostrador.session import shared_folder
from mostrador.sinks.published import PublishedTable, load_history
from mostrador.sources.schemas import PAYMENTS, SALES, STAGING_LINES
from mostrador.streaming.live_lines import stream_best_sellers, stream_retail_detail
from mostrador.streaming.live_sales import stream_first_purchase
from mostrador.streaming.runner import StreamTrigger
from tests.compare import assert_matches_statement, run_sql, sorted_tuples
from tests.made_up import generate_edge_case_rows, append_source_files, write_source


@pytest.mark.parametrize(
    ("job", "streamed", "stop_at"),
    [
        ("stream_channel_daily", [SALES], "live_channel_daily"),
        ("stream_first_purchase", [SALES], "live_first_purchase"),
        ("stream_payment_dedup", [PAYMENTS], "live_payments"),
        ("stream_sale_payment_match", [SALES, PAYMENTS], "live_sale_events"),
        ("stream_retail_detail", [STAGING_LINES], "live_retail_detail"),
        ("stream_best_sellers", [STAGING_LINES], "live_line_changes"),
        ("stream_best_sellers", [STAGING_LINES], "live_product_totals"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, tmp_path, target, stop_load, job, streamed, stop_at
):
    tables = generate_edge_case_rows(seed=2)
    stream_rows = {name: tables.pop(name) for name in streamed}
    for rows in stream_rows.values():
        random.Random(job).shuffle(rows)
    batch_1, batch_2, batch_3 = (
        {name: stream_rows[name][i::3] for name in streamed} for i in range(3)
    )

    source = append_source_files(tmp_path / "source", **tables, **batch_1)
    append_source_files(tmp_path / "source", **batch_2)
    with stop_load(stop_at, version=2, once_loaded=True):
        JOBS[job](
            spark,
            source,
            target,
            pace=StreamTrigger(files_per_batch=1, compact_after=2),
        )
    append_source_files(tmp_path / "source", **batch_3)
    result_df = JOBS[job](
        spark, source, target, pace=StreamTrigger(files_per_batch=1, compact_after=2)
    )

    assert_matches_statement(result_df, source, job)
    assert sorted_tuples(JOBS[job](spark, source, target)) == sorted_tuples(result_df)


def test_correction_retracts_line_from_previous_product(spark, tmp_path, target):
    def ingest_and_get_best_sellers(
        arrival_date: str, product_id: int | None, units: int
    ) -> list[tuple]:
        line = {
            "id": 1,
            "idcatalogo": product_id,
            "cantidad": units,
            "fecha_registro": arrival_date,
        }
        source = append_source_files(
            tmp_path / "source", detalle_venta_menudeo_temp=[line]
        )
        return sorted_tuples(
            stream_best_sellers(spark, source, target).select("idcatalogo", "units")
        )

    assert ingest_and_get_best_sellers("2026-01-02", product_id=7, units=5) == [(7, 5)]
    assert ingest_and_get_best_sellers("2026-01-03", product_id=8, units=2) == [(8, 2)]
    assert ingest_and_get_best_sellers("2026-01-01", product_id=9, units=9) == [(8, 2)]
    assert ingest_and_get_best_sellers("2026-01-04", product_id=None, units=2) == []


def test_lines_without_dated_sale_are_written_to_unmatched_table(
    spark, awkward, target
):
    stream_retail_detail(spark, awkward, target)
    unmatched_sql = """
        FROM detalle_venta_menudeo_temp l
        WHERE NOT EXISTS (
            FROM ventas_menudeo m JOIN dated_sales s ON s.id = m.idventa
            WHERE m.id = l.idventa_menudeo
        )
    """
    unmatched_df = PublishedTable(spark, target, "live_retail_detail_unmatched").read()
    assert sorted_tuples(unmatched_df) == sorted_tuples(run_sql(awkward, unmatched_sql))


def test_running_stream_processes_first_file(spark, tmp_path, target):
    def wait_for(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    sale = {"id": 4, "idcliente_full": 1, "fecha_venta": "2026-01-01", "adeudo": "0"}
    incoming_file = (
        Path(write_source(tmp_path / "incoming", ventas=[sale])) / f"{SALES}.parquet"
    )
    input_dir = tmp_path / f"{SALES}.parquet"
    input_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_first_purchase, spark, tmp_path, target, StreamTrigger("1 second")
        )
        try:
            wait_for(lambda: spark.streams.active)
            (input_dir / "first.parquet").hardlink_to(incoming_file)
            (query,) = spark.streams.active
            wait_for(
                lambda: any(progress.numInputRows for progress in query.recentProgress)
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_tuples(future.result().select("idcliente", "idventa")) == [(1, 4)]


def make_rows_for_keys(keys: range) -> dict[str, list[dict]]:
    """Build one sale per key, each with its own customer, sub-sale, product and payment."""
    day = "2026-01-01"
    sale = {"fecha_venta": day, "adeudo": "0"}
    return {
        "ventas": [{"id": key, "idcliente_full": key, **sale} for key in keys],
        "ventas_menudeo": [{"id": key, "idventa": key} for key in keys],
        STAGING_LINES: [
            {"id": key, "idventa_menudeo": key, "idcatalogo": key} for key in keys
        ],
        PAYMENTS: [
            {"id": key, "idventa": key, "fecha_autorizacion": day} for key in keys
        ],
    }


@pytest.mark.parametrize(
    "job",
    [
        "stream_first_purchase",
        "stream_payment_dedup",
        "stream_sale_payment_match",
        "stream_retail_detail",
        "stream_best_sellers",
    ],
)
def test_small_batch_writes_incrementally_and_cleans_up_staging(
    spark, tmp_path, target, job
):
    def count_rows_written() -> int:
        return load_history(spark, target).groupBy().sum("rows_loaded").first()[0]

    JOBS[job](
        spark,
        append_source_files(tmp_path, **make_rows_for_keys(range(0, 6000, 2))),
        target,
    )
    initial_count = count_rows_written()
    staging_dirs = set(Path(shared_folder(spark)).glob("stage-*"))
    result_df = JOBS[job](
        spark,
        append_source_files(tmp_path, **make_rows_for_keys(range(1, 6000, 300))),
        target,
    )
    assert 20 <= count_rows_written() - initial_count <= 60
    assert set(Path(shared_folder(spark)).glob("stage-*")) == staging_dirs
    assert_matches_statement(result_df, tmp_path, job)


def test_tiered_compaction_bounds_directory_count_of_long_stream():
    trigger = StreamTrigger(compact_after=4)
    sizes = []
    batches_rewritten = 0
    for batch_count in range(1, 4**5 + 1):
        sizes.append(1)
        if (merge_count := trigger.folders_to_merge(batch_count)) > 1:
            sizes[-merge_count:] = [sum(sizes[-merge_count:])]
            batches_rewritten += sizes[-1]
        assert len(sizes) <= 3 * 5
    assert sizes == [4**5] and batches_rewritten <= 5 * 4**5


def test_stream_deletes_directories_superseded_by_previous_compaction(
    spark, tmp_path, target
):
    for key in range(4):
        append_source_files(tmp_path, **make_rows_for_keys(range(key, key + 1)))
    stream_first_purchase(
        spark, tmp_path, target, StreamTrigger(files_per_batch=1, compact_after=2)
    )
    table = PublishedTable(spark, target, "live_first_purchase")
    assert (table.read().count(), len(table.paths()), len(table.unused_paths())) == (
        4,
        1,
        3,
    )
