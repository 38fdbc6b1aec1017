"""Tests that published tables are updated atomically."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mostrador.quality.validation import line_validation
from mostrador.sinks.merge import BUCKET_COLUMN, bucket_origin, id_bucket, upsert
from mostrador.sinks.published import PublishedTable, compact_table, load_history
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables
from mostrador.storage import Storage
from tests.compare import sorted_tuples
from tests.made_up import make_df

KEYED_SCHEMA = "key int, value string, part int"


@pytest.fixture
def table(spark, target) -> PublishedTable:
    published = PublishedTable(spark, target, "things", partition_by="part")
    published.replace(
        make_df(
            spark, KEYED_SCHEMA, [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 3)]
        )
    )
    return published


def test_replace_overwrites_all_rows_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.read()
    snapshot_rows = sorted_tuples(table.read())
    table.replace(make_df(spark, KEYED_SCHEMA, [(9, "z", 1)]))
    assert sorted_tuples(table.read()) == [(9, "z", 1)]
    assert sorted_tuples(snapshot_df) == snapshot_rows
    assert len(table.unused_paths()) == 1


def test_failed_load_raises_and_keeps_previous_version(spark, table):
    before = table.current(), sorted_tuples(table.read())
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id) AS key",
        "if(id = 99, raise_error('lost the source'), 'x') AS value",
        "1 AS part",
    )
    with pytest.raises(PySparkException, match="lost the source"):
        table.replace(failing_df)
    assert (table.current(), sorted_tuples(table.read())) == before


def test_empty_table_preserves_schema(spark, table):
    table.replace(make_df(spark, KEYED_SCHEMA, []))
    assert table.read().dtypes == [("key", "int"), ("value", "string"), ("part", "int")]
    assert table.current().rows_loaded == table.read().count() == 0


def test_reading_unpublished_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, target, "nothing").read()


def test_append_is_idempotent_per_run_id(spark, table, target):
    for run_id in ("first", "first", "second"):
        table.append(make_df(spark, KEYED_SCHEMA, [(5, run_id, 1)]), run_id)
    assert table.read().count() == 6
    history_df = load_history(spark, target).filter("finished_at IS NOT NULL")
    expected = [(1, None, 4), (2, "first", 1), (3, "second", 1)]
    assert (
        sorted_tuples(history_df.select("version", "run_id", "rows_loaded")) == expected
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    record_path = str(tmp_path / "record.json")
    storage.create_text(record_path, "first")
    with pytest.raises(FileExistsError):
        storage.create_text(record_path, "second")
    assert storage.read_text(record_path) == "first"


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_paths = table.paths()[1:]
    changes_df = make_df(spark, KEYED_SCHEMA, [(1, None, 1), (5, "e", 4)])
    load = upsert(table, changes_df, "key", counts={"cleared": F.isnull("value")})
    assert sorted_tuples(table.read().drop("part")) == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, "e"),
    ]
    assert table.paths()[:2] == unaffected_paths
    assert load.counts == {"cleared": 1}


@pytest.fixture
def versions(spark, target) -> PublishedTable:
    keyed_table = PublishedTable(
        spark, target, "versions", key=["key"], newest_by=["part"]
    )
    batches = [
        [(1, "old", 1), (2, "only", 1)],
        [(1, "new", 3)],
        [(1, "late", 2), (1, "late", 2)],
    ]
    for batch_id, rows in enumerate(batches):
        keyed_table.append(make_df(spark, KEYED_SCHEMA, rows), f"batch-{batch_id}")
    return keyed_table


def test_compaction_stores_exactly_the_visible_rows(spark, versions, target, stop_load):
    visible_rows = [(1, "new", 3), (2, "only", 1)]
    reader = PublishedTable(spark, target, versions.name)
    with stop_load(versions.name, version=4):
        compact_table(spark, target, versions.name)
    assert (
        sorted_tuples(reader.read()) == visible_rows
        and reader.read_stored().count() == 5
    )

    metrics = compact_table(spark, target, versions.name).first()
    assert (metrics.rows_before, metrics.rows_after, metrics.unused_folders) == (
        5,
        2,
        0,
    )
    assert metrics.files_after == 1 < metrics.files_before
    assert (
        sorted_tuples(reader.read())
        == sorted_tuples(reader.read_stored())
        == visible_rows
    )
    compacted_load = reader.current()
    compact_table(spark, target, versions.name)
    assert reader.current() == compacted_load


@pytest.mark.parametrize("key", [[], ["key"]])
def test_compaction_uses_one_shuffle_and_one_write(spark, target, key):
    table = PublishedTable(spark, target, "things", key=key)
    sc = spark.sparkContext
    for batch_id in range(2):
        table.append(
            make_df(spark, KEYED_SCHEMA, [(1, "a", batch_id), (2, "b", batch_id)])
        )
    sc.setLocalProperty("spark.jobGroup.id", target)
    try:
        table.compact()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(target)) == 2


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize("key", [[], ["key"]])
@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 1), (1, "a", 1), (None, "b", 1), (None, None, 2)]]
)
def test_compaction_metrics_handle_null_keys_duplicates_and_empty_input(
    spark, target, partition_by, key, rows
):
    table = PublishedTable(
        spark, target, "things", partition_by, key, newest_by=["part"]
    )
    for _ in range(2):
        table.append(make_df(spark, KEYED_SCHEMA, rows))
    visible_rows = sorted_tuples(table.read())
    counts = table.compact().counts
    assert (counts["rows_before"], counts["rows_after"]) == (
        2 * len(rows),
        len(visible_rows),
    )
    assert counts["files_after"] <= (2 if partition_by else 1)
    assert sorted_tuples(table.read_stored()) == visible_rows
    assert table.read_stored().columns == ["key", "value", "part"]


def test_appends_remain_idempotent_after_partial_compaction(spark, versions):
    first_path, *_ = versions.paths()
    versions.compact(newest_batches=2)
    assert versions.paths()[0] == first_path and len(versions.paths()) == 2
    versions.append(make_df(spark, KEYED_SCHEMA, [(2, "replayed", 9)]), "batch-2")
    versions.append(make_df(spark, KEYED_SCHEMA, [(3, "added", 1)]), "batch-3")
    assert sorted_tuples(versions.read().drop("part")) == [
        (1, "new"),
        (2, "only"),
        (3, "added"),
    ]


def test_compaction_preserves_directories_from_other_runs(spark, versions, target):
    other_run_dir = Path(versions.folder, "data", "load=of-another-run")
    other_run_dir.mkdir()
    assert compact_table(spark, target, versions.name).first().unused_folders == 1
    assert versions.unused_paths() == [str(other_run_dir)]


def test_marks_persist_and_commit_atomically_with_load(spark, table, stop_load):
    empty_df = make_df(spark, KEYED_SCHEMA, [])
    table.append(empty_df, marks={"read": 1, "origin": 7})
    with stop_load(table.name, version=3):
        table.append(empty_df, marks={"read": 2})
    assert table.marks() == {"read": 1, "origin": 7}
    table.append(empty_df, marks={"read": 3})
    assert table.marks() == {"read": 3, "origin": 7}


def test_ids_with_large_offset_are_distributed_across_buckets(spark, target):
    ids_df = spark.range(2**40, 2**40 + 10**9, 10**4)
    origin = bucket_origin(PublishedTable(spark, target, "new"), ids_df, "id")
    sizes = [
        row["count"]
        for row in ids_df.groupBy(id_bucket("id", **origin)).count().collect()
    ]
    assert len(sizes) < 5000
    assert max(sizes) < 0.005 * sum(sizes)


def test_large_table_has_bounded_number_of_small_non_overlapping_buckets(spark):
    ids_df = spark.range(0, 4 * 10**12, 10**7)
    ranges_df = ids_df.groupBy(id_bucket("id")).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    buckets, min_ids, max_ids, sizes = zip(
        *ranges_df.orderBy(BUCKET_COLUMN).collect(), strict=True
    )
    assert len(buckets) < 5000
    assert max(sizes) < 0.005 * sum(sizes)
    assert all(
        max_id < next_min_id
        for max_id, next_min_id in zip(max_ids, min_ids[1:], strict=False)
    )


def test_union_of_clean_and_quarantined_lines_equals_input(
    spark, sample, awkward, target
):
    line_validation(spark, sample, target)
    line_validation(spark, awkward, target)
    clean_df = PublishedTable(spark, target, "clean_lines").read()
    quarantine_df = PublishedTable(spark, target, "clean_lines_quarantine").read()
    lines_df = SourceTables(spark, awkward)[STAGING_LINES]
    assert sorted_tuples(
        clean_df.unionByName(quarantine_df.drop("reason"))
    ) == sorted_tuples(lines_df)
    assert quarantine_df.select("reason").distinct().count() == 6
    assert not clean_df.isEmpty()
