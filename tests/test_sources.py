"""Tests for reading Parquet tables and CSV exports with declared schemas."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mostrador.operators.joins import DuplicateKeyError
from mostrador.quality.source_checks import source_schema_check
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import PRODUCTS, SALES, SCHEMAS, TERMS, SchemaError
from mostrador.sources.tables import SourceTables
from mostrador.sources.text_export import import_customer_terms, import_table
from tests.compare import sorted_tuples
from tests.made_up import arrow_table, write_source

TERMS_HEADER = "ID,idCliente,idSucursal,Cuota_inicial,Descuento_%,Cuota"


def test_reports_completeness_of_every_column(spark, any_source):
    expected = []
    for table in SCHEMAS:
        for column, values in (
            pq.read_table(f"{any_source}/{table}.parquet").to_pydict().items()
        ):
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            expected.append(
                (table, column, len(values), values.count(None), blank_count)
            )
    assert sorted_tuples(source_schema_check(spark, any_source)) == sorted(expected)


def test_columns_match_in_any_case_and_order_and_types_are_widened(spark, tmp_path):
    columns = {
        "Division": pa.array([7], pa.int16()),
        "extra": [0],
        "PRODUCTO": ["Gel"],
        "Id": [1],
    }
    pq.write_table(pa.table(columns), tmp_path / f"{PRODUCTS}.parquet")
    products_df = SourceTables(spark, tmp_path)[PRODUCTS]
    assert products_df.schema == SCHEMAS[PRODUCTS]
    assert sorted_tuples(products_df) == [(1, "Gel", 7)]


def test_accepts_database_name_for_discount_column(spark, tmp_path):
    terms = arrow_table(TERMS, [{"id": 1, "descuento_pct": "12.50"}])
    renamed_terms = terms.rename_columns({"descuento_pct": "Descuento_%"})
    pq.write_table(renamed_terms, tmp_path / f"{TERMS}.parquet")
    assert sorted_tuples(SourceTables(spark, tmp_path)[TERMS]) == sorted_tuples(terms)


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1.5], "division": [1]}), tmp_path / f"{PRODUCTS}.parquet"
    )
    with pytest.raises(SchemaError) as exc_info:
        source_schema_check(spark, str(tmp_path))
    assert "table catalogo: column id is double, expected bigint" in str(exc_info.value)
    assert "column producto is missing" in str(exc_info.value)
    assert "table ventas: not found" in str(exc_info.value)


@pytest.mark.parametrize(
    "kind", [pa.float64(), pa.decimal128(18, 4), pa.decimal128(20, 2)]
)
def test_rejects_lossy_cast_of_money_column(spark, tmp_path, kind):
    sales = (
        arrow_table(SALES, [])
        .drop_columns("total")
        .append_column("total", pa.array([], kind))
    )
    pq.write_table(sales, tmp_path / f"{SALES}.parquet")
    with pytest.raises(SchemaError, match="column total"):
        SourceTables(spark, tmp_path).check([SALES])


def test_check_keys_rejects_duplicate_keys(spark, tmp_path):
    source = write_source(tmp_path, catalogo=[{"id": 1}, {"id": 1}])
    with pytest.raises(DuplicateKeyError, match=PRODUCTS):
        SourceTables(spark, source).check_keys([SALES, PRODUCTS])


def write_export(directory: Path, *lines: str) -> str:
    (directory / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(directory / "export.csv")


def test_terms_round_trip_through_csv(spark, any_source, tmp_path):
    columns = [
        "id",
        "idcliente",
        "idsucursal",
        "cuota_inicial",
        "descuento_pct",
        "cuota",
    ]
    terms = sorted_tuples(
        pq.read_table(f"{any_source}/{TERMS}.parquet", columns=columns)
    )
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in terms
    ]
    assert (
        sorted_tuples(
            import_customer_terms(spark, write_export(tmp_path, TERMS_HEADER, *lines))
        )
        == terms
    )


def test_header_matching_ignores_case_and_order(spark, tmp_path):
    header = "CUOTA,descuento_%,cuota_inicial,IDSUCURSAL,idcliente,id"
    path = write_export(tmp_path, header, "6,5,4,3,2,1")
    assert sorted_tuples(import_customer_terms(spark, path)) == [(1, 2, 3, 4, 5, 6)]


def test_malformed_rows_are_quarantined_with_reason(spark, tmp_path, target):
    # These malformed rows are synthetic test data.
    reasons = {
        "2,ten,1,0,0,0": "unreadable_idcliente",
        "3,10,1,0.005,0,0": "unreadable_cuota_inicial",
        "4,10,1,0,1000,0": "unreadable_descuento",
        "5,10": "wrong_field_count",
        "6,10,1,0,0,0,0": "wrong_field_count",
    }
    path = write_export(tmp_path, TERMS_HEADER, "1,10,,0.10,12.5,", *reasons)
    imported_df = import_customer_terms(spark, path, target)
    quarantine_df = PublishedTable(spark, target, "customer_terms_quarantine").read()
    assert sorted_tuples(imported_df) == [
        (1, 10, None, Decimal("0.10"), Decimal("12.50"), None)
    ]
    assert dict(sorted_tuples(quarantine_df.select("record", "reason"))) == reasons


def test_rejects_export_with_missing_column(spark, tmp_path):
    path = write_export(tmp_path, TERMS_HEADER.replace("_%", ""), "1,2,3,4,5,6")
    with pytest.raises(SchemaError, match="lacks Descuento_%"):
        import_customer_terms(spark, path)


def test_imports_quoted_multiline_csv_as_source_table(spark, tmp_path, target):
    # The last row is deliberately malformed.
    path = write_export(
        tmp_path, "ID,Producto,Division", '1,"Gel ""Sol"",', ' grande",7', "2,,", "x,,"
    )
    loads_df = import_table(spark, path, PRODUCTS, target, multi_line=True)
    imported_df = SourceTables(spark, target)[PRODUCTS]
    assert sorted_tuples(imported_df) == [
        (1, 'Gel "Sol",\n grande', 7),
        (2, None, None),
    ]
    counts = dict(sorted_tuples(loads_df.select("table", "rows_loaded")))
    assert counts == {"catalogo": 2, "catalogo_quarantine": 1}
