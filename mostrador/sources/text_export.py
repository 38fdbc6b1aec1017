"""Load CSV exports of the database and quarantine malformed rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from mostrador.sinks.published import load_history
from mostrador.sinks.quarantine import (
    REASON_COLUMN,
    publish_with_quarantine,
    quarantine_table_name,
)
from mostrador.sources.schemas import (
    DATABASE_COLUMN_NAMES,
    ID,
    INT,
    MONEY,
    PERCENT,
    SCHEMAS,
    TERMS,
    TEXT,
    SchemaError,
    columns,
)

TERMS_EXPORT_SCHEMA = columns(
    id=ID,
    idcliente=ID,
    idsucursal=INT,
    cuota_inicial=MONEY,
    descuento=PERCENT,
    cuota=MONEY,
)
TERMS_EXPORT_COLUMN_NAMES = {"descuento": DATABASE_COLUMN_NAMES[TERMS]["descuento_pct"]}

_CORRUPT_RECORD_COLUMN = "_malformed"


def import_customer_terms(
    spark: SparkSession, export: str, target: str | None = None
) -> DataFrame:
    """Load a CSV export of customer terms into `customer_terms` and return the accepted rows.

    The header uses the database's column names, where the discount is `Descuento_%`. Malformed
    rows go to `customer_terms_quarantine` with their file path, record text and rejection
    reason. Both tables are fully overwritten.
    """
    df = read_export(spark, export, TERMS_EXPORT_SCHEMA, TERMS_EXPORT_COLUMN_NAMES)
    return _publish_export(df, TERMS_EXPORT_SCHEMA, target, "customer_terms")


def import_table(
    spark: SparkSession, export: str, table: str, source: str, multi_line: bool = False
) -> DataFrame:
    """Load a CSV export as a source table, such as segment rules kept in a spreadsheet.

    Malformed rows go to `<table>_quarantine`. Returns the load history of both tables. Set
    `multi_line` if quoted fields may contain line breaks; each file is then read by a single task.
    """
    schema = SCHEMAS[table]
    df = read_export(
        spark, export, schema, DATABASE_COLUMN_NAMES.get(table, {}), multi_line
    )
    _publish_export(df, schema, source, table)
    return load_history(spark, source, [table, quarantine_table_name(table)])


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column_mapping: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files as `schema`, adding each row's `file`, its `record` text and a `reason`.

    Header names are matched case-insensitively and may be in any order, the same in all files.
    `column_mapping` maps schema names to header names where they differ. Empty fields are read as
    null. The reason is null for valid rows; otherwise it identifies the first parsing error.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    header = spark.read.csv(path, **options).columns
    raw_columns = _header_columns(header, schema, column_mapping)
    raw_df = spark.read.csv(
        path,
        schema=columns(**dict.fromkeys([*header, _CORRUPT_RECORD_COLUMN], TEXT)),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **options,
    )
    parsed_columns = {
        field.name: _parse_field(raw_columns[field.name], field) for field in schema
    }
    parse_errors = [
        F.when(raw_columns[name].isNotNull() & value.isNull(), f"unreadable_{name}")
        for name, value in parsed_columns.items()
    ]
    field_count_error = F.when(
        F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong_field_count"
    )
    serialized_record = F.to_csv(F.struct(*(f"`{name}`" for name in header)))
    return raw_df.select(
        *(value.alias(name) for name, value in parsed_columns.items()),
        F.col("_metadata.file_path").alias("file"),
        F.coalesce(_CORRUPT_RECORD_COLUMN, serialized_record).alias("record"),
        F.coalesce(field_count_error, *parse_errors).alias(REASON_COLUMN),
    )


def _publish_export(
    df: DataFrame, schema: StructType, target: str | None, name: str
) -> DataFrame:
    return publish_with_quarantine(
        df, target, name, schema.names, ["file", "record"]
    ).accepted


def _header_columns(
    header: list[str], schema: StructType, column_mapping: Mapping[str, str]
) -> dict[str, Column]:
    actual = {name.strip().lower(): name for name in header}
    expected = {name: column_mapping.get(name, name) for name in schema.names}
    missing = [
        csv_name for csv_name in expected.values() if csv_name.lower() not in actual
    ]
    if missing:
        raise SchemaError(f"the export's header lacks {', '.join(missing)}")
    return {
        name: F.col(f"`{actual[csv_name.lower()]}`")
        for name, csv_name in expected.items()
    }


def _parse_field(raw_value: Column, field: StructField) -> Column:
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        # The cast rounds off extra decimal places, and an amount must never change silently.
        return F.when(value == raw_value.try_cast(DecimalType(38, 18)), value)
    return value
