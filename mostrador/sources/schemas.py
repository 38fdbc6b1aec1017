"""Declared schemas of the twelve source tables, and schema validation for stored data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SALES = "ventas"
SUB_SALES = "ventas_menudeo"
STAGING_LINES = "detalle_venta_menudeo_temp"
POSTED_LINES = "detalle_venta_menudeo"
PAYMENTS = "pagos_referenciados"
CUSTOMERS = "clientes_full"
TERMS = "configuracion_clientes_full"
PRODUCTS = "catalogo"
CODE_LISTS = "listas_maestras"
MANAGERS = "responsables"
SEGMENT_RULES = "reglas_segmento"
CALENDAR = "calendario_comercial"

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
LOCAL_TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    SALES: columns(
        id=ID,
        fecha_venta=LOCAL_TIME,
        idcliente_full=ID,
        idsucursal=INT,
        descuento=MONEY,
        total=MONEY,
        adeudo=MONEY,
        extraido=INT,
        empaquetado=INT,
        timbrado=INT,
        ventas_directas=INT,
        status=TEXT,
        fecha_registro=LOCAL_TIME,
    ),
    SUB_SALES: columns(id=ID, idventa=ID, idcliente_full=ID, fecha_venta=LOCAL_TIME),
    STAGING_LINES: columns(
        id=ID,
        idventa_menudeo=ID,
        idcatalogo=ID,
        idpromocion=ID,
        idoferta=ID,
        cantidad=INT,
        precio_unitario=MONEY,
        importe=MONEY,
        fecha_registro=LOCAL_TIME,
    ),
    POSTED_LINES: columns(
        id=ID, idventa_menudeo=ID, idcatalogo=ID, cantidad=INT, importe=MONEY
    ),
    PAYMENTS: columns(
        id=ID,
        idventa=ID,
        referencia=TEXT,
        monto=MONEY,
        fecha_autorizacion=LOCAL_TIME,
        fecha_registro=LOCAL_TIME,
    ),
    CUSTOMERS: columns(
        id=ID,
        nombre=TEXT,
        apellidos=TEXT,
        telefono=TEXT,
        email=TEXT,
        colonia=TEXT,
        calle_numero=TEXT,
        cp=TEXT,
        idmunicipio=ID,
        idestado=ID,
        idpais=ID,
        idregion=ID,
        idzona=ID,
        zona=TEXT,
        status=TEXT,
        fecha_ingreso=DAY,
        codigo=ID,
    ),
    TERMS: columns(
        id=ID,
        idcliente=ID,
        idsucursal=INT,
        iddirector=ID,
        idejecutivo=ID,
        idcoordinador=ID,
        cuota_inicial=MONEY,
        descuento_pct=PERCENT,
        cuota=MONEY,
        idtipo=ID,
        idnivel=ID,
    ),
    PRODUCTS: columns(id=ID, producto=TEXT, division=ID),
    CODE_LISTS: columns(lista=TEXT, id=ID, nombre=TEXT),
    MANAGERS: columns(rol=TEXT, id=ID, nombre=TEXT, apellidos=TEXT, idsucursal=INT),
    SEGMENT_RULES: columns(prioridad=ID, idsucursal=INT, codigo=ID, etiqueta=TEXT),
    CALENDAR: columns(
        fecha=DAY,
        anio_comercial=INT,
        trimestre_comercial=INT,
        mes_comercial=INT,
        semana_comercial=INT,
        dia_habil=BooleanType(),
        campania=TEXT,
    ),
}

# Primary key columns per table. Staging lines have no key: a line may be sent many times.
KEYS = {
    SALES: ("id",),
    SUB_SALES: ("id",),
    POSTED_LINES: ("id",),
    PAYMENTS: ("id",),
    CUSTOMERS: ("id",),
    TERMS: ("id",),
    PRODUCTS: ("id",),
    CODE_LISTS: ("lista", "id"),
    MANAGERS: ("rol", "id"),
    SEGMENT_RULES: ("prioridad",),
    CALENDAR: ("fecha",),
}

# Columns named differently in the database, as {table: {declared name: database name}}.
DATABASE_COLUMN_NAMES = {TERMS: {"descuento_pct": "Descuento_%"}}

_INTEGRAL_TYPES = [BooleanType(), ByteType(), ShortType(), IntegerType(), LongType()]

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """A declared column is missing from the stored data or cannot be cast losslessly."""


def is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    """Return whether every value of `from_type` can be cast to `to_type` without loss."""
    if from_type == to_type or from_type == NullType():
        return True
    if from_type in _INTEGRAL_TYPES and to_type in _INTEGRAL_TYPES:
        return _INTEGRAL_TYPES.index(from_type) < _INTEGRAL_TYPES.index(to_type)
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        int_digits_fit = (
            from_type.precision - from_type.scale <= to_type.precision - to_type.scale
        )
        return int_digits_fit and from_type.scale <= to_type.scale
    # A timestamp is converted to local time in the session time zone.
    return from_type == TimestampType() and to_type == LOCAL_TIME


def conform_to_schema(df: DataFrame, table: str, keep_extra: bool = False) -> DataFrame:
    """Conform `df` to the declared column names, order and types, or raise `SchemaError`.

    Names are matched case-insensitively, and all errors for `table` are reported together. Extra
    columns are appended unchanged if `keep_extra` is set; otherwise they are dropped and logged.
    """
    expected, actual = SCHEMAS[table], df.schema
    if [(f.name, f.dataType) for f in actual] == [
        (f.name, f.dataType) for f in expected
    ]:
        return df
    database_names = DATABASE_COLUMN_NAMES.get(table, {})
    selected, errors, extra = [], [], actual.names
    for field in expected:
        names = {field.name, database_names.get(field.name, field.name).lower()}
        matches = [candidate for candidate in actual if candidate.name.lower() in names]
        extra = [name for name in extra if name.lower() not in names]
        if not matches:
            errors.append(f"column {field.name} is missing")
        elif len(matches) > 1:
            errors.append(f"column {field.name} appears {len(matches)} times")
        elif not is_lossless_cast(matches[0].dataType, field.dataType):
            errors.append(
                f"column {field.name} is {matches[0].dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        else:
            selected.append(
                df[f"`{matches[0].name}`"].cast(field.dataType).alias(field.name)
            )
    if errors:
        raise SchemaError(f"table {table}: " + "; ".join(errors))
    if keep_extra:
        return df.select(*selected, *(df[f"`{name}`"] for name in extra))
    if extra:
        log.warning(
            "table %s: leaving out the undeclared columns %s", table, ", ".join(extra)
        )
    return df.select(selected)
