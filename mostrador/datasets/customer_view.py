"""Customer view dataset: the company's own (non-salon) customers by branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import lookup
from mostrador.operators.selection import first_per_key
from mostrador.plans.channels import with_segment
from mostrador.plans.code_lists import managers, with_list_name, with_manager_name
from mostrador.plans.customers import (
    CUSTOMER_BRANCH,
    company,
    customers,
    non_salon_terms,
    with_address_names,
)
from mostrador.plans.sales import first_purchase_days
from mostrador.sources.schemas import (
    CODE_LISTS,
    CUSTOMERS,
    MANAGERS,
    SALES,
    SEGMENT_RULES,
    TERMS,
)
from mostrador.sources.tables import SourceTables


def customer_view(tables: SourceTables) -> DataFrame:
    """Return one row per non-salon customer and branch, using the lowest-id non-salon terms row.

    The regions lookup is joined twice: on the customer's region id for `regioncomercial`, and on
    their municipality id for `regioncomercial_municipio`.
    `fecha_pago_primer_compra` is the date of the first paid sale, not its payment date. Managers,
    purchases and segment rules are branch-specific, so terms with a null branch match none of them.
    """
    terms_df = non_salon_terms(tables).drop("iddirector", "idtipo", "idnivel")
    has_branch = all_not_null("idsucursal")
    manager_ids = {
        key: F.when(has_branch, F.col(key)) for key in ("idejecutivo", "idcoordinador")
    }
    enriched_df = (
        first_per_key(terms_df, CUSTOMER_BRANCH, ["id"])
        .withColumns(manager_ids)
        .join(_get_branch_directors(tables), CUSTOMER_BRANCH, "left")
        .join(first_purchase_days(tables, *CUSTOMER_BRANCH), CUSTOMER_BRANCH, "left")
        .transform(lookup, customers(tables), "idcliente", how="inner")
        .transform(with_address_names, tables)
        .transform(
            with_list_name,
            tables,
            "regiones",
            "idmunicipio",
            "regioncomercial_municipio",
        )
        .transform(with_list_name, tables, "regiones", "idregion", "regioncomercial")
        .transform(with_list_name, tables, "zonas", "idzona", "zona_comercial")
        .transform(with_manager_name, tables, "ejecutivo")
        .transform(with_manager_name, tables, "coordinador")
        .transform(with_segment, tables)
    )
    return enriched_df.withColumn("empresa", company()).selectExpr(
        "idcliente",
        "tipo",
        "nombre_cliente",
        "telefono",
        "email",
        "pais",
        "municipio",
        "estado",
        "regioncomercial_municipio",
        "regioncomercial",
        "colonia",
        "calle_numero",
        "cp",
        "zona_comercial",
        "zona AS zona_cliente",
        "status AS status_cliente",
        "director",
        "ejecutivo",
        "coordinador",
        "cuota_inicial",
        "fecha_ingreso",
        "cuota",
        "descuento_pct AS descuento",
        "primer_compra AS fecha_pago_primer_compra",
        "idsucursal",
        "empresa",
        "codigo",
        "segment AS filtro_tipo_distribuidor",
    )


def _get_branch_directors(tables: SourceTables) -> DataFrame:
    """Return the lowest-id director per customer and branch.

    The branch comes from the director's record, not from the terms row that references it.
    """
    assignments_df = tables[TERMS].select("idcliente", "iddirector")
    directors_df = lookup(
        assignments_df, managers(tables, "director"), "iddirector", how="inner"
    )
    first_director = F.min_by("director", "iddirector").alias("director")
    return directors_df.groupBy(CUSTOMER_BRANCH).agg(first_director)


CUSTOMER_VIEW = Dataset(
    "customer_view",
    (CUSTOMERS, TERMS, CODE_LISTS, MANAGERS, SALES, SEGMENT_RULES),
    customer_view,
)


def customer_view_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each non-salon customer per branch with geography, managers, terms and segment."""
    return CUSTOMER_VIEW.refresh(spark, source, target)
