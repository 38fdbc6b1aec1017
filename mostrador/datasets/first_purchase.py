"""First purchase dataset for the company's own (non-salon) customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.plans.customers import customers, non_salon_terms
from mostrador.plans.sales import first_payments, first_purchases
from mostrador.sources.schemas import CODE_LISTS, CUSTOMERS, PAYMENTS, SALES, TERMS
from mostrador.sources.tables import SourceTables


def first_purchase(tables: SourceTables) -> DataFrame:
    """Return the earliest paid sale and its first payment for each non-salon customer who has one.

    `idsucursal` is the lowest branch id in the customer's non-salon terms and may differ from
    the branch of the sale.
    """
    terms_by_customer = non_salon_terms(tables).groupBy("idcliente")
    return (
        first_purchases(tables)
        .join(
            terms_by_customer.agg(F.min("idsucursal").alias("idsucursal")), "idcliente"
        )
        .join(customers(tables), "idcliente")
        .join(first_payments(tables[PAYMENTS]), "idventa", "left")
        .select(
            "nombre_cliente",
            "idventa",
            "idcliente",
            F.to_date("fecha_venta").alias("primer_compra"),
            F.to_date("fecha_autorizacion").alias("fecha_pago"),
            "idsucursal",
        )
    )


FIRST_PURCHASE = Dataset(
    "first_purchase", (SALES, PAYMENTS, CUSTOMERS, TERMS, CODE_LISTS), first_purchase
)


def first_purchase_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each non-salon customer's first paid purchase and its first payment date."""
    return FIRST_PURCHASE.refresh(spark, source, target)
