"""Customers and their terms. A customer may have any number of terms rows in each branch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.functions.text import full_name, matches_label
from mostrador.operators.selection import first_per_key
from mostrador.plans.code_lists import with_list_name
from mostrador.sources.schemas import CUSTOMERS, TERMS
from mostrador.sources.tables import SourceTables

CUSTOMER_BRANCH = ["idcliente", "idsucursal"]

# The customer type of salons, which buy from distributors rather than from the company.
SALON = "salon"

# The company that runs each branch.
COMPANIES = {1: "AVN", 2: "ANQ"}


def company() -> Column:
    """Return the company for the row's branch, or null if the branch is unmapped."""
    company_map = F.create_map(
        *(F.lit(value) for pair in COMPANIES.items() for value in pair)
    )
    return F.try_element_at(company_map, "idsucursal")


def customers(tables: SourceTables) -> DataFrame:
    """Return one row per `idcliente`, with the full name as `nombre_cliente`."""
    customers_df = tables[CUSTOMERS].withColumn("nombre_cliente", full_name())
    return customers_df.withColumnRenamed("id", "idcliente")


def with_address_names(rows: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the names `pais`, `estado` and `municipio` to rows with a customer's address IDs."""
    return (
        with_list_name(rows, tables, "pais", "idpais", "pais")
        .transform(with_list_name, tables, "estados", "idestado", "estado")
        .transform(with_list_name, tables, "municipios", "idmunicipio", "municipio")
    )


def configured_branches(tables: SourceTables) -> DataFrame:
    """Return distinct `idcliente` and `idsucursal` pairs with terms; null counts as one branch."""
    return tables[TERMS].select(CUSTOMER_BRANCH).distinct()


def with_customer_type(terms: DataFrame, tables: SourceTables) -> DataFrame:
    """Add `tipo`, the customer type name, to each terms row."""
    return with_list_name(terms, tables, "tipos_cliente", "idtipo", "tipo")


def non_salon_terms(tables: SourceTables) -> DataFrame:
    """Return the terms rows whose customer type, `tipo`, is known and is not salon."""
    return with_customer_type(tables[TERMS], tables).filter(
        ~matches_label("tipo", SALON)
    )


def branch_terms(tables: SourceTables, *columns: str) -> DataFrame:
    """Return `columns` from the effective (lowest-ID) terms row for each customer and branch."""
    terms = (
        tables[TERMS]
        .filter(all_not_null(*CUSTOMER_BRANCH))
        .select(*CUSTOMER_BRANCH, "id", *columns)
    )
    return first_per_key(terms, CUSTOMER_BRANCH, ["id"]).drop("id")
