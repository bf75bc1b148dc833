"""Star schema: customer, product and time dimensions around the order fact.

Dimensions keep natural keys and every attribute, with no history.  The
time dimension is a pure function of the order timestamp, so widening the
fact with it needs no join: its columns are computed in place, which saves
a shuffle of the fact table against a dimension almost as large as itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rutalake import contracts as C
from rutalake.operators.cleaning import (
    calendar_parts,
    dedup_rows,
    distinct_values,
    drop_null_keys,
    type_customers,
    type_products,
)
from rutalake.operators.quality import typed_orders, valid_rows

STAR_COLUMNS = (
    "id_pedido", "id_cliente", "id_producto", "fecha", "monto", "estado",
    "nombre", "zona", "tipo_cliente", "categoria", "precio", "tipo_entrega",
    "anio", "mes", "dia", "hora", "dia_semana",
)
TIME_COLUMNS = ("fecha", "anio", "mes", "dia", "hora", "dia_semana")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct customer rows that have a code (raw or silver customers)."""
    return drop_null_keys(dedup_rows(type_customers(customers)), [C.CUSTOMER.key])


def dim_product(products: DataFrame, typed: bool = False) -> DataFrame:
    """Distinct typed product rows that have a code."""
    df = products if typed else type_products(products)
    return drop_null_keys(dedup_rows(df.select(*C.PRODUCT.columns)), [C.PRODUCT.key])


def fact_orders_from_raw(raw_orders: DataFrame) -> DataFrame:
    """Valid orders: typed, deduplicated, with a code and a NULL or positive amount."""
    return valid_rows("pedidos", typed_orders(raw_orders))


def fact_orders(orders: DataFrame) -> DataFrame:
    """The six order columns of silver orders: no key lookup or filtering."""
    return orders.select(*C.ORDER.columns)


def dim_time(fact: DataFrame) -> DataFrame:
    """One row per distinct non-NULL order timestamp, with its calendar parts."""
    return calendar_parts(distinct_values(fact, "fecha")).select(*TIME_COLUMNS)


def star_join(fact: DataFrame, customers: DataFrame, products: DataFrame,
              times: DataFrame | None = None) -> DataFrame:
    """Fact orders left-joined to their dimensions by exact key equality.

    An order without a match keeps NULL attributes; a key with several
    dimension rows yields one row per combination.  Without ``times`` the
    calendar parts are computed from ``fecha``, which equals joining the time
    dimension built from the same fact.  Join strategies are left to the
    optimizer and adaptive execution: a dimension is broadcast only when its
    measured size is under the broadcast threshold, and skewed keys (one
    customer may hold a large share of orders) are split by skew-join
    handling.
    """
    wide = (
        fact.join(customers.select(*C.CUSTOMER.columns), "id_cliente", "left")
        .join(products.select(*C.PRODUCT.columns), "id_producto", "left")
    )
    if times is None:
        wide = calendar_parts(wide)
    else:
        wide = wide.join(times.select(*TIME_COLUMNS), "fecha", "left")
    return wide.select(*STAR_COLUMNS)
