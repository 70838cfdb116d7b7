"""Declared schemas of the two source systems and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Sales system: catalogue, outlets, till sales.
SRC_PRODUCTS = _struct(("product_id", _L), ("product_name", _S), ("price", PRICE),
                       ("manufacturer", _S), ("category", _S))
SRC_STORES = _struct(("store_id", _L), ("store_name", _S), ("location", _S))
SRC_SALES = _struct(("sale_id", _L), ("product_id", _L), ("store_id", _L), ("quantity", _I),
                    ("amount", T.DoubleType()), ("sale_date", _D), ("discount", _S))

# Inventory system: catalogue copy, depots, stock batches.
INV_PRODUCTS = SRC_PRODUCTS
INV_DEPOTS = _struct(("depot_id", _L), ("location", _S))
INV_STOCK = _struct(("stock_id", _L), ("product_id", _L), ("depot_id", _L), ("produced_on", _S),
                    ("expires_on", _S), ("available_qty", _I))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "src_products": SRC_PRODUCTS,
    "src_stores": SRC_STORES,
    "src_sales": SRC_SALES,
    "inv_products": INV_PRODUCTS,
    "inv_depots": INV_DEPOTS,
    "inv_stock": INV_STOCK,
}

# Warehouse tables.
DIM_PRODUCT = SRC_PRODUCTS
DIM_STORE = SRC_STORES
DIM_DATE = _struct(("date_id", _I), ("sale_date", _D), ("year", _I), ("month", _I), ("day", _I),
                   ("day_of_week", _I))
DIM_DEPOT = INV_DEPOTS
DIM_STOCK = _struct(("stock_id", _L), ("produced_on", _D), ("expires_on", _D), ("available_qty", _I))
CLEAN_SALES = _struct(("sale_id", _L), ("product_id", _L), ("store_id", _L), ("quantity", _I),
                      ("amount", MONEY), ("sale_date", _D), ("discount_pct", _I))
FACT_SALES = _struct(("sale_id", _L), ("product_id", _L), ("store_id", _L), ("date_id", _I),
                     ("month", _I), ("depot_id", _L), ("stock_id", _L), ("quantity", _I),
                     ("amount", MONEY), ("discount_pct", _I))

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "dim_depot": DIM_DEPOT,
    "dim_stock": DIM_STOCK,
    "fact_sales": FACT_SALES,
}

# Widths the warehouse declares for text columns (VARCHAR(n)).
NAME_WIDTH = 255
DISCOUNT_WIDTH = 5
STOCK_DATE_WIDTH = 50
# Largest magnitude a NUMERIC(10,2) amount can hold, exclusive.
AMOUNT_LIMIT = 100_000_000
