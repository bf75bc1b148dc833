"""Table contracts: the columns, keys, references and limits of every table.

A contract carries what a pipeline must know about a table without looking
at the data: the column order and types, the primary key, the references to
parent tables and, for the warehouse, the longest text each column may hold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str

    def relation(self, child: str) -> str:
        return f"{child}.{self.column}->{self.parent}.{self.parent_column}"


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: StructType
    key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Raw tables as exported: every sales value is still text.
CLIENTES_RAW = StructType(_text("id_cliente", "nombre", "zona", "tipo_cliente"))
CATALOGO_RAW = StructType(_text("id_producto", "categoria", "precio", "tipo_entrega"))
PEDIDOS_RAW = StructType(_text("id_pedido", "id_cliente", "id_producto", "fecha", "monto", "estado"))

ENTREGAS = StructType([
    StructField("id_pedido", StringType()),
    StructField("hora_programada", TimestampNTZType()),
    StructField("hora_real", TimestampNTZType()),
    StructField("zona", StringType()),
    StructField("conductor", StringType()),
    StructField("vehiculo", StringType()),
])

SENSORES = StructType([
    StructField("vehiculo", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("latitud", DoubleType()),
    StructField("longitud", DoubleType()),
    StructField("temperatura", DoubleType()),
    StructField("evento", StringType()),
])

# Envelope of one delivered batch of stream messages.
KINESIS_RECORD = StructType([
    StructField("eventID", StringType()),
    StructField("kinesis", StructType([
        StructField("partitionKey", StringType()),
        StructField("sequenceNumber", StringType()),
        StructField("approximateArrivalTimestamp", DoubleType()),
        StructField("data", StringType()),
    ])),
])
LOTES_IOT = StructType([
    StructField("lote_id", LongType()),
    StructField("recibido", TimestampNTZType()),
    StructField("Records", ArrayType(KINESIS_RECORD)),
])

# Typed silver tables.
CUSTOMER = TableContract("clientes", CLIENTES_RAW, key="id_cliente")
PRODUCT = TableContract(
    "catalogo",
    StructType([
        StructField("id_producto", StringType()),
        StructField("categoria", StringType()),
        StructField("precio", DoubleType()),
        StructField("tipo_entrega", StringType()),
    ]),
    key="id_producto",
)
ORDER = TableContract(
    "pedidos",
    StructType([
        StructField("id_pedido", StringType()),
        StructField("id_cliente", StringType()),
        StructField("id_producto", StringType()),
        StructField("fecha", TimestampNTZType()),
        StructField("monto", DoubleType()),
        StructField("estado", StringType()),
    ]),
    key="id_pedido",
    foreign_keys=(
        ForeignKey("id_cliente", "clientes", "id_cliente"),
        ForeignKey("id_producto", "catalogo", "id_producto"),
    ),
)
DELIVERY = TableContract(
    "entregas", ENTREGAS, foreign_keys=(ForeignKey("id_pedido", "pedidos", "id_pedido"),)
)
READING = TableContract(
    "sensores", SENSORES, foreign_keys=(ForeignKey("vehiculo", "entregas", "vehiculo"),)
)

SALES_TABLES = (CUSTOMER, PRODUCT, ORDER)

# Warehouse text limits, in characters: ids 10, names 100, other text 50.
ID_LENGTH, NAME_LENGTH, TEXT_LENGTH = 10, 100, 50
WAREHOUSE_LIMITS = {
    "dim_cliente": {"id_cliente": ID_LENGTH, "nombre": NAME_LENGTH, "zona": TEXT_LENGTH,
                    "tipo_cliente": TEXT_LENGTH},
    "dim_producto": {"id_producto": ID_LENGTH, "categoria": TEXT_LENGTH,
                     "tipo_entrega": TEXT_LENGTH},
    "fact_pedidos": {"id_pedido": ID_LENGTH, "id_cliente": ID_LENGTH, "id_producto": ID_LENGTH,
                     "estado": TEXT_LENGTH},
}

# Gold table names, in the order dimensions first, fact last.
GOLD_TABLES = ("dim_cliente", "dim_producto", "dim_tiempo", "fact_pedidos")

# The label a device gives a reading above the cold-chain limit.
CRITICAL_LABEL = "TEMP_CRITICA"

# The six keys of a telemetry message, in payload order.
MESSAGE_KEYS = ("vehiculo", "timestamp", "latitud", "longitud", "temperatura", "evento")
# Keys a critical message must carry to become an alert.
ALERT_KEYS = ("vehiculo", "timestamp", "temperatura", "latitud", "longitud")

# Messages as a broker delivers them, one per row, and readings as the archive keeps them.
BROKER_MESSAGES = "key string, value binary, id string, arrival timestamp_ntz"
READING_ARCHIVE = (
    "sequence_number string, vehiculo string, reading_time timestamp_ntz, latitud double, longitud double, "
    "temperatura double, evento string, day date")
