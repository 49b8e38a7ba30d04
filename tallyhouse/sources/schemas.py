"""Explicit schemas for the three raw sources. Schemas are never inferred from the data."""

from collections.abc import Mapping
from dataclasses import dataclass

# Ingestion sequence number. Unique within a table; lower values come earlier in the source.
SEQUENCE = "ingest_seq"


@dataclass(frozen=True)
class Source:
    """Raw table definition: a sequence number plus string columns mapped from source headers."""

    table: str
    dataset: str
    key: str
    headers: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The string column names in schema order."""
        return list(self.headers.values())

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(
            [f"{SEQUENCE} bigint", *(f"{name} string" for name in self.columns)]
        )


# ``headers`` maps each source system header to its column name.
INVENTORY = Source(
    table="raw_inventory",
    dataset="Inventario",
    key="sku_id",
    headers={
        "SKU_ID": "sku_id",
        "Categoria": "category",
        "Stock_Actual": "stock",
        "Costo_Unitario_USD": "unit_cost",
        "Punto_Reorden": "reorder_point",
        "Lead_Time_Dias": "lead_time_days",
        "Bodega_Origen": "warehouse",
        "Ultima_Revision": "last_review",
    },
)
SALES = Source(
    table="raw_transactions",
    dataset="Transacciones",
    key="transaction_id",
    headers={
        "Transaccion_ID": "transaction_id",
        "SKU_ID": "sku_id",
        "Fecha_Venta": "sale_date",
        "Cantidad_Vendida": "quantity",
        "Precio_Venta_Final": "unit_price",
        "Costo_Envio": "shipping_cost",
        "Tiempo_Entrega_Real": "delivery_days",
        "Estado_Envio": "shipping_status",
        "Ciudad_Destino": "city",
        "Canal_Venta": "channel",
    },
)
FEEDBACK = Source(
    table="raw_feedback",
    dataset="Feedback",
    key="feedback_id",
    headers={
        "Feedback_ID": "feedback_id",
        "Transaccion_ID": "transaction_id",
        "Rating_Producto": "product_rating",
        "Rating_Logistica": "logistics_rating",
        "Comentario_Texto": "comment_text",
        "Recomienda_Marca": "recommends",
        "Ticket_Soporte_Abierto": "ticket_text",
        "Edad_Cliente": "age",
        "Satisfaccion_NPS": "nps",
    },
)
SOURCES = (INVENTORY, SALES, FEEDBACK)

# Schemas of all tables a data directory may contain, each stored as ``<name>.parquet``.
TABLE_SCHEMAS = {
    **{source.table: source.schema for source in SOURCES},
    "inventory_updates": INVENTORY.schema,
    "transaction_updates": SALES.schema,
    "export_lines": f"{SEQUENCE} bigint, file_name string, line_text string",
    "saved_filters": (
        "filter_id bigint, filter_name string, date_from date, date_to date, "
        "categories array<string>, warehouses array<string>"
    ),
    "theme_stems": "stem_id bigint, theme string, stem string",
}
