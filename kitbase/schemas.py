"""Fixed schemas of the catalog, its side tables, the supplier feed and the recordings.

Integer keys are BIGINT so that ids from any source fit; counts inside rows are INT.
"""

from pyspark.sql import types as T

STRING = T.StringType()
BIGINT = T.LongType()
INT = T.IntegerType()
BOOLEAN = T.BooleanType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "brick_sets": _schema(("set_num", STRING), ("name", STRING), ("year", INT), ("theme_id", BIGINT), ("num_parts", INT)),
    "themes": _schema(("id", BIGINT), ("name", STRING), ("parent_id", BIGINT)),
    "parts": _schema(("part_num", STRING), ("name", STRING), ("part_cat_id", INT), ("part_material", STRING)),
    "colors": _schema(("id", BIGINT), ("name", STRING), ("rgb", STRING), ("is_trans", BOOLEAN)),
    "inventories": _schema(("id", BIGINT), ("version", INT), ("set_num", STRING)),
    "inventory_parts": _schema(
        ("inventory_id", BIGINT), ("part_num", STRING), ("color_id", BIGINT), ("quantity", INT), ("is_spare", BOOLEAN)
    ),
    "minifigs": _schema(("fig_num", STRING), ("name", STRING), ("num_parts", INT)),
    "inventory_minifigs": _schema(("inventory_id", BIGINT), ("fig_num", STRING), ("quantity", INT)),
    "set_prices": _schema(("set_num", STRING), ("observed_on", DATE), ("original_rrp", DOUBLE), ("secondary_price", DOUBLE)),
    "set_retirements": _schema(("set_num", STRING), ("retired_on", DATE)),
    "inventory_feed": _schema(
        ("batch_id", INT), ("received_at", TIMESTAMP_NTZ), ("line_no", INT), ("inventory_id", STRING),
        ("part_num", STRING), ("color_id", STRING), ("quantity", STRING), ("is_spare", STRING)
    ),
    "recording_events": _schema(
        ("event_id", BIGINT), ("session_id", BIGINT), ("ts", TIMESTAMP_NTZ), ("event_type", INT),
        ("source", INT), ("payload", STRING)
    ),
}

# The eight tables of the catalog proper, in load order.
CATALOG_TABLES = (
    "brick_sets", "themes", "parts", "colors", "inventories", "inventory_parts", "minifigs", "inventory_minifigs",
)
# Tables kept beside the catalog: price observations and retirement history.
SIDE_TABLES = ("set_prices", "set_retirements")
# Raw inputs that are not catalog tables.
RAW_TABLES = ("inventory_feed", "recording_events")

# Flag columns that arrive as 't'/'f' text in landed CSV files.
FLAG_COLUMNS = {"colors": ("is_trans",), "inventory_parts": ("is_spare",)}
