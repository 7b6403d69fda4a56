"""Declared schemas of the raw tables, the loaded tables and the messages.

Spanish table and column names are the data contract of the hotel chain and
are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs as the loaders receive them.
RAW = {
    "hoteles": "id_hotel bigint, nombre string, direccion string, id_empleados string",
    "empleados": "id_empleado bigint, nombre string, puesto string, fecha_contratacion string",
    "habitaciones": "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(12,2)",
    "habitaciones_hotel": "numero_habitacion bigint, id_hotel bigint",
    "restaurantes": "id_restaurante bigint, nombre string, id_hotel bigint",
    "clientes": ("id_cliente bigint, _id string, nombre string, direccion string, "
                 "preferencias_alimenticias string"),
    "reserva_bloques": "posicion bigint, value string",
    "reserva_mensajes": ("msg_offset bigint, particion int, topic string, ts_kafka timestamp, "
                         "key binary, value binary"),
    "menus": "id_menu bigint, precio decimal(12,2), disponibilidad string, id_restaurante bigint",
    "platos": "platoID bigint, nombre string, ingredientes string, alergenos string",
    "relaciones": "id_menu bigint, id_plato bigint",
}

# Loaded (warehouse) tables.
RESERVAS = ("id_reserva bigint, id_cliente bigint, fecha_llegada date, fecha_salida date, "
            "tipo_habitacion string, preferencias_comida string, id_habitacion bigint, "
            "id_restaurante bigint")
CLIENTES = "id_cliente bigint, nombre string, direccion string, preferencias_dieteticas string"
MENUS = "id_menu bigint, precio decimal(12,2), disponibilidad boolean, id_restaurante bigint"
PLATOS = "id_plato bigint, nombre string, ingredientes string, alergenos string"
EMPLEADOS = "id_empleado bigint, nombre string, puesto string, fecha_contratacion date"
HOTELES = "id_hotel bigint, nombre string, direccion string, id_empleados string"

RESERVATION_COLUMNS = [f.split()[0] for f in RESERVAS.split(", ")]

# Labels of a reservation block's field lines, in export order, and the
# reservation column each one fills. The case differs between labels
# ("ID Cliente" but "Id Habitacion") and is part of the format.
RESERVATION_LABELS = {
    "ID Cliente": "id_cliente",
    "Fecha Llegada": "fecha_llegada",
    "Fecha Salida": "fecha_salida",
    "Tipo Habitacion": "tipo_habitacion",
    "Preferencias Comida": "preferencias_comida",
    "Id Habitacion": "id_habitacion",
    "ID Restaurante": "id_restaurante",
}
RESERVATION_ID_LABEL = "ID Reserva"
INTEGER_COLUMNS = ("id_cliente", "id_habitacion", "id_restaurante")
DATE_COLUMNS = ("fecha_llegada", "fecha_salida")

# Fields of a reservation message: the seven labels plus the reservation id,
# all carried as text.
RESERVATION_MESSAGE = T.StructType(
    [T.StructField(label, T.StringType()) for label in RESERVATION_LABELS]
    + [T.StructField(RESERVATION_ID_LABEL, T.StringType())]
)

# Client document message; only id_cliente is a number.
CLIENT_MESSAGE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("direccion", T.StringType()),
    T.StructField("preferencias_alimenticias", T.StringType()),
])

# Menu-dish message: four menu and four dish fields.
MENU_DISH_MESSAGE = T.StructType([
    T.StructField("id_menu", T.LongType()),
    T.StructField("precio", T.DecimalType(12, 2)),
    T.StructField("disponibilidad", T.BooleanType()),
    T.StructField("id_restaurante", T.LongType()),
    T.StructField("id_plato", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("ingredientes", T.StringType()),
    T.StructField("alergenos", T.StringType()),
])

# Kafka source columns and the names the topic table uses for them.
KAFKA_COLUMNS = {"offset": "msg_offset", "partition": "particion", "topic": "topic",
                 "timestamp": "ts_kafka", "key": "key", "value": "value"}

# Warehouse column limits: VARCHAR(255) columns per loaded table, named by
# their input column (or reservation label).
VARCHAR_LIMIT = 255
VARCHAR_COLUMNS = {
    "clientes": ("nombre", "direccion", "preferencias_alimenticias"),
    "reserva_bloques": ("Tipo Habitacion", "Preferencias Comida"),
    "platos": ("nombre", "ingredientes", "alergenos"),
    "empleados": ("nombre", "puesto"),
    "hoteles": ("nombre", "direccion"),
    "menus": (),
}
