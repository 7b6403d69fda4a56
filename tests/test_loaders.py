"""Loader edge cases on small hand-made inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from posada.plans import loaders
from posada.sources.export import read_reservation_export

BLOCKS = [
    (0, "Exportación de reservas\nLote 001\n\n"),
    (10, "*** Reserva 1 ***\r\nID Cliente: 42\r\nFecha Llegada: 2024-03-30\r\nFecha Salida: 2024-04-02\r\n"
         "Tipo Habitacion: Deluxe\r\nPreferencias Comida: Vegana\r\nId Habitacion: 17\r\nID Restaurante: 5\r\n\r\n"),
    (20, "*** Reserva 2 ***\nFecha Salida: 2023-2-3\nID Cliente:\t 7 \nTipo Habitacion:  Suite: vista mar \n"
         "ID Cliente: 8\nFecha Llegada: 2023-02-30\nPreferencias Comida:\nId Habitacion: 0012\n"
         "ID Restaurante: 1234567890123456789\nid cliente: 99"),
    (30, "*** Reserva 3 *** \nID Cliente: 1\n"),
    (40, "*** Reserva x ***\nID Cliente: 1\n"),
    (50, "*** Reserva 2 ***\nID Cliente: 9\nFecha Llegada: 2024-05-06 (tarde)\n"),
    (60, "*** Reserva 4 ***"),
]


def _blocks(spark):
    return spark.createDataFrame(BLOCKS, "posicion bigint, value string")


def test_reservation_blocks_parse_by_label(spark):
    loaded = loaders.parse_reservation_blocks(_blocks(spark))
    rows = {r.id_reserva: r for r in loaded.table.collect()}
    assert sorted(rows) == [1, 2, 4]
    r1 = rows[1]
    assert (r1.id_cliente, r1.fecha_llegada, r1.fecha_salida) == (42, dt.date(2024, 3, 30), dt.date(2024, 4, 2))
    assert (r1.tipo_habitacion, r1.preferencias_comida, r1.id_habitacion, r1.id_restaurante) == (
        "Deluxe", "Vegana", 17, 5)
    # Id 2 appears twice: the block with the greater position wins.
    assert rows[2].id_cliente == 9 and rows[2].fecha_llegada is None and rows[2].tipo_habitacion is None
    assert all(v is None for k, v in rows[4].asDict().items() if k != "id_reserva")
    quarantined = sorted(r.posicion for r in loaded.quarantine.collect())
    assert quarantined == [0, 30, 40]


def test_block_fields_last_label_wins_and_values_keep_colons(spark):
    fields = loaders.type_reservation(loaders.reservation_fields(_blocks(spark)).where(F.col("posicion") == 20))
    r = fields.first()
    assert r.id_cliente == 8                       # repeated label: last line wins
    assert r.tipo_habitacion == "Suite: vista mar"  # value keeps ': ', padding trimmed
    assert r.preferencias_comida is None           # empty value
    assert r.fecha_llegada is None and r.fecha_salida is None  # 30 February, unpadded month
    assert r.id_habitacion == 12
    assert r.id_restaurante is None                # 19 digits


def test_export_text_is_read_back_block_by_block(spark):
    out = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(out, "reservas.txt")
    many = [v for _, v in BLOCKS] + [f"*** Reserva {i} ***\nID Cliente: {i}\n" for i in range(10, 400)]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(many))
    # Small splits, so that blocks straddle split boundaries.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = read_reservation_export(spark, path)
        rows = back.orderBy("posicion").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.value for r in rows] == many
    assert loaders.load_reservations(back).count() == 3 + 390


def test_menus_quarantine_conflicting_ids(spark):
    menus = spark.createDataFrame([
        (1, "10.00", "True", 3), (1, "10.00", "True", 3),
        (2, "5.00", " false ", None), (3, None, "", 4),
        (4, "7.00", "True", 1), (4, "7.00", "true", 1), (5, "1.00", "maybe", 2),
    ], "id_menu bigint, precio string, disponibilidad string, id_restaurante bigint") \
        .withColumn("precio", F.col("precio").cast("decimal(12,2)"))
    loaded = loaders.parse_menus(menus)
    got = {r.id_menu: (r.disponibilidad, r.id_restaurante) for r in loaded.table.collect()}
    assert got == {1: (True, 3), 2: (False, None), 3: (None, 4), 5: (None, 2)}
    assert sorted(r.id_menu for r in loaded.quarantine.collect()) == [4, 4]


def test_employee_dates_reported(spark):
    emp = spark.createDataFrame([(1, "a", "x", "2020-01-31"), (2, "b", "y", "2023-02-30"),
                                 (3, "c", "z", ""), (4, "d", "w", None), (5, "e", "v", "15/06/2019")],
                                "id_empleado bigint, nombre string, puesto string, fecha_contratacion string")
    loaded = loaders.parse_employees(emp)
    assert {r.id_empleado: r.fecha_contratacion for r in loaded.table.collect()} == {
        1: dt.date(2020, 1, 31), 2: None, 3: None, 4: None, 5: None}
    assert sorted(r.id_empleado for r in loaded.quarantine.collect()) == [2, 5]


def test_serial_keys_continue_after_start(spark):
    keys = loaders.assign_serial_keys(_blocks(spark), start=100).orderBy("posicion").collect()
    assert [(r.posicion, r.id_serial) for r in keys] == [(10, 101), (20, 102), (50, 103), (60, 104)]


def _brute_constraints(base: str) -> set[tuple]:
    import re
    out = set()

    def table(name):
        return pq.read_table(f"{base}/{name}.parquet").to_pandas()

    def keyed(df, name, key, long_cols, typed):
        counts = df[key].value_counts(dropna=False)
        for k, n in counts.items():
            if pd.isna(k):
                out.add((name, None, "null_key", None))
            elif n > 1:
                out.add((name, str(int(k)), "repeated_key", None))
        for _, row in df.iterrows():
            k = None if pd.isna(row[key]) else str(int(row[key]))
            for c in long_cols:
                if isinstance(row[c], str) and len(row[c]) > 255:
                    out.add((name, k, "too_long", c))
            for c, ok in typed.items():
                v = row[c]
                if isinstance(v, str) and v.strip() != "" and not ok(v):
                    out.add((name, k, "bad_type", c))

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    keyed(table("clientes"), "clientes", "id_cliente", ["nombre", "direccion", "preferencias_alimenticias"], {})
    keyed(table("menus"), "menus", "id_menu", [], {"disponibilidad": lambda v: v.strip().lower() in ("true", "false")})
    keyed(table("platos"), "platos", "platoID", ["nombre", "ingredientes", "alergenos"], {})
    keyed(table("empleados"), "empleados", "id_empleado", ["nombre", "puesto"], {"fecha_contratacion": is_date})
    keyed(table("hoteles"), "hoteles", "id_hotel", ["nombre", "direccion"], {})
    rows = []
    for _, b in table("reserva_bloques").iterrows():
        first = b.value.split("\n")[0]
        first = first[:-1] if first.endswith("\r") else first
        m = re.fullmatch(r"\*\*\* Reserva ([0-9]{1,18}) \*\*\*", first)
        if not m:
            continue
        fields = {}
        for line in b.value.split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            for lbl in ("ID Cliente", "Fecha Llegada", "Fecha Salida", "Tipo Habitacion",
                        "Preferencias Comida", "Id Habitacion", "ID Restaurante"):
                if line.startswith(lbl + ":"):
                    fields[lbl] = line[len(lbl) + 1:].strip(" \t")
        rows.append({"id": int(m.group(1)), **fields})
    res = pd.DataFrame(rows)
    for lbl in ("ID Cliente", "Fecha Llegada", "Fecha Salida", "Tipo Habitacion",
                "Preferencias Comida", "Id Habitacion", "ID Restaurante"):
        if lbl not in res:
            res[lbl] = None
    def is_int(v):
        return re.fullmatch(r"[0-9]{1,18}", v) is not None
    keyed(res, "reserva_bloques", "id", ["Tipo Habitacion", "Preferencias Comida"],
          {"ID Cliente": is_int, "Id Habitacion": is_int, "ID Restaurante": is_int,
           "Fecha Llegada": is_date, "Fecha Salida": is_date})
    return out


def test_export_in_several_files_keeps_file_then_position_order(spark):
    out = tempfile.mkdtemp(prefix="export-many-")
    texts = {}
    for f in ("b", "a", "c"):
        blocks = [f"Lote {f}\n"] + [f"*** Reserva {i} ***\nID Cliente: {f}{i}\n" for i in range(1, 120)]
        texts[f] = blocks
        with open(os.path.join(out, f"{f}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(blocks))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = read_reservation_export(spark, out).orderBy("posicion").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.value for r in rows] == texts["a"] + texts["b"] + texts["c"]


def _python_parse(blocks):
    """Straightforward per-block parsing, as the export format defines it."""
    import re
    labels = {"ID Cliente": "id_cliente", "Fecha Llegada": "fecha_llegada", "Fecha Salida": "fecha_salida",
              "Tipo Habitacion": "tipo_habitacion", "Preferencias Comida": "preferencias_comida",
              "Id Habitacion": "id_habitacion", "ID Restaurante": "id_restaurante"}
    best = {}
    for pos, text in blocks:
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
        m = re.fullmatch(r"\*\*\* Reserva ([0-9]{1,18}) \*\*\*", lines[0])
        if not m:
            continue
        row = {c: None for c in labels.values()}
        for ln in lines:
            for lbl, col in labels.items():
                if ln.startswith(lbl + ":"):
                    row[col] = ln[len(lbl) + 1:].strip(" \t")
        for col in row:
            v = row[col] or None
            if v is not None and col in ("id_cliente", "id_habitacion", "id_restaurante"):
                v = int(v) if re.fullmatch(r"[0-9]{1,18}", v) else None
            elif v is not None and col in ("fecha_llegada", "fecha_salida"):
                try:
                    v = dt.date.fromisoformat(v) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) else None
                except ValueError:
                    v = None
            row[col] = v
        key = int(m.group(1))
        if key not in best or pos > best[key][0]:
            best[key] = (pos, row)
    return {k: r for k, (_, r) in best.items()}


def test_random_dirty_blocks_match_python_parser(spark):
    import random
    rng = random.Random(5)
    labels = ["ID Cliente", "Fecha Llegada", "Fecha Salida", "Tipo Habitacion", "Preferencias Comida",
              "Id Habitacion", "ID Restaurante", "id cliente", "Nota"]
    values = ["7", " 42 ", "\t9", "007", "12345678901234567890", "", "2024-02-29", "2023-02-29",
              "2023-2-3", "2024-05-06 (tarde)", "15/06/2019", "Deluxe", " Suite: vista ", "Vegana : estricto"]
    headers = ["*** Reserva {} ***", "*** Reserva {} *** ", "*** Reserva {}***", "***Reserva {} ***"]
    blocks = []
    for pos in range(600):
        # Made-up blocks with the kinds of dirt the export carries.
        head = rng.choice(headers if rng.random() < 0.2 else headers[:1]).format(rng.randint(1, 150))
        eol = "\r\n" if rng.random() < 0.3 else "\n"
        body = [f"{rng.choice(labels)}:{rng.choice(['', ' ', '  ', chr(9)])}{rng.choice(values)}"
                for _ in range(rng.randint(0, 9))]
        tail = eol * rng.randint(0, 2)
        blocks.append((pos * 10, head + eol + eol.join(body) + tail))
    df = spark.createDataFrame(blocks, "posicion bigint, value string")
    got = {r.id_reserva: {k: v for k, v in r.asDict().items() if k != "id_reserva"}
           for r in loaders.load_reservations(df).collect()}
    assert got == _python_parse(blocks)
