"""Small invented tables and the results expected from them.

All rows are made up for the tests; an empty CSV field is NULL.
"""

from __future__ import annotations

import csv
import io
import re

CLIENTES = """nombre,identificacion,tipo_documento,clasificacion,tipo_tarjeta,fecha_apertura_tarjeta,estado_tarjeta
Ana,1,CC,gold,credit,2020-01-10,Activa
Beto,2,cc,silver,debit,2021-03-05,Açtiva
Cora,2,CE,silver,debit,2021-06-01,inativa
Dani,3,CC,,credit,2022-02-02,Inactiva
Eli,4,CC,gold,credit,2019-05-05,ACTIVA
Eli,4,CC,gold,debit,2023-07-07,
"""
CLIENTES_SCHEMA = ("nombre string, identificacion bigint, tipo_documento string, clasificacion string, "
                   "tipo_tarjeta string, fecha_apertura_tarjeta string, estado_tarjeta string")

TRANSACCIONES = """identificacion,id_transaccion,fecha_transaccion,codigo_categoria,estado,valor_compra
1,101,2023-01-05,10,ok,100
1,102,2023-02-05,10,declined,50
1,103,2023-01-20,20,ok,70
1,104,2023-03-01,30,ok,900
2,105,2023-01-07,99,ok,10
2,106,2023-01-08,98,ok,20
2,107,0,20,ok,30
2,,2023-04-01,30,ok,40
4,108,2023-05-01,20,ok,60
4,109,2023-05-01,10,ok,60
9,109,2023-06-01,10,ok,5
"""
TRANSACCIONES_SCHEMA = ("identificacion bigint, id_transaccion bigint, fecha_transaccion string, "
                        "codigo_categoria bigint, estado string, valor_compra decimal(20,5)")

CATEGORIAS = """codigo_categoria,nombre_categoria,ciudad,departamento
10,food,Cali,Valle
20,fuel,Cali,Valle
30,travel,Neiva,Huila
"""
CATEGORIAS_SCHEMA = "codigo_categoria bigint, nombre_categoria string, ciudad string, departamento string"

EXPECTED_TOP = """nombre,identificacion,tipo_documento,nombre_categoria,cantidad_compras,maxima_fecha_transaccion,ranking
Ana,1,cc,food,2,2023-02-05,1
Ana,1,cc,travel,1,2023-03-01,2
Beto,2,cc,,2,2023-01-08,1
Cora,2,ce,,2,2023-01-08,1
Beto,2,cc,fuel,1,,2
Cora,2,ce,fuel,1,,2
Dani,3,cc,,0,,1
Eli,4,cc,food,2,2023-05-01,1
Eli,4,cc,fuel,2,2023-05-01,2
"""

RACHAS = """identificacion,corte_mes,saldo
1,2023-01-31,300000
1,2023-02-28,999999
1,2023-03-31,1000000
1,2023-04-30,2999999
1,2023-06-30,3000000
1,2023-07-31,5000000
2,2023-01-31,500000
2,2023-02-28,
2,2023-04-30,-5
2,2023-06-30,299999
2,2023-07-31,400000
3,2023-03-31,5000000
3,2023-04-30,6000000
3,2023-06-30,6000000
3,2023-07-31,6000000
4,2023-01-31,4999999
4,2023-02-28,3000000
5,2023-04-30,100
6,2023-01-31,2000000
6,0,2000000
8,2023-06-30,100
8,2023-06-30,3000000
8,2023-07-31 00:00:00,4999999
"""
RACHAS_SCHEMA = "identificacion bigint, corte_mes string, saldo decimal(20,5)"

RETIROS = """identificacion,fecha_retiro
1,2023-12-31
2,2023-12-31
3,2023-06-30
5,2023-02-15
6,2023-04-15
7,2023-12-31
8,2023-06-30
8,2023-12-31
"""
RETIROS_SCHEMA = "identificacion bigint, fecha_retiro string"

EXPECTED_LONGEST = """identificacion,racha,fecha_inicio,fecha_fin,nivel
1,2,2023-03-31,2023-04-30,N2
2,4,2023-02-28,2023-06-30,N0
3,3,2023-03-31,2023-06-30,N4
6,2,2023-02-28,2023-03-31,N0
8,2,2023-06-30,2023-07-31,N3
"""
EXPECTED_KEEP_ACTIVE_EXTRA = """identificacion,racha,fecha_inicio,fecha_fin,nivel
4,4,2023-03-31,2023-07-31,N0
"""
EXPECTED_AS_OF = """identificacion,racha,fecha_inicio,fecha_fin,nivel
1,2,2023-01-31,2023-02-28,N1
2,2,2023-02-28,2023-03-31,N0
3,1,2023-03-31,2023-03-31,N4
6,2,2023-02-28,2023-03-31,N0
"""


def rows(text: str) -> list[list[str | None]]:
    r = list(csv.reader(io.StringIO(text)))
    return [[v if v != "" else None for v in line] for line in r[1:]]


def frame(spark, text: str, schema: str):
    """A DataFrame from CSV text, cast to ``schema`` (column names in order)."""
    fields = [f.split() for f in re.split(r",\s*(?![^()]*\))", schema)]
    names = [f[0] for f in fields]
    types = [f[1] for f in fields]
    raw = spark.createDataFrame(rows(text), ", ".join(f"{n} string" for n in names))
    return raw.selectExpr(*[f"CAST({n} AS {t}) AS {n}" for n, t in zip(names, types)])


def expected(spark, text: str, schema: str):
    return [tuple(r) for r in frame(spark, text, schema).collect()]
