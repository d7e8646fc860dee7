"""SQL statements of what the migration queries return, for cross-checking in DuckDB.

Statements read ``eventos`` and ``progvehiculos`` registered as views. The
migrated target is stated as the rows a calendar-wide backfill must hold:
every valid source row arriving inside the calendar, with its month and day.
Queries whose result carries clock values or approximate counts have no
statement here.
"""

from __future__ import annotations

from tally.operators.partitioning import CALENDAR_END, CALENDAR_START
from tally.sources.tables import EVENT_COLUMNS, EVENT_TARGET

_LO = f"TIMESTAMP '{CALENDAR_START.isoformat()} 00:00:00'"
_HI = f"TIMESTAMP '{CALENDAR_END.isoformat()} 00:00:00'"

ROUTABLE = f"(fecha_insercion >= {_LO} AND fecha_insercion < {_HI})"


def _valid() -> str:
    terms = []
    for c in EVENT_TARGET:
        if not c.nullable:
            terms.append(f"{c.name} IS NOT NULL")
    for c in EVENT_TARGET:
        if c.max_chars is not None:
            terms.append(f"coalesce(length({c.name}) <= {c.max_chars}, true)")
    for name in ("xpos", "ypos"):
        terms.append(f"coalesce(abs({name}) < 100000000, true)")
    return "(" + " AND ".join(terms) + ")"


VALID = _valid()
ALL_COLUMNS = ", ".join(EVENT_COLUMNS)
TARGET_COLUMNS = ", ".join(
    f"CAST({c} AS DECIMAL(16,8)) AS {c}" if c in ("xpos", "ypos") else c for c in EVENT_COLUMNS
)
PARTITION_COLUMNS = (
    "CAST(date_trunc('month', fecha_insercion) AS DATE) AS mes, CAST(fecha_insercion AS DATE) AS dia"
)

TARGET_ROWS = f"SELECT {TARGET_COLUMNS}, {PARTITION_COLUMNS} FROM eventos WHERE {VALID} AND {ROUTABLE}"


def _monthly(source: str) -> str:
    return f"""
SELECT strftime(date_trunc('month', fecha_insercion), '%Y-%m') AS mes,
       CAST(date_trunc('month', fecha_insercion) AS TIMESTAMP) AS fecha_inicio,
       CAST(date_trunc('month', fecha_insercion) + INTERVAL 1 MONTH AS TIMESTAMP) AS fecha_fin,
       count(*) AS cantidad
FROM ({source}) s WHERE fecha_insercion IS NOT NULL GROUP BY 1, 2, 3"""


EVENT_TOTAL_COUNT_SQL = "SELECT count(*) AS cantidad FROM eventos"

MONTHLY_EVENT_COUNTS_SQL = _monthly("SELECT fecha_insercion FROM eventos")

TARGET_MONTHLY_COUNTS_SQL = _monthly(TARGET_ROWS)

EVENT_DAILY_COUNTS_SQL = """
SELECT CAST(fecha_insercion AS DATE) AS dia, count(*) AS cantidad
FROM eventos WHERE fecha_insercion IS NOT NULL GROUP BY 1"""

LATE_ARRIVING_EVENTS_SQL = """
SELECT strftime(fecha_insercion, '%Y-%m') AS mes_llegada, strftime(fecha, '%Y-%m') AS mes_evento,
       count(*) AS cantidad, CAST(max(date_sub('hour', fecha, fecha_insercion)) AS BIGINT) AS retraso_max_horas
FROM eventos
WHERE fecha IS NOT NULL AND fecha_insercion IS NOT NULL
  AND strftime(fecha_insercion, '%Y-%m') <> strftime(fecha, '%Y-%m')
GROUP BY 1, 2"""

DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT idevento, idvehiculo, fecha_insercion, count(*) AS copias
FROM eventos GROUP BY {ALL_COLUMNS} HAVING count(*) >= 2"""

EVENT_ID_REPEATS_SQL = f"""
WITH variants AS (
    SELECT {ALL_COLUMNS}, count(*) AS n FROM eventos WHERE idevento IS NOT NULL GROUP BY {ALL_COLUMNS}
)
SELECT idevento, CAST(sum(n) AS BIGINT) AS filas, count(*) AS distintas
FROM variants GROUP BY idevento HAVING sum(n) >= 2"""

UNROUTABLE_EVENTS_SQL = f"SELECT {ALL_COLUMNS} FROM eventos WHERE NOT coalesce({ROUTABLE}, false)"

ROUTE_EVENTS_TO_MONTHS_SQL = f"""
SELECT idevento, idvehiculo, fecha, fecha_insercion,
       CASE WHEN {ROUTABLE} THEN 'eventos_' || strftime(fecha_insercion, '%Y_%m') END AS particion,
       CASE WHEN {ROUTABLE} THEN CAST(date_trunc('month', fecha_insercion) AS DATE) END AS mes,
       CASE WHEN {ROUTABLE} THEN CAST(fecha_insercion AS DATE) END AS dia
FROM eventos"""


def _violations() -> str:
    parts = []
    ident = "idevento, idvehiculo, fecha_insercion"
    for c in EVENT_TARGET:
        if not c.nullable:
            parts.append(
                f"SELECT {ident}, 'not_null:{c.name}' AS regla, CAST(NULL AS VARCHAR) AS valor "
                f"FROM eventos WHERE {c.name} IS NULL"
            )
    for c in EVENT_TARGET:
        if c.max_chars is not None:
            parts.append(
                f"SELECT {ident}, 'length:{c.name}', {c.name} FROM eventos "
                f"WHERE length({c.name}) > {c.max_chars}"
            )
    for name in ("xpos", "ypos"):
        parts.append(
            f"SELECT {ident}, 'overflow:{name}', CAST({name} AS VARCHAR) FROM eventos "
            f"WHERE abs({name}) >= 100000000"
        )
    return "\nUNION ALL\n".join(parts)


EVENT_CONSTRAINT_VIOLATIONS_SQL = _violations()

CONFORM_EVENT_SCHEMA_SQL = f"SELECT {TARGET_COLUMNS} FROM eventos WHERE {VALID}"

ORPHAN_PREDICATE = (
    "(e.idprogramacion IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM progvehiculos p WHERE p.idprogramacion = e.idprogramacion))"
)

EVENT_SCHEDULE_ORPHANS_SQL = f"""
SELECT e.idevento, e.idvehiculo, e.fecha_insercion, e.idprogramacion
FROM eventos e WHERE {ORPHAN_PREDICATE}"""

EVENT_BACKFILL_SQL = TARGET_ROWS

EVENT_RANGE_READ_SQL = f"""
SELECT * FROM ({TARGET_ROWS}) t
WHERE fecha_insercion >= TIMESTAMP '2025-02-01 00:00:00' AND fecha_insercion < TIMESTAMP '2025-03-01 00:00:00'"""

PARTITION_LAYOUT_CHECK_SQL = f"""
SELECT idevento, fecha_insercion, mes, dia FROM ({TARGET_ROWS}) t
WHERE fecha_insercion IS NULL OR NOT {ROUTABLE}
   OR mes IS DISTINCT FROM CAST(date_trunc('month', fecha_insercion) AS DATE)
   OR dia IS DISTINCT FROM CAST(fecha_insercion AS DATE)"""

RECONCILE_MONTHLY_COUNTS_SQL = f"""
WITH s AS ({MONTHLY_EVENT_COUNTS_SQL}), t AS ({TARGET_MONTHLY_COUNTS_SQL})
SELECT coalesce(s.mes, t.mes) AS mes, coalesce(s.cantidad, 0) AS origen, coalesce(t.cantidad, 0) AS destino,
       coalesce(s.cantidad, 0) - coalesce(t.cantidad, 0) AS diferencia
FROM s FULL OUTER JOIN t ON s.mes = t.mes"""

MIGRATION_ROW_DIFF_SQL = f"""
WITH src AS (SELECT {ALL_COLUMNS}, count(*) AS n FROM eventos GROUP BY ALL),
dst AS (
    SELECT {ALL_COLUMNS}, count(*) AS n
    FROM (SELECT {ALL_COLUMNS} FROM eventos WHERE {VALID} AND {ROUTABLE}) x GROUP BY ALL
)
SELECT {", ".join(f"coalesce(src.{c}, dst.{c}) AS {c}" for c in EVENT_COLUMNS)},
       coalesce(src.n, 0) AS en_origen, coalesce(dst.n, 0) AS en_destino
FROM src FULL OUTER JOIN dst ON {" AND ".join(f"src.{c} IS NOT DISTINCT FROM dst.{c}" for c in EVENT_COLUMNS)}
WHERE coalesce(src.n, 0) <> coalesce(dst.n, 0)"""

CUT_OVER_TABLES_SQL = f"""
WITH r AS ({RECONCILE_MONTHLY_COUNTS_SQL}),
bad AS (SELECT count(*) AS n FROM r WHERE diferencia <> 0)
SELECT bad.n = 0 AS hecho,
       CASE WHEN bad.n = 0 THEN (SELECT count(*) FROM ({TARGET_ROWS}) t) ELSE (SELECT count(*) FROM eventos) END
           AS filas_vivo,
       CASE WHEN bad.n = 0 THEN (SELECT count(*) FROM eventos) END AS filas_respaldo,
       bad.n AS meses_distintos
FROM bad"""

def _rule_rows() -> str:
    parts = [f"SELECT regla AS clave FROM ({EVENT_CONSTRAINT_VIOLATIONS_SQL}) v"]
    parts.append(f"SELECT 'orphan:idprogramacion' FROM eventos e WHERE {ORPHAN_PREDICATE}")
    parts.append(f"SELECT 'unroutable' FROM eventos WHERE NOT coalesce({ROUTABLE}, false)")
    return "\nUNION ALL\n".join(parts)


EVENT_COPIES_SQL = f"SELECT DISTINCT {ALL_COLUMNS} FROM eventos"

VEHICLE_SESSIONS_SQL = """
WITH e AS (
    SELECT idvehiculo, fecha, lag(fecha) OVER (PARTITION BY idvehiculo ORDER BY fecha) AS antes FROM eventos
    WHERE idvehiculo IS NOT NULL AND fecha_insercion <= fecha + INTERVAL 2 DAY
),
numbered AS (
    SELECT *, count(*) FILTER (antes IS NULL OR fecha >= antes + INTERVAL 24 HOUR)
        OVER (PARTITION BY idvehiculo ORDER BY fecha) AS tramo FROM e
)
SELECT idvehiculo, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS eventos FROM numbered GROUP BY idvehiculo, tramo
"""

SILENT_VEHICLE_SQL = """
WITH heard AS (SELECT DISTINCT idvehiculo, fecha_insercion AS t FROM eventos WHERE idvehiculo IS NOT NULL AND fecha_insercion IS NOT NULL),
followed AS (SELECT *, lead(t) OVER (PARTITION BY idvehiculo ORDER BY t) AS luego, max(t) OVER () AS ultima FROM heard)
SELECT idvehiculo, t AS ultima_llegada, t + INTERVAL 7 DAY AS aviso FROM followed
WHERE coalesce(luego > t + INTERVAL 7 DAY, true) AND ultima > t + INTERVAL 7 DAY
"""

EVENT_TRIP_ASSIGNMENT_SQL = """
WITH e AS (SELECT row_number() OVER () AS n, * FROM eventos WHERE idprogramacion IS NULL)
SELECT e.idevento, e.idvehiculo, e.fecha, e.fecha_insercion, p.idprogramacion, p.fecha_salida,
       p.idprogramacion IS NOT NULL AND coalesce(e.fecha <= p.fecha_llegada, true) AS en_viaje
FROM e LEFT JOIN progvehiculos p
  ON p.idvehiculo = e.idvehiculo AND p.fecha_salida <= e.fecha AND p.estado <> 'CANCELADA'
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY p.fecha_salida DESC, p.idprogramacion DESC) = 1
"""

MAP_REGION_TARGET_SQL = f"""
SELECT {TARGET_COLUMNS} FROM eventos
WHERE {VALID} AND xpos >= -76.2 AND xpos < -76.1 AND ypos >= 2.85 AND ypos < 2.95"""

LATE_SCHEDULE_SQL = """
SELECT e.idevento, e.idvehiculo, e.fecha_insercion, e.idprogramacion, min(p.fecha_salida) AS fecha_salida,
       min(p.fecha_salida) IS NULL AS huerfano
FROM (SELECT *, row_number() OVER () AS fila FROM eventos) e
LEFT JOIN progvehiculos p
  ON p.idprogramacion = e.idprogramacion AND p.fecha_salida <= e.fecha_insercion + INTERVAL 30 DAY
WHERE e.idprogramacion IS NOT NULL AND e.fecha_insercion IS NOT NULL
GROUP BY e.fila, e.idevento, e.idvehiculo, e.fecha_insercion, e.idprogramacion"""

VEHICLE_EVENT_MIGRATION_SQL = f"""
WITH rules AS ({_rule_rows()}),
per_rule AS (SELECT clave, count(*) AS origen FROM rules GROUP BY clave),
months AS ({MONTHLY_EVENT_COUNTS_SQL})
SELECT 'validacion' AS etapa, clave, origen, CAST(NULL AS BIGINT) AS destino,
       CAST(NULL AS BIGINT) AS diferencia, false AS hecho
FROM per_rule
UNION ALL
SELECT 'conciliacion', mes, cantidad, cantidad, CAST(0 AS BIGINT), true
FROM months WHERE NOT EXISTS (SELECT 1 FROM per_rule)"""

EVENT_MIGRATION_WITH_QUARANTINE_SQL = f"""
WITH flagged AS (
    SELECT strftime(fecha_insercion, '%Y-%m') AS mes,
           ({VALID} AND coalesce({ROUTABLE}, false) AND NOT {ORPHAN_PREDICATE}) AS ok
    FROM eventos e
),
calendar AS (
    SELECT strftime(m, '%Y-%m') AS mes
    FROM generate_series({_LO}, {_HI} - INTERVAL 1 MONTH, INTERVAL 1 MONTH) g(m)
),
months AS (SELECT mes FROM calendar UNION SELECT mes FROM flagged)
SELECT m.mes, count(f.mes IS NOT NULL OR (m.mes IS NULL AND f.ok IS NOT NULL) OR NULL) AS origen,
       count(CASE WHEN f.ok THEN 1 END) AS cargadas, count(CASE WHEN NOT f.ok THEN 1 END) AS apartadas
FROM months m LEFT JOIN flagged f ON f.mes IS NOT DISTINCT FROM m.mes
GROUP BY m.mes"""


def _daily_load_counts(lo: str, hi: str) -> str:
    return f"""
SELECT CAST(g.d AS DATE) AS dia, CAST(count(e.fecha_insercion) AS BIGINT) AS filas
FROM generate_series(DATE '{lo}', DATE '{hi}' - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
LEFT JOIN (SELECT fecha_insercion FROM eventos WHERE {VALID}) e
       ON CAST(e.fecha_insercion AS DATE) = CAST(g.d AS DATE)
GROUP BY 1"""


# Days and row counts of a load log (its batch times are clock values): every
# day of the range, valid rows copied per arrival day, zero-row days included.
DAILY_LOAD_LOG_COUNTS_SQL = _daily_load_counts(CALENDAR_START.isoformat(), CALENDAR_END.isoformat())
SINGLE_MONTH_BACKFILL_COUNTS_SQL = _daily_load_counts("2025-09-01", "2025-10-01")


def _column_statistics() -> str:
    parts = []
    for c in EVENT_TARGET:
        value = c.name
        if c.name in ("xpos", "ypos"):
            value = f"CAST({c.name} AS DECIMAL(16,8))"
        if c.name in ("fecha", "fecha_insercion"):
            text = "strftime({v}, '%Y-%m-%d %H:%M:%S.%f')"
        else:
            text = "CAST({v} AS VARCHAR)"
        parts.append(
            f"SELECT '{c.name}' AS columna, count(*) AS filas, count(*) - count({value}) AS nulos, "
            f"count(DISTINCT {value}) AS distintos, "
            f"{text.format(v=f'min({value})')} AS minimo, {text.format(v=f'max({value})')} AS maximo "
            "FROM target"
        )
    return f"WITH target AS ({TARGET_ROWS})\n" + "\nUNION ALL ".join(parts)


# Column statistics of the calendar-wide target with exact distinct counts;
# the job's distinct counts are estimates within 5 % of these.
EVENT_COLUMN_STATISTICS_EXACT_SQL = _column_statistics()

EVENT_BACKFILL_BY_EVENT_TIME_SQL = f"""
SELECT {TARGET_COLUMNS}, CAST(date_trunc('month', fecha) AS DATE) AS mes, CAST(fecha AS DATE) AS dia
FROM eventos WHERE {VALID} AND fecha >= {_LO} AND fecha < {_HI}"""

EVENT_MONTH_ARCHIVE_SQL = f"""
SELECT strftime(mes, '%Y-%m') AS mes, count(*) AS filas,
       count(*) FILTER (mes >= DATE '2025-01-01') AS en_vivo, count(*) FILTER (mes < DATE '2025-01-01') AS en_archivo
FROM ({TARGET_ROWS}) t GROUP BY t.mes"""

VEHICLE_LAST_POSITION_SQL = f"""
SELECT idvehiculo, fecha, fecha_insercion, idevento, CAST(xpos AS DECIMAL(16,8)) AS xpos, CAST(ypos AS DECIMAL(16,8)) AS ypos
FROM eventos WHERE {VALID} AND xpos IS NOT NULL AND ypos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idvehiculo ORDER BY fecha DESC, fecha_insercion DESC,
                           idevento DESC NULLS LAST, xpos DESC, ypos DESC) = 1"""

MIGRATION_SQL: dict[str, str] = {
    "event_total_count": EVENT_TOTAL_COUNT_SQL,
    "monthly_event_counts": MONTHLY_EVENT_COUNTS_SQL,
    "event_daily_counts": EVENT_DAILY_COUNTS_SQL,
    "late_arriving_events": LATE_ARRIVING_EVENTS_SQL,
    "duplicate_event_rows": DUPLICATE_EVENT_ROWS_SQL,
    "event_id_repeats": EVENT_ID_REPEATS_SQL,
    "unroutable_events": UNROUTABLE_EVENTS_SQL,
    "route_events_to_months": ROUTE_EVENTS_TO_MONTHS_SQL,
    "event_constraint_violations": EVENT_CONSTRAINT_VIOLATIONS_SQL,
    "conform_event_schema": CONFORM_EVENT_SCHEMA_SQL,
    "event_schedule_orphans": EVENT_SCHEDULE_ORPHANS_SQL,
    "event_trip_assignment": EVENT_TRIP_ASSIGNMENT_SQL,
    "event_backfill": EVENT_BACKFILL_SQL,
    "event_backfill_by_event_time": EVENT_BACKFILL_BY_EVENT_TIME_SQL,
    "event_month_archive": EVENT_MONTH_ARCHIVE_SQL,
    "map_region_target": MAP_REGION_TARGET_SQL,
    "event_range_read": EVENT_RANGE_READ_SQL,
    "partition_layout_check": PARTITION_LAYOUT_CHECK_SQL,
    "target_monthly_counts": TARGET_MONTHLY_COUNTS_SQL,
    "reconcile_monthly_counts": RECONCILE_MONTHLY_COUNTS_SQL,
    "migration_row_diff": MIGRATION_ROW_DIFF_SQL,
    "cut_over_tables": CUT_OVER_TABLES_SQL,
    "vehicle_event_migration": VEHICLE_EVENT_MIGRATION_SQL,
    "event_migration_with_quarantine": EVENT_MIGRATION_WITH_QUARANTINE_SQL,
}
