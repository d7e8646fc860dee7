"""SQL statements of what the billing queries return, for cross-checking in DuckDB.

Each statement reads the billing tables registered as views under their own
names and states the query's result directly. Those of :data:`PLAN_SQL` also read
the computed plan as the view ``plan``. The sequential adjustment is
written as a recursive CTE that applies one step per level, which is an
independent check of the window-based fold the job runs.
"""

from __future__ import annotations

from tally.operators.billing import ADJUST, TRUNCATE
from tally.plans.billing import BILLING_PERIOD, COMPENSATION_REASON

_REASON = COMPENSATION_REASON.replace("'", "''")
_P = BILLING_PERIOD

STATE_CTES = f"""
props AS (SELECT DISTINCT cod_pred FROM plan WHERE accion_realizar = '{ADJUST}'),
first_active AS (
    SELECT cod_pred, min(nro_seq) AS nro_seq FROM factura_cab
    WHERE cod_peri = {_P} AND estado = 'A' GROUP BY cod_pred
),
chosen AS (
    SELECT h.cod_pred, h.nro_seq, min(h.total) AS total
    FROM factura_cab h JOIN first_active f ON f.cod_pred = h.cod_pred AND f.nro_seq = h.nro_seq
    WHERE h.cod_peri = {_P} AND h.estado = 'A'
    GROUP BY h.cod_pred, h.nro_seq
),
rounding_line AS (
    SELECT cod_pred, nro_seq, min(total_concp) AS ajuste_actual FROM factura_det
    WHERE cod_peri = {_P} AND cod_conc = 3 GROUP BY cod_pred, nro_seq
),
state AS (
    SELECT p.cod_pred, c.nro_seq, c.total, r.ajuste_actual, r.cod_pred IS NOT NULL AS tiene_ajuste
    FROM props p
    LEFT JOIN chosen c ON c.cod_pred = p.cod_pred
    LEFT JOIN rounding_line r ON r.cod_pred = p.cod_pred AND r.nro_seq = c.nro_seq
)"""

FOLD_CTES = f"""
steps AS (
    SELECT cod_pred, cod_sfav, nuevo_valod_ajuste AS d,
           row_number() OVER (PARTITION BY cod_pred ORDER BY cod_sfav NULLS FIRST, nro_seq NULLS FIRST,
                                                             nuevo_valod_ajuste NULLS FIRST) AS paso,
           count(*) OVER (PARTITION BY cod_pred) AS n
    FROM plan WHERE accion_realizar = '{ADJUST}'
),
fold AS (
    SELECT cod_pred, CAST(0 AS BIGINT) AS paso,
           CAST(ajuste_actual AS DECIMAL(38,6)) AS a, CAST(total AS DECIMAL(38,6)) AS t
    FROM state
    UNION ALL
    SELECT f.cod_pred, f.paso + 1,
           CAST(round(coalesce(f.a, 2) + s.d, 2) AS DECIMAL(38,6)),
           CAST(round(f.t + s.d, 2) AS DECIMAL(38,6))
    FROM fold f JOIN steps s ON s.cod_pred = f.cod_pred AND s.paso = f.paso + 1
),
folded AS (
    SELECT st.cod_pred, st.nro_seq, CAST(coalesce(l.n, 0) AS INTEGER) AS n_pasos,
           CASE WHEN st.nro_seq IS NOT NULL AND st.tiene_ajuste THEN l.a END AS total_concp_3,
           CASE WHEN st.nro_seq IS NOT NULL THEN CAST(round(l.d, 2) AS DECIMAL(38,6)) END AS vad_conc_77,
           CASE WHEN st.nro_seq IS NOT NULL THEN l.t END AS total,
           st.tiene_ajuste
    FROM state st
    LEFT JOIN (
        SELECT f.cod_pred, f.a, f.t, s.d, s.n FROM fold f
        JOIN steps s ON s.cod_pred = f.cod_pred AND s.paso = f.paso
        WHERE s.paso = s.n
    ) l ON l.cod_pred = st.cod_pred
),
new_lines AS (
    SELECT l.cod_pred, l.cod_peri, l.nro_seq, l.cod_conc, l.descripcion,
           CASE WHEN f.cod_pred IS NOT NULL AND l.cod_conc = 3 AND f.tiene_ajuste
                THEN CAST(f.total_concp_3 AS DECIMAL(20,6)) ELSE l.total_concp END AS total_concp,
           l.vsf_conc,
           CASE WHEN f.cod_pred IS NOT NULL AND l.cod_conc = 77
                THEN CAST(f.vad_conc_77 AS DECIMAL(20,6)) ELSE l.vad_conc END AS vad_conc,
           f.cod_pred IS NOT NULL AS matched, f.tiene_ajuste AS f_tiene, f.total_concp_3 AS f_new3,
           f.vad_conc_77 AS f_new77, l.total_concp AS old_total_concp, l.vad_conc AS old_vad_conc
    FROM factura_det l
    LEFT JOIN folded f ON f.cod_pred = l.cod_pred AND l.cod_peri = {_P} AND f.nro_seq = l.nro_seq
),
new_headers AS (
    SELECT h.cod_pred, h.cod_peri, h.nro_seq, h.estado,
           CASE WHEN f.cod_pred IS NOT NULL THEN CAST(f.total AS DECIMAL(20,6)) ELSE h.total END AS total,
           f.cod_pred IS NOT NULL AS matched, h.total AS old_total, f.total AS f_total
    FROM factura_cab h
    LEFT JOIN folded f ON f.cod_pred = h.cod_pred AND h.cod_peri = {_P} AND f.nro_seq = h.nro_seq
),
truncations AS (
    SELECT DISTINCT cod_sfav, cod_pred, CAST(trunc(pend_x_aplicar) AS DECIMAL(20,6)) AS valor_nuevo
    FROM plan WHERE accion_realizar = '{TRUNCATE}'
),
new_credits AS (
    SELECT c.cod_sfav, c.cod_pred,
           CASE WHEN t.cod_sfav IS NOT NULL THEN t.valor_nuevo ELSE c.valor END AS valor, c.motivo,
           t.cod_sfav IS NOT NULL AS matched, c.valor AS old_valor
    FROM saldo_favor_cab c
    LEFT JOIN truncations t ON t.cod_sfav = c.cod_sfav AND t.cod_pred = c.cod_pred
)"""

ALL_CTES = "WITH RECURSIVE" + STATE_CTES + "," + FOLD_CTES

TRUNCATED_CREDITS_SQL = f"{ALL_CTES} SELECT cod_sfav, cod_pred, valor, motivo FROM new_credits"

TRUNCATED_CREDIT_READBACK_SQL = (
    f"{ALL_CTES} SELECT cod_sfav, cod_pred, valor FROM new_credits WHERE matched"
)

CREDIT_BALANCE_AFTER_TRUNCATION_SQL = f"""WITH
truncated AS (
    SELECT DISTINCT cod_sfav, cod_pred, valor, valor_apl, pend_x_aplicar,
           CAST(pend_x_aplicar - pend_x_aplicar % 1 AS DECIMAL(20,6)) AS valor_nuevo
    FROM plan WHERE accion_realizar = '{TRUNCATE}'
)
SELECT t.cod_sfav, t.cod_pred, t.valor, t.valor_nuevo, count(d.cod_sfav) AS n_aplicaciones,
       t.valor_apl, t.pend_x_aplicar AS pend_antes,
       CAST(sum(round(t.valor_nuevo - coalesce(d.valor_apl, 0), 2)) AS DECIMAL(38,6)) AS pend_despues
FROM truncated t LEFT JOIN saldo_favor_det d ON d.cod_sfav = t.cod_sfav
GROUP BY t.cod_sfav, t.cod_pred, t.valor, t.valor_nuevo, t.valor_apl, t.pend_x_aplicar"""

ACTIVE_INVOICE_STATE_SQL = f"{ALL_CTES} SELECT * FROM state"

FOLD_ADJUSTMENTS_SQL = (
    f"{ALL_CTES} SELECT cod_pred, nro_seq, n_pasos, total_concp_3, vad_conc_77, total FROM folded"
)

ADJUSTED_INVOICE_LINES_SQL = (
    f"{ALL_CTES} SELECT cod_pred, cod_peri, nro_seq, cod_conc, descripcion, total_concp, vsf_conc, vad_conc "
    "FROM new_lines"
)

ADJUSTED_INVOICE_HEADERS_SQL = (
    f"{ALL_CTES} SELECT cod_pred, cod_peri, nro_seq, estado, total FROM new_headers"
)

INVOICE_CONTROL_TOTALS_SQL = f"""{ALL_CTES}
SELECT p.cod_pred,
       CAST(round(sum(l.total_concp + coalesce(l.vad_conc, 0)), 2) AS DECIMAL(38,6)) AS control_total
FROM props p
LEFT JOIN new_lines l ON l.cod_pred = p.cod_pred AND l.cod_peri = {_P} AND l.cod_conc <> 3
GROUP BY p.cod_pred"""

ADJUSTMENT_AUDIT_SQL = f"""{ALL_CTES}
SELECT cod_pred, cod_sfav, accion_realizar, CAST(NULL AS INTEGER) AS paso,
       CAST(pend_x_aplicar AS DECIMAL(38,6)) AS sfv_antes,
       CAST(trunc(pend_x_aplicar) AS DECIMAL(38,6)) AS sfv_despues,
       CAST(NULL AS DECIMAL(38,6)) AS ajuste_antes, CAST(NULL AS DECIMAL(38,6)) AS ajuste_despues,
       CAST(NULL AS DECIMAL(38,6)) AS total_antes, CAST(NULL AS DECIMAL(38,6)) AS total_despues
FROM plan WHERE accion_realizar = '{TRUNCATE}'
UNION ALL
SELECT s.cod_pred, s.cod_sfav, '{ADJUST}', CAST(s.paso AS INTEGER),
       CAST(NULL AS DECIMAL(38,6)), CAST(NULL AS DECIMAL(38,6)),
       CASE WHEN st.tiene_ajuste THEN b.a END, CASE WHEN st.tiene_ajuste THEN f.a END,
       b.t, f.t
FROM steps s
JOIN fold f ON f.cod_pred = s.cod_pred AND f.paso = s.paso
JOIN fold b ON b.cod_pred = s.cod_pred AND b.paso = s.paso - 1
JOIN state st ON st.cod_pred = s.cod_pred"""

CELLS_SELECT = f"""
SELECT 'saldo_favor_cab' AS tabla, 'valor' AS columna, cod_sfav, cod_pred,
       CAST(NULL AS INTEGER) AS cod_peri, CAST(NULL AS BIGINT) AS nro_seq, CAST(NULL AS INTEGER) AS cod_conc,
       CAST(old_valor AS DECIMAL(38,6)) AS valor_anterior, CAST(valor AS DECIMAL(38,6)) AS valor_nuevo
FROM new_credits WHERE matched
UNION ALL
SELECT 'factura_det', 'total_concp', NULL, cod_pred, cod_peri, nro_seq, cod_conc,
       CAST(old_total_concp AS DECIMAL(38,6)), CAST(total_concp AS DECIMAL(38,6))
FROM new_lines WHERE matched AND cod_conc = 3 AND f_tiene
UNION ALL
SELECT 'factura_det', 'vad_conc', NULL, cod_pred, cod_peri, nro_seq, cod_conc,
       CAST(old_vad_conc AS DECIMAL(38,6)), CAST(vad_conc AS DECIMAL(38,6))
FROM new_lines WHERE matched AND cod_conc = 77
UNION ALL
SELECT 'factura_cab', 'total', NULL, cod_pred, cod_peri, nro_seq, NULL,
       CAST(old_total AS DECIMAL(38,6)), CAST(total AS DECIMAL(38,6))
FROM new_headers WHERE matched"""

BILLING_CELLS_SKIP_SQL = f"{ALL_CTES} {CELLS_SELECT}"

BILLING_ROUNDING_ADJUSTMENT_SQL = f"""{ALL_CTES}
SELECT * FROM ({CELLS_SELECT}) cells
WHERE NOT EXISTS (SELECT 1 FROM plan WHERE accion_realizar IS NULL)"""

BILLING_RUN_SUMMARY_SQL = f"""
SELECT accion_realizar, count(*) AS filas, count(DISTINCT cod_sfav) AS creditos,
       count(DISTINCT cod_pred) AS predios,
       CAST(sum(pend_x_aplicar) AS DECIMAL(38,6)) AS suma_pendiente,
       CAST(sum(saldo_favor_cab_decimal) AS DECIMAL(38,6)) AS suma_decimal,
       CAST(sum(factura_det_ajuste) AS DECIMAL(38,6)) AS suma_ajuste
FROM plan GROUP BY accion_realizar"""

ADJUSTMENT_ANOMALY_FLAGS_SQL = f"""{ALL_CTES},
apps AS (SELECT cod_sfav, count(*) AS n FROM saldo_favor_det GROUP BY cod_sfav),
active AS (SELECT cod_pred, nro_seq FROM factura_cab WHERE cod_peri = {_P} AND estado = 'A'),
active_count AS (SELECT cod_pred, count(*) AS n FROM active GROUP BY cod_pred)
SELECT p.cod_sfav, p.cod_pred, p.nro_seq, p.accion_realizar,
       coalesce(a.n, 0) >= 2 AS varias_aplicaciones,
       coalesce(p.nro_seq IS NOT NULL AND (
           NOT EXISTS (SELECT 1 FROM active x WHERE x.cod_pred = p.cod_pred AND x.nro_seq = p.nro_seq)
           OR coalesce(ac.n, 0) >= 2), false) AS linea_inactiva,
       coalesce(p.accion_realizar = '{TRUNCATE}' AND coalesce(a.n, 0) >= 1, false) AS trunca_aplicado,
       coalesce(p.accion_realizar = '{ADJUST}' AND st.ajuste_actual IS NULL, false) AS sin_ajuste,
       coalesce(p.accion_realizar = '{ADJUST}' AND p.nuevo_valod_ajuste IS NULL, false) AS delta_nulo,
       coalesce(p.accion_realizar = '{ADJUST}' AND p.gap_vad_conc <> 0, false) AS ajuste_previo,
       coalesce(p.accion_realizar = '{ADJUST}' AND st.nro_seq IS NULL, false) AS sin_factura
FROM plan p
LEFT JOIN apps a ON a.cod_sfav = p.cod_sfav
LEFT JOIN active_count ac ON ac.cod_pred = p.cod_pred
LEFT JOIN state st ON st.cod_pred = p.cod_pred"""

COHORT_CHECK_SQL = """
WITH listed AS (SELECT cod_pred, count(*) AS veces FROM predios_cohorte GROUP BY cod_pred),
flags AS (
    SELECT l.cod_pred, l.veces,
           NOT EXISTS (SELECT 1 FROM saldo_favor_cab c WHERE c.cod_pred = l.cod_pred) AS sin_creditos,
           NOT EXISTS (SELECT 1 FROM factura_cab f WHERE f.cod_pred = l.cod_pred) AS sin_facturas
    FROM listed l
)
SELECT * FROM flags WHERE veces > 1 OR (sin_creditos AND sin_facturas)"""

ORPHAN_CREDIT_APPLICATIONS_SQL = """
SELECT d.cod_sfav, d.valor_apl FROM saldo_favor_det d
WHERE NOT EXISTS (SELECT 1 FROM saldo_favor_cab c WHERE c.cod_sfav = d.cod_sfav)"""

REASON_TEXT_VARIANTS_SQL = f"""
SELECT cod_sfav, cod_pred, motivo FROM saldo_favor_cab
WHERE motivo <> '{_REASON}'
  AND lower(regexp_replace(regexp_replace(nfc_normalize(motivo), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
      = lower('{_REASON}')"""

MULTIPLE_ACTIVE_INVOICES_SQL = """
SELECT cod_pred, cod_peri, count(*) AS activas, min(nro_seq) AS nro_seq_min
FROM factura_cab WHERE estado = 'A'
GROUP BY cod_pred, cod_peri HAVING count(*) >= 2"""

REPEATED_INVOICE_CONCEPTS_SQL = """
WITH variants AS (
    SELECT cod_pred, cod_peri, nro_seq, cod_conc, descripcion, total_concp, vsf_conc, vad_conc, count(*) AS n
    FROM factura_det GROUP BY ALL
)
SELECT cod_pred, cod_peri, nro_seq, cod_conc, CAST(sum(n) AS BIGINT) AS lineas, count(*) = 1 AS identicas
FROM variants GROUP BY cod_pred, cod_peri, nro_seq, cod_conc HAVING sum(n) >= 2"""


def _key(*cols: str) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


_INV = ("cod_pred", "cod_peri", "nro_seq")
_INV_NULL = "(cod_pred IS NULL OR cod_peri IS NULL OR nro_seq IS NULL)"
_BAD_PERIOD = (
    "(cod_peri IS NOT NULL AND NOT (cod_peri BETWEEN 100001 AND 999912 AND cod_peri % 100 BETWEEN 1 AND 12))"
)

BILLING_INPUT_VALIDATION_SQL = f"""
SELECT 'saldo_favor_cab' AS tabla, 'key_null' AS regla, {_key('cod_sfav', 'cod_pred')} AS clave, count(*) AS filas
FROM saldo_favor_cab WHERE cod_sfav IS NULL OR cod_pred IS NULL GROUP BY 3
UNION ALL
SELECT 'saldo_favor_cab', 'key_repeat', {_key('cod_sfav')}, count(*)
FROM saldo_favor_cab WHERE cod_sfav IS NOT NULL GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'factura_cab', 'key_null', {_key(*_INV)}, count(*) FROM factura_cab WHERE {_INV_NULL} GROUP BY 3
UNION ALL
SELECT 'factura_cab', 'bad_period', {_key(*_INV)}, count(*) FROM factura_cab WHERE {_BAD_PERIOD} GROUP BY 3
UNION ALL
SELECT 'factura_det', 'key_null', {_key(*_INV)}, count(*) FROM factura_det WHERE {_INV_NULL} GROUP BY 3
UNION ALL
SELECT 'factura_det', 'bad_period', {_key(*_INV)}, count(*) FROM factura_det WHERE {_BAD_PERIOD} GROUP BY 3
UNION ALL
SELECT 'factura_cab', 'key_repeat', {_key(*_INV)}, count(*)
FROM factura_cab WHERE NOT {_INV_NULL} GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'factura_det', 'orphan_line', {_key(*_INV)}, count(*)
FROM factura_det l WHERE NOT {_INV_NULL}
  AND NOT EXISTS (SELECT 1 FROM factura_cab h
                  WHERE h.cod_pred = l.cod_pred AND h.cod_peri = l.cod_peri AND h.nro_seq = l.nro_seq)
GROUP BY 3"""



def _start_differs(start: str) -> str:
    """Whether the first row's rounding of ``start`` differs between rows; ties go by the running value's sign."""
    shift = f"round({start} + d, 2)"
    up, down = f"{shift} - floor(d * 100 + 0.5) / 100", f"{shift} - ceil(d * 100 - 0.5) / 100"
    return f"""coalesce(CASE
        WHEN min({start}) IS NULL THEN false
        WHEN min({start}) + sum(least(d - 0.01, 0)) > 0.01 THEN max(round({up}, 2)) <> min(round({up}, 2))
        WHEN min({start}) + sum(greatest(d + 0.01, 0)) < -0.01 THEN max(round({down}, 2)) <> min(round({down}, 2))
        ELSE bool_or(abs(d * 1000) % 10 = 5) OR max(round({up}, 2)) <> min(round({up}, 2)) END, false)"""


ADJUSTMENT_REFERENCE_ORDER_SQL = f"""{ALL_CTES},
per_prop AS (
    SELECT cod_pred, count(DISTINCT round(d, 2)) AS n_distinct, count(*) AS n, bool_or(d IS NULL) AS has_null,
           CAST(min(round(d, 2)) AS DECIMAL(38,6)) AS lo, CAST(max(round(d, 2)) AS DECIMAL(38,6)) AS hi,
           {_start_differs("total")} AS total_moves,
           {_start_differs("coalesce(ajuste_actual, 2)")} AND bool_or(tiene_ajuste) AS line_moves
    FROM (SELECT cod_pred, CAST(nuevo_valod_ajuste AS DECIMAL(20,6)) AS d FROM plan WHERE accion_realizar = '{ADJUST}')
    JOIN state USING (cod_pred) GROUP BY cod_pred
)
SELECT f.cod_pred, f.nro_seq, f.n_pasos, f.vad_conc_77,
       CAST(p.n_distinct + CASE WHEN p.has_null THEN 1 ELSE 0 END AS BIGINT) AS candidatos_77,
       p.lo AS vad_conc_77_min, p.hi AS vad_conc_77_max, p.has_null AS puede_ser_nulo,
       f.nro_seq IS NOT NULL AND p.n > 1 AND (
           p.n_distinct + CASE WHEN p.has_null THEN 1 ELSE 0 END > 1
           OR (NOT p.has_null AND (total_moves OR line_moves))) AS orden_importa
FROM folded f LEFT JOIN per_prop p ON p.cod_pred = f.cod_pred"""


def _balance(headers: str, lines: str, suffix: str) -> str:
    total = f"""(SELECT CAST(min(h.total) AS DECIMAL(38,6)) FROM {headers} h
        WHERE h.cod_pred = f.cod_pred AND h.cod_peri = {_P} AND h.nro_seq = f.nro_seq)"""
    summed = f"""(SELECT CAST(coalesce(sum(coalesce(total_concp, 0) + coalesce(vsf_conc, 0) + coalesce(vad_conc, 0)), 0)
        AS DECIMAL(38,6)) FROM {lines} l WHERE l.cod_pred = f.cod_pred AND l.cod_peri = {_P} AND l.nro_seq = f.nro_seq)"""
    return f"{total} AS total_{suffix}, {summed} AS suma_{suffix}"


ADJUSTED_INVOICE_BALANCE_SQL = f"""{ALL_CTES},
sides AS (
    SELECT f.cod_pred, f.nro_seq, {_balance("factura_cab", "factura_det", "antes")},
           {_balance("new_headers", "new_lines", "despues")}
    FROM folded f WHERE f.nro_seq IS NOT NULL
)
SELECT cod_pred, nro_seq, total_antes, suma_antes, total_antes - suma_antes AS descuadre_antes,
       total_despues, suma_despues, total_despues - suma_despues AS descuadre_despues
FROM sides"""

BILLING_READY_COHORT_SQL = f"""
WITH pairs AS (
    SELECT c.cod_sfav, c.cod_pred, d.valor_apl, round(c.valor - coalesce(d.valor_apl, 0), 2) AS rest
    FROM saldo_favor_cab c LEFT JOIN saldo_favor_det d ON d.cod_sfav = c.cod_sfav
    WHERE c.motivo = '{_REASON}' AND c.cod_pred IS NOT NULL
),
judged AS (
    SELECT cod_pred, coalesce(sum(rest) = 0 AND count(valor_apl) > 0, false) AS ajustar,
           coalesce(sum(rest) % 1 <> 0, false) AS truncar
    FROM pairs GROUP BY cod_sfav, cod_pred
)
SELECT cod_pred, count(*) AS creditos, count(*) FILTER (ajustar) AS a_ajustar, count(*) FILTER (truncar) AS a_truncar,
       count(*) FILTER (NOT ajustar AND NOT truncar) AS sin_accion,
       count(*) FILTER (NOT ajustar AND NOT truncar) = 0 AS lista
FROM judged GROUP BY cod_pred"""

#: Over the billing tables and the view ``plan``.
PLAN_SQL: dict[str, str] = {
    "truncated_credits": TRUNCATED_CREDITS_SQL,
    "truncated_credit_readback": TRUNCATED_CREDIT_READBACK_SQL,
    "credit_balance_after_truncation": CREDIT_BALANCE_AFTER_TRUNCATION_SQL,
    "active_invoice_state": ACTIVE_INVOICE_STATE_SQL,
    "fold_adjustments": FOLD_ADJUSTMENTS_SQL,
    "adjusted_invoice_lines": ADJUSTED_INVOICE_LINES_SQL,
    "adjusted_invoice_headers": ADJUSTED_INVOICE_HEADERS_SQL,
    "invoice_control_totals": INVOICE_CONTROL_TOTALS_SQL,
    "adjustment_audit": ADJUSTMENT_AUDIT_SQL,
    "billing_rounding_adjustment": BILLING_ROUNDING_ADJUSTMENT_SQL,
    "billing_rounding_adjustment_skip": BILLING_CELLS_SKIP_SQL,
    "adjusted_invoice_balance": ADJUSTED_INVOICE_BALANCE_SQL,
    "adjustment_reference_order": ADJUSTMENT_REFERENCE_ORDER_SQL,
    "billing_run_summary": BILLING_RUN_SUMMARY_SQL,
    "adjustment_anomaly_flags": ADJUSTMENT_ANOMALY_FLAGS_SQL,
}

CREDIT_SETTLEMENT_SQL = f"""
WITH pending AS (
    SELECT c.cod_pred, c.cod_sfav, CAST(sum(round(c.valor - coalesce(a.valor_apl, 0), 2)) AS DECIMAL(38,6)) AS pend
    FROM saldo_favor_cab c LEFT JOIN saldo_favor_det a ON a.cod_sfav = c.cod_sfav
    WHERE c.motivo = '{_REASON}' AND c.cod_pred IN (SELECT cod_pred FROM predios_cohorte)
    GROUP BY c.cod_pred, c.cod_sfav, c.valor HAVING pend > 0
),
credits AS (SELECT *, sum(pend) OVER (PARTITION BY cod_pred ORDER BY cod_sfav) AS hasta FROM pending),
invoices AS (
    SELECT *, sum(total) OVER (PARTITION BY cod_pred ORDER BY cod_peri, nro_seq) AS hasta
    FROM factura_cab WHERE estado = 'A' AND total > 0
),
paid AS (
    SELECT c.cod_pred, c.cod_sfav, i.cod_peri, i.nro_seq, least(c.hasta, i.hasta) AS until,
           greatest(c.hasta - c.pend, i.hasta - i.total) AS since, c.hasta AS credit_end, i.hasta AS invoice_end
    FROM credits c JOIN invoices i ON i.cod_pred = c.cod_pred
)
SELECT cod_pred, cod_sfav, cod_peri, nro_seq, CAST(until - since AS DECIMAL(38,6)) AS importe,
       CAST(credit_end - until AS DECIMAL(38,6)) AS saldo_credito, CAST(invoice_end - until AS DECIMAL(38,6)) AS saldo_factura
FROM paid WHERE until > since
"""

#: Over the billing tables alone.
BILLING_SQL: dict[str, str] = {
    "billing_ready_cohort": BILLING_READY_COHORT_SQL,
    "credit_settlement": CREDIT_SETTLEMENT_SQL,
    "cohort_check": COHORT_CHECK_SQL,
    "orphan_credit_applications": ORPHAN_CREDIT_APPLICATIONS_SQL,
    "reason_text_variants": REASON_TEXT_VARIANTS_SQL,
    "multiple_active_invoices": MULTIPLE_ACTIVE_INVOICES_SQL,
    "repeated_invoice_concepts": REPEATED_INVOICE_CONCEPTS_SQL,
    "billing_input_validation": BILLING_INPUT_VALIDATION_SQL,
}
