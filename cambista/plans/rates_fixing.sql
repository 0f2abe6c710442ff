-- Fixing rate of every nested average document.
SELECT load_id, feed, fecha_iso, mercado_profesional[1].promedio_ponderado AS tc_fix FROM average_docs
