SELECT f.ts, f.temperature_c AS file_temp, a.temperature_c AS api_temp, f.temperature_c - a.temperature_c AS diff
FROM file_best f JOIN api_best a USING (ts)
WHERE f.temperature_c IS NOT NULL AND a.temperature_c IS NOT NULL AND abs(f.temperature_c - a.temperature_c) > 3.0
