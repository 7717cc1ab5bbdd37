-- The codes that their register lacks, with the likely intended one.
WITH used (column_name, code) AS (
    SELECT 'sg_empresa_icao', sg_empresa_icao FROM flight_stages
    UNION ALL SELECT 'sg_icao_origem', sg_icao_origem FROM flight_stages
    UNION ALL SELECT 'sg_icao_destino', sg_icao_destino FROM flight_stages
),
registered (column_name, code) AS (
    SELECT 'sg_empresa_icao', sg_empresa_icao FROM airlines
    UNION ALL SELECT 'sg_icao_origem', sg_icao FROM airports
    UNION ALL SELECT 'sg_icao_destino', sg_icao FROM airports
)
SELECT used.column_name, used.code, count(*) AS total_voos, meant.code AS suggestion
FROM used
LEFT JOIN registered AS exact ON exact.column_name = used.column_name AND exact.code = used.code
LEFT JOIN registered AS meant
    ON meant.column_name = used.column_name
    AND meant.code = translate(trim(used.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE used.code IS NOT NULL AND exact.code IS NULL
GROUP BY used.column_name, used.code, meant.code
