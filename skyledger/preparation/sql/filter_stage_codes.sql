-- The regular and extra stages.
SELECT * FROM flight_stages WHERE cd_di IN ('0', '2')
