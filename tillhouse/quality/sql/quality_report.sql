SELECT * FROM quality_staging UNION ALL SELECT * FROM quality_marts
