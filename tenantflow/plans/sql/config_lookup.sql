SELECT config_key, max(nullif(config_value, '')) AS value, max(nullif(config_value, '')) IS NULL AS missing
FROM config WHERE Environment = 'PROD' GROUP BY 1
