SELECT Environment,
       max(config_value) FILTER (WHERE config_key = 'LOG_FUNCTION_URL') AS LOG_FUNCTION_URL,
       max(config_value) FILTER (WHERE config_key = 'SP_ClientID') AS SP_ClientID,
       max(config_value) FILTER (WHERE config_key = 'DevOpsPipelineId') AS DevOpsPipelineId,
       max(config_value) FILTER (WHERE config_key = 'MaxParallelTables') AS MaxParallelTables
FROM config WHERE Environment IS NOT NULL GROUP BY 1
