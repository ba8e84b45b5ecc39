WITH entries AS (
  SELECT unnest(json_keys(payload)) AS key, payload FROM provider_payloads
)
SELECT key, count(*) AS payloads,
       count(*) FILTER (WHERE json_type(payload, '$."' || key || '"') = 'NULL') AS null_values,
       key IN ('overallRisk', 'sharesShort', 'enterpriseToEbitda', 'ebitda', 'quickRatio', 'currentRatio', 'revenueGrowth', 'industry') AS expected
FROM entries GROUP BY key
