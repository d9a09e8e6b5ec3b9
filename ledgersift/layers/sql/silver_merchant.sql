SELECT *
FROM (
    SELECT merchant_id, name, lower(trim(category, ' ')) AS category, upper(trim(country, ' ')) AS country, city,
           lower(trim(risk_tier, ' ')) AS risk_tier, created_at
    FROM dim_merchant
)
WHERE risk_tier IN ('low', 'medium', 'high')
QUALIFY row_number() OVER (PARTITION BY name, country ORDER BY created_at DESC, merchant_id) = 1
