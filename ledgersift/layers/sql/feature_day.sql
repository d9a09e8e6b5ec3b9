SELECT TIMESTAMPTZ '2024-03-31 00:00:00+00' AS midnight
