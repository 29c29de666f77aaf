SELECT * FROM (VALUES
    ('24h', DATE '2025-07-30'), ('7d', DATE '2025-07-24'), ('30d', DATE '2025-07-01'), ('all', DATE '0001-01-01')
) periods(period, first_day)
