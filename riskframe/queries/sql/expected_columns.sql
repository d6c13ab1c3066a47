-- The columns of the data contract, with their type and tolerated share of missing fields.
SELECT unnest(names) AS column_name, kind, tolerance::DOUBLE AS tolerance
FROM (VALUES (['a', 'h', 'n', 'score', 'fraude'], 'whole', 0), (['d', 'm'], 'whole', 0.01),
             (['f', 'l'], 'whole', 0.005), (['e', 'k', 'monto'], 'number', 0),
             (['b', 'c'], 'number', 0.12), (['j', 'p'], 'text', 0), (['g'], 'text', 0.005),
             (['o'], 'text', 0.8), (['fecha'], 'time', 0)) AS declared(names, kind, tolerance)
