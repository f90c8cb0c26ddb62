SELECT
    id, g01eleia::DOUBLE AS x0, g01eleib::DOUBLE AS x1, g01eleic::DOUBLE AS x2,
    g01elevab::DOUBLE AS x3, g01elef::DOUBLE AS x4, g01eles::DOUBLE AS x5
FROM ml_readings
WHERE NOT isnan(COLUMNS('^g01'))
