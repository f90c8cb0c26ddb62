SELECT id, user_id, generator_id, created AS time, metric, value
FROM (SELECT DISTINCT * FROM legacy_readings)
UNPIVOT (value FOR metric IN (
    c_o2, c_h2s, c_ch4, t_h2o, t_machine, t_evironment, p_oil, p_tank, u_ab, i_a, i_b, i_c,
    veclovity, momen
))
