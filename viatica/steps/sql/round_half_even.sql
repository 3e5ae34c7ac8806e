SELECT id_registro, poblacion,
       if(abs(poblacion) % 1 = 0.5, 2 * round(poblacion * 0.5), round(poblacion))::BIGINT AS whole_population
FROM indicadores_envejecimiento
