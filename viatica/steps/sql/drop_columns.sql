SELECT * EXCLUDE (costos_diarios) FROM costos_turisticos
