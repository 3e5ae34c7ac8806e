SELECT * EXCLUDE (misfits) FROM {{conform_types}} WHERE misfits = ''
