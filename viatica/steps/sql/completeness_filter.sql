SELECT * FROM {{integrate_sources}}
