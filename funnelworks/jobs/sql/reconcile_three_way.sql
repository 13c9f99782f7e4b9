SELECT * EXCLUDE (pais, cruda_orig, cruda_cop, monedas) FROM three_way_totals WHERE pais = 'Mexico'
