SELECT * EXCLUDE (pais) FROM three_way_totals WHERE pais = 'Colombia'
