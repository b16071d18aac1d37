SELECT DISTINCT neighborhood AS x, zipcode AS y FROM fire_calls WHERE zipcode IN (94102, 94103)
