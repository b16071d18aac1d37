SELECT row_id, neighborhood, zipcode FROM fire_calls WHERE zipcode IN (94102, 94103)
