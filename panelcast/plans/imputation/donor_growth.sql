WITH neighbours AS ($nearest_donors)
SELECT * FROM ($neighbour_growth)
