WITH {{raw_cells}}
SELECT * FROM faults
