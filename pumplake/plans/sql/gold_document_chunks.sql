-- One document per numbered run and local day.
WITH cells AS $silver_cells FROM $documents_of_cells
