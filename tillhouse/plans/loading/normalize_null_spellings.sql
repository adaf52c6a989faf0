SELECT
    a.* REPLACE (
        if(barcode IN spellings, NULL, barcode) AS barcode,
        if(description IN spellings, NULL, description) AS description,
        if(isnan(weight_kg), NULL, weight_kg) AS weight_kg,
        if(unit IN spellings, NULL, unit) AS unit
    ),
    len([
        1 FOR hit IN [a.barcode IN spellings, a.description IN spellings, isnan(a.weight_kg), a.unit IN spellings]
        IF hit
    ])::INT AS cells_nulled
FROM articles a, (SELECT list(spelling) AS spellings FROM null_spellings)
