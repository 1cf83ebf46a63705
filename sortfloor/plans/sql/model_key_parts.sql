-- Product, test-program version and artefact parts of each registry name.
SELECT path, typ,
       CASE WHEN strpos(typ, '_') > 0 THEN split_part(typ, '_', 1) END AS key_product,
       CASE WHEN length(typ) - length(replace(typ, '_', '')) >= 2 THEN split_part(typ, '_', 2) END AS key_version,
       CASE WHEN length(typ) - length(replace(typ, '_', '')) >= 2
            THEN substring(typ, strpos(typ, '_') + strpos(substring(typ, strpos(typ, '_') + 1), '_') + 1) END AS key_artifact
FROM model_registry
