-- uses: region_names
SELECT DISTINCT ON (intencaovagaid) intencaovagaid, unidadeid, nucleoid, nucleo
FROM intencaovagaunidade LEFT JOIN region_names USING (nucleoid)
ORDER BY intencaovagaid, ordempreferencia NULLS LAST, id
