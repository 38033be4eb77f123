-- uses: first_choices
SELECT * FROM (SELECT DISTINCT id AS intencaovagaid FROM intencaovaga) LEFT JOIN first_choices USING (intencaovagaid)
