-- uses: child_class_groups
SELECT DISTINCT a.id AS intencaovagaid, criancaid, CASE
    WHEN status IS DISTINCT FROM 1 THEN 'not_active'
    WHEN valecrechedeferido IS NOT FALSE THEN 'voucher'
    WHEN (datacadastro::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-09-30') IS NOT TRUE THEN 'out_of_period'
    WHEN child.id IS NULL THEN 'no_child'
    WHEN home.id IS NULL THEN 'no_address'
    WHEN datanascimento IS NULL THEN 'no_birth_date'
    WHEN datanascimento::DATE + INTERVAL 4 MONTHS > DATE '2026-09-30' THEN 'too_young'
    WHEN child.id NOT IN (SELECT criancaid FROM child_class_groups) THEN 'no_class'
    ELSE 'queued' END AS outcome
FROM intencaovaga a LEFT JOIN crianca child ON child.id = criancaid LEFT JOIN endereco home ON home.id = enderecoid
