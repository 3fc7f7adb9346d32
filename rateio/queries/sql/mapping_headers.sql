-- The mapping sheets that have both columns, with their places counted from 1.
SELECT mapping_id,
       max(place) FILTER (lower(trim(cell, :white_space)) = 'nome_easyapp') AS post_place,
       max(place) FILTER (lower(trim(cell, :white_space)) = 'contrato') AS contract_place
FROM (SELECT mapping_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM mapping_rows
      WHERE row_no = 0)
GROUP BY mapping_id
HAVING post_place IS NOT NULL AND contract_place IS NOT NULL
