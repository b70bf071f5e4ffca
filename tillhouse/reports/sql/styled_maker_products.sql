WITH styles (i_category, colors, units, sizes) AS (
    VALUES
        ('Women', ['orchid', 'papaya'], ['Pound', 'Lb'], ['petite', 'medium']),
        ('Women', ['burlywood', 'navy'], ['Bundle', 'Each'], ['N/A', 'extra large']),
        ('Women', ['salmon', 'midnight'], ['Oz', 'Box'], ['petite', 'medium']),
        ('Women', ['snow', 'steel'], ['Carton', 'Tbl'], ['N/A', 'extra large']),
        ('Men', ['bisque', 'azure'], ['N/A', 'Tsp'], ['small', 'large']),
        ('Men', ['chocolate', 'cornflower'], ['Bunch', 'Gross'], ['petite', 'medium']),
        ('Men', ['purple', 'gainsboro'], ['Dram', 'Unknown'], ['small', 'large']),
        ('Men', ['metallic', 'forest'], ['Gram', 'Ounce'], ['petite', 'medium'])
), styled AS (
    SELECT i_manufact
    FROM item
    JOIN styles USING (i_category)
    WHERE list_contains(colors, i_color)
        AND list_contains(units, i_units)
        AND list_contains(sizes, i_size)
)
SELECT DISTINCT i_product_name
FROM item
SEMI JOIN styled USING (i_manufact)
WHERE i_manufact_id BETWEEN 742 AND 782
