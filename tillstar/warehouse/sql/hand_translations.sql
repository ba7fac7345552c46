SELECT * FROM (VALUES
    ('portateis_cozinha_e_preparadores_de_alimentos', 'portable kitchen appliances and food preparers'),
    ('pc_gamer', 'pc_gamer')
) AS names (product_category_name, hand_made_name)
