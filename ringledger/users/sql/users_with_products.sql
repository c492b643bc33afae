SELECT u.* EXCLUDE (date_added), u.date_added AS date_added_x, p.name_product, p.date_added AS date_added_y
FROM app_users u LEFT JOIN products p ON u.id_products IS NOT DISTINCT FROM p.id_products
