SELECT shop_id, category_group, date, quantity FROM demand
