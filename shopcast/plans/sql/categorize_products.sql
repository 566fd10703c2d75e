SELECT item_name, category, category_group FROM title_cat
